"""Prepare a corpus for training: filter by language, remove copies and leaks, and pack.

Each stage takes (spark, docs, data_dir) and works on what the stage before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.llm import exact_duplicates, languages, leaks, near_duplicates, packing
from tyrelens.llm.jobs import read, vocabulary
from tyrelens.llm.storage import checkpointed
from tyrelens.session import fresh_folder

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language, learned from their ``lang`` labels."""
    model = languages.learn_languages(docs, vocabulary("piece_bpe_32k.model", None))
    # Columns of the input that are named like the found ones wait under another name.
    waiting = {name: free_name(docs, name) for name in ("lang_pred", "lang_score") if name in docs.columns}
    found = languages.identify_languages(docs.withColumnsRenamed(waiting), model)
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("lang_pred", "lang_score").withColumnsRenamed({own: name for name, own in waiting.items()})


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text, whether or not its id is null or repeated."""
    found = exact_duplicates.find_duplicates(docs)
    if ids_are_unique(docs):
        return without(docs, found.where("not kept"))
    kept = found.where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    digest = free_name(docs, "digest")
    rows = docs.withColumn(digest, text_digest())
    same = (rows[digest] == kept["text_sha256"]) & rows["doc_id"].eqNullSafe(kept["kept_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates([digest]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Where ids are null or repeated, id and text digest together tell documents apart.
    """
    if ids_are_unique(docs):
        return without(docs, near_duplicates.group_near_duplicates(docs).where("doc_id <> component_id"))
    key = free_name(docs, "key")
    rows = docs.withColumn(key, F.struct("doc_id", text_digest().alias("digest")))
    groups = near_duplicates.group_near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def ids_are_unique(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among ``dropped``. If those are few, no text moves."""
    dropped = checkpointed(dropped.select("doc_id"))
    if dropped.count() <= near_duplicates.BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def free_name(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the documents do not use."""
    while name in docs.columns:
        name = "_" + name
    return name


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaking(docs, read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in training windows."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json", None))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    folder = fresh_folder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
