"""Ready-to-run jobs over a corpus folder: ``job(spark, data_dir)`` returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding) as Parquet. Vocabulary files come from the folder ``tokenizers``, by
default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.llm import centroids, exact_duplicates, fingerprints, languages, leaks, near_duplicates, packing, periodic_runs, secrets, shards, text_scores
from tyrelens.llm import token_counts, toxicity

TOKEN_LIMIT = 4096
TOXIC_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_count_report(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, data_dir: str, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """The shard of every document, none larger than ``shard_bytes``."""
    return shards.assign_shards(read(spark, data_dir, "documents"), shard_bytes)


def document_languages(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = languages.learn_languages(docs.where(~held_out), vocabulary("piece_bpe_32k.model", tokenizers))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates.find_duplicates(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(4) == 2
    index = toxicity.learn_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, index)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the matched parts."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training windows of 1,024 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in secrets.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        rank = secrets.KINDS.index(kind)
        return F.size(F.filter("strong", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(read(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under language models of nine of ten folds."""
    held_out = fold(10) == 0
    scores = text_scores.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of documents with similar ones."""
    return fingerprints.group_by_fingerprint(read(spark, data_dir, "documents"))


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of every document that repeat themselves."""
    return periodic_runs.report_runs(read(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, and how close the vectors lie to its centroid."""
    return centroids.cluster_vectors(read(spark, data_dir, "embeddings"))
