"""Groups of equal texts, found with two passes over a Bloom filter.

The first pass marks filter positions that several texts hit. The second pass
tests every text: one whose positions are not all marked is unique and goes
straight through, and only ids and digests of the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.storage import checkpointed

# The filter grows with the texts. Only words with marks are stored, so spare bits
# cost nothing, and of unique texts about one in two thousand leaves a mark by chance.
BITS_PER_ROW = 4096
BROADCAST_WORDS = 1 << 20


def filter_words(rows: int) -> int:
    """The filter's size in 64-bit words, a power of two."""
    return 1 << (BITS_PER_ROW // 64 * max(1, rows) - 1).bit_length()


def repeated_filter(docs: DataFrame, words: int) -> DataFrame:
    """The filter's 64-bit ``marks`` by ``word``: bits that more than one text hits."""
    hits = docs.select(F.explode(F.array_distinct(F.expr(f"array({_place(words)[1]}, {_place(words)[2]})"))).alias("hit"))
    marked = hits.groupBy("hit").count().where("count > 1")
    return marked.groupBy(F.expr("hit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(hit % 64)))").alias("marks"))


def _place(words: int) -> tuple[str, str, str]:
    """A text's filter word and its two bits there, as SQL over ``text``."""
    code = "xxhash64(coalesce(text, ''))"
    word = f"pmod({code}, {words}L)"
    return word, *(f"{word} * 64 + (shiftrightunsigned({code}, {shift}) & 63)" for shift in (52, 58))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they have the same characters; null counts as empty.
    Of equal texts the one with the largest id is kept. A row repeated under one
    id counts in ``group_size`` and shares its ``kept``. Other columns are ignored.
    The filter is sent to all tasks up to a million marked words. Where more
    texts than that repeat, ids and digests are shuffled to meet it.
    """
    rows = docs.select("doc_id", "text")
    words = filter_words(rows.count())
    marked = checkpointed(repeated_filter(rows, words))
    if marked.count() <= BROADCAST_WORDS:
        marked = F.broadcast(marked)
    word, *bits = _place(words)
    mask = " | ".join(f"shiftleft(1L, int(({bit}) % 64))" for bit in bits)
    tested = (
        rows.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), F.expr(word).alias("word"), F.expr(mask).alias("mask"))
        .join(marked, "word", "left")
        .withColumn("suspect", F.expr("coalesce(marks & mask = mask, false)"))
    )
    suspects = tested.where("suspect").select("doc_id", "text_sha256")
    # Grouped by the digest's bytes but joined by its text: the join then shuffles
    # both sides itself, and adaptive execution can split a text that very many rows share.
    groups = (
        suspects.groupBy(F.unhex("text_sha256").alias("digest"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    )
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
    single = tested.where("not suspect").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return single.select(columns).unionByName(suspects.join(groups, "text_sha256").select(columns))
