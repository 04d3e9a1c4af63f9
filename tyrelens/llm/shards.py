"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a key's hash. A bucket that exceeds
the byte limit splits on one more bit, and only that bucket does, so small
buckets stay whole and every shard fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.storage import checkpointed

SHARD_BYTES = 64 << 20
HASH_BITS = 64
MAX_STEP_BITS = 24


def build_directory(cells: DataFrame, bits: int, shard_bytes: int) -> DataFrame:
    """For every ``cell`` of ``bits`` bits, the ``depth`` of its shard and the shard's ``bucket`` and bytes.

    Cells that are too large themselves end at depth ``bits``.
    """
    depths = cells.select("parent", "cell", "n_bytes", F.explode(F.expr(f"sequence(0, {bits})")).alias("depth"))
    depths = depths.withColumn("bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
    buckets = depths.groupBy("parent", "depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"))
    fits = F.expr(f"shard_bytes <= {shard_bytes} or depth = {bits}")
    # The first depth at which a cell's bucket fits is where splitting stopped.
    return (
        depths.join(buckets.where(fits), ["parent", "depth", "bucket"])
        .groupBy("parent", "cell")
        .agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("shard"))
        .select("parent", "cell", "shard.*")
    )


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``shard_id``, ``shard_bytes`` and ``oversized``.

    ``shard_id`` is the hash prefix that the shard's documents share, as binary
    digits (empty: one shard holds everything). Bytes are those of the UTF-8 text;
    null counts as empty. Only a single id whose rows exceed the limit gives an
    ``oversized`` shard, which then holds that id alone. Other columns are ignored.
    """
    rows = checkpointed(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64("doc_id").alias("code"),
            F.lit("").alias("parent"),
        )
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = min(MAX_STEP_BITS, (total // shard_bytes).bit_length() + 8)
    done, used = [], 0
    while True:
        bits = min(step, HASH_BITS - used)
        cell = F.expr(f"shiftrightunsigned(shiftleft(code, {used}), {HASH_BITS - bits})")
        celled = rows.withColumn("cell", cell)
        cells = celled.groupBy("parent", "cell").agg(
            F.sum("n_bytes").alias("n_bytes"), (F.min("code") != F.max("code")).alias("divisible")
        )
        cells = checkpointed(cells)
        directory = build_directory(cells, bits, shard_bytes).join(cells.select("parent", "cell", "divisible"), ["parent", "cell"])
        prefix = F.expr("concat(parent, if(depth = 0, '', lpad(bin(bucket), depth, '0')))")
        placed = celled.join(directory, ["parent", "cell"]).select(
            "doc_id", "n_bytes", "code", prefix.alias("shard_id"), "shard_bytes", F.expr(f"shard_bytes > {shard_bytes}").alias("oversized"), "divisible"
        )
        used += bits
        done.append(placed.where("not (oversized and divisible)").drop("code", "divisible"))
        # Cells with several ids that are still too large go on with the next bits.
        if used == HASH_BITS or cells.where(f"n_bytes > {shard_bytes} and divisible").isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows = checkpointed(
            placed.where("oversized and divisible").select("doc_id", "n_bytes", "code", F.col("shard_id").alias("parent"))
        )


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write whole documents as Parquet, one folder ``shard_id=<prefix>`` per shard."""
    shards = assign_shards(docs, shard_bytes).select(F.col("doc_id").alias("_id"), "shard_id").distinct()
    docs = docs.drop("shard_id")
    docs.join(shards, docs["doc_id"].eqNullSafe(shards["_id"])).drop("_id").repartition("shard_id").write.partitionBy("shard_id").parquet(path)
