"""Upserts into a partitioned table that touch only the partitions they change.

The table is partitioned by a few columns (for history: source table and
month). A merge reads just the partitions the incoming rows fall into,
writes the merged partitions to a staging folder named after the batch, and
then replaces exactly those partitions from the staged copy with dynamic
partition overwrite. The staged copy is complete before any partition is
replaced, so the next merge can finish a swap that was stopped: it first
replaces the partitions from any staged copy not yet marked as swapped, and
then merges its own rows. After its swap a call removes the staged copy it
made. Work per merge grows with the rows changed, not with the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.sources.sinks import hadoop_fs, path_exists

# Separator for the partition key used to prune partitions.
_SEP = "\u0001"

# Marks a staged copy, left by a stopped job, that a later one has put in place.
SWAPPED = "_SWAPPED"


def _partition_key(cols: Sequence[str]):
    return F.concat_ws(_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])


def touched_partitions(rows: DataFrame, partition_cols: Sequence[str]) -> list[str]:
    """Keys of the partitions ``rows`` fall into (metadata: one per partition touched)."""
    keys = rows.select(_partition_key(partition_cols).alias("_k")).distinct()
    return [r["_k"] for r in keys.collect()]


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    table_root: str,
    staging_root: str,
    batch_id: str,
    partition_cols: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    schema: str | None = None,
) -> None:
    """Merge ``incoming`` into the partitioned table at ``table_root``.

    ``merge(current, incoming)`` returns the merged rows of the touched
    partitions (``current`` is None for a new table) and must be idempotent.
    ``incoming`` and the merge result carry the partition columns.
    """
    for stopped in unfinished_swaps(spark, staging_root):
        _swap(spark, stopped, table_root, partition_cols)
        fs, marker, _ = hadoop_fs(spark, f"{stopped}/{SWAPPED}")
        fs.create(marker).close()
    keys = touched_partitions(incoming, partition_cols)
    if not keys:
        return
    current = None
    if path_exists(spark, table_root):
        reader = spark.read.schema(schema) if schema else spark.read
        current = reader.parquet(table_root).where(_partition_key(partition_cols).isin(keys))
    # A folder of its own for every call, so a batch id may be used again.
    staged = f"{staging_root.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex}"
    merge(current, incoming).write.partitionBy(*partition_cols).parquet(staged)
    _swap(spark, staged, table_root, partition_cols)
    _remove(spark, staged)


def unfinished_swaps(spark: SparkSession, staging_root: str) -> list[str]:
    """Complete staged copies whose partitions may not have reached the table."""
    fs, pattern, _ = hadoop_fs(spark, f"{staging_root.rstrip('/')}/*/_SUCCESS")
    folders = [str(status.getPath().getParent()) for status in fs.globStatus(pattern) or []]
    return [folder for folder in folders if not path_exists(spark, f"{folder}/{SWAPPED}")]


def _swap(spark: SparkSession, staged: str, table_root: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions that the staged copy holds."""
    (
        spark.read.parquet(staged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_root)
    )


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
