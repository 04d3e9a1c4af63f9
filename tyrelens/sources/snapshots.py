"""Versioned Parquet tables for curated data that is replaced as a whole.

Each write goes to a new ``v=<number>`` folder under the table root; Spark
marks a folder complete with ``_SUCCESS`` only when its job commits. Readers
take the newest complete version, so a job stopped halfway leaves the
previous version in force and a rerun simply writes the next one. Older
versions stay until the owner prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrelens.sources.sinks import hadoop_fs

_PREFIX = "v="


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, path, jvm = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path, _ = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/{_PREFIX}{versions[-1]:012d}" if versions else None


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version, or None."""
    path = latest_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version under ``root`` and return its folder.

    ``df`` may read an older version: versions are never overwritten.
    """
    spark = df.sparkSession
    existing = _all_versions(spark, root)
    number = (existing[-1] + 1) if existing else 1
    path = f"{root.rstrip('/')}/{_PREFIX}{number:012d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
