"""Entity jobs: search texts, build alias records and registry rows, clean the registry."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.operators import entities as ent
from tyrelens.session import fresh_folder, job_folder
from tyrelens.sources import sinks, tables


def entity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses in every text, grouped per document with counts and contexts."""
    return ent.entity_search(tables.search_texts(spark, data_dir))


def entity_register(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Entity store records for the requested aliases; rejected aliases are written aside."""
    good, bad = ent.clean_aliases(tables.entity_aliases(spark, data_dir))
    out = output_dir or fresh_folder(spark, "entity_register")
    bad.write.parquet(f"{out}/rejected_aliases")
    matches = ent.alias_matches(tables.search_texts(spark, data_dir), good)
    return ent.entity_store(matches)


def entity_anonymisation(
    spark: SparkSession, data_dir: str, registry_root: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Registry rows for every requested alias found in the texts.

    Blank aliases go to a quarantine with their reason, the matches are
    written once (so the search is not repeated and its lineage is cut), the
    entity store records with contexts are written, and the new rows are
    appended, stamped with ``edited_at``, to the stored registry under
    ``registry_root`` (by default a folder of the checkpoint root). They form
    the registry's partition for this version of the requests, so running the
    same requests again replaces them instead of doubling them. Returns the
    rows appended.
    """
    good, bad = ent.clean_aliases(tables.entity_aliases(spark, data_dir))
    out = output_dir or fresh_folder(spark, "entity_anonymisation")
    bad.write.parquet(f"{out}/quarantine")
    ent.alias_matches(tables.search_texts(spark, data_dir), good).write.parquet(f"{out}/matches")
    matches = spark.read.parquet(f"{out}/matches")
    ent.entity_store(matches).write.parquet(f"{out}/entity_store")
    rows = ent.registry_rows(matches)
    registry = registry_root or job_folder(spark, "entity_registry")
    requests = request_version(spark, data_dir)
    (
        rows.withColumns({"edited_at": F.current_timestamp(), "requests": F.lit(requests)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("requests").parquet(registry)
    )
    return rows


def request_version(spark: SparkSession, data_dir: str) -> str:
    """A name for one version of the requested aliases, from the table's path, size and time."""
    path = tables.table_path(data_dir, tables.ENTITY_ALIASES)
    fs, p, _ = sinks.hadoop_fs(spark, path)
    stamp = f"{path}|{fs.getContentSummary(p).getLength()}|{fs.getFileStatus(p).getModificationTime()}"
    return hashlib.sha1(stamp.encode()).hexdigest()[:16]


def anonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text with the registered entities replaced by their aliases, so that it can be shared."""
    return ent.anonymise(tables.search_texts(spark, data_dir), tables.entity_registry(spark, data_dir))


def batch_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows not flagged for deletion."""
    return ent.batch_delete(tables.entity_registry(spark, data_dir))


BATCH_DELETE_SQL = "SELECT * FROM entity_registry WHERE NOT coalesce(Supprimer, false)"
