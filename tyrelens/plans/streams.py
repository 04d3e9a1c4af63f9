"""Streaming and incremental ingestion jobs, run to completion over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.plans.history import input_name, read_curated
from tyrelens.session import job_folder
from tyrelens.sources import sinks, tables
from tyrelens.streaming import jobs


def _folders(spark: SparkSession, data_dir: str, table: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders that a stream over the same path finds again, also after new files landed."""
    base = job_folder(spark, name, input_name(data_dir, table))
    return f"{base}/output", f"{base}/checkpoint"


def history_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock history into the curated latest-value table; returns the final table."""
    out, ck = _folders(spark, data_dir, tables.STOCK_HISTORY, "history_stream_upsert")
    stream = tables.stream_table(spark, data_dir, tables.STOCK_HISTORY)
    jobs.history_upsert_stream(stream, out, ck).awaitTermination()
    return read_curated(spark, f"{out}/table")


def stockout_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream zero-stock days per table, product and week; returns the final table."""
    out, ck = _folders(spark, data_dir, tables.STOCK_HISTORY, "stockout_event_stream")
    stream = tables.stream_table(spark, data_dir, tables.STOCK_HISTORY)
    jobs.stockout_weeks_stream(stream, out, ck).awaitTermination()
    if not sinks.path_exists(spark, f"{out}/table"):  # no day without stock has landed yet
        return jobs.stockout_weeks(tables.stock_history(spark, data_dir)).where(F.lit(False))
    return jobs.read_stockout_weeks(spark.read.parquet(f"{out}/table"))


STOCKOUT_WEEKS_SQL = """
SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, CAST(date_trunc('week', date_key) AS DATE) AS week,
       count(DISTINCT date_key) AS zero_days, min(date_key) AS first_zero
FROM stock_history WHERE Sum_stock_quantity = 0 GROUP BY 1, 2, 3, 4, 5
"""


def entity_search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream texts through the e-mail search; returns all matches found."""
    out, ck = _folders(spark, data_dir, tables.SEARCH_TEXTS, "entity_search_stream")
    stream = tables.stream_table(spark, data_dir, tables.SEARCH_TEXTS)
    jobs.entity_search_stream(stream, out, ck).awaitTermination()
    schema = "doc_id BIGINT, token STRING, nb_occurrences BIGINT, contextes ARRAY<STRING>"
    if not sinks.path_exists(spark, out):  # no text has landed yet
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out).select("doc_id", "token", "nb_occurrences", "contextes")


def forecast_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecast rows into the run-partitioned table; returns the table."""
    out, ck = _folders(spark, data_dir, tables.FORECAST_ROWS, "forecast_run_stream")
    stream = tables.stream_table(spark, data_dir, tables.FORECAST_ROWS)
    jobs.forecast_run_stream(stream, out, ck).awaitTermination()
    return jobs.read_run_table(spark, out)


def forecast_run_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, only_new_runs: bool = False
) -> DataFrame:
    """Consolidate every forecast table into one table partitioned by run date and source table.

    Written with dynamic partition overwrite: each forecast table's partition
    is replaced as a whole when the job commits, so rerunning after a stop
    gives the same rows, none twice and none lost. With ``only_new_runs``,
    dated tables already present in ``target`` are skipped (undated current
    forecasts are always rewritten), so a weekly ingest reads and writes only
    the new tables, also one that lands late for an older run date. By default
    the target is a folder of the checkpoint root named after the input.
    """
    path = target or job_folder(spark, "forecast_runs", input_name(data_dir, tables.FORECAST_ROWS))
    rows = jobs.forecast_runs_with_lineage(tables.forecast_rows(spark, data_dir))
    if only_new_runs and sinks.path_exists(spark, path):
        present = spark.read.parquet(path).where("run_date is not null").select("source_table").distinct()
        rows = rows.join(present, "source_table", "left_anti")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "source_table")
        .parquet(path)
    )
    return jobs.read_run_table(spark, path)


def _run_table_sql() -> str:
    from tyrelens.plans.loading import prediction_columns_sql
    from tyrelens.plans.runs import RUN_DATE_SQL

    return f"""
SELECT source_table, lower(split_part(source_table, '_', 2)) AS platform, lower(split_part(source_table, '_', 3)) AS activity,
       {RUN_DATE_SQL.format(n='source_table')} AS run_date, {prediction_columns_sql()}
FROM forecast_rows
"""


RUN_TABLE_SQL = _run_table_sql()
