"""Streaming jobs over arriving history, forecast runs and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tyrelens.functions.dates import week_start
from tyrelens.functions.values import nan_to_null
from tyrelens.operators import entities as ent
from tyrelens.operators import history as hist
from tyrelens.operators.runs import with_lineage
from tyrelens.schema import DIMENSIONS, PREDICTION_COLUMNS
from tyrelens.sources import partitioned

def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def history_upsert_stream(stream: DataFrame, curated_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge each micro-batch of arriving history into the curated latest-value table.

    The curated table (``<curated_root>/table``) is partitioned by source
    table and month; a batch reads and replaces only the partitions it
    touches. A swap that was stopped is finished first, and merging a batch
    again changes nothing, so no row is lost or doubled.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        partitioned.upsert(
            batch.sparkSession, hist.with_month(batch), f"{curated_root}/table", f"{curated_root}/staging",
            str(batch_id), hist.CURATED_PARTITIONS, hist.merge_partitions,
        )

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, once)


STOCKOUT_KEY = ("source_table", *DIMENSIONS, "week")


def _zero_day_sets(rows: DataFrame) -> DataFrame:
    """Per table, product and week: the set of days with exactly zero stock."""
    zero = rows.where(F.col("Sum_stock_quantity") == 0)
    return zero.groupBy("source_table", *DIMENSIONS, week_start("date_key").alias("week")).agg(
        F.collect_set("date_key").alias("_days")
    )


def stockout_weeks_stream(stream: DataFrame, output_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Days with zero stock per table, product and Monday-to-Sunday week, kept up to date.

    Each micro-batch's zero-stock days are grouped per week (at most seven
    per group) and united with the stored sets of the same source tables and
    months; other partitions stay as they are. Set union is idempotent, so a
    replayed batch changes nothing, and a row arriving weeks late still lands in its week.
    """

    def unite(current: DataFrame | None, fresh: DataFrame) -> DataFrame:
        rows = fresh if current is None else current.unionByName(fresh)
        return rows.groupBy(*STOCKOUT_KEY, "month").agg(F.array_distinct(F.flatten(F.collect_list("_days"))).alias("_days"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = _zero_day_sets(batch).withColumn("month", F.date_format("week", "yyyy-MM"))
        partitioned.upsert(
            batch.sparkSession, fresh, f"{output_root}/table", f"{output_root}/staging", str(batch_id), ("source_table", "month"), unite
        )

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, once)


def read_stockout_weeks(sets: DataFrame) -> DataFrame:
    """Final form of the stored zero-day sets."""
    return sets.select(
        *STOCKOUT_KEY,
        F.size("_days").cast("bigint").alias("zero_days"),
        F.array_min("_days").alias("first_zero"),
    )


def stockout_weeks(history: DataFrame) -> DataFrame:
    """Batch form of the stock-out weeks: the result the stream converges to."""
    zero = history.where(F.col("Sum_stock_quantity") == 0)
    return zero.groupBy("source_table", *DIMENSIONS, week_start("date_key").alias("week")).agg(
        F.count_distinct("date_key").alias("zero_days"), F.min("date_key").alias("first_zero")
    )


def entity_search_stream(stream: DataFrame, output_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """E-mail matches of arriving texts, grouped per document.

    A document arrives whole in one batch, so grouping inside the batch is
    exact. Each batch overwrites its own ``batch_id`` folder, which makes a
    replayed batch harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ent.entity_search(batch).write.mode("overwrite").parquet(f"{output_root}/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(write), checkpoint, once)


def forecast_runs_with_lineage(rows: DataFrame) -> DataFrame:
    """Forecast rows with platform, activity and run date, NaN read as null, in output order."""
    doubles = {f.name for f in rows.schema.fields if f.dataType.typeName() in ("double", "float")}
    tagged = with_lineage(rows)
    return tagged.select(
        "source_table", "platform", "activity", "run_date",
        *[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in PREDICTION_COLUMNS],
    )


def forecast_run_stream(stream: DataFrame, output_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append arriving forecast rows, with lineage, to the run-partitioned table.

    The file sink records committed files in its own log, so a restart
    neither duplicates nor loses rows.
    """
    writer = forecast_runs_with_lineage(stream).writeStream.format("parquet").partitionBy("run_date")
    return _run(writer.option("path", output_root), checkpoint, once)


def read_run_table(spark: SparkSession, path: str) -> DataFrame:
    """The consolidated run table, columns in output order."""
    df = spark.read.parquet(path)
    return df.select("source_table", "platform", "activity", "run_date", *PREDICTION_COLUMNS)
