"""Stock history curation: quality checks, quarantine and latest-value merge.

History arrives late and is corrected by re-sending a key (table, day,
product) with a later ``ingested_at``. The curated table keeps one row per
key: the latest arrival, ties broken by the larger quantity, then the larger
price, nulls lowest. Picking that row is a ``max`` over a struct, a hash
aggregate that combines map-side, so even a key sent millions of times never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrelens.functions.dates import utc_day_start_seconds
from tyrelens.functions.values import nan_to_null
from tyrelens.schema import DIMENSIONS, KEY

CURATED_KEY = ("source_table", *KEY)

# Columns of a history row, in stored order.
HISTORY_ROW = (
    "source_table", "date_key", "tyre_brand", "tyre_season_french", "tyre_fullsize",
    "Sum_stock_quantity", "Avg_supplier_price_eur", "ingested_at",
)


def latest_per_key(history: DataFrame) -> DataFrame:
    """One row per key: the latest arrival (then larger quantity, then larger price).

    NaN measures become null first; exact repeats collapse.
    """
    clean = history.select(
        *CURATED_KEY,
        nan_to_null("Sum_stock_quantity").alias("Sum_stock_quantity"),
        nan_to_null("Avg_supplier_price_eur").alias("Avg_supplier_price_eur"),
        "ingested_at",
    )
    best = clean.groupBy(*CURATED_KEY).agg(
        F.max(F.struct("ingested_at", "Sum_stock_quantity", "Avg_supplier_price_eur")).alias("_best")
    )
    return best.select(
        *CURATED_KEY,
        F.col("_best.Sum_stock_quantity").alias("Sum_stock_quantity"),
        F.col("_best.Avg_supplier_price_eur").alias("Avg_supplier_price_eur"),
        F.col("_best.ingested_at").alias("ingested_at"),
    )


def merge_latest(curated: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``curated``: the result holds the latest row per key.

    The merge is idempotent: merging the same batch twice gives the same
    table, so a job restarted after a stop neither loses nor doubles rows.
    """
    rows = incoming.select(*HISTORY_ROW)
    if curated is not None:
        rows = curated.select(*HISTORY_ROW).unionByName(rows)
    return latest_per_key(rows)


# Partitions of the curated history table: source table and calendar month.
CURATED_PARTITIONS = ("source_table", "month")


def with_month(rows: DataFrame) -> DataFrame:
    """Add the ``month`` partition column (``yyyy-MM`` of ``date_key``)."""
    return rows.withColumn("month", F.date_format("date_key", "yyyy-MM"))


def merge_partitions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge for partitioned curated history: latest row per key, with ``month``."""
    return with_month(merge_latest(current, incoming))


def _late(days_after: int = 2):
    """Arrived at or after UTC midnight starting the second day after the date."""
    return F.unix_seconds(F.col("ingested_at")) >= utc_day_start_seconds("date_key", days_after)


def quality_report(history: DataFrame) -> DataFrame:
    """Per source table: rows, exact repeats, conflicting keys, missing and negative values, late rows.

    Three staged aggregations, each smaller than the last: distinct rows,
    distinct measure pairs per key, then per table.
    """
    q = F.col("Sum_stock_quantity")
    rows = history.select(*HISTORY_ROW)
    distinct_rows = rows.groupBy(*HISTORY_ROW).agg(
        F.count(F.lit(1)).alias("_n"),
    )
    per_pair = distinct_rows.groupBy(*CURATED_KEY, "Sum_stock_quantity", "Avg_supplier_price_eur").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(_late(), F.col("_n")).otherwise(F.lit(0))).alias("_late"),
    )
    per_key = per_pair.groupBy(*CURATED_KEY).agg(
        F.sum("_n").alias("_n"),
        F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_pairs"),
        F.sum("_late").alias("_late"),
        F.sum(F.when(nan_to_null(q).isNull(), F.col("_n")).otherwise(F.lit(0))).alias("_missing"),
        F.sum(F.when(q < 0, F.col("_n")).otherwise(F.lit(0))).alias("_negative"),
    )
    return per_key.groupBy("source_table").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_pairs") > 1).cast("bigint").alias("conflicting_keys"),
        F.sum(F.when(_null_dimension(), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("null_dimension_rows"),
        F.sum("_missing").cast("bigint").alias("missing_quantity"),
        F.sum("_negative").cast("bigint").alias("negative_quantity"),
        F.sum("_late").cast("bigint").alias("late_rows"),
    )


def _null_dimension():
    cond = F.lit(False)
    for d in DIMENSIONS:
        cond = cond | F.col(d).isNull()
    return cond


def quarantine(history: DataFrame) -> DataFrame:
    """Rows that cannot be curated, with the reason: a null dimension or a missing quantity."""
    reason = F.when(_null_dimension(), F.lit("null_dimension")).when(
        nan_to_null("Sum_stock_quantity").isNull(), F.lit("missing_quantity")
    )
    return history.withColumn("reason", reason).where(F.col("reason").isNotNull())


def series_gaps(history: DataFrame) -> DataFrame:
    """Missing and silent days of each product series of each history table, to flag feeds that stopped.

    A day with any row counts as present; rows without a day are ignored.
    ``silent_days`` reaches to the latest day of all tables.
    """
    series = ["source_table", *DIMENSIONS]
    days = history.select(*series, "date_key").where("date_key is not null").distinct()
    before = F.lag("date_key").over(Window.partitionBy(*series).orderBy("date_key"))
    gaps = days.withColumn("gap", F.coalesce(F.date_diff("date_key", before) - 1, F.lit(0)).cast("long"))
    found = gaps.groupBy(*series).agg(
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").alias("longest_gap"),
    )
    latest = history.agg(F.max("date_key").alias("latest"))
    return found.join(F.broadcast(latest)).withColumn("silent_days", F.date_diff("latest", "last_day").cast("long")).drop("latest")


def versions(history: DataFrame) -> DataFrame:
    """Every value each key ever held, with the time from which and until which it was valid.

    Of rows that arrived together the one with the larger quantity, then price, counts.
    A row that repeats the values before it adds no version. The last version
    of a key has no end.
    """
    measures = ("Sum_stock_quantity", "Avg_supplier_price_eur")
    clean = history.select(*CURATED_KEY, "ingested_at", F.struct(*[nan_to_null(m).alias(m) for m in measures]).alias("_now"))
    arrivals = clean.groupBy(*CURATED_KEY, "ingested_at").agg(F.max("_now").alias("_now"))
    in_time = Window.partitionBy(*CURATED_KEY).orderBy("ingested_at")
    # The struct before a key's first row is null, which no struct equals.
    changes = arrivals.withColumn("_before", F.lag("_now").over(in_time)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changes.select(
        *CURATED_KEY, *[F.col(f"_now.{m}") for m in measures],
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to"),
    )
