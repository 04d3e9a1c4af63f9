"""Checks of forecast tables before anyone uses them, and the rows that they put aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tyrelens.functions.dates import week_start
from tyrelens.functions.lineage import parse_run_date
from tyrelens.functions.values import nan_to_null
from tyrelens.schema import DIMENSIONS, KEY

FULL_HORIZON_DAYS = 30
PRODUCT = ("source_table", *DIMENSIONS)


def _faults() -> dict[str, Column]:
    """What makes a single row unusable, by reason. Null and NaN bounds are no fault."""
    above = [nan_to_null(f"ic_{band}_minus") > nan_to_null(f"ic_{band}_plus") for band in ("stock", "price")]
    return {
        "missing prediction": nan_to_null("stock_prediction").isNull(),
        "reversed band": F.coalesce(above[0], F.lit(False)) | F.coalesce(above[1], F.lit(False)),
    }


def rejected_rows(forecasts: DataFrame) -> DataFrame:
    """The rows that must not be used, with a ``reasons`` list; other rows are left out."""
    reasons = F.array_compact(F.array(*[F.when(found, F.lit(reason)) for reason, found in _faults().items()]))
    return forecasts.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def _products(forecasts: DataFrame) -> DataFrame:
    """Counts of rows, repeats, conflicts, faults and forecast days of every product of each table.

    Rows are told apart by 96 bits of hash and the places of their nulls, so
    only these travel, not the whole rows. They are shuffled once, by product
    and week: such rows are neighbours in a run, so they compress well, and a
    product with very many rows is still spread.
    """
    values = [F.col(f"`{name}`") for name in sorted(set(forecasts.columns) - set(PRODUCT) - {"date_key"})]
    nulls = F.concat(*[F.when(value.isNull(), F.lit("0")).otherwise(F.lit("1")) for value in values])
    missing, reversed_band = _faults().values()
    rows = forecasts.select(
        "source_table", *KEY, week_start("date_key").alias("_week"), F.xxhash64(*values, nulls).alias("_code"), F.hash(*values, nulls).alias("_check"),
        missing.alias("_missing"), reversed_band.alias("_reversed"),
    ).repartition(*PRODUCT, "_week")
    # Equal rows share a rank, the number of the first of them.
    same_key = Window.partitionBy(*PRODUCT, "_week", "date_key").orderBy("_code", "_check")
    numbered = rows.withColumns({
        "_number": F.row_number().over(same_key), "_rank": F.rank().over(same_key), "_variant": F.dense_rank().over(same_key),
    })
    return numbered.groupBy(*PRODUCT).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_number") > F.col("_rank")).alias("exact_repeats"),
        F.count_if((F.col("_number") == F.col("_rank")) & (F.col("_variant") == 2)).alias("conflicting_keys"),
        F.count_if("_missing").alias("missing_predictions"),
        F.count_if("_reversed").alias("reversed_bands"),
        F.count_if((F.col("_number") == 1) & F.col("date_key").isNotNull()).alias("_days"),
    )


def _previous_runs(tables: DataFrame) -> DataFrame:
    """``source_table, _family, _run, _next``: dated tables whose names differ only in the date, in order."""
    named = tables.select("source_table", F.regexp_replace("source_table", "[^_]*$", "").alias("_family"), parse_run_date("source_table").alias("_run"))
    order = Window.partitionBy("_family").orderBy("_run")
    return named.where("_run is not null").withColumns({
        "_next": F.lead("source_table").over(order), "_previous": F.lag("source_table").over(order),
    })


def run_acceptance(forecasts: DataFrame) -> DataFrame:
    """One row of counts per forecast table.

    ``exact_repeats`` are rows beyond the distinct ones, ``conflicting_keys``
    the days and products with several different rows, ``short_products`` those
    with fewer than 30 forecast days. ``lost_products`` were in the run before
    but are not in this one; it is null without a run before.
    """
    products = _products(forecasts)
    counts = ["rows", "exact_repeats", "conflicting_keys", "missing_predictions", "reversed_bands"]
    # One row per table, from the names alone.
    runs = _previous_runs(forecasts.select("source_table").distinct())
    # A product is lost after a run if its next appearance is not in the run that follows.
    appearances = Window.partitionBy("_family", *DIMENSIONS).orderBy("_run")
    seen = forecasts.select(*PRODUCT).distinct().join(runs, "source_table").withColumn("_again", F.lead("source_table").over(appearances))
    lost = seen.where("_next is not null and not _again <=> _next").groupBy(F.col("_next").alias("source_table")).agg(F.count("*").alias("_lost"))
    report = products.groupBy("source_table").agg(
        *[F.sum(name).alias(name) for name in counts], F.count_if(F.col("_days") < FULL_HORIZON_DAYS).alias("short_products")
    )
    return report.join(runs.select("source_table", "_previous"), "source_table", "left").join(lost, "source_table", "left").select(
        "source_table", *counts, "short_products",
        F.when(F.col("_previous").isNotNull(), F.coalesce("_lost", F.lit(0))).cast("bigint").alias("lost_products"),
    )
