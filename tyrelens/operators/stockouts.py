"""Stock-outs seen in the history, and what the weekly forecast runs said about them beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tyrelens.functions.lineage import parse_run_date, prediction_activity, prediction_platform
from tyrelens.functions.values import nan_to_null
from tyrelens.operators.accuracy import null_safe_join
from tyrelens.schema import DIMENSIONS, HISTORY_PREFIX

SERIES = ("source_table", *DIMENSIONS)
HORIZON_DAYS = 30
DAYS_TO_NEXT_RUN = 7
# A dated run, its platform and activity as written, and its date.
RUN_NAME = "^pred_(.*)_([0-9]{8})$"


def stockouts(history: DataFrame) -> DataFrame:
    """``<series>, first_day, last_day`` of every stretch of days without stock.

    A day is empty if any quantity of it is 0 or less. Days without a quantity
    do not end a stretch; a day with stock does. A running count of the days
    with stock is the same for all days of one stretch.
    """
    quantity = nan_to_null("Sum_stock_quantity")
    days = history.where(F.col("date_key").isNotNull() & quantity.isNotNull()).groupBy(*SERIES, "date_key").agg(F.max(quantity <= 0).alias("_empty"))
    so_far = Window.partitionBy(*SERIES).orderBy("date_key")
    days = days.withColumn("_stocked", F.count_if(~F.col("_empty")).over(so_far))
    found = days.where("_empty").groupBy(*SERIES, "_stocked")
    return found.agg(F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day")).drop("_stocked")


def _dated_runs(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with the ``source_table`` of their history and the run's date ``_run``."""
    name = F.col("source_table")
    history = F.concat(F.lit(HISTORY_PREFIX), F.regexp_extract(name, RUN_NAME, 1))
    run = F.try_to_date(F.nullif(F.regexp_extract(name, RUN_NAME, 2), F.lit("")), "yyyyMMdd")
    return forecasts.select(history.alias("source_table"), run.alias("_run"), *DIMENSIONS, "main_rupture_date").where("_run is not null")


def stockout_warnings(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every stock-out with the forecast runs of the 30 days before it, how many warned of it, and how early.

    A run warned if it expected the product to run out on a day of the stock-out.
    """
    runs = _dated_runs(forecasts)
    dates = runs.groupBy("source_table").agg(F.collect_set("_run").alias("_runs"))
    # Runs and stock-outs meet within blocks of 30 days, of which the days before a stock-out touch two at most.
    block = "floor(unix_date({}) / 30)"
    foreseen = runs.where("main_rupture_date is not null").distinct().withColumn("_block", F.expr(block.format("_run")))
    blocks = F.expr(f"array_distinct(array({block.format(f'date_sub(first_day, {HORIZON_DAYS})')}, {block.format('date_sub(first_day, 1)')}))")
    found = stockouts(history).withColumn("_block", F.explode(blocks))
    joined = null_safe_join(found, foreseen, [*SERIES, "_block"], "left")
    warned = F.expr(f"if(_run < first_day and _run >= date_sub(first_day, {HORIZON_DAYS}) and main_rupture_date between first_day and last_day, _run, null)")
    counted = joined.groupBy(*SERIES, "first_day", "last_day").agg(F.count_distinct(warned).alias("warnings"), F.min(warned).alias("_earliest"))
    before = F.expr(f"size(filter(_runs, r -> r < first_day and r >= date_sub(first_day, {HORIZON_DAYS})))")
    return counted.join(dates, "source_table", "left").select(
        *SERIES, "first_day", "last_day",
        F.when(F.col("_runs").isNull(), 0).otherwise(before).cast("bigint").alias("runs"),
        "warnings",
        F.date_diff("first_day", "_earliest").cast("bigint").alias("lead_days"),
    )


def urgent_orders(forecasts: DataFrame) -> DataFrame:
    """Products whose last safe order date falls before the next weekly run, per dated run.

    ``recommended_volume`` is the largest one that the run gives for the product.
    """
    run = [prediction_platform("source_table").alias("platform"), prediction_activity("source_table").alias("activity"), parse_run_date("source_table").alias("run_date")]
    dates = ("last_safe_order_date", "optimal_order_date", "main_rupture_date")
    rows = forecasts.select(*run, *DIMENSIONS, *dates, nan_to_null("recommended_volume").alias("recommended_volume")).where("run_date is not null")
    orders = rows.groupBy("platform", "activity", "run_date", *DIMENSIONS).agg(*[F.min(date).alias(date) for date in dates], F.max("recommended_volume").alias("recommended_volume"))
    return orders.where(F.col("last_safe_order_date") < F.date_add("run_date", DAYS_TO_NEXT_RUN))


def stockout_changes(forecasts: DataFrame) -> DataFrame:
    """Products whose predicted stock-out differs from that of the previous run of their platform and activity.

    A product's stock-out is its earliest ``main_rupture_date`` in a run. It
    changed if it appeared, moved or vanished, also with the product itself.
    """
    lineage = ("platform", "activity")
    run = [prediction_platform("source_table").alias("platform"), prediction_activity("source_table").alias("activity"), parse_run_date("source_table").alias("run_date")]
    rows = forecasts.select(*run, *DIMENSIONS, "main_rupture_date").where("run_date is not null")
    found = rows.groupBy(*lineage, "run_date", *DIMENSIONS).agg(F.min("main_rupture_date").alias("_stockout"))
    order = Window.partitionBy(*lineage).orderBy("run_date")
    names = forecasts.select("source_table").distinct().select(*run).where("run_date is not null").distinct()
    calendar = names.withColumns({"_previous": F.lag("run_date").over(order), "_next": F.lead("run_date").over(order)})
    # Each run's products count for that run and, as the state before, for the next.
    roles = F.array(
        F.struct(F.col("run_date").alias("_of"), F.col("_previous").alias("previous_run"), F.lit(None).cast("date").alias("previous_stockout"),
                 F.col("_stockout").alias("new_stockout"), F.lit(True).alias("still_forecast")),
        F.struct(F.col("_next").alias("_of"), F.col("run_date").alias("previous_run"), F.col("_stockout").alias("previous_stockout"),
                 F.lit(None).cast("date").alias("new_stockout"), F.lit(False).alias("still_forecast")),
    )
    both = found.join(calendar, [*lineage, "run_date"]).select(*lineage, *DIMENSIONS, F.inline(roles)).where("_of is not null and previous_run is not null")
    columns = ("previous_run", "previous_stockout", "new_stockout", "still_forecast")
    changes = both.withColumnRenamed("_of", "run_date").groupBy(*lineage, "run_date", *DIMENSIONS).agg(*[F.max(name).alias(name) for name in columns])
    changes = changes.where("not previous_stockout <=> new_stockout")
    return changes.select(*lineage, "run_date", *DIMENSIONS, *columns)
