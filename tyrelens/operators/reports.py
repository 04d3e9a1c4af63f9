"""Dashboard reports over forecast rows.

Every report groups by ``by`` (the forecast table, ``source_table``, by
default), so one pass answers the question for every table at once; pass
``by=()`` for a single table's frame. Counts are of rows, repeats included.
Null group keys are dropped; NaN measures count as missing. Aggregates are
hash aggregates with a map-side partial step, so a hot brand or table only
shuffles one partial row per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tyrelens.functions.values import nan_to_null
from tyrelens.operators.filters import risk_alert_flag
from tyrelens.operators.ranking import rank_within
from tyrelens.schema import DIMENSIONS, STATUS_CRITICAL, STATUS_OK, STATUS_RUPTURE
from tyrelens.session import fresh_folder

BY_TABLE = ("source_table",)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _mean(column: str) -> Column:
    return F.avg(nan_to_null(F.col(column)))


def _not_null(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def status_distribution(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Rows per stock status (text exact), most frequent first; null status dropped."""
    by = list(by)
    out = df.where(_not_null("stock_status")).groupBy(*by, "stock_status").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(*by, F.desc("count"), "stock_status")


def executive_kpis(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Critical item count, earliest predicted stock-out (even if past) and mean criticality.

    Absent columns give 0, null and null, as history tables always do.
    """
    by = list(by)
    cols = set(df.columns)
    critical = _count_if(F.col("stock_status") == STATUS_CRITICAL) if "stock_status" in cols else F.lit(0).cast("bigint")
    rupture = F.min("main_rupture_date") if "main_rupture_date" in cols else F.lit(None).cast("date")
    score = _mean("criticality_score") if "criticality_score" in cols else F.lit(None).cast("double")
    return df.groupBy(*by).agg(
        critical.alias("critical_items"),
        rupture.alias("next_rupture"),
        score.alias("avg_criticality"),
    )


def status_counters(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Rows whose status is exactly OK, RUPTURE and CRITIQUE; 0 when none."""
    by = list(by)
    s = F.col("stock_status")
    return df.groupBy(*by).agg(
        _count_if(s == STATUS_OK).alias("ok"),
        _count_if(s == STATUS_RUPTURE).alias("rupture"),
        _count_if(s == STATUS_CRITICAL).alias("critique"),
    )


def brand_criticality(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Mean criticality score per brand (text exact), null brands dropped."""
    by = list(by)
    return (
        df.where(_not_null("tyre_brand"))
        .groupBy(*by, "tyre_brand")
        .agg(_mean("criticality_score").alias("criticality_score"))
    )


def stockout_timeline(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Rows per non-null predicted stock-out date."""
    by = list(by)
    return (
        df.where(_not_null("main_rupture_date"))
        .groupBy(*by, "main_rupture_date")
        .agg(F.count(F.lit(1)).alias("ruptures"))
    )


def brand_margin_days(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Mean days of margin opportunity per brand, over all rows (priced or not)."""
    by = list(by)
    return (
        df.where(_not_null("tyre_brand"))
        .groupBy(*by, "tyre_brand")
        .agg(F.avg("margin_opportunity_days").alias("margin_opportunity_days"))
    )


def volatility_ranking(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Rows per volatility type and status, largest first."""
    by = list(by)
    keys = ["volatility_type", "volatility_status"]
    out = df.where(_not_null(*keys)).groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), *by, *keys)


def risk_breakdown(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Rows per brand, season and risk level, largest first."""
    by = list(by)
    keys = ["tyre_brand", "tyre_season_french", "risk_level"]
    out = df.where(_not_null(*keys)).groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), *by, *keys)


def filter_facets(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct non-null values of each dimension: ``dimension, value``.

    One scan: the dimensions are unpivoted into rows, then de-duplicated.
    """
    present = [d for d in dimensions if d in df.columns]
    long = df.select(*present).unpivot([], present, "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def brand_forecast_totals(df: DataFrame, by: Sequence[str] = BY_TABLE, with_bands: bool = True) -> DataFrame:
    """Total predicted stock per day and brand; 0 when every value is missing.

    With ``with_bands`` the upper and lower stock bounds are summed too, when
    both columns exist.
    """
    by = list(by)
    measures = ["stock_prediction"]
    if with_bands and "ic_stock_plus" in df.columns and "ic_stock_minus" in df.columns:
        measures += ["ic_stock_plus", "ic_stock_minus"]
    aggs = [F.coalesce(F.sum(nan_to_null(F.col(m))), F.lit(0.0)).alias(m) for m in measures]
    return df.where(_not_null("tyre_brand")).groupBy(*by, "date_key", "tyre_brand").agg(*aggs)


def critical_products(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """All rows ranked by criticality score, most critical first, no threshold or limit.

    ``rank`` = 1 + rows of the same table with a strictly greater score; rows
    without a score rank after every scored row.
    """
    by = list(by)
    rows = df.select(*by, "date_key", *DIMENSIONS, "stock_status", nan_to_null("criticality_score").alias("criticality_score"))
    return rank_within(rows, by, "criticality_score", descending=True)


def purchase_recommendations(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Brand, size and recommended volume, largest volume first, unaggregated."""
    by = list(by)
    rows = df.select(*by, "tyre_brand", "tyre_fullsize", nan_to_null("recommended_volume").alias("recommended_volume"))
    return rank_within(rows, by, "recommended_volume", descending=True)


def preview(df: DataFrame, n: int = 5, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """The first ``n`` rows of each table, unchanged, in the order of its first columns.

    Each task goes through its rows batch by batch and passes on the first
    ``n`` of each table, so nothing large is sorted or shuffled.
    """
    by = list(by)
    if not by:
        return df.limit(n)
    columns = [c for c in df.columns if c not in by][:5]

    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in [*by, *columns]], null_placement="at_start")
            seen: Counter = Counter()
            first = []
            for i, key in enumerate(zip(*[rows[c].take(order).to_pylist() for c in by])):
                seen[key] += 1
                if seen[key] <= n:
                    first.append(i)
            kept = rows.take(order.take(pa.array(first, pa.int64())))
        if kept is not None:
            yield from kept.combine_chunks().to_batches()

    order = [F.col(c).asc_nulls_first() for c in columns]
    w = Window.partitionBy(*by).orderBy(*(order or by))
    return df.mapInArrow(first_rows, df.schema).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


# Display settings: everything up to this many rows, else pages.
PAGINATION_THRESHOLD = 10_000
PAGE_SIZE = 1_000
PART_ROWS = 100_000  # of a large table stored in order


def paginate(
    df: DataFrame,
    order_by: Sequence[str],
    page: int = 1,
    rows_per_page: int = PAGE_SIZE,
    threshold: int = PAGINATION_THRESHOLD,
) -> DataFrame:
    """One page of ``df`` in ``order_by`` order (ascending, nulls first).

    Up to ``threshold`` rows: all of them, as page 1. Above: page ``page`` of
    ``ceil(n / rows_per_page)``. Adds ``page``, ``page_count`` and the 1-based
    ``row_number``. A large table is first stored in order, in parts, see
    :func:`store_in_order`; the page is then read from the parts that hold it.
    """
    n = df.count()
    if n <= threshold:
        return _number_rows(df, order_by, 0, n, 1, 1)
    pages = -(-n // rows_per_page)
    if not 1 <= page <= pages:
        raise ValueError(f"page {page} is outside 1..{pages}")
    stored = store_in_order(df, order_by, fresh_folder(df.sparkSession, "pages"), -(-n // PART_ROWS))
    return read_page(stored, order_by, page, rows_per_page, pages)


def store_in_order(df: DataFrame, order_by: Sequence[str], folder: str, parts: int) -> DataFrame:
    """The rows written to ``folder`` in up to ``parts`` numbered parts that follow one another in order."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    numbered.write.partitionBy("_part").parquet(folder)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder)


def read_page(stored: DataFrame, order_by: Sequence[str], page: int, rows_per_page: int, pages: int) -> DataFrame:
    """One page of rows stored in order, read from the parts that hold it.

    Where a part begins follows from the row counts of the parts before it.
    """
    first, start, held, skipped = (page - 1) * rows_per_page, 0, [], 0
    for part, count in stored.groupBy("_part").count().orderBy("_part").collect():  # a row for each part
        if start + count <= first:
            skipped = start + count
        elif start < first + rows_per_page:
            held.append(part)
        start += count
    rows = stored.where(F.col("_part").isin(held)).drop("_part")
    return _number_rows(rows, order_by, first - skipped, rows_per_page, page, pages, skipped)


def _number_rows(df: DataFrame, order_by: Sequence[str], skip: int, size: int, page: int, pages: int, before: int = 0) -> DataFrame:
    """``size`` rows after the first ``skip``, numbered; ``before`` rows precede those of ``df``."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(skip + size)
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("row_number") > skip).select(
        F.lit(page).cast("bigint").alias("page"),
        F.lit(pages).cast("bigint").alias("page_count"),
        (F.col("row_number") + before).alias("row_number"),
        *df.columns,
    )


def prediction_overview(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Per table: OK, RUPTURE and CRITIQUE counts and mean criticality."""
    by = list(by)
    s = F.col("stock_status")
    return df.groupBy(*by).agg(
        _count_if(s == STATUS_OK).alias("ok"),
        _count_if(s == STATUS_RUPTURE).alias("rupture"),
        _count_if(s == STATUS_CRITICAL).alias("critique"),
        _mean("criticality_score").alias("avg_criticality"),
    )


def price_report(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Per table and brand: mean margin days, price-jump alert count, rows."""
    by = list(by)
    jump = F.col("price_jump_alert")
    return (
        df.where(_not_null("tyre_brand"))
        .groupBy(*by, "tyre_brand")
        .agg(
            F.avg("margin_opportunity_days").alias("margin_days"),
            _count_if(jump != 0).alias("jump_alerts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def volatility_risk_report(df: DataFrame, by: Sequence[str] = BY_TABLE) -> DataFrame:
    """Per table: rows, alert rows and the most frequent volatility pair.

    Ties go to the smallest type, then status. Two aggregations: counts per
    pair, then the best pair per table taken with ``min`` over a struct, which
    combines map-side like any other aggregate.
    """
    by = list(by)
    totals = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(risk_alert_flag(df.columns)).alias("alert_rows"),
    )
    pairs = (
        df.where(_not_null("volatility_type", "volatility_status"))
        .groupBy(*by, "volatility_type", "volatility_status")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = pairs.groupBy(*by).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), "volatility_type", "volatility_status")).alias("_best")
    )
    out = totals.join(best, by, "left") if by else totals.crossJoin(best)
    return out.select(
        *by,
        "rows",
        "alert_rows",
        F.col("_best.volatility_type").alias("top_volatility_type"),
        F.col("_best.volatility_status").alias("top_volatility_status"),
    )
