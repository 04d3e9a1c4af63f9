"""Dashboard jobs over forecast tables: counts, KPIs, rankings, previews.

Each job reads ``forecast_rows`` (every forecast table at once, tagged with
``source_table``) and answers per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.operators import filters as flt
from tyrelens.operators import reports
from tyrelens.session import fresh_folder
from tyrelens.sources import sinks, tables

# Dashboard selection used by the executive and stock-out pages.
DASHBOARD_FILTERS = flt.FilterSet(
    brands=("ARVENDIS", "KELDRAN"), start_date="2024-03-01", end_date="2024-06-30"
)


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.forecast_rows(spark, data_dir)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stock status and forecast table, most frequent first."""
    return reports.status_distribution(_forecasts(spark, data_dir))


STATUS_COUNTS_SQL = """
SELECT source_table, stock_status, count(*) AS count
FROM forecast_rows WHERE stock_status IS NOT NULL GROUP BY 1, 2
"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical items, next stock-out and mean criticality per forecast table."""
    return reports.executive_kpis(_forecasts(spark, data_dir))


_KPIS = """
SELECT source_table,
       count(*) FILTER (WHERE stock_status = 'CRITIQUE') AS critical_items,
       min(main_rupture_date) AS next_rupture,
       avg(CASE WHEN isnan(criticality_score) THEN NULL ELSE criticality_score END) AS avg_criticality
FROM forecast_rows {where} GROUP BY 1
"""
EXECUTIVE_KPIS_SQL = _KPIS.format(where="")
FILTERED_EXECUTIVE_KPIS_SQL = _KPIS.format(
    where="WHERE tyre_brand IN ('ARVENDIS', 'KELDRAN') AND date_key BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'"
)


def status_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose status is exactly OK, RUPTURE and CRITIQUE, per forecast table."""
    return reports.status_counters(_forecasts(spark, data_dir))


STATUS_COUNTERS_SQL = """
SELECT source_table,
       count(*) FILTER (WHERE stock_status = 'OK') AS ok,
       count(*) FILTER (WHERE stock_status = 'RUPTURE') AS rupture,
       count(*) FILTER (WHERE stock_status = 'CRITIQUE') AS critique
FROM forecast_rows GROUP BY 1
"""


def brand_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean criticality score per forecast table and brand."""
    return reports.brand_criticality(_forecasts(spark, data_dir))


BRAND_CRITICALITY_SQL = """
SELECT source_table, tyre_brand,
       avg(CASE WHEN isnan(criticality_score) THEN NULL ELSE criticality_score END) AS criticality_score
FROM forecast_rows WHERE tyre_brand IS NOT NULL GROUP BY 1, 2
"""


def stockout_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stock-outs per date and forecast table."""
    return reports.stockout_timeline(_forecasts(spark, data_dir))


_STOCKOUTS = """
SELECT source_table, main_rupture_date, count(*) AS ruptures
FROM forecast_rows WHERE main_rupture_date IS NOT NULL {extra} GROUP BY 1, 2
"""
STOCKOUT_TIMELINE_SQL = _STOCKOUTS.format(extra="")
FILTERED_STOCKOUT_TIMELINE_SQL = _STOCKOUTS.format(
    extra="AND tyre_brand IN ('ARVENDIS', 'KELDRAN') AND date_key BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'"
)


def brand_margin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin-opportunity days per forecast table and brand."""
    return reports.brand_margin_days(_forecasts(spark, data_dir))


BRAND_MARGIN_DAYS_SQL = """
SELECT source_table, tyre_brand, avg(margin_opportunity_days) AS margin_opportunity_days
FROM forecast_rows WHERE tyre_brand IS NOT NULL GROUP BY 1, 2
"""


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per volatility type and status, per forecast table, largest first."""
    return reports.volatility_ranking(_forecasts(spark, data_dir))


VOLATILITY_PAIR_COUNTS_SQL = """
SELECT source_table, volatility_type, volatility_status, count(*) AS count
FROM forecast_rows WHERE volatility_type IS NOT NULL AND volatility_status IS NOT NULL GROUP BY 1, 2, 3
"""


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per brand, season and risk level, per forecast table, largest first."""
    return reports.risk_breakdown(_forecasts(spark, data_dir))


RISK_COUNTS_SQL = """
SELECT source_table, tyre_brand, tyre_season_french, risk_level, count(*) AS count
FROM forecast_rows
WHERE tyre_brand IS NOT NULL AND tyre_season_french IS NOT NULL AND risk_level IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null brands, seasons and sizes offered as filters."""
    return reports.filter_facets(_forecasts(spark, data_dir))


FILTER_FACETS_SQL = """
SELECT DISTINCT 'tyre_brand' AS dimension, tyre_brand AS value FROM forecast_rows WHERE tyre_brand IS NOT NULL
UNION SELECT DISTINCT 'tyre_season_french', tyre_season_french FROM forecast_rows WHERE tyre_season_french IS NOT NULL
UNION SELECT DISTINCT 'tyre_fullsize', tyre_fullsize FROM forecast_rows WHERE tyre_fullsize IS NOT NULL
"""


def brand_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily predicted stock per brand and forecast table, with band sums."""
    return reports.brand_forecast_totals(_forecasts(spark, data_dir))


BRAND_FORECAST_TOTALS_SQL = """
SELECT source_table, date_key, tyre_brand,
       coalesce(sum(CASE WHEN isnan(stock_prediction) THEN NULL ELSE stock_prediction END), 0.0) AS stock_prediction,
       coalesce(sum(CASE WHEN isnan(ic_stock_plus) THEN NULL ELSE ic_stock_plus END), 0.0) AS ic_stock_plus,
       coalesce(sum(CASE WHEN isnan(ic_stock_minus) THEN NULL ELSE ic_stock_minus END), 0.0) AS ic_stock_minus
FROM forecast_rows WHERE tyre_brand IS NOT NULL GROUP BY 1, 2, 3
"""


def critical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast row ranked by criticality within its table, most critical first."""
    return reports.critical_products(_forecasts(spark, data_dir))


CRITICALITY_RANKING_SQL = """
WITH f AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, stock_status,
                  CASE WHEN isnan(criticality_score) THEN NULL ELSE criticality_score END AS criticality_score
           FROM forecast_rows)
SELECT *, CAST(rank() OVER (PARTITION BY source_table ORDER BY criticality_score DESC NULLS LAST) AS BIGINT) AS rank
FROM f
"""


def purchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, size and recommended volume per forecast row, ranked by volume."""
    return reports.purchase_recommendations(_forecasts(spark, data_dir))


PURCHASE_RANKING_SQL = """
WITH f AS (SELECT source_table, tyre_brand, tyre_fullsize,
                  CASE WHEN isnan(recommended_volume) THEN NULL ELSE recommended_volume END AS recommended_volume
           FROM forecast_rows)
SELECT *, CAST(rank() OVER (PARTITION BY source_table ORDER BY recommended_volume DESC NULLS LAST) AS BIGINT) AS rank
FROM f
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of each forecast table."""
    return reports.preview(_forecasts(spark, data_dir), 5)


# Ordering and page shown when browsing one run.
PAGE_ORDER = ("date_key", "tyre_brand", "tyre_season_french", "tyre_fullsize", "stock_prediction")


def paginate(
    spark: SparkSession, data_dir: str, table_name: str = "pred_velt_man_20240611", page: int = 3
) -> DataFrame:
    """One page of a forecast table, or all of it when it is small."""
    rows = _forecasts(spark, data_dir).where(F.col("source_table") == table_name).select(*PAGE_ORDER)
    return reports.paginate(rows, PAGE_ORDER, page=page)


PAGE_SQL = """
WITH t AS (SELECT date_key, tyre_brand, tyre_season_french, tyre_fullsize, stock_prediction
           FROM forecast_rows WHERE source_table = 'pred_velt_man_20240611'),
n AS (SELECT count(*) AS n FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY date_key NULLS FIRST, tyre_brand NULLS FIRST,
             tyre_season_french NULLS FIRST, tyre_fullsize NULLS FIRST, stock_prediction NULLS FIRST) AS rn FROM t)
SELECT CAST(CASE WHEN n <= 10000 THEN 1 ELSE 3 END AS BIGINT) AS page,
       CAST(CASE WHEN n <= 10000 THEN 1 ELSE ceil(n / 1000) END AS BIGINT) AS page_count,
       CAST(rn AS BIGINT) AS row_number, date_key, tyre_brand, tyre_season_french, tyre_fullsize, stock_prediction
FROM r, n WHERE n <= 10000 OR rn BETWEEN 2001 AND 3000
"""


def prediction_overview(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast analysis view per table, with its brand and daily-total side tables.

    Writes the mean criticality per brand and the daily stock totals per
    brand (with band sums) under ``output_dir`` (a new folder under the
    checkpoint root by default), and returns the per-table counters.
    """
    forecasts = _forecasts(spark, data_dir)
    out = output_dir or fresh_folder(spark, "prediction_overview")
    reports.brand_criticality(forecasts).write.parquet(f"{out}/brand_criticality")
    reports.brand_forecast_totals(forecasts).write.parquet(f"{out}/brand_forecast_totals")
    return reports.prediction_overview(forecasts)


PREDICTION_OVERVIEW_SQL = """
SELECT source_table,
       count(*) FILTER (WHERE stock_status = 'OK') AS ok,
       count(*) FILTER (WHERE stock_status = 'RUPTURE') AS rupture,
       count(*) FILTER (WHERE stock_status = 'CRITIQUE') AS critique,
       avg(CASE WHEN isnan(criticality_score) THEN NULL ELSE criticality_score END) AS avg_criticality
FROM forecast_rows GROUP BY 1
"""


def price_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price analysis view per table and brand, with the band series and alert list written aside."""
    forecasts = _forecasts(spark, data_dir)
    out = output_dir or fresh_folder(spark, "price_report")
    flt.price_band_series(forecasts).write.parquet(f"{out}/price_band_series")
    flt.price_jump_alerts(forecasts).write.parquet(f"{out}/price_jump_alerts")
    return reports.price_report(forecasts)


PRICE_REPORT_SQL = """
SELECT source_table, tyre_brand, avg(margin_opportunity_days) AS margin_days,
       count(*) FILTER (WHERE price_jump_alert <> 0) AS jump_alerts, count(*) AS rows
FROM forecast_rows WHERE tyre_brand IS NOT NULL GROUP BY 1, 2
"""


def volatility_risk_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Volatility and risk view per table, with its ranking, breakdown and alert rows written aside."""
    forecasts = _forecasts(spark, data_dir)
    out = output_dir or fresh_folder(spark, "volatility_risk_report")
    reports.volatility_ranking(forecasts).write.parquet(f"{out}/volatility_ranking")
    reports.risk_breakdown(forecasts).write.parquet(f"{out}/risk_breakdown")
    flt.risk_alerts(forecasts).write.parquet(f"{out}/risk_alerts")
    return reports.volatility_risk_report(forecasts)


VOLATILITY_RISK_SQL = """
WITH t AS (
  SELECT source_table, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(anomaly_alert <> 'NONE', false) OR coalesce(supply_chain_alert <> 'NONE', false)) AS alert_rows
  FROM forecast_rows GROUP BY 1),
p AS (
  SELECT source_table, volatility_type, volatility_status, count(*) AS n
  FROM forecast_rows WHERE volatility_type IS NOT NULL AND volatility_status IS NOT NULL GROUP BY 1, 2, 3),
b AS (
  SELECT source_table, arg_min(volatility_type, (-n, volatility_type, volatility_status)) AS top_volatility_type,
         arg_min(volatility_status, (-n, volatility_type, volatility_status)) AS top_volatility_status
  FROM p GROUP BY 1)
SELECT t.source_table, t.rows, t.alert_rows, b.top_volatility_type, b.top_volatility_status
FROM t LEFT JOIN b USING (source_table)
"""


def executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    filters: flt.FilterSet = DASHBOARD_FILTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Headline figures per forecast table under the dashboard filters.

    The filters are applied at read time. Alongside the returned KPIs, the
    job writes the status distribution per table, a five-row preview per
    table and a CSV export of the filtered rows under ``output_dir``.
    """
    rows = filters.apply(_forecasts(spark, data_dir))
    out = output_dir or fresh_folder(spark, "executive_dashboard")
    reports.status_distribution(rows).write.parquet(f"{out}/status_distribution")
    reports.preview(rows, 5).write.parquet(f"{out}/preview")
    sinks.csv_export(rows, f"{out}/export_csv")
    return reports.executive_kpis(rows)


def stockout_report(
    spark: SparkSession,
    data_dir: str,
    filters: flt.FilterSet = DASHBOARD_FILTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stock-out view per table under the page filters, with the ranked lists written aside."""
    rows = filters.apply(_forecasts(spark, data_dir))
    out = output_dir or fresh_folder(spark, "stockout_report")
    reports.critical_products(rows).write.parquet(f"{out}/critical_products")
    reports.purchase_recommendations(rows).write.parquet(f"{out}/purchase_recommendations")
    return reports.stockout_timeline(rows)
