"""Jobs over weekly runs and the warehouse catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators import catalog as cat
from tyrelens.operators import runs
from tyrelens.session import fresh_folder
from tyrelens.sources import scans, tables

# DuckDB: run date of a forecast table name, or NULL.
RUN_DATE_SQL = """CASE WHEN len(string_split({n}, '_')) >= 4
       AND regexp_full_match(split_part({n}, '_', -1), '[0-9]{{8}}')
  THEN CAST(try_strptime(split_part({n}, '_', -1), '%Y%m%d') AS DATE) END"""

# DuckDB: 'DD/MM/YYYY - Semaine N' of a date.
WEEK_LABEL_SQL = "strftime({d}, '%d/%m/%Y') || ' - Semaine ' || CAST(weekofyear({d}) AS VARCHAR)"

# DuckDB: catalog tables with their family.
CATALOG_FAMILY_SQL = """
SELECT table_name,
       CASE WHEN bool_or(lower(column_name) = 'sum_stock_quantity') THEN 'history'
            WHEN bool_or(lower(column_name) = 'stock_prediction') THEN 'prediction' END AS family
FROM warehouse_columns GROUP BY 1"""


def _run_date(n: str) -> str:
    return RUN_DATE_SQL.format(n=n)


def _label(d: str) -> str:
    return WEEK_LABEL_SQL.format(d=d)


def parse_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family, platform, activity and run date of every table name seen in the data."""
    names = tables.stock_history(spark, data_dir).select("source_table").unionByName(
        tables.forecast_rows(spark, data_dir).select("source_table")
    )
    return runs.parse_lineage(names)


PARSE_LINEAGE_SQL = f"""
WITH n AS (SELECT DISTINCT source_table FROM (SELECT source_table FROM stock_history
                                               UNION ALL SELECT source_table FROM forecast_rows)),
r AS (SELECT source_table,
             CASE WHEN starts_with(source_table, 'fullsize_stock_hist_') THEN 'history'
                  WHEN starts_with(source_table, 'pred_') THEN 'prediction' END AS family,
             CASE WHEN starts_with(source_table, 'fullsize_stock_hist_') THEN substr(source_table, 21)
                  WHEN starts_with(source_table, 'pred_') THEN substr(source_table, 6) END AS rest
      FROM n)
SELECT source_table, family,
       lower(string_split(rest, '_')[1]) AS platform,
       lower(string_split(rest, '_')[2]) AS activity,
       {_run_date('source_table')} AS run_date
FROM r
"""


def week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week label of every forecast run date."""
    return runs.week_labels(tables.forecast_rows(spark, data_dir))


WEEK_LABEL_RUNS_SQL = f"""
WITH d AS (SELECT DISTINCT {_run_date('source_table')} AS run_date FROM forecast_rows)
SELECT run_date, {_label('run_date')} AS week_label FROM d WHERE run_date IS NOT NULL
"""


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated runs of each platform with week labels, from the catalog."""
    return cat.run_calendar(tables.warehouse_columns(spark, data_dir))


RUN_CALENDAR_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
r AS (SELECT DISTINCT lower(split_part(table_name, '_', 2)) AS platform, {_run_date('table_name')} AS run_date
      FROM k WHERE family = 'prediction')
SELECT platform, run_date, {_label('run_date')} AS week_label FROM r WHERE run_date IS NOT NULL
"""


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most recent dated runs of each platform and activity, from the catalog."""
    return cat.latest_runs(tables.warehouse_columns(spark, data_dir))


LATEST_RUNS_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
r AS (SELECT lower(split_part(table_name, '_', 2)) AS platform, lower(split_part(table_name, '_', 3)) AS activity,
             {_run_date('table_name')} AS run_date, table_name
      FROM k WHERE family = 'prediction'),
d AS (SELECT *, dense_rank() OVER (PARTITION BY platform, activity ORDER BY run_date DESC) AS dr
      FROM r WHERE run_date IS NOT NULL)
SELECT platform, activity, run_date, table_name FROM d WHERE dr <= 4
"""


def stack_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock predictions of all dated runs, tagged with their week labels."""
    return runs.stack_runs(tables.forecast_rows(spark, data_dir))


STACK_RUNS_SQL = f"""
WITH f AS (SELECT *, {_run_date('source_table')} AS run_date FROM forecast_rows)
SELECT source_table, {_label('run_date')} AS prediction_week, date_key, tyre_brand, tyre_season_french,
       tyre_fullsize, CASE WHEN isnan(stock_prediction) THEN NULL ELSE stock_prediction END AS stock_prediction
FROM f WHERE run_date IS NOT NULL
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest run forecasts of every product and day."""
    return runs.forecast_revisions(tables.forecast_rows(spark, data_dir))


FORECAST_REVISIONS_SQL = f"""
WITH f AS (SELECT lower(split_part(source_table, '_', 2)) AS platform, lower(split_part(source_table, '_', 3)) AS activity,
                  {_run_date('source_table')} AS run_date, date_key, tyre_brand, tyre_season_french, tyre_fullsize,
                  CASE WHEN isnan(stock_prediction) THEN NULL ELSE stock_prediction END AS p
           FROM forecast_rows),
r AS (SELECT platform, activity, date_key, tyre_brand, tyre_season_french, tyre_fullsize, run_date, avg(p) AS m
      FROM f WHERE run_date IS NOT NULL GROUP BY ALL)
SELECT platform, activity, date_key, tyre_brand, tyre_season_french, tyre_fullsize,
       count(*) AS runs, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       first(m ORDER BY run_date) AS first_prediction, first(m ORDER BY run_date DESC) AS last_prediction
FROM r GROUP BY ALL
"""


def alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per platform, activity and run date."""
    return runs.alert_trend(tables.forecast_rows(spark, data_dir))


ALERT_TREND_SQL = f"""
WITH f AS (SELECT *, lower(split_part(source_table, '_', 2)) AS platform,
                  lower(split_part(source_table, '_', 3)) AS activity, {_run_date('source_table')} AS run_date
           FROM forecast_rows)
SELECT platform, activity, run_date, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(anomaly_alert <> 'NONE', false) OR coalesce(supply_chain_alert <> 'NONE', false)) AS risk_alert_rows,
       count(*) FILTER (WHERE price_jump_alert <> 0) AS price_jump_rows,
       count(*) FILTER (WHERE stock_status = 'CRITIQUE') AS critique_rows
FROM f WHERE run_date IS NOT NULL GROUP BY 1, 2, 3
"""


def distinct_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of product series in each history and forecast table."""
    return runs.distinct_series_estimate(tables.stock_history(spark, data_dir), tables.forecast_rows(spark, data_dir))


def multi_run_scan(
    spark: SparkSession,
    data_dir: str,
    platform: str = "velt",
    activity: str = "man",
    selected_weeks=None,
) -> DataFrame:
    """The latest four weekly runs of one platform and activity, tagged with run date and label."""
    return scans.multi_run_scan(tables.forecast_rows(spark, data_dir), platform, activity, selected_weeks)


def family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued history table's rows, with platform and activity."""
    return scans.family_scan(tables.stock_history(spark, data_dir), tables.warehouse_columns(spark, data_dir))


FAMILY_SCAN_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
h AS (SELECT s.*, string_split(substr(s.source_table, 21), '_') AS parts
      FROM stock_history s WHERE s.source_table IN (SELECT table_name FROM k WHERE family = 'history'))
SELECT source_table,
       CASE WHEN starts_with(source_table, 'fullsize_stock_hist_') AND len(parts) = 2 THEN lower(parts[1]) END AS platform,
       CASE WHEN starts_with(source_table, 'fullsize_stock_hist_') AND len(parts) = 2 THEN lower(parts[2]) END AS activity,
       date_key, tyre_brand, tyre_season_french, tyre_fullsize,
       CASE WHEN isnan(Sum_stock_quantity) THEN NULL ELSE Sum_stock_quantity END AS Sum_stock_quantity,
       CASE WHEN isnan(Avg_supplier_price_eur) THEN NULL ELSE Avg_supplier_price_eur END AS Avg_supplier_price_eur
FROM h
"""


def platform_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platforms and their activities, from history and current forecast table names."""
    return cat.platform_activities(tables.warehouse_columns(spark, data_dir))


PLATFORM_ACTIVITIES_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
r AS (SELECT CASE WHEN starts_with(table_name, 'fullsize_stock_hist_') THEN substr(table_name, 21)
                  WHEN starts_with(table_name, 'pred_') THEN substr(table_name, 6) END AS rest
      FROM k WHERE family IS NOT NULL),
p AS (SELECT lower(string_split(rest, '_')[1]) AS platform, lower(string_split(rest, '_')[2]) AS activity
      FROM r WHERE rest IS NOT NULL AND len(string_split(rest, '_')) = 2)
SELECT platform, list_sort(list_distinct(list(activity))) AS activities FROM p GROUP BY 1
"""


def table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and current prediction table of each platform and activity."""
    return cat.table_pairs(tables.warehouse_columns(spark, data_dir))


TABLE_PAIRS_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
r AS (SELECT table_name, family,
             CASE WHEN family = 'history' AND starts_with(table_name, 'fullsize_stock_hist_') THEN substr(table_name, 21)
                  WHEN family = 'prediction' AND starts_with(table_name, 'pred_') THEN substr(table_name, 6) END AS rest
      FROM k),
p AS (SELECT table_name, family, lower(string_split(rest, '_')[1]) AS platform, lower(string_split(rest, '_')[2]) AS activity
      FROM r WHERE rest IS NOT NULL AND len(string_split(rest, '_')) = 2)
SELECT platform, activity, min(table_name) FILTER (WHERE family = 'history') AS hist_table,
       min(table_name) FILTER (WHERE family = 'prediction') AS pred_table
FROM p GROUP BY 1, 2
"""


def pair_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history table checked against every prediction table of its platform and activity."""
    return cat.pair_consistency(tables.warehouse_columns(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """History tables with their forecast partner and missing columns.

    Also writes the per-table health report (columns, five sample rows,
    errors) under ``output_dir``.
    """
    catalog = tables.warehouse_columns(spark, data_dir)
    out = output_dir or fresh_folder(spark, "warehouse_audit")
    health = cat.table_health(catalog, [tables.stock_history(spark, data_dir), tables.forecast_rows(spark, data_dir)])
    health.write.parquet(f"{out}/table_health")
    return cat.warehouse_audit(catalog)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column behind each canonical column of every history and prediction table."""
    return cat.conform_columns(tables.warehouse_columns(spark, data_dir))


CONFORM_COLUMNS_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
canon AS (
  SELECT * FROM (VALUES
    ('history', 'date_key', 1), ('history', 'tyre_brand', 2), ('history', 'tyre_season_french', 3),
    ('history', 'tyre_fullsize', 4), ('history', 'Sum_stock_quantity', 5), ('history', 'Avg_supplier_price_eur', 6),
    ('prediction', 'date_key', 1), ('prediction', 'tyre_fullsize', 2), ('prediction', 'tyre_brand', 3),
    ('prediction', 'tyre_season_french', 4), ('prediction', 'stock_prediction', 5), ('prediction', 'price_prediction', 6),
    ('prediction', 'ic_price_plus', 7), ('prediction', 'ic_price_minus', 8), ('prediction', 'ic_stock_plus', 9),
    ('prediction', 'ic_stock_minus', 10), ('prediction', 'prediction_confidence', 11), ('prediction', 'stock_status', 12),
    ('prediction', 'volatility_status', 13), ('prediction', 'main_rupture_date', 14),
    ('prediction', 'order_recommendation', 15), ('prediction', 'tension_days', 16),
    ('prediction', 'recommended_volume', 17), ('prediction', 'optimal_order_date', 18),
    ('prediction', 'last_safe_order_date', 19), ('prediction', 'margin_opportunity_days', 20),
    ('prediction', 'criticality_score', 21), ('prediction', 'risk_level', 22), ('prediction', 'stability_index', 23),
    ('prediction', 'anomaly_alert', 24), ('prediction', 'seasonal_factor', 25), ('prediction', 'supply_chain_alert', 26),
    ('prediction', 'volatility_type', 27), ('prediction', 'procurement_urgency', 28), ('prediction', 'price_jump_alert', 29)
  ) AS t(family, canonical, position)),
m AS (SELECT c.table_name, n.canonical, n.position, c.column_name, c.ordinal_position
      FROM warehouse_columns c JOIN k ON c.table_name = k.table_name
      JOIN canon n ON n.family = k.family AND lower(c.column_name) = lower(n.canonical))
SELECT table_name, canonical, CAST(position AS BIGINT) AS position, arg_min(column_name, ordinal_position) AS source_column
FROM m GROUP BY 1, 2, 3
"""


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, sample rows and errors for every catalog table."""
    return cat.table_health(
        tables.warehouse_columns(spark, data_dir),
        [tables.stock_history(spark, data_dir), tables.forecast_rows(spark, data_dir)],
    )


def _multi_run_scan_sql() -> str:
    from tyrelens.plans.loading import prediction_columns_sql

    return f"""
WITH runs AS (
  SELECT DISTINCT source_table, {_run_date('source_table')} AS run_date
  FROM forecast_rows WHERE starts_with(source_table, 'pred_velt_man_')),
latest AS (SELECT * FROM runs WHERE run_date IS NOT NULL AND run_date IN
           (SELECT DISTINCT run_date FROM runs WHERE run_date IS NOT NULL ORDER BY run_date DESC LIMIT 4))
SELECT latest.run_date, {_label('latest.run_date')} AS prediction_week, {prediction_columns_sql()}
FROM forecast_rows JOIN latest USING (source_table)
"""


LATEST_FOUR_RUNS_SQL = _multi_run_scan_sql()


_COLUMN_LISTS_SQL = "SELECT table_name, list(column_name ORDER BY ordinal_position) AS columns FROM warehouse_columns GROUP BY 1"

PAIR_CONSISTENCY_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
cols AS ({_COLUMN_LISTS_SQL}),
h AS (SELECT table_name AS hist_table, lower(nullif(split_part(table_name, '_', 4), '')) AS platform,
             lower(nullif(split_part(table_name, '_', 5), '')) AS activity
      FROM k WHERE family = 'history' AND starts_with(table_name, 'fullsize_stock_hist_')),
p AS (SELECT table_name AS pred_table, lower(nullif(split_part(table_name, '_', 2), '')) AS platform,
             lower(nullif(split_part(table_name, '_', 3), '')) AS activity
      FROM k WHERE family = 'prediction'),
j AS (
  SELECT h.hist_table, p.pred_table,
         lower(CASE WHEN starts_with(h.hist_table, 'fullsize_stock_hist_') THEN substr(h.hist_table, 21) ELSE h.hist_table END)
           = lower(CASE WHEN starts_with(p.pred_table, 'pred_') THEN substr(p.pred_table, 6) ELSE p.pred_table END) AS suffix_match,
         list_sort(list_distinct(list_filter(hc.columns, lambda c: NOT list_contains(pc.columns, c)))) AS missing
  FROM h JOIN p ON h.platform = p.platform AND h.activity = p.activity
  JOIN cols hc ON hc.table_name = h.hist_table JOIN cols pc ON pc.table_name = p.pred_table)
SELECT hist_table, pred_table, suffix_match, missing, suffix_match AND len(missing) = 0 AS consistent FROM j
"""

WAREHOUSE_AUDIT_SQL = f"""
WITH k AS ({CATALOG_FAMILY_SQL}),
cols AS ({_COLUMN_LISTS_SQL}),
h AS (SELECT table_name, lower(string_split(substr(table_name, 21), '_')[1]) AS p,
             lower(string_split(substr(table_name, 21), '_')[2]) AS a
      FROM k WHERE family = 'history' AND starts_with(table_name, 'fullsize_stock_hist_')
        AND len(string_split(substr(table_name, 21), '_')) = 2),
pp AS (SELECT lower(table_name) AS want, min(table_name) AS partner FROM k WHERE family = 'prediction' GROUP BY 1),
j AS (
  SELECT h.table_name, hc.columns, pp.partner,
         CASE WHEN pp.partner IS NOT NULL
              THEN list_sort(list_distinct(list_filter(hc.columns, lambda c: NOT list_contains(coalesce(pc.columns, []), c)))) END AS missing
  FROM h LEFT JOIN pp ON pp.want = 'pred_' || h.p || '_' || h.a
  LEFT JOIN cols hc ON hc.table_name = h.table_name LEFT JOIN cols pc ON pc.table_name = pp.partner)
SELECT table_name, columns, partner, missing, partner IS NOT NULL AND coalesce(len(missing), 1) = 0 AS consistent FROM j
"""
