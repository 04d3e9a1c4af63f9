"""Jobs about running out of stock: whether forecasts warned in time, and what to order now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators import purchasing
from tyrelens.operators import stockouts as out
from tyrelens.sources import tables


def stockout_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock-out in the history, with the forecast runs that warned of it and how early."""
    return out.stockout_warnings(tables.stock_history(spark, data_dir), tables.forecast_rows(spark, data_dir))


STOCKOUT_WARNINGS_SQL = """
WITH d AS (SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, date_key, bool_or(Sum_stock_quantity <= 0) AS empty
           FROM stock_history WHERE date_key IS NOT NULL AND Sum_stock_quantity IS NOT NULL AND NOT isnan(Sum_stock_quantity)
           GROUP BY ALL),
n AS (SELECT *, count(*) FILTER (WHERE NOT empty) OVER (PARTITION BY source_table, tyre_brand, tyre_season_french, tyre_fullsize
                                                        ORDER BY date_key) AS stocked FROM d),
s AS (SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, min(date_key) AS first_day, max(date_key) AS last_day
      FROM n WHERE empty GROUP BY source_table, tyre_brand, tyre_season_french, tyre_fullsize, stocked),
f AS (SELECT *, 'fullsize_stock_hist_' || regexp_extract(source_table, '^pred_(.*)_([0-9]{8})$', 1) AS hist,
             CAST(try_strptime(nullif(regexp_extract(source_table, '^pred_(.*)_([0-9]{8})$', 2), ''), '%Y%m%d') AS DATE) AS run
      FROM forecast_rows),
r AS (SELECT DISTINCT hist, run FROM f WHERE run IS NOT NULL),
w AS (SELECT DISTINCT hist, run, tyre_brand, tyre_season_french, tyre_fullsize, main_rupture_date FROM f
      WHERE run IS NOT NULL AND main_rupture_date IS NOT NULL),
c AS (SELECT s.*, w.run FROM s LEFT JOIN w ON w.hist = s.source_table AND w.run < s.first_day AND s.first_day <= w.run + 30
       AND w.main_rupture_date BETWEEN s.first_day AND s.last_day AND w.tyre_brand IS NOT DISTINCT FROM s.tyre_brand
       AND w.tyre_season_french IS NOT DISTINCT FROM s.tyre_season_french AND w.tyre_fullsize IS NOT DISTINCT FROM s.tyre_fullsize),
g AS (SELECT * EXCLUDE (run), count(DISTINCT run) AS warnings, min(run) AS earliest FROM c GROUP BY ALL)
SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, first_day, last_day,
       (SELECT count(*) FROM r WHERE r.hist = g.source_table AND r.run < g.first_day AND g.first_day <= r.run + 30) AS runs,
       warnings, CAST(first_day - earliest AS BIGINT) AS lead_days
FROM g
"""


def urgent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What must be ordered before the next weekly run, for every run."""
    return out.urgent_orders(tables.forecast_rows(spark, data_dir))


URGENT_ORDERS_SQL = """
WITH f AS (SELECT *, CASE WHEN len(string_split(source_table, '_')) >= 4 AND regexp_full_match(split_part(source_table, '_', -1), '[0-9]{8}')
                          THEN CAST(try_strptime(split_part(source_table, '_', -1), '%Y%m%d') AS DATE) END AS run_date FROM forecast_rows)
SELECT lower(split_part(source_table, '_', 2)) AS platform, lower(split_part(source_table, '_', 3)) AS activity, run_date,
       tyre_brand, tyre_season_french, tyre_fullsize, min(last_safe_order_date) AS last_safe_order_date,
       min(optimal_order_date) AS optimal_order_date, min(main_rupture_date) AS main_rupture_date,
       max(recommended_volume) FILTER (WHERE NOT isnan(recommended_volume)) AS recommended_volume
FROM f WHERE run_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
HAVING min(last_safe_order_date) < run_date + 7
"""


def purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order, on which day it is cheapest in time, and what it costs, for every forecast table."""
    return purchasing.purchase_plan(tables.forecast_rows(spark, data_dir))


PURCHASE_PLAN_SQL = """
WITH f AS (SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, date_key, price_prediction AS price, recommended_volume AS volume,
                  min(last_safe_order_date) OVER (PARTITION BY source_table, tyre_brand, tyre_season_french, tyre_fullsize) AS deadline
           FROM forecast_rows),
o AS (SELECT *, coalesce(date_key > deadline, false) AS late FROM f
      WHERE date_key IS NOT NULL AND volume > 0 AND NOT isnan(volume) AND price IS NOT NULL AND NOT isnan(price))
SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, deadline, date_key AS order_day, late, price, volume, price * volume AS cost
FROM o QUALIFY row_number() OVER (PARTITION BY source_table, tyre_brand, tyre_season_french, tyre_fullsize
                                  ORDER BY late, CASE WHEN late THEN date_key END, price, date_key, volume DESC) = 1
"""


def stockout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stock-outs that appeared, moved or vanished since the run before, for every run."""
    return out.stockout_changes(tables.forecast_rows(spark, data_dir))


STOCKOUT_CHANGES_SQL = """
WITH f AS (SELECT *, lower(split_part(source_table, '_', 2)) AS platform, lower(split_part(source_table, '_', 3)) AS activity,
                  CASE WHEN len(string_split(source_table, '_')) >= 4 AND regexp_full_match(split_part(source_table, '_', -1), '[0-9]{8}')
                       THEN CAST(try_strptime(split_part(source_table, '_', -1), '%Y%m%d') AS DATE) END AS run_date FROM forecast_rows),
s AS (SELECT platform, activity, run_date, tyre_brand, tyre_season_french, tyre_fullsize, min(main_rupture_date) AS stockout
      FROM f WHERE run_date IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(run_date) OVER (PARTITION BY platform, activity ORDER BY run_date) AS previous_run
      FROM (SELECT DISTINCT platform, activity, run_date FROM s)),
k AS (SELECT DISTINCT c.*, s.tyre_brand, s.tyre_season_french, s.tyre_fullsize FROM c
      JOIN s ON s.platform = c.platform AND s.activity = c.activity AND s.run_date IN (c.run_date, c.previous_run)
      WHERE c.previous_run IS NOT NULL)
SELECT k.platform, k.activity, k.run_date, k.tyre_brand, k.tyre_season_french, k.tyre_fullsize, k.previous_run,
       o.stockout AS previous_stockout, n.stockout AS new_stockout, n.run_date IS NOT NULL AS still_forecast
FROM k LEFT JOIN s o ON o.platform = k.platform AND o.activity = k.activity AND o.run_date = k.previous_run AND o.tyre_brand IS NOT DISTINCT FROM k.tyre_brand
 AND o.tyre_season_french IS NOT DISTINCT FROM k.tyre_season_french AND o.tyre_fullsize IS NOT DISTINCT FROM k.tyre_fullsize
LEFT JOIN s n ON n.platform = k.platform AND n.activity = k.activity AND n.run_date = k.run_date AND n.tyre_brand IS NOT DISTINCT FROM k.tyre_brand
 AND n.tyre_season_french IS NOT DISTINCT FROM k.tyre_season_french AND n.tyre_fullsize IS NOT DISTINCT FROM k.tyre_fullsize
WHERE o.stockout IS DISTINCT FROM n.stockout
"""
