"""Loading jobs: filtered scans, row filters and date handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrelens.functions.dates import date_ordinal as ordinal_of
from tyrelens.functions.dates import week_start as monday_of
from tyrelens.operators import filters as flt
from tyrelens.schema import PREDICTION_COLUMNS, PREDICTION_DATE_COLUMNS
from tyrelens.sources import scans, tables


def history_scan(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "fullsize_stock_hist_velt_man",
    filters: flt.FilterSet = flt.FilterSet(
        brands=("ARVENDIS", "KELDRAN"), seasons=("Été", "Hiver"), start_date="2024-03-01", end_date="2024-06-30"
    ),
) -> DataFrame:
    """One history table under dimension and date filters, in the six canonical columns."""
    return scans.history_scan(tables.stock_history(spark, data_dir), table_name, filters)


HISTORY_SCAN_SQL = """
SELECT date_key, tyre_brand, tyre_season_french, tyre_fullsize,
       CASE WHEN isnan(Sum_stock_quantity) THEN NULL ELSE Sum_stock_quantity END AS Sum_stock_quantity,
       CASE WHEN isnan(Avg_supplier_price_eur) THEN NULL ELSE Avg_supplier_price_eur END AS Avg_supplier_price_eur
FROM stock_history
WHERE source_table = 'fullsize_stock_hist_velt_man' AND tyre_brand IN ('ARVENDIS', 'KELDRAN')
  AND tyre_season_french IN ('Été', 'Hiver') AND date_key BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'
"""


def prediction_scan(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "pred_velt_man_20240402",
    filters: flt.FilterSet = flt.FilterSet(
        brands=("ARVENDIS", "KELDRAN"), seasons=("Été", "Hiver"), start_date="2024-04-03", end_date="2024-04-20"
    ),
) -> DataFrame:
    """One forecast table under dimension and date filters, in the 29 canonical columns.

    The name is checked against the warehouse catalog first.
    """
    catalog = tables.warehouse_columns(spark, data_dir)
    return scans.prediction_scan(tables.forecast_rows(spark, data_dir), table_name, filters, catalog=catalog)


def _nan_as_null_sql(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS {column}"


def prediction_columns_sql() -> str:
    """The 29 prediction columns in loader order, NaN read as null (DuckDB)."""
    out = []
    for c in PREDICTION_COLUMNS:
        out.append(_nan_as_null_sql(c) if c in _DOUBLE_PREDICTION_COLUMNS else c)
    return ", ".join(out)


_DOUBLE_PREDICTION_COLUMNS = {
    "stock_prediction", "price_prediction", "ic_price_plus", "ic_price_minus", "ic_stock_plus",
    "ic_stock_minus", "prediction_confidence", "recommended_volume", "criticality_score",
    "stability_index", "seasonal_factor",
}

PREDICTION_SCAN_SQL = f"""
SELECT {prediction_columns_sql()}
FROM forecast_rows
WHERE source_table = 'pred_velt_man_20240402' AND tyre_brand IN ('ARVENDIS', 'KELDRAN')
  AND tyre_season_french IN ('Été', 'Hiver') AND date_key BETWEEN DATE '2024-04-03' AND DATE '2024-04-20'
"""


def date_range_filter(
    spark: SparkSession, data_dir: str, start_date: str | None = "2024-07-01", end_date: str | None = "2024-07-31"
) -> DataFrame:
    """Forecast rows whose target date lies within the inclusive bounds."""
    return flt.date_range_filter(tables.forecast_rows(spark, data_dir), start_date, end_date)


DATE_RANGE_SQL = """
SELECT * FROM forecast_rows WHERE date_key BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
"""


def dimension_filter(
    spark: SparkSession,
    data_dir: str,
    brands=("ARVENDIS", "KELDRAN", "VORTANA"),
    seasons=(),
    sizes=("205/55 R16 91V", "195/65 R15 91T"),
) -> DataFrame:
    """Forecast rows whose brand, season and size lie in the requested lists."""
    return flt.dimension_filter(tables.forecast_rows(spark, data_dir), brands, seasons, sizes)


DIMENSION_FILTER_SQL = """
SELECT * FROM forecast_rows
WHERE tyre_brand IN ('ARVENDIS', 'KELDRAN', 'VORTANA') AND tyre_fullsize IN ('205/55 R16 91V', '195/65 R15 91T')
"""


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows flagged with a price jump."""
    return flt.price_jump_alerts(tables.forecast_rows(spark, data_dir))


PRICE_JUMP_ALERTS_SQL = "SELECT * FROM forecast_rows WHERE price_jump_alert <> 0"


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows carrying an anomaly or supply-chain alert."""
    return flt.risk_alerts(tables.forecast_rows(spark, data_dir))


RISK_ALERTS_SQL = """
SELECT * FROM forecast_rows
WHERE coalesce(anomaly_alert <> 'NONE', false) OR coalesce(supply_chain_alert <> 'NONE', false)
"""


def price_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast row with a price, with its band as stored."""
    return flt.price_band_series(tables.forecast_rows(spark, data_dir))


PRICE_BAND_SERIES_SQL = """
SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, price_prediction,
       ic_price_plus, ic_price_minus
FROM forecast_rows WHERE price_prediction IS NOT NULL AND NOT isnan(price_prediction)
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows that have both training targets."""
    return flt.drop_incomplete(tables.stock_history(spark, data_dir))


DROP_INCOMPLETE_SQL = """
SELECT * FROM stock_history
WHERE Sum_stock_quantity IS NOT NULL AND NOT isnan(Sum_stock_quantity)
  AND Avg_supplier_price_eur IS NOT NULL AND NOT isnan(Avg_supplier_price_eur)
"""


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four date columns of every forecast row as calendar dates.

    Text or timestamp columns are converted; text that is not a valid date
    fails the job (``to_date`` under ANSI mode) instead of becoming null.
    """
    rows = tables.forecast_rows(spark, data_dir)
    return rows.select("source_table", *[_as_date(rows, c).alias(c) for c in PREDICTION_DATE_COLUMNS])


# What may follow a date in text.
TIME_OF_DAY = r"[ T]\d\d:\d\d(:\d\d([.]\d+)?)?Z?$"


def _as_date(df: DataFrame, column: str):
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.col(column)
    if kind == "string":
        return F.when(F.col(column).isNull(), F.lit(None).cast("date")).otherwise(
            F.to_date(F.regexp_replace(F.trim(F.col(column)), TIME_OF_DAY, ""), "yyyy-MM-dd")
        )
    return F.to_date(F.col(column))


COERCE_DATES_SQL = """
SELECT source_table, date_key, main_rupture_date, optimal_order_date, last_safe_order_date FROM forecast_rows
"""


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Monday starting the week of each forecast target date."""
    days = tables.forecast_rows(spark, data_dir).select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return days.select("date_key", monday_of("date_key").alias("week"))


WEEK_START_SQL = """
SELECT DISTINCT date_key, CAST(date_trunc('week', date_key) AS DATE) AS week FROM forecast_rows WHERE date_key IS NOT NULL
"""


def date_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day number of each history date, 0001-01-01 being day 1."""
    days = tables.stock_history(spark, data_dir).select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return days.select("date_key", ordinal_of("date_key").alias("ordinal"))


DATE_ORDINAL_SQL = """
SELECT DISTINCT date_key, CAST(date_diff('day', DATE '0001-01-01', date_key) + 1 AS BIGINT) AS ordinal
FROM stock_history WHERE date_key IS NOT NULL
"""
