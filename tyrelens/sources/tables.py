"""Readers for the stored tables.

Each table is a Parquet dataset under one root folder, named after the table.
Reading is lazy; filters and column choices made later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads.
STOCK_HISTORY = "stock_history"
FORECAST_ROWS = "forecast_rows"
WAREHOUSE_COLUMNS = "warehouse_columns"
SEARCH_TEXTS = "search_texts"
ENTITY_ALIASES = "entity_aliases"
ENTITY_REGISTRY = "entity_registry"
FILTER_REQUESTS = "filter_requests"


# Stored schemas. Declaring them spares a footer-reading job per read.
SCHEMAS = {
    STOCK_HISTORY: (
        "source_table STRING, date_key DATE, tyre_brand STRING, tyre_season_french STRING, "
        "tyre_fullsize STRING, Sum_stock_quantity DOUBLE, Avg_supplier_price_eur DOUBLE, "
        "ingested_at TIMESTAMP"
    ),
    FORECAST_ROWS: (
        "source_table STRING, date_key DATE, tyre_fullsize STRING, tyre_brand STRING, "
        "tyre_season_french STRING, stock_prediction DOUBLE, price_prediction DOUBLE, "
        "ic_price_plus DOUBLE, ic_price_minus DOUBLE, ic_stock_plus DOUBLE, ic_stock_minus DOUBLE, "
        "prediction_confidence DOUBLE, stock_status STRING, volatility_status STRING, "
        "main_rupture_date DATE, order_recommendation STRING, tension_days BIGINT, "
        "recommended_volume DOUBLE, optimal_order_date DATE, last_safe_order_date DATE, "
        "margin_opportunity_days BIGINT, criticality_score DOUBLE, risk_level STRING, "
        "stability_index DOUBLE, anomaly_alert STRING, seasonal_factor DOUBLE, "
        "supply_chain_alert STRING, volatility_type STRING, procurement_urgency STRING, "
        "price_jump_alert BIGINT"
    ),
    WAREHOUSE_COLUMNS: (
        "table_name STRING, table_schema STRING, column_name STRING, ordinal_position BIGINT, "
        "data_type STRING, is_nullable STRING"
    ),
    SEARCH_TEXTS: "doc_id BIGINT, source STRING, lang STRING, body STRING, created_at TIMESTAMP",
    ENTITY_ALIASES: "token STRING, alias STRING, requested_by STRING, requested_at TIMESTAMP",
    ENTITY_REGISTRY: (
        "Token STRING, Type STRING, Occurrences BIGINT, Valeurs STRING, Supprimer BOOLEAN, "
        "Modifier BOOLEAN, Fusionner BOOLEAN, edited_at TIMESTAMP"
    ),
    FILTER_REQUESTS: (
        "request_id BIGINT, requested_at TIMESTAMP, platform STRING, activity_type STRING, "
        "brands ARRAY<STRING>, seasons ARRAY<STRING>, sizes ARRAY<STRING>, start_date DATE, "
        "end_date DATE, selected_weeks ARRAY<STRING>"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """The table ``name`` stored under ``root``, with its declared schema when known."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock and supplier price rows of every history table."""
    return read_table(spark, root, STOCK_HISTORY)


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every forecast table, tagged with ``source_table``."""
    return read_table(spark, root, FORECAST_ROWS)


def warehouse_columns(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse catalog: one row per column of every table."""
    return read_table(spark, root, WAREHOUSE_COLUMNS)


def search_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_TEXTS)


def entity_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ENTITY_ALIASES)


def entity_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ENTITY_REGISTRY)


def filter_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILTER_REQUESTS)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``root`` as a file stream (new files are picked up as they land).

    The path is an exact glob of the table's file or folder, so sibling
    tables with a longer name are not picked up.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
