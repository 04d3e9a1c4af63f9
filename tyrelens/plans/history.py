"""History curation jobs: quality report with quarantine, and the latest-value merge."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators import history as hist
from tyrelens.session import fresh_folder, job_folder
from tyrelens.sources import partitioned, tables


def input_name(data_dir: str, table: str = tables.STOCK_HISTORY) -> str:
    """A folder name for state derived from one stored table, the same as the table grows.

    It names the path only, so a job that runs again after new files landed goes
    on where the last run stopped.
    """
    return hashlib.sha1(tables.table_path(data_dir, table).encode()).hexdigest()[:16]


def history_quality_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quality counters per history table; rows that cannot be curated are quarantined aside."""
    history = tables.stock_history(spark, data_dir)
    out = output_dir or fresh_folder(spark, "history_quality")
    hist.quarantine(history).write.parquet(f"{out}/quarantine")
    return hist.quality_report(history)


HISTORY_QUALITY_SQL = """
WITH d AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, Sum_stock_quantity,
                  Avg_supplier_price_eur, ingested_at, count(*) AS n
           FROM stock_history GROUP BY ALL),
k AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize,
             count(DISTINCT (CASE WHEN isnan(Sum_stock_quantity) THEN 'NaN' ELSE CAST(Sum_stock_quantity AS VARCHAR) END,
                             CASE WHEN isnan(Avg_supplier_price_eur) THEN 'NaN' ELSE CAST(Avg_supplier_price_eur AS VARCHAR) END)) AS pairs
      FROM stock_history GROUP BY ALL)
SELECT t.source_table, t.rows, t.rows - t.distinct_rows AS exact_repeats, coalesce(c.conflicts, 0) AS conflicting_keys,
       t.null_dimension_rows, t.missing_quantity, t.negative_quantity, t.late_rows
FROM (SELECT source_table, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
             CAST(coalesce(sum(n) FILTER (WHERE tyre_brand IS NULL OR tyre_season_french IS NULL OR tyre_fullsize IS NULL), 0) AS BIGINT) AS null_dimension_rows,
             CAST(coalesce(sum(n) FILTER (WHERE Sum_stock_quantity IS NULL OR isnan(Sum_stock_quantity)), 0) AS BIGINT) AS missing_quantity,
             CAST(coalesce(sum(n) FILTER (WHERE Sum_stock_quantity < 0), 0) AS BIGINT) AS negative_quantity,
             CAST(coalesce(sum(n) FILTER (WHERE ingested_at >= CAST(date_key + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'), 0) AS BIGINT) AS late_rows
      FROM d GROUP BY 1) t
LEFT JOIN (SELECT source_table, count(*) AS conflicts FROM k WHERE pairs > 1 GROUP BY 1) c USING (source_table)
"""


def history_upsert(
    spark: SparkSession, data_dir: str, curated_root: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Merge all stock history into the curated latest-value table and return it.

    The curated table is partitioned by source table and month, under
    ``curated_root`` (by default a folder of the checkpoint root named after
    the input). Only the partitions the incoming rows touch are read and
    replaced; the merge is idempotent, so rerunning a batch after a stop
    neither loses nor doubles rows.
    """
    root = curated_root or job_folder(spark, "curated_history", input_name(data_dir))
    incoming = hist.with_month(tables.stock_history(spark, data_dir))
    batch = batch_id or uuid.uuid4().hex
    partitioned.upsert(
        spark, incoming, f"{root}/table", f"{root}/staging", batch,
        hist.CURATED_PARTITIONS, hist.merge_partitions,
    )
    return read_curated(spark, f"{root}/table")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated history table, in stored column order."""
    return spark.read.parquet(path).select(*hist.HISTORY_ROW)


LATEST_HISTORY_SQL = """
WITH c AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize,
                  CASE WHEN isnan(Sum_stock_quantity) THEN NULL ELSE Sum_stock_quantity END AS q,
                  CASE WHEN isnan(Avg_supplier_price_eur) THEN NULL ELSE Avg_supplier_price_eur END AS pr,
                  ingested_at FROM stock_history),
r AS (SELECT *, row_number() OVER (PARTITION BY source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize
                                   ORDER BY ingested_at DESC, q DESC NULLS LAST, pr DESC NULLS LAST) AS rn FROM c)
SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, q AS Sum_stock_quantity,
       pr AS Avg_supplier_price_eur, ingested_at
FROM r WHERE rn = 1
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from every product series of every history table, and how long it has been silent."""
    return hist.series_gaps(tables.stock_history(spark, data_dir))


SERIES_GAPS_SQL = """
WITH s AS (SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, list_sort(list(DISTINCT CAST(date_key AS DATE))) AS days
           FROM stock_history WHERE date_key IS NOT NULL GROUP BY ALL)
SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, days[1] AS first_day, days[-1] AS last_day,
       CAST(days[-1] - days[1] + 1 - len(days) AS BIGINT) AS missing_days,
       CAST(coalesce(list_max([days[i + 1] - days[i] - 1 FOR i IN range(1, len(days))]), 0) AS BIGINT) AS longest_gap,
       CAST((SELECT max(CAST(date_key AS DATE)) FROM stock_history) - days[-1] AS BIGINT) AS silent_days
FROM s
"""


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value the stock history ever held, to see what was known when a forecast was made."""
    return hist.versions(tables.stock_history(spark, data_dir))


HISTORY_VERSIONS_SQL = """
WITH c AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, ingested_at,
                  CASE WHEN isnan(Sum_stock_quantity) THEN NULL ELSE Sum_stock_quantity END AS q,
                  CASE WHEN isnan(Avg_supplier_price_eur) THEN NULL ELSE Avg_supplier_price_eur END AS p FROM stock_history),
a AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, ingested_at
                                                 ORDER BY q DESC NULLS LAST, p DESC NULLS LAST) = 1),
b AS (SELECT *, lag(q) OVER k AS q0, lag(p) OVER k AS p0, row_number() OVER k AS n FROM a
      WINDOW k AS (PARTITION BY source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize ORDER BY ingested_at)),
v AS (SELECT * FROM b WHERE n = 1 OR q IS DISTINCT FROM q0 OR p IS DISTINCT FROM p0)
SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, q AS Sum_stock_quantity, p AS Avg_supplier_price_eur,
       ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize ORDER BY ingested_at) AS valid_to
FROM v
"""
