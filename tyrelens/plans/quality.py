"""Jobs that check and mend the tables before others use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators import acceptance
from tyrelens.operators import spellings as sp
from tyrelens.session import fresh_folder
from tyrelens.sources import tables


def run_acceptance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counts of what is wrong with each forecast table.

    Rows that must not be used go to ``output_dir`` (by default a new job
    folder), with their reasons.
    """
    forecasts = tables.forecast_rows(spark, data_dir)
    acceptance.rejected_rows(forecasts).write.parquet(output_dir or fresh_folder(spark, "rejected_forecasts"))
    return acceptance.run_acceptance(forecasts)


RUN_ACCEPTANCE_SQL = """
WITH t AS (SELECT source_table, regexp_replace(source_table, '[^_]*$', '') AS family,
                  CASE WHEN len(string_split(source_table, '_')) >= 4 AND regexp_full_match(split_part(source_table, '_', -1), '[0-9]{8}')
                       THEN CAST(try_strptime(split_part(source_table, '_', -1), '%Y%m%d') AS DATE) END AS run
           FROM (SELECT DISTINCT source_table FROM forecast_rows)),
v AS (SELECT source_table, lag(source_table) OVER (PARTITION BY family ORDER BY run) AS previous FROM t WHERE run IS NOT NULL),
d AS (SELECT *, count(*) AS n FROM forecast_rows GROUP BY ALL),
k AS (SELECT source_table, date_key, tyre_brand, tyre_season_french, tyre_fullsize, sum(n) AS n, count(*) AS variants,
             sum(n) FILTER (WHERE stock_prediction IS NULL OR isnan(stock_prediction)) AS missing,
             sum(n) FILTER (WHERE (ic_stock_minus > ic_stock_plus AND NOT isnan(ic_stock_minus) AND NOT isnan(ic_stock_plus))
                               OR (ic_price_minus > ic_price_plus AND NOT isnan(ic_price_minus) AND NOT isnan(ic_price_plus))) AS reversed_rows
      FROM d GROUP BY ALL),
p AS (SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize, count(DISTINCT date_key) AS days FROM k GROUP BY ALL),
l AS (SELECT v.source_table, count(*) AS lost FROM v JOIN p o ON o.source_table = v.previous
      WHERE NOT EXISTS (SELECT 1 FROM p n WHERE n.source_table = v.source_table AND n.tyre_brand IS NOT DISTINCT FROM o.tyre_brand
                        AND n.tyre_season_french IS NOT DISTINCT FROM o.tyre_season_french AND n.tyre_fullsize IS NOT DISTINCT FROM o.tyre_fullsize)
      GROUP BY 1)
SELECT k.source_table, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - variants) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE variants > 1) AS conflicting_keys, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing_predictions,
       CAST(coalesce(sum(reversed_rows), 0) AS BIGINT) AS reversed_bands,
       (SELECT count(*) FROM p WHERE p.source_table = k.source_table AND days < 30) AS short_products,
       CASE WHEN any_value(v.previous) IS NOT NULL THEN coalesce(any_value(l.lost), 0) END AS lost_products
FROM k LEFT JOIN v ON v.source_table = k.source_table LEFT JOIN l ON l.source_table = k.source_table GROUP BY 1
"""


def harmonised_dimensions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every brand, season and size as spelled in the tables, with its commonest spelling.

    History and forecasts are written with the commonest spellings under
    ``output_dir`` (by default a new job folder), in folders named as the tables.
    """
    out = output_dir or fresh_folder(spark, "harmonised")
    stored = {tables.STOCK_HISTORY: tables.stock_history(spark, data_dir), tables.FORECAST_ROWS: tables.forecast_rows(spark, data_dir)}
    # Written once, since the report and both tables need it.
    sp.spellings(*stored.values()).write.parquet(f"{out}/spellings")
    found = spark.read.parquet(f"{out}/spellings")
    for name, table in stored.items():
        sp.harmonise(table, found).write.parquet(tables.table_path(out, name))
    return found


SPELLINGS_SQL = r"""
WITH r AS (SELECT tyre_brand, tyre_season_french, tyre_fullsize FROM stock_history
           UNION ALL SELECT tyre_brand, tyre_season_french, tyre_fullsize FROM forecast_rows),
v AS (SELECT 'tyre_brand' AS dimension, tyre_brand AS value FROM r UNION ALL SELECT 'tyre_season_french', tyre_season_french FROM r
      UNION ALL SELECT 'tyre_fullsize', tyre_fullsize FROM r),
c AS (SELECT dimension, value, count(*) AS rows,
             lower(strip_accents(regexp_replace(value, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'))) AS same
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, value, rows, count(*) OVER (PARTITION BY dimension, same) AS spellings,
       first_value(value) OVER (PARTITION BY dimension, same ORDER BY rows DESC, value) AS canonical
FROM c
"""
