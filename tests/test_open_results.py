"""Jobs whose rows are partly open, checked against what is fixed: counts, bounds, membership."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tests.conftest import data_root
from tyrelens.plans import dashboard, runs


def _sql(d, query):
    con = duckdb.connect()
    for t in ("stock_history", "forecast_rows", "warehouse_columns"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con.execute(query).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_health_counts_and_columns(spark, folder):
    d = os.path.join(data_root(), folder)
    counts = dict(_sql(d, "SELECT source_table, count(*) FROM (SELECT source_table FROM stock_history "
                          "UNION ALL SELECT source_table FROM forecast_rows) GROUP BY 1"))
    columns = {t: list(c) for t, c in _sql(d, "SELECT table_name, list(column_name ORDER BY ordinal_position) "
                                              "FROM warehouse_columns GROUP BY 1")}
    got = {r["table_name"]: r for r in runs.table_health(spark, d).collect()}
    assert set(got) == set(columns)
    for name, r in got.items():
        assert list(r["columns"]) == columns[name]
        assert r["sample_rows"] == min(5, counts.get(name, 0)) == len(r["sample"])
        assert r["error"] is None
        assert all(json.loads(s)["source_table"] == name for s in r["sample"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_estimate_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = dict(_sql(d, "SELECT source_table, count(DISTINCT (tyre_brand, tyre_season_french, tyre_fullsize)) FROM ("
                         "SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize FROM stock_history UNION ALL "
                         "SELECT source_table, tyre_brand, tyre_season_french, tyre_fullsize FROM forecast_rows) GROUP BY 1"))
    got = {r["source_table"]: r["series_estimate"] for r in runs.distinct_series_estimate(spark, d).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_rows_exist_and_count(spark, folder):
    d = os.path.join(data_root(), folder)
    counts = dict(_sql(d, "SELECT source_table, count(*) FROM forecast_rows GROUP BY 1"))
    rows = dashboard.preview(spark, d)
    per_table = {r["source_table"]: r["count"] for r in rows.groupBy("source_table").count().collect()}
    assert per_table == {t: min(5, n) for t, n in counts.items()}
    source = spark.read.parquet(f"{d}/forecast_rows.parquet")
    assert rows.exceptAll(source).count() == 0
