"""Dashboard reports: sums, missing values, ranks, previews and pages."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tyrelens.operators import reports

D = dt.date(2024, 1, 1)


def test_brand_totals_with_and_without_bands(spark):
    df = spark.createDataFrame([("t", D, "A", 1.0), ("t", D, "A", 2.0)], "source_table string, date_key date, tyre_brand string, stock_prediction double")
    out = reports.brand_forecast_totals(df).collect()
    assert len(out[0]) == 4 and out[0]["stock_prediction"] == 3.0
    df = spark.createDataFrame(
        [("t", D, "A", 1.0, 1.1, 0.9), ("t", D, "A", 2.0, 2.1, 1.9)],
        "source_table string, date_key date, tyre_brand string, stock_prediction double, ic_stock_plus double, ic_stock_minus double",
    )
    r = reports.brand_forecast_totals(df).first()
    assert (r["ic_stock_plus"], r["ic_stock_minus"]) == (pytest.approx(3.2), pytest.approx(2.8))


def test_null_keys_dropped_and_missing_sums_zero(spark):
    df = spark.createDataFrame(
        [("t", D, None, 1.0, 0.5), ("t", D, "B", None, float("nan")), ("t", D, "B", float("nan"), None)],
        "source_table string, date_key date, tyre_brand string, stock_prediction double, criticality_score double",
    )
    totals = reports.brand_forecast_totals(df, with_bands=False).collect()
    assert [(r["tyre_brand"], r["stock_prediction"]) for r in totals] == [("B", 0.0)]
    crit = reports.brand_criticality(df).collect()
    assert [(r["tyre_brand"], r["criticality_score"]) for r in crit] == [("B", None)]


def test_status_counters_and_kpis(spark):
    df = spark.createDataFrame(
        [("t", "OK", None, 0.5), ("t", "ok", dt.date(2023, 1, 1), None), ("t", "CRITIQUE", dt.date(2024, 5, 1), 1.0),
         ("t", " Critique", None, float("nan")), ("u", None, None, None)],
        "source_table string, stock_status string, main_rupture_date date, criticality_score double",
    )
    c = {r["source_table"]: (r["ok"], r["rupture"], r["critique"]) for r in reports.status_counters(df).collect()}
    assert c == {"t": (1, 0, 1), "u": (0, 0, 0)}
    k = {r["source_table"]: tuple(r)[1:] for r in reports.executive_kpis(df).collect()}
    assert k["t"] == (1, dt.date(2023, 1, 1), pytest.approx(0.75)) and k["u"] == (0, None, None)


def test_executive_kpis_on_history_columns(spark):
    df = spark.createDataFrame([("h", 1.0)], "source_table string, Sum_stock_quantity double")
    assert tuple(reports.executive_kpis(df).first()) == ("h", 0, None, None)


def test_rank_ties_and_nulls(spark):
    rows = [("t", v) for v in (5.0, 9.0, 5.0, None, 1.0, float("nan"))] + [("u", 2.0)]
    df = spark.createDataFrame(rows, "source_table string, recommended_volume double").selectExpr(
        "source_table", "'B' AS tyre_brand", "'S' AS tyre_fullsize", "recommended_volume"
    )
    got = sorted(
        ((r["source_table"], r["recommended_volume"], r["rank"]) for r in reports.purchase_recommendations(df).collect()),
        key=lambda x: (x[0], x[2]),
    )
    assert got == [("t", 9.0, 1), ("t", 5.0, 2), ("t", 5.0, 2), ("t", 1.0, 4), ("t", None, 5), ("t", None, 5), ("u", 2.0, 1)]


def test_preview_counts(spark):
    df = spark.createDataFrame([("t", i) for i in range(12)] + [("u", 1)], "source_table string, x int")
    got = {r["source_table"]: r["count"] for r in reports.preview(df, 5).groupBy("source_table").count().collect()}
    assert got == {"t": 5, "u": 1}


def test_preview_sorts_only_the_rows_it_picks(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("concat('t', id % 3) AS source_table", "id AS x")
    preview = reports.preview(df, 5)
    plan = preview._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("MapInArrow"):]
    assert "Sort" not in below and "Exchange" not in below
    rows = preview.collect()
    assert len({r["x"] for r in rows}) == 15 and all(r["source_table"] == f"t{r['x'] % 3}" for r in rows)


@pytest.mark.parametrize("n, pages, last_rows", [(10_000, 1, 10_000), (10_001, 11, 1)])
def test_pagination_threshold(spark, n, pages, last_rows):
    df = spark.range(n).selectExpr("id AS v")
    page = pages if pages > 1 else 1
    out = reports.paginate(df, ["v"], page=page)
    rows = out.collect()
    assert len(rows) == last_rows
    assert {r["page_count"] for r in rows} == {pages}
    assert rows[-1]["row_number"] == n


def test_volatility_top_pair_tie_goes_to_smallest(spark):
    df = spark.createDataFrame(
        [("t", "B", "LOW", None, None), ("t", "A", "HIGH", "SPIKE", "NONE"), ("t", "A", "HIGH", None, None), ("t", "B", "LOW", "NONE", "NONE")],
        "source_table string, volatility_type string, volatility_status string, anomaly_alert string, supply_chain_alert string",
    )
    r = reports.volatility_risk_report(df).first()
    assert (r["rows"], r["alert_rows"], r["top_volatility_type"], r["top_volatility_status"]) == (4, 1, "A", "HIGH")


def test_a_late_page_reads_only_its_parts(spark, tmp_path):
    rows = [(i % 50, None if i % 7 == 0 else i) for i in range(2000)]
    stored = reports.store_in_order(spark.createDataFrame(rows, "a int, b int").repartition(8), ["a", "b"], str(tmp_path / "pages"), 6)
    assert stored.select("_part").distinct().count() > 1
    expected = sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1] or 0))
    for page in (1, 7, 20):
        found = reports.read_page(stored, ["a", "b"], page, 100, 20)
        assert [(r["a"], r["b"]) for r in found.orderBy("row_number").collect()] == expected[100 * page - 100 : 100 * page]
        assert [r["row_number"] for r in found.orderBy("row_number").collect()] == list(range(100 * page - 99, 100 * page + 1))
        # A filter on the column that the files are partitioned by skips the other parts' files.
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        parts = re.search(r"_part#\d+ (?:IN \(([\d,]+)\)|= (\d+))", plan)
        assert len((parts[1] or parts[2]).split(",")) <= 2
