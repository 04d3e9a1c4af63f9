"""Stock-outs, warnings, urgent orders, value versions and accuracy windows, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tyrelens.operators import history, stockouts

D = dt.date
HISTORY = "source_table string, date_key date, tyre_brand string, tyre_season_french string, tyre_fullsize string, Sum_stock_quantity double, Avg_supplier_price_eur double, ingested_at timestamp"
FORECASTS = "source_table string, date_key date, tyre_brand string, tyre_season_french string, tyre_fullsize string, stock_prediction double, main_rupture_date date"


def stock(spark, *rows, table="fullsize_stock_hist_velt_man"):
    """Rows of one series: (day, quantity)."""
    return spark.createDataFrame([(table, day, "B", None, "S", quantity, 1.0, None) for day, quantity in rows], HISTORY)


def run(spark, *rows):
    """Forecast rows of the same series: (run name, day, prediction, stock-out date)."""
    return spark.createDataFrame([(name, day, "B", None, "S", prediction, rupture) for name, day, prediction, rupture in rows], FORECASTS)


def test_days_without_quantity_do_not_end_a_stockout(spark):
    days = [(D(2024, 3, 1), 5.0), (D(2024, 3, 2), 0.0), (D(2024, 3, 3), None), (D(2024, 3, 4), float("nan")), (D(2024, 3, 7), -1.0), (D(2024, 3, 7), 4.0), (D(2024, 3, 8), 2.0), (D(2024, 3, 9), 0.0), (None, 3.0)]
    found = [(r["first_day"], r["last_day"]) for r in stockouts.stockouts(stock(spark, *days, *days)).collect()]
    assert sorted(found) == [(D(2024, 3, 2), D(2024, 3, 7)), (D(2024, 3, 9), D(2024, 3, 9))]


def test_runs_warn_up_to_thirty_days_ahead(spark):
    days = stock(spark, (D(2024, 3, 31), 0.0), (D(2024, 4, 2), 0.0), (D(2024, 5, 20), 0.0))
    days = days.unionAll(stock(spark, (D(2024, 4, 10), 3.0)))
    forecasts = run(
        spark,
        ("pred_velt_man_20240229", None, 1.0, D(2024, 3, 31)),  # 31 days before
        ("pred_velt_man_20240301", None, 1.0, D(2024, 4, 1)),  # 30 days before, within the stock-out
        ("pred_velt_man_20240301", None, 1.0, D(2024, 3, 31)),  # the same run again
        ("pred_velt_man_20240312", None, 1.0, D(2024, 3, 30)),  # expects it too early
        ("pred_velt_man_20240326", None, 1.0, D(2024, 4, 2)),
        ("pred_velt_man_20240331", None, 1.0, D(2024, 3, 31)),  # not before
        ("pred_velt_man_20240230", None, 1.0, D(2024, 3, 31)),  # no such day
        ("pred_velt_man", None, 1.0, D(2024, 3, 31)),
        ("pred_velt_dis_20240312", None, 1.0, D(2024, 3, 31)),  # another table's
    )
    found = {r["first_day"]: (r["runs"], r["warnings"], r["lead_days"]) for r in stockouts.stockout_warnings(days, forecasts.unionAll(forecasts)).collect()}
    assert found == {D(2024, 3, 31): (3, 2, 30), D(2024, 5, 20): (0, 0, None)}


def test_one_open_version_per_key(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 9)]
    rows = [(1.0, 9.0, at[0]), (1.0, 9.0, at[1]), (float("nan"), 9.0, at[2]), (None, 9.0, at[3]), (2.0, None, at[4]), (3.0, 1.0, at[4]), (1.0, 9.0, at[5])]
    table = spark.createDataFrame([("t", None, None, "s", "z", q, p, t) for q, p, t in rows + rows], HISTORY)
    found = history.versions(table.repartition(3)).orderBy("valid_from").collect()
    assert [(r["Sum_stock_quantity"], r["Avg_supplier_price_eur"], r["valid_from"], r["valid_to"]) for r in found] == [
        (1.0, 9.0, at[0], at[2]), (None, 9.0, at[2], at[4]), (3.0, 1.0, at[4], at[5]), (1.0, 9.0, at[5], None)
    ]


def test_urgent_orders_fall_before_the_next_run(spark):
    rows = [("pred_velt_man_20240402", "due", D(2024, 4, 8)), ("pred_velt_man_20240402", "later", D(2024, 4, 9)), ("pred_velt_man_20240402", "late", D(2024, 3, 1)), ("pred_velt_man", "undated", D(2024, 4, 2)), ("pred_velt_man_20240402", "none", None)]
    table = spark.createDataFrame(rows + rows, "source_table string, tyre_brand string, last_safe_order_date date")
    table = table.selectExpr("*", "null as tyre_season_french", "'S' as tyre_fullsize", "date'2024-04-05' as optimal_order_date", "date(null) as main_rupture_date", "double('NaN') as recommended_volume")
    found = {r["tyre_brand"]: r["recommended_volume"] for r in stockouts.urgent_orders(table).collect()}
    assert found == {"due": None, "late": None}
