"""Column expressions: lineage, calendar, value rules."""

from __future__ import annotations

import datetime as dt


from tyrelens.functions import (
    date_ordinal,
    history_table_for,
    normalize_activity,
    parse_run_date,
    percentage_error,
    strip_blank,
    valid_value,
    week_label,
    week_start,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_run_date_rules(spark):
    assert one(spark, parse_run_date("v"), "pred_velt_man_20240611") == dt.date(2024, 6, 11)
    assert one(spark, parse_run_date("v"), "pred_zondo_mixte_20240230") is None
    assert one(spark, parse_run_date("v"), "pred_velt_man_2024") is None
    assert one(spark, parse_run_date("v"), "pred_velt_20240611") is None
    assert one(spark, parse_run_date("v"), "pred_velt_man") is None


def test_history_table_for(spark):
    assert one(spark, history_table_for("v"), "pred_Velt_MAN_20240611") == "fullsize_stock_hist_velt_man"


def test_week_label_and_start(spark):
    assert one(spark, week_label("v"), dt.date(2024, 12, 31), "v date") == "31/12/2024 - Semaine 1"
    assert one(spark, week_label("v"), dt.date(2024, 1, 2), "v date") == "02/01/2024 - Semaine 1"
    assert one(spark, week_label("v"), dt.date(2024, 1, 9), "v date") == "09/01/2024 - Semaine 2"
    assert one(spark, week_start("v"), dt.date(2024, 1, 7), "v date") == dt.date(2024, 1, 1)
    assert one(spark, week_start("v"), dt.date(2024, 1, 8), "v date") == dt.date(2024, 1, 8)


def test_date_ordinal(spark):
    assert one(spark, date_ordinal("v"), dt.date(2024, 1, 1), "v date") == 738886
    assert one(spark, date_ordinal("v"), dt.date(1, 1, 1), "v date") == 1


def test_activity_aliases(spark):
    cases = {
        "Manufacturing": "man", " manufacturier ": "man", "Distribution": "dis", "distributeur": "dis",
        "Mixed": "mixte", "MIX": "mixte", "": None, "unknown": None, "abc": None, None: None,
    }
    for value, expected in cases.items():
        assert one(spark, normalize_activity("v"), value) == expected, value


def test_value_rule(spark):
    good = ["Été", "Marque-1", "ARVENDIS\t", "   ", "a" * 100]
    bad = ["", "bad;drop", "abc$", "not@ok", "a" * 101, "a" * 100 + "\n", "205/55 R16", None]
    for v in good:
        assert one(spark, valid_value("v"), v) is True, v
    for v in bad:
        assert one(spark, valid_value("v"), v) is False, v
    assert one(spark, strip_blank("v"), "ARVENDIS\t") == "ARVENDIS"
    assert one(spark, strip_blank("v"), "   ") == ""


def test_percentage_error_keeps_sign(spark):
    df = spark.createDataFrame(
        [(40.0, 10.0), (10.0, -10.0), (1.0, 0.0), (None, 1.0), (float("nan"), 2.0)], "p double, a double"
    )
    got = [r[0] for r in df.select(percentage_error("p", "a")).collect()]
    assert got == [3.0, -2.0, None, None, None]


def test_text_dates_are_read_strictly(spark):
    import pytest

    from tyrelens.plans.loading import _as_date

    good = spark.createDataFrame([("2024-01-05",), (None,), ("2024-02-29 00:00:00",)], "d string")
    assert [r[0] for r in good.select(_as_date(good, "d")).collect()] == [dt.date(2024, 1, 5), None, dt.date(2024, 2, 29)]
    bad = spark.createDataFrame([("2024-02-30",)], "d string")
    with pytest.raises(Exception):
        bad.select(_as_date(bad, "d")).collect()
