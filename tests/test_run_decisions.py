"""Checks of forecast runs, purchase plans, changed stock-outs, spellings and forecast skill, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tyrelens.operators import acceptance, purchasing, spellings, stockouts
from tyrelens.plans import quality
from tyrelens.sources import tables

D = dt.date
NAN = float("nan")
FORECAST_SCHEMA = tables.SCHEMAS[tables.FORECAST_ROWS]
RUN = "pred_velt_man_20240305"


def forecasts(spark, *rows):
    """Forecast rows from dictionaries; columns not named are null."""
    columns = [part.split()[0] for part in FORECAST_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(({"source_table": RUN} | row).get(c) for c in columns) for row in rows], FORECAST_SCHEMA)


def offer(brand, day, price, volume, safe=None):
    return {"tyre_brand": brand, "date_key": day, "price_prediction": price, "recommended_volume": volume, "last_safe_order_date": safe}


def test_the_cheapest_day_in_time_is_taken(spark):
    rows = [
        offer("in time", D(2024, 3, 6), 9.0, 5.0),
        offer("in time", D(2024, 3, 8), 7.0, 5.0, D(2024, 3, 9)),
        offer("in time", D(2024, 3, 9), 7.0, 8.0),  # as cheap, but later
        offer("in time", D(2024, 3, 8), 7.0, 6.0),  # as cheap and as early, but more
        offer("in time", D(2024, 3, 10), 1.0, 5.0, D(2024, 4, 1)),  # after the deadline
        offer("late", D(2024, 3, 12), 1.0, 5.0, D(2024, 3, 9)),
        offer("late", D(2024, 3, 11), 3.0, 5.0),
        offer(None, D(2024, 3, 20), 2.0, 4.0),  # without a deadline
        offer("no offer", D(2024, 3, 6), 9.0, 0.0),
        offer("no offer", D(2024, 3, 7), NAN, 5.0),
        offer("no offer", D(2024, 3, 7), 5.0, NAN),
        offer("no offer", None, 5.0, 5.0),
    ]
    plan = {r["tyre_brand"]: tuple(r)[4:] for r in purchasing.purchase_plan(forecasts(spark, *rows, *rows)).collect()}
    assert plan == {
        "in time": (D(2024, 3, 9), D(2024, 3, 8), False, 7.0, 6.0, 42.0),
        "late": (D(2024, 3, 9), D(2024, 3, 11), True, 3.0, 5.0, 15.0),
        None: (None, D(2024, 3, 20), False, 2.0, 4.0, 8.0),
    }


def test_changed_stockouts(spark):
    def row(run, brand, stockout):
        return {"source_table": run, "tyre_brand": brand, "main_rupture_date": stockout}

    first, second, third = "pred_velt_man_20240305", "pred_VELT_man_20240312", "pred_velt_man_20240326"
    rows = [
        row(first, "same", D(2024, 4, 1)), row(second, "same", D(2024, 4, 1)), row(second, "same", D(2024, 4, 9)),
        row(first, "moved", D(2024, 4, 1)), row(second, "moved", D(2024, 4, 2)), row(third, "moved", D(2024, 4, 2)),
        row(first, "gone", D(2024, 4, 1)), row(first, "never", None),
        row(second, None, D(2024, 4, 5)), row(third, None, None), row(third, "same", D(2024, 4, 1)),
        row("pred_velt_dis_20240312", "other", D(2024, 4, 1)), row("pred_velt_man", "undated", D(2024, 4, 1)),
    ]
    found = stockouts.stockout_changes(forecasts(spark, *rows, *rows)).collect()
    assert {(r["run_date"], r["tyre_brand"]): tuple(r)[6:] for r in found} == {
        (D(2024, 3, 12), "moved"): (D(2024, 3, 5), D(2024, 4, 1), D(2024, 4, 2), True),
        (D(2024, 3, 12), "gone"): (D(2024, 3, 5), D(2024, 4, 1), None, False),
        (D(2024, 3, 12), None): (D(2024, 3, 5), None, D(2024, 4, 5), True),
        (D(2024, 3, 26), None): (D(2024, 3, 12), D(2024, 4, 5), None, True),
    }
    assert len(found) == 4


def test_run_acceptance_counts(spark):
    day = {"tyre_brand": "A", "date_key": D(2024, 3, 6), "stock_prediction": 1.0}
    rows = [
        day | {"price_prediction": NAN}, day | {"price_prediction": NAN},  # a repeat, though NaN
        day | {"ic_stock_plus": 2.0}, day | {"ic_price_plus": 2.0},  # the same values in other columns
        day | {"date_key": None, "stock_prediction": NAN, "ic_stock_minus": 3.0, "ic_stock_plus": 2.0},
        day | {"date_key": None, "stock_prediction": NAN, "ic_stock_minus": 3.0, "ic_stock_plus": 2.0},
        day | {"tyre_brand": "B", "ic_price_minus": NAN, "ic_price_plus": 2.0},
        *[day | {"tyre_brand": "C", "date_key": D(2024, 3, 6) + dt.timedelta(days=i)} for i in range(30)],
        *[day | {"source_table": "pred_velt_man_20240312", "tyre_brand": brand} for brand in ("B", "D", None)],
        day | {"source_table": "pred_velt_man_20240319", "tyre_brand": "A"},
        day | {"source_table": "pred_VELT_man_20240319", "tyre_brand": "A"},
        day | {"source_table": "pred_velt_man", "tyre_brand": "A"},
    ]
    table = forecasts(spark, *rows)
    assert {r["source_table"]: tuple(r)[1:] for r in acceptance.run_acceptance(table).collect()} == {
        "pred_velt_man_20240305": (37, 2, 1, 2, 2, 2, None),
        "pred_velt_man_20240312": (3, 0, 0, 0, 0, 3, 2),
        "pred_velt_man_20240319": (1, 0, 0, 0, 0, 1, 3),
        "pred_VELT_man_20240319": (1, 0, 0, 0, 0, 1, None),
        "pred_velt_man": (1, 0, 0, 0, 0, 1, None),
    }
    assert [r["reasons"] for r in acceptance.rejected_rows(table).collect()] == [["missing prediction", "reversed band"]] * 2
    assert acceptance.run_acceptance(table.limit(0)).count() == 0


def test_repeats_and_conflicts_of_one_day_are_counted_apart(spark):
    one, two, three = ({"date_key": D(2024, 3, 10), "stock_prediction": value} for value in (1.0, 2.0, 3.0))
    undated = {"stock_prediction": 1.0}
    rows = [one, one, one, two, two, three, undated, undated, undated | {"stock_prediction": 2.0}, one | {"date_key": D(2024, 3, 11)}]
    found = acceptance.run_acceptance(forecasts(spark, *rows)).collect()
    assert [tuple(r)[1:] for r in found] == [(10, 4, 2, 0, 0, 1, None)]


@pytest.mark.parametrize("text, folded", [("Été", "ete"), ("ÉTE", "ete"), ("İ", "i"), ("4 Saisons", "4 saisons"), ("Ａ", "ａ"), ("", "")])
def test_fold(text, folded):
    assert spellings.fold(text) == folded


def test_one_spelling_per_thing(spark):
    values = ["ETE"] * 2 + ["Été", "Ete ", "Hiver", "hiver", "Toutes saisons", None]
    table = spark.createDataFrame([(i, v, "B", "b" if i else None) for i, v in enumerate(values)], "id int, tyre_season_french string, tyre_brand string, tyre_fullsize string")
    found = spellings.spellings(table.where("id < 4"), table.where("id >= 4"))
    seasons = {r["value"]: tuple(r)[2:] for r in found.where("dimension = 'tyre_season_french'").collect()}
    assert seasons == {
        "ETE": (2, 3, "ETE"), "Été": (1, 3, "ETE"), "Ete ": (1, 3, "ETE"),
        "Hiver": (1, 2, "Hiver"), "hiver": (1, 2, "Hiver"), "Toutes saisons": (1, 1, "Toutes saisons"),
    }
    # The brand 'B' and the size 'b' are different dimensions.
    assert {r["canonical"] for r in found.where("dimension <> 'tyre_season_french'").collect()} == {"B", "b"}
    mended = spellings.harmonise(table, found)
    assert mended.columns == table.columns
    assert [tuple(r) for r in mended.orderBy("id").collect()] == [
        (i, v, "B", "b" if i else None) for i, v in enumerate(["ETE"] * 4 + ["Hiver"] * 2 + ["Toutes saisons", None])
    ]


def test_both_tables_are_written_whole(spark, odd, tmp_path):
    found = quality.harmonised_dimensions(spark, odd, str(tmp_path / "out"))
    assert found.where("value <> canonical").count() > 0
    for name in (tables.STOCK_HISTORY, tables.FORECAST_ROWS):
        before, after = tables.read_table(spark, odd, name), tables.read_table(spark, str(tmp_path / "out"), name)
        others = [c for c in before.columns if c not in ("tyre_brand", "tyre_season_french", "tyre_fullsize")]
        assert before.select(others).exceptAll(after.select(others)).count() == 0
        assert before.count() == after.count()
