"""Streams and merges go on when new files land in a table they have read before."""

from __future__ import annotations

import datetime as dt

import pytest

from tyrelens.plans import history, streams
from tyrelens.sources import tables

LANDED = dt.datetime(2024, 6, 1, 8)


def stock(spark, day, quantity, landed=LANDED, brand="B"):
    row = ("fullsize_stock_hist_velt_man", day, brand, "Ete", "S", quantity, 50.0, landed)
    return spark.createDataFrame([row], tables.SCHEMAS[tables.STOCK_HISTORY])


@pytest.mark.parametrize("job", [history.history_upsert, streams.history_stream_upsert])
def test_merged_history_grows_with_its_input(spark, tmp_path, job):
    path = f"{tmp_path}/stock_history.parquet"
    stock(spark, dt.date(2024, 5, 1), 3.0).unionAll(stock(spark, dt.date(2024, 4, 1), 4.0)).write.parquet(path)
    assert job(spark, str(tmp_path)).count() == 2
    later = LANDED + dt.timedelta(days=1)
    stock(spark, dt.date(2024, 5, 1), 7.0, later).unionAll(stock(spark, dt.date(2024, 5, 1), 1.0, later, "C")).write.mode("append").parquet(path)
    for _ in range(2):
        found = {(r["date_key"].month, r["tyre_brand"]): r["Sum_stock_quantity"] for r in job(spark, str(tmp_path)).collect()}
        assert found == {(4, "B"): 4.0, (5, "B"): 7.0, (5, "C"): 1.0}


def test_stockout_weeks_unite_days_of_later_files(spark, tmp_path):
    path = f"{tmp_path}/stock_history.parquet"
    stock(spark, dt.date(2024, 5, 1), 3.0).write.parquet(path)
    assert streams.stockout_event_stream(spark, str(tmp_path)).count() == 0
    for days, day in enumerate((dt.date(2024, 5, 2), dt.date(2024, 5, 3), dt.date(2024, 4, 30)), 1):
        stock(spark, day, 0.0).unionAll(stock(spark, day, 0.0)).write.mode("append").parquet(path)
        found = streams.stockout_event_stream(spark, str(tmp_path)).collect()
        assert [(r["week"], r["zero_days"]) for r in found] == [(dt.date(2024, 4, 29), days)]


def test_a_stream_reads_only_new_texts(spark, tmp_path):
    # Addresses made up for the test.
    path = f"{tmp_path}/search_texts.parquet"
    for number in (1, 2):
        row = (number, "email", "fr", f"a{number}@x.example", LANDED)
        spark.createDataFrame([row], tables.SCHEMAS[tables.SEARCH_TEXTS]).write.mode("append").parquet(path)
        found = streams.entity_search_stream(spark, str(tmp_path)).collect()
        assert sorted(r["token"] for r in found) == [f"a{i}@x.example" for i in range(1, number + 1)]


def test_a_forecast_stream_appends_new_runs(spark, tmp_path):
    path, schema = f"{tmp_path}/forecast_rows.parquet", tables.SCHEMAS[tables.FORECAST_ROWS]
    empty = spark.createDataFrame([], schema)
    for number in (1, 2):
        row = [f"pred_velt_man_2024060{number}", dt.date(2024, 6, 10)] + [None] * (len(empty.columns) - 2)
        spark.createDataFrame([tuple(row)], schema).write.mode("append").parquet(path)
        assert streams.forecast_run_stream(spark, str(tmp_path)).count() == number
