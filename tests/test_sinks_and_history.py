"""CSV round trips, table replacement, snapshots and the history merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tyrelens.operators import history as hist
from tyrelens.sources import snapshots


def test_snapshots_take_newest_complete(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    assert snapshots.read_latest(spark, root) is None
    snapshots.write_version(spark.range(2), root)
    snapshots.write_version(spark.range(5), root)
    assert snapshots.read_latest(spark, root).count() == 5


def _hist_rows(spark, rows):
    schema = ("source_table string, date_key date, tyre_brand string, tyre_season_french string, tyre_fullsize string, "
              "Sum_stock_quantity double, Avg_supplier_price_eur double, ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_latest_value_merge_is_idempotent(spark):
    d, t1, t2 = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)
    rows = [
        ("h", d, "A", None, "S", 5.0, 10.0, t1), ("h", d, "A", None, "S", 7.0, None, t2),
        ("h", d, "A", None, "S", float("nan"), 11.0, t2), ("h", d, "A", None, "S", 5.0, 10.0, t1),
    ]
    incoming = _hist_rows(spark, rows)
    once = hist.merge_latest(None, incoming)
    twice = hist.merge_latest(once, incoming)
    for out in (once, twice):
        r = out.collect()
        assert len(r) == 1 and (r[0]["Sum_stock_quantity"], r[0]["Avg_supplier_price_eur"]) == (7.0, None)


def test_quality_report_counts(spark):
    d = dt.date(2024, 1, 1)
    on_time, late = dt.datetime(2024, 1, 2, 23, 59), dt.datetime(2024, 1, 3, 0, 0)
    rows = [
        ("h", d, "A", "S", "Z", 1.0, 2.0, on_time), ("h", d, "A", "S", "Z", 1.0, 2.0, on_time),
        ("h", d, "A", "S", "Z", 3.0, 2.0, late), ("h", d, None, "S", "Z", float("nan"), 2.0, on_time),
        ("h", d, "B", "S", "Z", -1.0, None, on_time),
    ]
    r = hist.quality_report(_hist_rows(spark, rows)).first()
    assert tuple(r)[1:] == (5, 1, 1, 1, 1, 1, 1)


def _curated_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*hist.HISTORY_ROW).collect())


def test_partitioned_upsert_survives_reruns(spark):
    from tyrelens.sources import partitioned

    root = tempfile.mkdtemp(prefix="curated-")
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 9)
    first = _hist_rows(spark, [
        ("h", dt.date(2024, 1, 1), "A", "S", "Z", 5.0, 1.0, t1),
        ("h", dt.date(2024, 2, 1), "A", "S", "Z", 6.0, 1.0, t1),
        ("g", None, "A", "S", "Z", 1.0, 1.0, t1),
    ])
    late = _hist_rows(spark, [("h", dt.date(2024, 1, 1), "A", "S", "Z", 9.0, 1.0, t2)])

    def run(rows, batch):
        partitioned.upsert(spark, hist.with_month(rows), f"{root}/t", f"{root}/s", batch,
                           hist.CURATED_PARTITIONS, hist.merge_partitions)

    run(first, "1")
    run(first, "1")
    assert len(_curated_rows(spark, f"{root}/t")) == 3
    run(late, "2")
    after = _curated_rows(spark, f"{root}/t")
    assert len(after) == 3 and ("h", dt.date(2024, 1, 1), "A", "S", "Z", 9.0, 1.0, t2) in after
    run(late, "2")
    assert _curated_rows(spark, f"{root}/t") == after
    # A stop between staging and swapping: batch 3 is staged but never swapped.
    # Its rerun must finish from the staged copy.
    t3 = dt.datetime(2024, 4, 1)
    later = _hist_rows(spark, [("h", dt.date(2024, 2, 1), "A", "S", "Z", 1.0, 2.0, t3)])
    touched = spark.read.parquet(f"{root}/t").where("source_table = 'h' AND month = '2024-02'")
    staged = hist.merge_partitions(touched.drop("month"), hist.with_month(later))
    staged.write.partitionBy(*hist.CURATED_PARTITIONS).parquet(f"{root}/s/batch=3")
    run(later, "3")
    final = _curated_rows(spark, f"{root}/t")
    assert len(final) == 3 and ("h", dt.date(2024, 2, 1), "A", "S", "Z", 1.0, 2.0, t3) in final


def test_stream_restart_changes_nothing(spark, sf0001):
    from tyrelens.sources import tables
    from tyrelens.streaming import jobs

    root = tempfile.mkdtemp(prefix="stream-")
    for _ in range(2):
        stream = tables.stream_table(spark, sf0001, tables.STOCK_HISTORY)
        jobs.history_upsert_stream(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    rows = spark.read.parquet(f"{root}/out/table")
    expected = hist.latest_per_key(tables.stock_history(spark, sf0001))
    assert rows.count() == expected.count()


def test_run_feed_restart_adds_no_rows(spark, sf0001):
    from tyrelens.sources import tables
    from tyrelens.streaming import jobs

    root = tempfile.mkdtemp(prefix="runs-")
    for _ in range(2):
        stream = tables.stream_table(spark, sf0001, tables.FORECAST_ROWS)
        jobs.forecast_run_stream(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    assert jobs.read_run_table(spark, f"{root}/out").count() == tables.forecast_rows(spark, sf0001).count()


def test_run_ingest_reruns_and_increments(spark, sf0001):
    from tyrelens.plans import streams
    from tyrelens.sources import tables

    target = tempfile.mkdtemp(prefix="ingest-") + "/runs"
    n = tables.forecast_rows(spark, sf0001).count()
    assert streams.forecast_run_ingest(spark, sf0001, target).count() == n
    assert streams.forecast_run_ingest(spark, sf0001, target).count() == n
    assert streams.forecast_run_ingest(spark, sf0001, target, only_new_runs=True).count() == n


def test_reused_batch_id_merges_new_rows(spark):
    from tyrelens.sources import partitioned

    root = tempfile.mkdtemp(prefix="curated-")
    t1 = dt.datetime(2024, 1, 2)
    for size in ("Y", "Z"):
        rows = _hist_rows(spark, [("h", dt.date(2024, 1, 1), "A", "S", size, 5.0, 1.0, t1)])
        partitioned.upsert(spark, hist.with_month(rows), f"{root}/t", f"{root}/s", "0",
                           hist.CURATED_PARTITIONS, hist.merge_partitions)
    assert len(_curated_rows(spark, f"{root}/t")) == 2
    assert partitioned.unfinished_swaps(spark, f"{root}/s") == []


def test_late_table_of_a_known_run_date_is_ingested(spark, sf0001):
    from pyspark.sql import functions as F

    from tyrelens.plans import streams
    from tyrelens.sources import tables

    base = tempfile.mkdtemp(prefix="ingest-")
    rows = tables.forecast_rows(spark, sf0001)
    dated = [r[0] for r in rows.select("source_table").distinct().collect() if r[0].endswith("_20240604")]
    rows.where(F.col("source_table") != dated[0]).write.parquet(f"{base}/early/forecast_rows.parquet")
    streams.forecast_run_ingest(spark, f"{base}/early", f"{base}/runs")
    assert streams.forecast_run_ingest(spark, sf0001, f"{base}/runs", only_new_runs=True).count() == rows.count()
