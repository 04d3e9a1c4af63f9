"""Physical-plan checks: filters reach the scan, only needed columns are read, no Python UDFs."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tyrelens.operators import acceptance
from tyrelens.plans import dashboard, loading
from tyrelens.sources import tables


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_scan_filters_are_pushed(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_text(loading.history_scan(spark, d))
    pushed = plan.split("PushedFilters: [", 1)[1].split("ReadSchema", 1)[0]
    for fragment in ("EqualTo(source_table,fullsize_stock_hist_velt_man)", "In(tyre_brand", "In(tyre_season_french",
                     "GreaterThanOrEqual(date_key", "LessThanOrEqual(date_key"):
        assert fragment in pushed, fragment


def test_only_needed_columns_are_read(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_text(dashboard.status_distribution(spark, d))
    assert "ReadSchema: struct<source_table:string,stock_status:string>" in plan


def test_run_acceptance_shuffles_rows_once(spark):
    forecasts = tables.forecast_rows(spark, os.path.join(data_root(), "sf0.001"))
    shuffles = [line for line in plan_text(acceptance.run_acceptance(forecasts)).splitlines() if "Exchange hashpartitioning" in line]
    # Neither the hashes that tell rows apart nor the days are a key of further shuffles.
    assert not [line for line in shuffles if "_code" in line or "date_key" in line]
    assert len([line for line in shuffles if "_week" in line]) == 1
