"""Platform, activity and run date, parsed from warehouse table names.

Tables are named ``fullsize_stock_hist_<platform>_<activity>`` (history),
``pred_<platform>_<activity>`` (current forecast) and
``pred_<platform>_<activity>_<YYYYMMDD>`` (a weekly forecast run, dated by the
Tuesday it was made).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrelens.schema import HISTORY_PREFIX, PREDICTION_PREFIX


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_parts(name: Column | str) -> Column:
    """The name split on ``_``."""
    return F.split(_c(name), "_", -1)


def name_part(name: Column | str, index: int) -> Column:
    """The 1-based ``index``-th ``_``-separated part, or null if there is none."""
    return F.try_element_at(name_parts(name), F.lit(index))


def parse_run_date(name: Column | str) -> Column:
    """Run date of a dated forecast table.

    The last part read as ``YYYYMMDD`` when the name has at least four parts
    and that part is a real calendar date; otherwise null (so ``..._20240230``
    and ``pred_velt_man_2024`` have none).
    """
    parts = name_parts(name)
    last = F.element_at(parts, -1)
    return F.when(
        (F.size(parts) >= 4) & last.rlike(r"^[0-9]{8}$"),
        F.try_to_date(last, "yyyyMMdd"),
    )


def prediction_platform(name: Column | str) -> Column:
    """Second part of a forecast table name, lower-cased."""
    return F.lower(name_part(name, 2))


def prediction_activity(name: Column | str) -> Column:
    """Third part of a forecast table name, lower-cased."""
    return F.lower(name_part(name, 3))


def history_table_for(name: Column | str) -> Column:
    """The history table a forecast table is scored against.

    ``fullsize_stock_hist_<p>_<a>`` where p and a are the lower-cased second
    and third parts of the forecast table's name; null if it has fewer parts.
    """
    return F.concat(
        F.lit(HISTORY_PREFIX),
        prediction_platform(name),
        F.lit("_"),
        prediction_activity(name),
    )


def table_family(name: Column | str) -> Column:
    """``history`` or ``prediction`` from the name prefix, else null."""
    n = _c(name)
    return F.when(n.startswith(HISTORY_PREFIX), F.lit("history")).when(
        n.startswith(PREDICTION_PREFIX), F.lit("prediction")
    )


def name_rest(name: Column | str) -> Column:
    """The name without its family prefix (null for names of no family)."""
    n = _c(name)
    return F.when(n.startswith(HISTORY_PREFIX), F.substring(n, len(HISTORY_PREFIX) + 1, 1 << 20)).when(
        n.startswith(PREDICTION_PREFIX), F.substring(n, len(PREDICTION_PREFIX) + 1, 1 << 20)
    )


def undated_pair(name: Column | str) -> Column:
    """``(platform, activity)`` for a name that is its prefix plus exactly two parts.

    Returns a struct; both fields are null when the name does not have that
    shape. Dated runs have three parts after ``pred_`` and so have no pair.
    """
    rest = name_rest(name)
    parts = F.split(rest, "_", -1)
    ok = rest.isNotNull() & (F.size(parts) == 2)
    return F.struct(
        F.when(ok, F.lower(F.element_at(parts, 1))).alias("platform"),
        F.when(ok, F.lower(F.element_at(parts, 2))).alias("activity"),
    )
