"""Row filters over history and forecast rows.

Dimension lists compare text exactly (case, blanks and accents matter) and a
null value never passes a list; an absent or empty list filters nothing. Date
bounds are inclusive and optional. All predicates are plain column
comparisons, so Parquet and JDBC sources evaluate them at the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrelens.functions.values import alert_flag, nan_to_null
from tyrelens.schema import DIMENSIONS

DateLike = _dt.date | str | None

RECENT_DAYS = 30


def _as_date(value: DateLike) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


@dataclass(frozen=True)
class FilterSet:
    """A dashboard selection: dimension lists and an inclusive date window."""

    brands: Sequence[str] | None = None
    seasons: Sequence[str] | None = None
    sizes: Sequence[str] | None = None
    start_date: DateLike = None
    end_date: DateLike = None

    @classmethod
    def recent(cls, as_of: _dt.date | str, days: int = RECENT_DAYS, **lists: Sequence[str] | None) -> FilterSet:
        """The selection that comparisons start with: from ``days`` days before ``as_of`` through that day."""
        end = _as_date(as_of)
        return cls(start_date=end - _dt.timedelta(days=days), end_date=end, **lists)

    def predicate(self, date_column: str = "date_key") -> Column:
        """One boolean column for the whole selection."""
        return dimension_predicate(self.brands, self.seasons, self.sizes) & date_predicate(
            self.start_date, self.end_date, date_column
        )

    def apply(self, df: DataFrame, date_column: str = "date_key") -> DataFrame:
        return df.where(self.predicate(date_column))


def dimension_predicate(
    brands: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    sizes: Sequence[str] | None = None,
) -> Column:
    """AND of up to three IN-lists; ``None`` or ``[]`` switches a list off."""
    cond = F.lit(True)
    for column, values in zip(DIMENSIONS, (brands, seasons, sizes)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return cond


def date_predicate(start_date: DateLike = None, end_date: DateLike = None, column: str = "date_key") -> Column:
    """Inclusive, optional date bounds; rows with a null date fail any bound."""
    cond = F.lit(True)
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return cond


def dimension_filter(df: DataFrame, brands=None, seasons=None, sizes=None) -> DataFrame:
    """Rows whose brand, season and size lie in the requested lists."""
    return df.where(dimension_predicate(brands, seasons, sizes))


def date_range_filter(df: DataFrame, start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """Rows whose non-null target date lies within the inclusive bounds."""
    return df.where(F.col("date_key").isNotNull() & date_predicate(start_date, end_date))


def drop_incomplete(df: DataFrame, subset: Sequence[str] = ("Sum_stock_quantity", "Avg_supplier_price_eur")) -> DataFrame:
    """Rows where every named column is present and, for numbers, not NaN."""
    cond = F.lit(True)
    for c in subset:
        value = nan_to_null(F.col(c)) if _is_fractional(df, c) else F.col(c)
        cond = cond & value.isNotNull()
    return df.where(cond)


def _is_fractional(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("double", "float")


def price_band_series(df: DataFrame) -> DataFrame:
    """Every row with a price forecast, with its band as stored (never repaired).

    The band columns appear only when both bounds exist in the input.
    """
    cols = ["source_table"] if "source_table" in df.columns else []
    cols += ["date_key", *DIMENSIONS, "price_prediction"]
    if "ic_price_plus" in df.columns and "ic_price_minus" in df.columns:
        cols += ["ic_price_plus", "ic_price_minus"]
    return df.where(nan_to_null(F.col("price_prediction")).isNotNull()).select(*cols)


def price_jump_alerts(df: DataFrame) -> DataFrame:
    """Rows whose ``price_jump_alert`` is neither null nor 0; none if the column is absent."""
    if "price_jump_alert" not in df.columns:
        return df.where(F.lit(False))
    flag = F.col("price_jump_alert")
    if df.schema["price_jump_alert"].dataType.typeName() == "boolean":
        flag = flag.cast("int")
    return df.where(F.coalesce(flag != 0, F.lit(False)))


def risk_alert_flag(columns: Sequence[str]) -> Column:
    """True when any present alert column carries an alert other than ``NONE``."""
    cond = F.lit(False)
    for c in ("anomaly_alert", "supply_chain_alert"):
        if c in columns:
            cond = cond | alert_flag(F.col(c))
    return cond


def risk_alerts(df: DataFrame) -> DataFrame:
    """Rows carrying an anomaly or supply-chain alert; none if both columns are absent."""
    return df.where(risk_alert_flag(df.columns))
