"""Calendar expressions used to group and label forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
_EPOCH_ORDINAL = 719163


def week_start(date_col: Column | str) -> Column:
    """Monday on or before the date: weeks run Monday to Sunday."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "week")


def week_label(date_col: Column | str) -> Column:
    """``DD/MM/YYYY - Semaine N``: the date, day first, and its unpadded ISO week."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.concat(F.date_format(d, "dd/MM/yyyy"), F.lit(" - Semaine "), F.weekofyear(d).cast("string"))


def date_ordinal(date_col: Column | str) -> Column:
    """Day number with 0001-01-01 as day 1, as a BIGINT."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.unix_date(d) + F.lit(_EPOCH_ORDINAL)).cast("bigint")


def utc_day_start_seconds(date_col: Column | str, days_after: int = 0) -> Column:
    """Epoch seconds of UTC midnight ``days_after`` days after the date.

    Independent of the session time zone, unlike casting a date to a timestamp.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.unix_date(d).cast("bigint") + F.lit(days_after)) * F.lit(86400)


def parse_day_first(text: Column) -> Column:
    """Read ``DD/MM/YYYY`` strictly; anything else, or an impossible date, is null."""
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
