"""Value rules: missing numbers, alerts, input validation, forecast error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrelens.schema import NO_ALERT


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes null, other values pass through."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def alert_flag(col: Column | str) -> Column:
    """True when an alert label is present and is not exactly ``NONE``."""
    c = _c(col)
    return F.coalesce(c != F.lit(NO_ALERT), F.lit(False))


def percentage_error(prediction: Column | str, actual: Column | str) -> Column:
    """``|prediction - actual| / actual``, keeping the sign of the actual.

    Null when either side is null or NaN, or the actual is 0.
    """
    p = nan_to_null(prediction)
    a = nan_to_null(actual)
    return F.try_divide(F.abs(p - a), a)


# Activity spellings accepted in saved selections, by canonical code.
ACTIVITY_CODES = {
    "man": ("man", "manufacturing", "manufacturier"),
    "dis": ("dis", "distribution", "distributeur"),
    "mixte": ("mixte", "mix", "mixed"),
}

UNKNOWN_ACTIVITY = "unknown activity: "

# Unicode white space at either end of a value.
_EDGE_BLANKS = r"(?U)^\s+|\s+$"

# A valid value: 1 to 100 Unicode letters, decimal digits, underscores,
# white space or '-', with nothing after (a final newline is not allowed).
VALUE_PATTERN = r"(?U)\A[\p{L}\p{Nd}_\s-]{1,100}\z"


def strip_blank(col: Column | str) -> Column:
    """Strip surrounding Unicode white space (tabs and newlines included)."""
    return F.regexp_replace(_c(col), _EDGE_BLANKS, "")


def normalize_activity(col: Column | str) -> Column:
    """Canonical activity code (man, dis or mixte), or null for any other value."""
    key = F.lower(strip_blank(col))
    pairs = []
    for code, spellings in ACTIVITY_CODES.items():
        for s in spellings:
            pairs += [F.lit(s), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), key)


def require_activity(col: Column | str) -> Column:
    """Canonical activity code; any other value, also null, stops the job with an error that names it."""
    named = F.coalesce(F.concat(F.lit("'"), _c(col), F.lit("'")), F.lit("null"))
    return F.coalesce(normalize_activity(col), F.raise_error(F.concat(F.lit(UNKNOWN_ACTIVITY), named)).cast("string"))


def valid_value(col: Column | str) -> Column:
    """True when the value is a non-null string matching the input rule."""
    c = _c(col)
    return F.coalesce(c.rlike(VALUE_PATTERN), F.lit(False))
