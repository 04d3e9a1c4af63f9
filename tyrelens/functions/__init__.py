"""Column expressions: lineage parsing, calendar helpers, value rules."""

from tyrelens.functions.dates import date_ordinal, week_label, week_start
from tyrelens.functions.lineage import (
    history_table_for,
    name_part,
    name_parts,
    parse_run_date,
    prediction_activity,
    prediction_platform,
)
from tyrelens.functions.values import (
    alert_flag,
    nan_to_null,
    normalize_activity,
    percentage_error,
    strip_blank,
    valid_value,
)

__all__ = [
    "alert_flag",
    "date_ordinal",
    "history_table_for",
    "name_part",
    "name_parts",
    "nan_to_null",
    "parse_run_date",
    "prediction_activity",
    "prediction_platform",
    "strip_blank",
    "valid_value",
    "week_label",
    "week_start",
]
