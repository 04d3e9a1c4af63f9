"""Canonical column names of the stock and forecast tables."""

from __future__ import annotations

# One product series.
DIMENSIONS = ("tyre_brand", "tyre_season_french", "tyre_fullsize")

# A daily observation or prediction of one series.
KEY = ("date_key",) + DIMENSIONS

HISTORY_MARKER = "Sum_stock_quantity"
PREDICTION_MARKER = "stock_prediction"

HISTORY_PREFIX = "fullsize_stock_hist_"
PREDICTION_PREFIX = "pred_"

# The six history columns, in loader order.
HISTORY_COLUMNS = (
    "date_key",
    "tyre_brand",
    "tyre_season_french",
    "tyre_fullsize",
    "Sum_stock_quantity",
    "Avg_supplier_price_eur",
)

# Alternative stored spellings accepted for a history column.
HISTORY_ALIASES = {
    "Sum_stock_quantity": ("sum_stock_quantity",),
    "Avg_supplier_price_eur": ("avg_supplier_price_eur",),
}

# The 29 prediction columns, in loader order.
PREDICTION_COLUMNS = (
    "date_key",
    "tyre_fullsize",
    "tyre_brand",
    "tyre_season_french",
    "stock_prediction",
    "price_prediction",
    "ic_price_plus",
    "ic_price_minus",
    "ic_stock_plus",
    "ic_stock_minus",
    "prediction_confidence",
    "stock_status",
    "volatility_status",
    "main_rupture_date",
    "order_recommendation",
    "tension_days",
    "recommended_volume",
    "optimal_order_date",
    "last_safe_order_date",
    "margin_opportunity_days",
    "criticality_score",
    "risk_level",
    "stability_index",
    "anomaly_alert",
    "seasonal_factor",
    "supply_chain_alert",
    "volatility_type",
    "procurement_urgency",
    "price_jump_alert",
)

# Date columns of a prediction table.
PREDICTION_DATE_COLUMNS = (
    "date_key",
    "main_rupture_date",
    "optimal_order_date",
    "last_safe_order_date",
)

# Stock statuses the dashboards count.
STATUS_OK = "OK"
STATUS_RUPTURE = "RUPTURE"
STATUS_CRITICAL = "CRITIQUE"

# Alert label meaning "no alert".
NO_ALERT = "NONE"

# Columns of the entity registry, in display order.
REGISTRY_COLUMNS = (
    "Token",
    "Type",
    "Occurrences",
    "Valeurs",
    "Supprimer",
    "Modifier",
    "Fusionner",
)
