"""Declared schemas of the six raw feeds and of the published result tables.

Nothing is ever inferred: a month such as ``2025-01`` must stay text, and ids stay
strings whatever they look like.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("therapeutic_area", S), ("list_price_usd", L)
)
REPS = _schema(
    ("rep_id", S), ("rep_name", S), ("territory", S), ("tenure_years", D),
    ("annual_target_usd", L),
)
HCPS = _schema(
    ("hcp_id", S), ("specialty", S), ("territory", S), ("years_in_practice", L),
    ("patient_volume_monthly", L), ("hospital_affiliated", L),
)
ASSIGNMENTS = _schema(("hcp_id", S), ("rep_id", S))
CALLS = _schema(
    ("call_id", S), ("hcp_id", S), ("rep_id", S), ("call_date", T.DateType()),
    ("product_discussed", S), ("call_duration_min", L), ("samples_dropped", L),
    ("received_at", T.TimestampNTZType()),
)
PRESCRIPTIONS = _schema(
    ("hcp_id", S), ("product_id", S), ("month", S), ("rx_count", L),
    ("received_at", T.TimestampNTZType()),
)

FEEDS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "reps": REPS,
    "hcps": HCPS,
    "assignments": ASSIGNMENTS,
    "calls": CALLS,
    "prescriptions": PRESCRIPTIONS,
}

# Columns a feed row cannot do without; rows missing one are set aside on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "reps": ("rep_id",),
    "hcps": ("hcp_id",),
    "assignments": ("hcp_id", "rep_id"),
    "calls": ("call_id", "hcp_id", "received_at"),
    "prescriptions": ("hcp_id", "product_id", "month", "received_at"),
}

HCP_SEGMENTATION = _schema(
    ("hcp_id", S), ("specialty", S), ("territory", S), ("patient_volume_monthly", L),
    ("total_revenue", L), ("total_rx", L), ("hcp_segment", S),
)
CALL_PLANNING = _schema(
    ("hcp_id", S), ("territory", S), ("segment", S), ("recommended_annual_calls", L),
    ("actual_calls", L), ("call_gap", L), ("call_plan_action", S),
)
INCENTIVE_COMPENSATION = _schema(
    ("rep_id", S), ("rep_name", S), ("territory", S), ("annual_target_usd", L),
    ("actual_sales_usd", L), ("attainment_pct", D), ("incentive_payout_usd", D),
    ("ic_tier", S),
)
MARKETING_ANALYTICS = _schema(
    ("product_name", S), ("therapeutic_area", S), ("month", S), ("total_rx", L),
    ("total_revenue", L), ("pct_of_month_revenue", D),
)
SEGMENT_SUMMARY = _schema(("hcp_segment", S), ("hcp_count", L), ("total_revenue", L))

RESULTS: dict[str, T.StructType] = {
    "hcp_segmentation": HCP_SEGMENTATION,
    "call_planning": CALL_PLANNING,
    "incentive_compensation": INCENTIVE_COMPENSATION,
    "marketing_analytics": MARKETING_ANALYTICS,
    "segment_summary": SEGMENT_SUMMARY,
}
