"""Presentation order of the published reports.

Each order ends with the row's key, so the order is total and the same on every run.
Sorting is a distributed range sort; only the final write or collect sees the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_ORDERS = {
    "hcp_segmentation": lambda: [F.col("total_revenue").desc(), F.col("hcp_id").asc()],
    "call_planning": lambda: [F.col("segment").asc(), F.col("call_gap").asc(), F.col("hcp_id").asc()],
    "incentive_compensation": lambda: [F.col("attainment_pct").desc_nulls_last(), F.col("rep_id").asc()],
    "marketing_analytics": lambda: [
        F.col("month").asc(),
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_name").asc(),
        F.col("therapeutic_area").asc_nulls_first(),
    ],
    "segment_summary": lambda: [F.col("hcp_segment").asc()],
}


def report_order(df: DataFrame, report: str) -> DataFrame:
    """Sort a published result the way its report lists it."""
    return df.orderBy(*REPORT_ORDERS[report]())
