"""Pricing prescriptions and crediting their revenue to reps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.cleaning import alignment_pairs, current_prescriptions


def price_list(products: DataFrame) -> DataFrame:
    """``product_id`` and ``list_price_usd``.

    The catalogue does not grow with the facts, so Spark normally broadcasts it by its
    size in bytes; otherwise adaptive execution splits the most prescribed products.
    """
    return products.select("product_id", "list_price_usd")


def price_current(current: DataFrame, products: DataFrame) -> DataFrame:
    """Attach list price and ``revenue_usd`` to current rows; unknown products drop out."""
    return current.join(price_list(products), "product_id").select(
        "hcp_id",
        "product_id",
        "month",
        "rx_count",
        "list_price_usd",
        (F.col("rx_count") * F.col("list_price_usd")).alias("revenue_usd"),
    )


def price_prescriptions(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Every current prescription row of a known product with price and revenue.

    Unknown doctors are kept. ``revenue_usd`` is ``rx_count x list_price_usd`` and is
    null when either is null.
    """
    return price_current(current_prescriptions(prescriptions), products)


def credit_prescriptions(priced: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each priced row once per rep aligned to its doctor, carrying the full revenue.

    Rows of doctors without an alignment are absent. A doctor with a very large share
    of the rows is a skewed join key; adaptive execution splits it.
    """
    return priced.join(alignment_pairs(assignments), "hcp_id").select(
        "hcp_id", "product_id", "month", "rep_id", "revenue_usd"
    )


def revenue_per_doctor(priced: DataFrame) -> DataFrame:
    """``total_revenue`` and ``total_rx`` per ``hcp_id`` (nulls skipped)."""
    return priced.groupBy("hcp_id").agg(
        F.sum("revenue_usd").alias("total_revenue"), F.sum("rx_count").alias("total_rx")
    )


def sales_from_doctor_revenue(doctor_revenue: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credited revenue per ``rep_id`` from per-doctor revenue.

    Summing per doctor first and joining the alignment afterwards moves one row per
    doctor through the join instead of every prescription row; the totals are the
    same as summing ``credit_prescriptions``.
    """
    return (
        doctor_revenue.join(alignment_pairs(assignments), "hcp_id")
        .groupBy("rep_id")
        .agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("actual_sales_usd"))
    )


def sales_per_rep(prescriptions: DataFrame, products: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credited revenue per rep id, whether or not the rep is in the sales force table."""
    priced = price_prescriptions(prescriptions, products)
    return sales_from_doctor_revenue(revenue_per_doctor(priced), assignments)
