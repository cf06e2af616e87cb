"""Headline rows that summarise the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.columns import dollar_text
from fieldforce.operators.incentives import exact_payout_total
from fieldforce.operators.products import product_revenue
from fieldforce.rules import DEFAULT_CALL_PLAN, DEFAULT_TIERS, CallPlanRules, TierRules


def key_insights(
    plan: DataFrame,
    ic: DataFrame,
    mkt: DataFrame,
    tier_rules: TierRules = DEFAULT_TIERS,
    call_rules: CallPlanRules = DEFAULT_CALL_PLAN,
) -> DataFrame:
    """One row: under-called top-tier doctors, total payout (number and text), top product.

    Each figure is a one-row aggregate; they are combined as scalar subqueries, so
    there is always exactly one row, even on empty inputs.
    """
    spark = plan.sparkSession
    under = plan.agg(
        F.count_if(
            (F.col("segment") == tier_rules.top_label)
            & F.col("call_plan_action").contains(call_rules.under_marker)
        )
    ).scalar()
    payout = ic.agg(exact_payout_total(F.col("incentive_payout_usd"))).scalar()
    best = (
        product_revenue(mkt)
        .filter(F.col("total_revenue").isNotNull() & F.col("product_name").isNotNull())
        .agg(F.min_by("product_name", F.struct(-F.col("total_revenue"), F.col("product_name"))))
        .scalar()
    )
    return spark.range(1).select(
        under.cast("long").alias("high_value_under_called"),
        payout.alias("total_payout_usd"),
        dollar_text(payout).alias("total_payout_text"),
        best.alias("top_product"),
    )


def revenue_reconciliation(
    priced: DataFrame,
    mkt: DataFrame,
    summary: DataFrame,
    hcps: DataFrame,
    assignments: DataFrame,
    attainment: DataFrame,
) -> DataFrame:
    """One row reconciling revenue by price list, product-month, tier and rep.

    Unknown-doctor and unaligned revenue are found by per-doctor sums joined to the
    doctor and alignment keys, so the joins move one row per doctor.
    """
    spark = priced.sparkSession

    def total(df: DataFrame, column: str) -> F.Column:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long")).scalar()

    per_doctor = priced.groupBy("hcp_id").agg(F.sum("revenue_usd").alias("rev"))
    unknown = per_doctor.join(hcps.select("hcp_id"), "hcp_id", "left_anti")
    unaligned = per_doctor.join(assignments.select("hcp_id"), "hcp_id", "left_anti")
    return spark.range(1).select(
        total(priced, "revenue_usd").alias("priced_revenue"),
        total(mkt, "total_revenue").alias("product_month_revenue"),
        total(summary, "total_revenue").alias("tier_revenue"),
        total(unknown, "rev").alias("unknown_doctor_revenue"),
        total(unaligned, "rev").alias("unaligned_revenue"),
        total(attainment, "actual_sales_usd").alias("credited_revenue"),
    )
