"""Rep attainment and incentive compensation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldforce.functions.columns import pct_half_up, round_half_even_1dp
from fieldforce.operators.cleaning import distinct_call_ids
from fieldforce.operators.pricing import sales_per_rep
from fieldforce.operators.ranking import global_rank
from fieldforce.rules import DEFAULT_PAY_PLAN, PayPlan

MONEY = T.DecimalType(38, 6)
IC_COLUMNS = (
    "rep_id",
    "rep_name",
    "territory",
    "annual_target_usd",
    "actual_sales_usd",
    "attainment_pct",
    "incentive_payout_usd",
    "ic_tier",
)


def attach_rep_sales(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Every rep with ``actual_sales_usd``: credited revenue, 0 for a rep with none."""
    return reps.join(sales, "rep_id", "left").withColumn(
        "actual_sales_usd", F.coalesce(F.col("actual_sales_usd"), F.lit(0)).cast("long")
    )


def attainment_pct(sales: Column, target: Column) -> Column:
    """Sales / target x 100 in double arithmetic, to one decimal with halves to even.

    NULL when the target is NULL or 0 (no division by zero).
    """
    ratio = sales.cast("double") / target.cast("double") * F.lit(100.0)
    return F.when(target.isNull() | (target == 0), F.lit(None).cast("double")).otherwise(
        round_half_even_1dp(ratio)
    )


def rep_attainment(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Every rep with credited sales and rounded attainment of target."""
    joined = attach_rep_sales(reps, sales)
    return joined.select(
        "rep_id",
        "rep_name",
        "territory",
        "tenure_years",
        "annual_target_usd",
        "actual_sales_usd",
        attainment_pct(F.col("actual_sales_usd"), F.col("annual_target_usd")).alias("attainment_pct"),
    )


def _rate(value: float) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def incentive_payout(
    attainment: Column, target: Column, sales: Column, plan: PayPlan = DEFAULT_PAY_PLAN
) -> Column:
    """Four-band payout on rounded attainment; the accelerator is uncapped.

    Computed in exact decimal arithmetic (whole-dollar target and sales times decimal
    rates), then returned as the double nearest to the exact amount. NULL attainment
    gives a NULL payout.
    """
    t = target.cast(MONEY)
    s = sales.cast(MONEY)
    base = t * _rate(plan.target_rate)
    accelerator = base + (s - t * _rate(plan.accelerator_pct / 100.0)) * _rate(plan.accelerator_rate)
    amount = (
        F.when(attainment < plan.threshold_pct, F.lit(0).cast(MONEY))
        .when(attainment < plan.target_pct, t * _rate(plan.threshold_rate))
        .when(attainment < plan.accelerator_pct, base)
        .when(attainment.isNotNull(), accelerator)
    )
    return amount.cast("double")


def ic_tier(attainment: Column, plan: PayPlan = DEFAULT_PAY_PLAN) -> Column:
    """Name of the pay band reached; NULL for NULL attainment."""
    return (
        F.when(attainment < plan.threshold_pct, plan.below_label)
        .when(attainment < plan.target_pct, plan.threshold_label)
        .when(attainment < plan.accelerator_pct, plan.target_label)
        .when(attainment.isNotNull(), plan.accelerator_label)
    )


def incentive_compensation(attainment: DataFrame, plan: PayPlan = DEFAULT_PAY_PLAN) -> DataFrame:
    """Payout and pay band of every rep."""
    a = F.col("attainment_pct")
    return attainment.select(
        "rep_id",
        "rep_name",
        "territory",
        "annual_target_usd",
        "actual_sales_usd",
        "attainment_pct",
        incentive_payout(a, F.col("annual_target_usd"), F.col("actual_sales_usd"), plan).alias(
            "incentive_payout_usd"
        ),
        ic_tier(a, plan).alias("ic_tier"),
    )


def exact_payout_total(payout: Column) -> Column:
    """Sum of payouts in whole cents (exact), 0 when there are none, as a double."""
    cents = payout.cast(T.DecimalType(20, 2))
    return F.coalesce(F.sum(cents), F.lit(0).cast(T.DecimalType(30, 2))).cast("double")


def incentive_kpis(ic: DataFrame, plan: PayPlan = DEFAULT_PAY_PLAN) -> DataFrame:
    """One row: total payout and number of reps at or above target."""
    return ic.agg(
        exact_payout_total(F.col("incentive_payout_usd")).alias("total_payout_usd"),
        F.count_if(F.col("attainment_pct") >= plan.target_pct).alias("reps_at_or_above_target"),
    )


def rep_leaderboard(ic: DataFrame) -> DataFrame:
    """Reps ranked by attainment (NULL last, ties by rep id), positions 1..N.

    The ranking is the distributed global rank, not a one-task window.
    """
    order = [F.col("attainment_pct").desc_nulls_last(), F.col("rep_id").asc()]
    ranked = global_rank(ic, order)
    return ranked.select(F.col("_rank").cast("long").alias("position"), *IC_COLUMNS)


def pay_plan_scenarios(
    attainment: DataFrame,
    thresholds: tuple[int, ...] = (75, 80, 85),
    accelerator_rates: tuple[float, ...] = (0.10, 0.15, 0.20),
    plan: PayPlan = DEFAULT_PAY_PLAN,
) -> DataFrame:
    """What-if payouts for every pair of threshold and accelerator rate.

    All scenarios are evaluated as columns of one pass over the reps and summed in
    one aggregate, then turned into one row per scenario.
    """
    aggs = []
    grid = [(t, r) for t in thresholds for r in accelerator_rates]
    for i, (threshold, rate) in enumerate(grid):
        variant = PayPlan(
            threshold_pct=float(threshold),
            target_pct=plan.target_pct,
            accelerator_pct=plan.accelerator_pct,
            threshold_rate=plan.threshold_rate,
            target_rate=plan.target_rate,
            accelerator_rate=rate,
        )
        payout = incentive_payout(
            F.col("attainment_pct"), F.col("annual_target_usd"), F.col("actual_sales_usd"), variant
        )
        aggs.append(F.count_if(payout > 0).alias(f"paid_{i}"))
        aggs.append(exact_payout_total(payout).alias(f"total_{i}"))
    totals = attainment.agg(*aggs)
    rows = [
        F.struct(
            F.lit(threshold).cast("long").alias("threshold_pct"),
            F.lit(rate).cast("double").alias("accelerator_rate"),
            F.col(f"paid_{i}").cast("long").alias("reps_paid"),
            F.col(f"total_{i}").alias("total_payout_usd"),
        )
        for i, (threshold, rate) in enumerate(grid)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def rep_scorecard(reps: DataFrame, assignments: DataFrame, calls: DataFrame, ic: DataFrame) -> DataFrame:
    """Per rep: alignment size, call activity, credited sales, attainment and pay."""
    aligned = (
        assignments.select("rep_id", "hcp_id").distinct().groupBy("rep_id")
        .agg(F.count("*").alias("aligned_doctors"))
    )
    visits = distinct_call_ids(calls.filter(F.col("rep_id").isNotNull()), "hcp_id", "rep_id")
    activity = visits.groupBy("rep_id").agg(
        F.count("*").alias("calls_made"), F.count_distinct("hcp_id").alias("doctors_called")
    )
    pay = ic.select("rep_id", "actual_sales_usd", "attainment_pct", "incentive_payout_usd", "ic_tier")
    return (
        reps.select("rep_id")
        .join(aligned, "rep_id", "left")
        .join(activity, "rep_id", "left")
        .join(pay, "rep_id", "left")
        .select(
            "rep_id",
            F.coalesce("aligned_doctors", F.lit(0)).cast("long").alias("aligned_doctors"),
            F.coalesce("calls_made", F.lit(0)).cast("long").alias("calls_made"),
            F.coalesce("doctors_called", F.lit(0)).cast("long").alias("doctors_called"),
            F.coalesce("actual_sales_usd", F.lit(0)).cast("long").alias("actual_sales_usd"),
            "attainment_pct",
            "incentive_payout_usd",
            "ic_tier",
        )
    )


def rep_workload(planned: DataFrame, assignments: DataFrame, reps: DataFrame, calls: DataFrame) -> DataFrame:
    """Per rep: visits the plan asks for across the aligned doctors against visits made.

    ``recommended_visits`` sums the yearly targets of the rep's aligned known doctors
    (a shared doctor counts in full for each of its reps); ``visits_made`` counts the
    rep's distinct calls, and ``visits_to_aligned`` those to aligned doctors. A rep
    far below its recommendation is overloaded or under-active.
    """
    pairs = assignments.select("hcp_id", "rep_id").distinct()
    load = (
        pairs.join(planned.select("hcp_id", "recommended_annual_calls"), "hcp_id")
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("aligned_doctors"),
            F.sum("recommended_annual_calls").alias("recommended_visits"),
        )
    )
    visits = distinct_call_ids(calls.filter(F.col("rep_id").isNotNull()), "hcp_id", "rep_id")
    aligned_flag = pairs.withColumn("_aligned", F.lit(True))
    made = (
        visits.join(aligned_flag, ["hcp_id", "rep_id"], "left")
        .groupBy("rep_id")
        .agg(F.count("*").alias("visits_made"), F.count_if(F.col("_aligned").isNotNull()).alias("visits_to_aligned"))
    )
    joined = reps.select("rep_id").join(load, "rep_id", "left").join(made, "rep_id", "left")
    recommended = F.coalesce("recommended_visits", F.lit(0)).cast("long")
    done = F.coalesce("visits_to_aligned", F.lit(0)).cast("long")
    return joined.select(
        "rep_id",
        F.coalesce("aligned_doctors", F.lit(0)).cast("long").alias("aligned_doctors"),
        recommended.alias("recommended_visits"),
        F.coalesce("visits_made", F.lit(0)).cast("long").alias("visits_made"),
        done.alias("visits_to_aligned"),
        F.when(recommended > 0, pct_half_up(done, recommended)).alias("pct_of_recommended"),
    )


def settle_payouts(
    prescriptions: DataFrame,
    products: DataFrame,
    assignments: DataFrame,
    reps: DataFrame,
    close_time: datetime = datetime(2026, 1, 15),
    plan: PayPlan = DEFAULT_PAY_PLAN,
) -> DataFrame:
    """Each rep's payout from what was delivered before ``close_time`` against that from all deliveries.

    ``settlement_usd`` is what is still owed; it is negative when too much was paid.
    """

    def paid(delivered: DataFrame, when: str) -> DataFrame:
        ic = incentive_compensation(rep_attainment(reps, sales_per_rep(delivered, products, assignments)), plan)
        return ic.select(
            "rep_id",
            F.col("actual_sales_usd").alias(f"sales_{when}"),
            F.col("incentive_payout_usd").alias(f"payout_{when}"),
        )

    at_close = prescriptions.filter(F.col("received_at") < F.lit(close_time).cast("timestamp_ntz"))
    return paid(at_close, "at_close").join(paid(prescriptions, "final"), "rep_id").select(
        "rep_id",
        "sales_at_close",
        "sales_final",
        "payout_at_close",
        "payout_final",
        F.round(F.col("payout_final") - F.col("payout_at_close"), 2).alias("settlement_usd"),
    )
