"""Call planning: recommended against actual visits per doctor, by value tier."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.columns import value_for_tile
from fieldforce.operators.cleaning import alignment_pairs, distinct_call_ids
from fieldforce.operators.ranking import rank_within_groups
from fieldforce.rules import DEFAULT_CALL_PLAN, DEFAULT_TIERS, CallPlanRules, TierRules

PLAN_COLUMNS = (
    "hcp_id",
    "territory",
    "segment",
    "recommended_annual_calls",
    "actual_calls",
    "call_gap",
    "call_plan_action",
)


def calls_per_hcp(calls: DataFrame) -> DataFrame:
    """Distinct visits (``call_id``) per doctor id of the call log, known doctor or not.

    Re-sent copies collapse in the map-side distinct before the shuffle; the count
    per doctor is then a partial aggregate, so a doctor with very many calls is
    summed in pieces.
    """
    return (
        distinct_call_ids(calls, "hcp_id")
        .groupBy("hcp_id")
        .agg(F.count("*").alias("call_count"))
    )


def attach_call_counts(doctors: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``actual_calls`` to each doctor: its distinct visits, 0 if never visited."""
    return doctors.join(counts, "hcp_id", "left").withColumn(
        "actual_calls", F.coalesce(F.col("call_count"), F.lit(0)).cast("long")
    ).drop("call_count")


def recommended_calls(df: DataFrame, per_tier: tuple[int, ...] = DEFAULT_CALL_PLAN.per_tier) -> DataFrame:
    """Add ``recommended_annual_calls``: the yearly visit target of each row's ``tile``."""
    return df.withColumn(
        "recommended_annual_calls", value_for_tile(F.col("tile"), list(per_tier)).cast("long")
    )


def call_gap_action(df: DataFrame, rules: CallPlanRules = DEFAULT_CALL_PLAN) -> DataFrame:
    """Add ``call_gap`` and ``call_plan_action`` from actual and recommended calls.

    Under target is an under-call; more than ``tolerance`` x target is an over-call;
    both tests are strict, so the on-target band is one-sided.
    """
    actual = F.col("actual_calls")
    recommended = F.col("recommended_annual_calls")
    # actual > tolerance x recommended, tested exactly with the tolerance as num / den.
    num, den = Decimal(str(rules.tolerance)).as_integer_ratio()
    over = actual * F.lit(den) > recommended * F.lit(num)
    action = (
        F.when(actual < recommended, rules.under_label)
        .when(over, rules.over_label)
        .otherwise(rules.on_label)
    )
    return df.withColumn("call_gap", actual - recommended).withColumn("call_plan_action", action)


def plan_doctors(
    tiers: DataFrame,
    calls: DataFrame,
    tier_rules: TierRules = DEFAULT_TIERS,
    rules: CallPlanRules = DEFAULT_CALL_PLAN,
) -> DataFrame:
    """The shared tiering with visits, target, gap and action; keeps every tier column."""
    with_calls = attach_call_counts(tiers, calls_per_hcp(calls))
    planned = recommended_calls(with_calls, rules.per_tier).withColumn("segment", F.col("hcp_segment"))
    return call_gap_action(planned, rules)


def call_planning_view(planned: DataFrame) -> DataFrame:
    return planned.select(*PLAN_COLUMNS)


def call_planning(
    hcps: DataFrame,
    prescriptions: DataFrame,
    products: DataFrame,
    calls: DataFrame,
    tier_rules: TierRules = DEFAULT_TIERS,
    rules: CallPlanRules = DEFAULT_CALL_PLAN,
) -> DataFrame:
    """Recommended against actual visits of every doctor, by value tier."""
    from fieldforce.operators.pricing import price_prescriptions
    from fieldforce.operators.segmentation import segment_doctors

    tiers = segment_doctors(hcps, price_prescriptions(prescriptions, products), tier_rules)
    return call_planning_view(plan_doctors(tiers, calls, tier_rules, rules))


def under_called(plan: DataFrame, rules: CallPlanRules = DEFAULT_CALL_PLAN) -> DataFrame:
    """Plan rows whose action marks an under-call, in every tier."""
    return plan.filter(F.col("call_plan_action").contains(rules.under_marker))


def high_value_under_called(
    plan: DataFrame, tier_rules: TierRules = DEFAULT_TIERS, rules: CallPlanRules = DEFAULT_CALL_PLAN
) -> DataFrame:
    """Under-called doctors of the top tier: the highest-return fixes."""
    return under_called(plan, rules).filter(F.col("segment") == tier_rules.top_label)


def action_distribution(plan: DataFrame) -> DataFrame:
    """Doctors per call-plan action, most frequent first (ties by action text).

    At most a handful of rows, so the final ordering is cheap.
    """
    counts = plan.groupBy("call_plan_action").agg(F.count("*").alias("hcp_count"))
    return counts.orderBy(F.col("hcp_count").desc(), F.col("call_plan_action").asc())


def tier_action_matrix(plan: DataFrame) -> DataFrame:
    """Doctors in each combination of tier and action that occurs."""
    return plan.groupBy("segment", "call_plan_action").agg(F.count("*").alias("hcp_count"))


def rep_call_worklist(high_value: DataFrame, assignments: DataFrame, reps: DataFrame) -> DataFrame:
    """Each rep's aligned under-called top-tier doctors, biggest shortfall first.

    A shared doctor appears on each aligned rep's list. The rank inside a rep's list
    comes from the distributed group ranking, so a rep aligned to a very large share
    of the doctors does not put a whole list into one task.
    """
    pairs = alignment_pairs(assignments).join(reps.select("rep_id"), "rep_id", "left_semi")
    rows = pairs.join(high_value.select("hcp_id", "territory", "actual_calls", "call_gap"), "hcp_id")
    ranked = rank_within_groups(
        rows, ["rep_id"], [F.col("call_gap").asc(), F.col("hcp_id").asc()], name="worklist_rank"
    )
    return ranked.select(
        "rep_id", "hcp_id", "territory", "actual_calls", "call_gap", F.col("worklist_rank").cast("long")
    )


def inactive_doctors(hcps: DataFrame, calls: DataFrame, prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Doctors lacking visits, prescription rows of known products, or both."""
    called = calls.select("hcp_id").distinct().withColumn("has_calls", F.lit(True))
    known = prescriptions.join(products.select("product_id"), "product_id", "left_semi")
    prescribing = known.select("hcp_id").distinct().withColumn("has_prescriptions", F.lit(True))
    flagged = (
        hcps.select("hcp_id", "territory")
        .join(called, "hcp_id", "left")
        .join(prescribing, "hcp_id", "left")
        .select(
            "hcp_id",
            "territory",
            F.coalesce("has_calls", F.lit(False)).alias("has_calls"),
            F.coalesce("has_prescriptions", F.lit(False)).alias("has_prescriptions"),
        )
    )
    return flagged.filter(~(F.col("has_calls") & F.col("has_prescriptions")))


def call_frequency_by_specialty(planned: DataFrame, rules: CallPlanRules = DEFAULT_CALL_PLAN) -> DataFrame:
    """Visits per doctor by specialty (exact text) and tier, with the under-called count.

    Shows whether one visit target per tier fits every specialty.
    """
    return planned.groupBy("specialty", "segment").agg(
        F.count("*").alias("hcp_count"),
        F.sum("actual_calls").alias("total_calls"),
        F.avg("actual_calls").alias("avg_calls"),
        F.count_if(F.col("call_plan_action").contains(rules.under_marker)).alias("under_called"),
    )
