"""Levelling the work of reps: moving visits between their doctors, and doctors between reps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.call_plan import recommended_calls
from fieldforce.operators.ranking import rank_within_groups, running_sum_within_groups
from fieldforce.operators.territory import assign_reps
from fieldforce.rules import DEFAULT_CALL_PLAN, CallPlanRules
from fieldforce.session import stored


def reallocate_visits(planned: DataFrame, alignment: DataFrame, rules: CallPlanRules = DEFAULT_CALL_PLAN) -> DataFrame:
    """Move each rep's surplus visits from over-called to under-called doctors.

    The highest tier receives first and the lowest gives first; within a tier, the doctors
    furthest off their target come first. A rep moves as many visits as one side has to spare
    and the other lacks. Only doctors whose visits change have a row. A shared doctor belongs
    to the first of the reps by id.
    """
    reps = alignment.groupBy("hcp_id").agg(F.min("rep_id").alias("rep_id"))
    off_target = planned.where(F.col("call_plan_action") != rules.on_label).select(
        "hcp_id", "tile", "segment", "actual_calls", (F.col("call_gap") > 0).alias("gives"), F.abs("call_gap").alias("visits")
    )
    turn = F.when(F.col("gives"), -F.col("tile")).otherwise(F.col("tile"))
    queued = running_sum_within_groups(
        off_target.join(reps, "hcp_id"), ["rep_id", "gives"], [turn.asc(), F.col("visits").desc(), F.col("hcp_id").asc()], "visits"
    )
    # Reps with only one side have a null here, and move nothing.
    movable = queued.groupBy("rep_id").agg(
        F.sum(F.when(F.col("gives"), F.col("visits"))).alias("spare"), F.sum(F.when(~F.col("gives"), F.col("visits"))).alias("lacking")
    ).where("spare > 0 AND lacking > 0").select("rep_id", F.least("spare", "lacking").alias("movable"))
    served = queued.join(movable, "rep_id").where("before < movable")
    moved = F.least(F.col("visits"), F.col("movable") - F.col("before"))
    change = F.when(F.col("gives"), -moved).otherwise(moved)
    return served.select(
        "hcp_id", "rep_id", "segment", change.alias("visits_change"), (F.col("actual_calls") + change).alias("planned_calls")
    )


def balance_territories(
    tiers: DataFrame, alignment: DataFrame, reps: DataFrame, rules: CallPlanRules = DEFAULT_CALL_PLAN
) -> DataFrame:
    """Spread the recommended visits evenly over the reps of each territory, moving few doctors.

    A rep above the territory's mean gives up doctors, those with most visits first, until the
    rest fit. These doctors, and those without a rep in their territory, go one by one to
    the rep with the least load at that time, again those with most visits first. So no two
    loads differ by more than one doctor's visits. Doctors of a territory without reps get any
    rep, whose load leaves them out.

    Doctors with equal visits are alike to this rule, so all of them are placed at once: a
    rep with load L offers places at L, L + visits, L + 2 visits and so on up to the mean, and
    the lowest places of the territory are taken. Places and doctors are numbered by
    distributed sorts and joined on their numbers, so a large territory is no single task.
    """
    if min(rules.per_tier) <= 0:
        raise ValueError(f"visit targets must be above 0: {rules.per_tier}")
    staff = reps.where("territory IS NOT NULL").select("rep_id", "territory")
    doctors = recommended_calls(tiers.select("hcp_id", "territory", "tile"), rules.per_tier).select(
        "hcp_id", "territory", F.col("recommended_annual_calls").alias("visits")
    )
    sizes = doctors.groupBy("territory").agg(F.sum("visits").alias("all_visits")).join(
        staff.groupBy("territory").agg(F.count("*").alias("rep_count")), "territory"
    )
    old = (
        alignment.join(staff, "rep_id")
        .join(doctors.select("hcp_id", "territory"), ["hcp_id", "territory"])
        .groupBy("hcp_id")
        .agg(F.min("rep_id").alias("old_rep_id"))
    )
    staffed = doctors.join(sizes, "territory").join(old, "hcp_id", "left")
    aligned = running_sum_within_groups(
        staffed.where("old_rep_id IS NOT NULL"), ["old_rep_id"], [F.col("visits").asc(), F.col("hcp_id").asc()], "visits"
    )
    fits = (F.col("before") + F.col("visits")) * F.col("rep_count") <= F.col("all_visits")
    columns = ["hcp_id", "visits", "old_rep_id", "new_rep_id"]
    kept = aligned.where(fits).withColumn("new_rep_id", F.col("old_rep_id"))
    moving = aligned.where(~fits).drop("before").unionByName(staffed.where("old_rep_id IS NULL"))
    moving = rank_within_groups(
        moving.select("hcp_id", "territory", "visits", "old_rep_id"), ["territory", "visits"], [F.col("hcp_id").asc()], name="place"
    )

    plan = kept.select(*columns)
    loads = staff.join(sizes, "territory").join(
        kept.groupBy(F.col("new_rep_id").alias("rep_id")).agg(F.sum("visits").alias("load")), "rep_id", "left"
    ).withColumn("load", F.coalesce("load", F.lit(0)))
    loads = stored(loads, "rep-loads")  # one row per rep; each turn would else repeat all before it
    for visits in sorted(set(rules.per_tier), reverse=True):
        room = F.expr(f"(all_visits - load * rep_count) div (rep_count * {visits})")
        places = loads.where("load * rep_count <= all_visits").select(
            "territory", "rep_id", F.explode(F.sequence(F.lit(0).cast("bigint"), room)).alias("n"), "load"
        )
        level = F.col("load") + F.col("n") * visits
        places = rank_within_groups(places, ["territory"], [level.asc(), F.col("rep_id").asc()], name="place")
        placed = moving.where(F.col("visits") == visits).join(
            places.select("territory", "place", F.col("rep_id").alias("new_rep_id")), ["territory", "place"]
        )
        plan = plan.unionByName(placed.select(*columns))
        added = placed.groupBy(F.col("new_rep_id").alias("rep_id")).agg(F.sum("visits").alias("added"))
        loads = loads.join(added, "rep_id", "left").withColumn("load", F.col("load") + F.coalesce("added", F.lit(0))).drop("added")
        if visits != min(rules.per_tier):
            loads = stored(loads, "rep-loads")

    elsewhere = doctors.join(sizes.select("territory"), "territory", "left_anti")
    any_rep = assign_reps(elsewhere, reps).select("hcp_id", F.col("rep_id").alias("new_rep_id"))
    return plan.unionByName(
        elsewhere.join(any_rep, "hcp_id").select("hcp_id", "visits", F.lit(None).cast("string").alias("old_rep_id"), "new_rep_id")
    )
