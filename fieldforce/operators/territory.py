"""Territories: rep assignment by territory and territory-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.ranking import global_rank


def doctor_hash(hcp_id: F.Column) -> F.Column:
    """A stable, uniform 32-bit number per doctor: the first 8 hex digits of md5(id)."""
    return F.conv(F.substring(F.md5(hcp_id), 1, 8), 16, 10).cast("long")


def assign_reps(hcps: DataFrame, reps: DataFrame) -> DataFrame:
    """Give every doctor one rep of the same territory, or any rep when it has none.

    Reps are numbered 0..n-1 inside their territory (and over all reps for the
    fallback) by ``rep_id``, using the distributed ranking; a doctor takes number
    ``md5-hash mod n``. The choice is the same on every run and partitioning, and each
    rep of a territory gets about an equal share of its doctors. The doctor-to-rep
    join is an equi-join on (territory, number), so a large territory is spread over
    its reps rather than sent to one task.
    """
    all_reps = reps.select("rep_id", "territory")
    overall = global_rank(all_reps.select("rep_id"), [F.col("rep_id").asc()]).select(
        "rep_id", (F.col("_rank") - 1).alias("_n_all"), F.col("_total").alias("_count_all")
    )
    ranked = global_rank(
        all_reps.filter(F.col("territory").isNotNull()), [F.col("territory").asc(), F.col("rep_id").asc()]
    )
    sizes = ranked.groupBy("territory").agg(
        F.min("_rank").alias("_first"), F.count("*").alias("_count")
    )
    numbered = ranked.join(sizes, "territory").select(
        "territory", "rep_id", (F.col("_rank") - F.col("_first")).alias("_n")
    )
    count_all = all_reps.agg(F.count("*")).scalar()
    h = doctor_hash(F.col("hcp_id"))
    doctors = hcps.select("hcp_id", "territory").join(sizes.select("territory", "_count"), "territory", "left")
    # Doctors with a staffed territory and fallback doctors are joined separately, so
    # neither join carries a mass of NULL keys into one shuffle partition.
    local = (
        doctors.filter(F.col("_count").isNotNull())
        .withColumn("_n", F.pmod(h, F.col("_count")))
        .join(numbered, ["territory", "_n"])
        .select("hcp_id", "rep_id", F.lit(False).alias("assigned_by_fallback"))
    )
    fallback = (
        doctors.filter(F.col("_count").isNull())
        .withColumn("_n_all", F.when(count_all > 0, F.pmod(h, count_all)))
        .join(overall.select("_n_all", "rep_id"), "_n_all", "left")
        .select("hcp_id", "rep_id", F.lit(True).alias("assigned_by_fallback"))
    )
    return local.unionByName(fallback)


def territory_coverage(hcps: DataFrame, reps: DataFrame) -> DataFrame:
    """Per doctor territory (exact text, NULL its own row): doctors, reps, has reps."""
    doctors = hcps.groupBy("territory").agg(F.count("*").alias("hcp_count"))
    staff = reps.filter(F.col("territory").isNotNull()).groupBy("territory").agg(
        F.count("*").alias("rep_count")
    )
    joined = doctors.join(staff, "territory", "left")
    rep_count = F.coalesce(F.col("rep_count"), F.lit(0)).cast("long")
    return joined.select("territory", "hcp_count", rep_count.alias("rep_count"), (rep_count > 0).alias("has_reps"))


def territory_summary(planned: DataFrame, reps: DataFrame, top_label: str, under_marker: str) -> DataFrame:
    """Per doctor territory: doctors, reps, revenue, visits and under-called top-tier doctors."""
    per_territory = planned.groupBy("territory").agg(
        F.count("*").alias("hcp_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("actual_calls").alias("actual_calls"),
        F.count_if(
            (F.col("segment") == top_label) & F.col("call_plan_action").contains(under_marker)
        ).alias("tier1_under_called"),
    )
    staff = reps.filter(F.col("territory").isNotNull()).groupBy("territory").agg(
        F.count("*").alias("rep_count")
    )
    joined = per_territory.join(staff, "territory", "left")
    return joined.select(
        "territory",
        "hcp_count",
        F.coalesce("rep_count", F.lit(0)).cast("long").alias("rep_count"),
        "total_revenue",
        "actual_calls",
        "tier1_under_called",
    )



def rep_coverage_gap(tiers: DataFrame, assignments: DataFrame, reps: DataFrame) -> DataFrame:
    """Alignments of known doctors to known reps of another territory, with doctor value.

    Blanks around a territory don't make it another one, and alignments in which either
    territory is unknown (NULL or blank) are left out. High-revenue doctors served from
    outside their territory are the first candidates for realignment.
    """
    pairs = assignments.select("hcp_id", "rep_id").distinct()
    staff = reps.select("rep_id", F.col("territory").alias("rep_territory"))
    doctors = tiers.select("hcp_id", F.col("territory").alias("hcp_territory"), "total_revenue", "hcp_segment")
    joined = pairs.join(doctors, "hcp_id").join(staff, "rep_id")
    of_doctor, of_rep = F.trim("hcp_territory"), F.trim("rep_territory")
    return joined.filter((of_doctor != "") & (of_rep != "") & (of_doctor != of_rep)).select(
        "hcp_id", "hcp_territory", "rep_id", "rep_territory", "total_revenue", "hcp_segment"
    )
