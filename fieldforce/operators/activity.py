"""Call-log analyses: rep activity, call length, feed lateness and product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.functions.columns import floor_div, micros_between, month_of, pct_half_up
from fieldforce.operators.cleaning import alignment_pairs, distinct_call_ids
from fieldforce.rules import DEFAULT_FEED_RULES, FeedRules

MICROS_PER_DAY = 86_400_000_000


def monthly_call_activity(calls: DataFrame) -> DataFrame:
    """Per rep and month: calls, distinct doctors, samples and mean call length."""
    visits = distinct_call_ids(
        calls.filter(F.col("rep_id").isNotNull() & F.col("call_date").isNotNull()),
        "rep_id",
        "hcp_id",
        "call_date",
        "samples_dropped",
        "call_duration_min",
    ).withColumn("month", month_of(F.col("call_date")))
    return visits.groupBy("rep_id", "month").agg(
        F.count("*").alias("calls"),
        F.count_distinct("hcp_id").alias("doctors_called"),
        F.coalesce(F.sum("samples_dropped"), F.lit(0)).alias("samples"),
        F.avg("call_duration_min").alias("avg_duration_min"),
    )


def timed_calls(calls: DataFrame) -> DataFrame:
    """Distinct calls with a rep and a recorded length."""
    return distinct_call_ids(
        calls.filter(F.col("rep_id").isNotNull() & F.col("call_duration_min").isNotNull()),
        "rep_id",
        "call_duration_min",
    )


def call_duration_by_rep(calls: DataFrame) -> DataFrame:
    """Exact count, mean, median and maximum of call length per rep.

    ``median`` is Spark's exact percentile, which keeps a count per distinct length;
    call lengths take few distinct values, so the per-rep state stays small.
    """
    return timed_calls(calls).groupBy("rep_id").agg(
        F.count("*").alias("timed_calls"),
        F.avg("call_duration_min").alias("mean_duration_min"),
        F.median("call_duration_min").cast("double").alias("median_duration_min"),
        F.max("call_duration_min").alias("max_duration_min"),
    )


def call_delay_micros(calls: DataFrame) -> F.Column:
    """Microseconds from midnight at the start of the visit day to arrival in the feed."""
    return micros_between(F.col("call_date").cast("timestamp_ntz"), F.col("received_at"))


def late_calls_by_month(calls: DataFrame, rules: FeedRules = DEFAULT_FEED_RULES) -> DataFrame:
    """Per visit month: calls, calls that reached the feed late, and the worst delay."""
    visits = distinct_call_ids(calls.filter(F.col("call_date").isNotNull()), "call_date", "received_at")
    delay = call_delay_micros(visits)
    limit = rules.lateness_days * MICROS_PER_DAY
    with_delay = visits.select(month_of(F.col("call_date")).alias("month"), delay.alias("_delay"))
    return with_delay.groupBy("month").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("_delay") > limit).alias("late_calls"),
        floor_div(F.max("_delay"), MICROS_PER_DAY).alias("max_delay_days"),
    )


def rep_product_mix(calls: DataFrame) -> DataFrame:
    """Each rep's calls per product detailed and that product's share of the rep's calls.

    The share's window is per rep over already-grouped rows (one per product).
    """
    visits = distinct_call_ids(
        calls.filter(F.col("rep_id").isNotNull() & F.col("product_discussed").isNotNull()),
        "rep_id",
        "product_discussed",
    )
    counts = visits.groupBy("rep_id", "product_discussed").agg(F.count("*").alias("calls"))
    rep_total = F.sum("calls").over(Window.partitionBy("rep_id"))
    return counts.withColumn("pct_of_rep_calls", pct_half_up(F.col("calls"), rep_total))


def call_rep_mismatch(calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Calls by a rep not aligned to the visited doctor, with the doctor's aligned reps."""
    visits = distinct_call_ids(calls.filter(F.col("rep_id").isNotNull()), "hcp_id", "rep_id")
    pairs = alignment_pairs(assignments)
    mismatched = visits.join(pairs, ["hcp_id", "rep_id"], "left_anti")
    aligned = pairs.groupBy("hcp_id").agg(F.sort_array(F.collect_list("rep_id")).alias("aligned_reps"))
    return mismatched.join(aligned, "hcp_id", "left").select(
        "call_id",
        "hcp_id",
        "rep_id",
        F.coalesce(F.col("aligned_reps"), F.array().cast("array<string>")).alias("aligned_reps"),
    )
