"""Turning the raw feeds into clean facts.

The feeds arrive dirty: prescriptions are restated and re-sent, calls are re-sent,
the alignment repeats rows and names unknown ids. These operators give each later
analysis one agreed view of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.session import dealt_by

PRESCRIPTION_KEY = ("hcp_id", "product_id", "month")


def current_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """One row per (hcp_id, product_id, month) holding its latest delivery.

    A restatement arrives with a later ``received_at`` and replaces the earlier count;
    a late-arriving older delivery never wins; re-sent copies (equal in key and
    ``received_at``) collapse. A null count of the latest delivery stays null.

    The rows are dealt out by doctor first: few of them are copies or restatements, so
    merging before the shuffle would hold nearly every row in memory for nothing. What is
    summed per doctor afterwards needs no further shuffle.
    """
    return dealt_by(prescriptions, "hcp_id").groupBy(*PRESCRIPTION_KEY).agg(
        F.max_by("rx_count", "received_at").alias("rx_count"),
        F.max("received_at").alias("received_at"),
    )


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """The call log with each visit (``call_id``) once.

    A repeated ``call_id`` is always an exact copy of its first row, so removing
    whole-row duplicates keeps exactly one row per call. Grouping on all columns is
    a key-only hash aggregate: copies merge on the map side before the shuffle.
    """
    return calls.distinct()


def distinct_call_ids(calls: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``call_id`` together with the given columns (copies are identical rows)."""
    return calls.select("call_id", *columns).distinct()


def alignment_pairs(assignments: DataFrame) -> DataFrame:
    """Distinct (hcp_id, rep_id) pairs of the alignment feed, unknown ids included."""
    return assignments.select("hcp_id", "rep_id").distinct()


def current_alignment(assignments: DataFrame, hcps: DataFrame, reps: DataFrame) -> DataFrame:
    """Distinct pairs of known doctors and known reps, flagging doctors shared by reps.

    ``shared`` comes from a per-doctor count joined back rather than a window, so a
    doctor aligned to very many reps is split by adaptive skew handling instead of
    landing in one task.
    """
    pairs = (
        alignment_pairs(assignments)
        .join(hcps.select("hcp_id"), "hcp_id", "left_semi")
        .join(reps.select("rep_id"), "rep_id", "left_semi")
    )
    per_doctor = pairs.groupBy("hcp_id").agg(F.count("*").alias("_reps"))
    return pairs.join(per_doctor, "hcp_id").select(
        "hcp_id", "rep_id", (F.col("_reps") > 1).alias("shared")
    )


def _one_spelling(df: DataFrame, column: str) -> DataFrame:
    """Give all values of ``column`` that differ in outer white space or case their usual spelling."""
    trimmed = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")  # (?U): no-break spaces too
    spelled = df.withColumn("_text", F.when(trimmed != "", trimmed)).withColumn("_key", F.lower(F.upper("_text")))
    counts = spelled.filter(F.col("_key").isNotNull()).groupBy("_key", "_text").agg((-F.count("*")).alias("_less"))
    usual = counts.groupBy("_key").agg(F.min(F.struct("_less", "_text"))["_text"].alias("_usual"))
    return spelled.join(usual, "_key", "left").withColumn(column, F.col("_usual")).drop("_key", "_text", "_usual")


def standardise_doctors(hcps: DataFrame) -> DataFrame:
    """Every doctor with specialty and territory spelled one way, and whether that changed either.

    A group of values that differ only in case takes its most frequent spelling, of equally
    frequent ones the first in text order. Blank values become NULL.
    """
    given = hcps.select(
        "hcp_id", "specialty", "territory", F.col("specialty").alias("_specialty"), F.col("territory").alias("_territory")
    )
    same = F.col("specialty").eqNullSafe(F.col("_specialty")) & F.col("territory").eqNullSafe(F.col("_territory"))
    spelled = _one_spelling(_one_spelling(given, "specialty"), "territory")
    return spelled.select("hcp_id", "specialty", "territory", (~same).alias("corrected"))
