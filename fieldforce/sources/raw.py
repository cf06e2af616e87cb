"""Landing the raw feeds: declared schemas, rejected rows set aside, counts reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce import schemas
from fieldforce.sources.feeds import FEED_NAMES, feed_path, read_feed
from fieldforce.sources.tables import replace_table

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def rejection_reason(name: str) -> F.Column:
    """Why a row of feed ``name`` cannot be loaded, or NULL when it can."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in schemas.REQUIRED[name]]
    if "month" in schemas.FEEDS[name].fieldNames():
        checks.append((F.col("month").isNotNull() & ~F.col("month").rlike(MONTH_PATTERN), "bad month"))
    reason = None
    for test, text in checks:
        reason = F.when(test, F.lit(text)) if reason is None else reason.when(test, F.lit(text))
    return reason


def land_feed(spark: SparkSession, name: str, source: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land one feed as the named table ``landed_<name>`` and its rejects as ``quarantine_<name>``.

    The tables' files live under ``out_dir``. Both writes replace an earlier load, so
    a rerun or a restart after a stop ends in the same state. Rejected rows keep
    their values as JSON text next to the reason. Returns scans of both tables.
    """
    raw = read_feed(spark, source, name)
    flagged = raw.withColumn("_reason", rejection_reason(name))
    landed = replace_table(
        flagged.filter(F.col("_reason").isNull()).drop("_reason"), f"landed_{name}", f"{out_dir}/{name}"
    )
    rejected = replace_table(
        flagged.filter(F.col("_reason").isNotNull()).select(
            F.to_json(F.struct(*schemas.FEEDS[name].fieldNames())).alias("row"), F.col("_reason").alias("reason")
        ),
        f"quarantine_{name}",
        f"{out_dir}/quarantine/{name}",
    )
    return landed, rejected


def load_raw_feeds(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land all six feeds of ``folder`` as named tables under ``out_dir``; report the counts.

    One row per feed: rows read (counted in the feed itself, so that a lost row shows),
    rows loaded (rows in the landed table) and rows rejected (rows in its quarantine);
    nothing is trimmed, re-cased or de-duplicated.
    """
    parts = []
    for name in FEED_NAMES:
        landed, rejected = land_feed(spark, name, feed_path(folder, name), out_dir)
        loaded = landed.agg(F.count("*").alias("rows_loaded"))
        bad = rejected.agg(F.count("*")).scalar()
        read = read_feed(spark, feed_path(folder, name), name).agg(F.count("*")).scalar()
        parts.append(
            loaded.select(
                F.lit(name).alias("table_name"),
                read.alias("rows_read"),
                "rows_loaded",
                bad.alias("rows_rejected"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
