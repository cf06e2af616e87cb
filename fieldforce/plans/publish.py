"""Batch entry points that write result tables and report what they wrote.

Every table is written with ``overwrite``: Spark's commit protocol stages files and
moves them into place when the job commits, and a rerun (or a run restarted after a
stop) replaces whatever an earlier attempt left, so each table ends complete and
without repeated rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce import schemas
from fieldforce.operators import call_plan, incentives, products, segmentation
from fieldforce.operators.cleaning import dedupe_calls
from fieldforce.operators.ordering import report_order
from fieldforce.operators.ranking import global_rank
from fieldforce.operators.scoring import potential_score
from fieldforce.plans.commercial import CommercialAnalysis
from fieldforce.sources.feeds import Feeds
from fieldforce.sources.files import read_csv, write_csv

RESULT_NAMES = tuple(schemas.RESULTS)
DASHBOARD_NAMES = (
    "segment_revenue_share",
    "segmentation_kpis",
    "volume_vs_revenue",
    "action_distribution",
    "high_value_under_called",
    "incentive_kpis",
    "rep_leaderboard",
    "monthly_product_trend",
    "area_revenue",
)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> None:
    """Write independent tables concurrently, each to ``<out_dir>/<name>``.

    Each write is its own Spark job; submitting several at once lets the scheduler
    fill the cluster while one job is in a narrow stage. A failure in any write is
    raised once all have finished or failed.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()]
        for future in futures:
            future.result()


def written_counts(spark: SparkSession, out_dir: str, names: tuple[str, ...]) -> DataFrame:
    """``table_name, row_count`` of tables already written under ``out_dir``, in order."""
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count("*").cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def result_tables(analysis: CommercialAnalysis) -> dict[str, DataFrame]:
    """The five result tables by name, all from one tiering."""
    results = {
        "hcp_segmentation": analysis.segmentation,
        "call_planning": analysis.call_planning,
        "incentive_compensation": analysis.incentive_compensation,
        "marketing_analytics": analysis.marketing,
        "segment_summary": analysis.segment_summary,
    }
    return {name: df.select(*schemas.RESULTS[name].fieldNames()) for name, df in results.items()}


def publish_results(analysis: CommercialAnalysis, out_dir: str) -> DataFrame:
    """Write the five result tables and return their row counts."""
    write_tables(result_tables(analysis), out_dir)
    return written_counts(analysis.feeds.hcps.sparkSession, out_dir, RESULT_NAMES)


# What a line of each report is about.
REPORT_ITEMS = {
    "hcp_segmentation": "hcp_id",
    "call_planning": "hcp_id",
    "incentive_compensation": "rep_id",
    "marketing_analytics": "product_name",
    "segment_summary": "hcp_segment",
}


def deliver_reports(analysis: CommercialAnalysis, out_dir: str) -> DataFrame:
    """Write the five results as CSV reports, each in its reading order, and list their lines.

    A report is the folder ``<out_dir>/<name>``, which replaces an earlier one; its files
    follow each other by name. The list, read back from the files, has ``report``,
    ``position`` (from 1) and ``item``: the doctor, rep, product or tier of the line.
    """
    spark = analysis.feeds.hcps.sparkSession
    listed = []
    for name, df in result_tables(analysis).items():
        write_csv(report_order(df, name), f"{out_dir}/{name}")
        # A file is read by one task from top to bottom, so its line ids ascend.
        lines = read_csv(spark, f"{out_dir}/{name}", schemas.RESULTS[name]).select(
            F.col(REPORT_ITEMS[name]).alias("item"),
            F.input_file_name().alias("_file"),
            F.monotonically_increasing_id().alias("_line"),
        )
        ranked = global_rank(lines, [F.col("_file").asc(), F.col("_line").asc()])
        listed.append(ranked.select(F.lit(name).alias("report"), F.col("_rank").alias("position"), "item"))
    return reduce(DataFrame.unionByName, listed)


def read_results(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The published result tables, read with their declared schemas."""
    return {
        name: spark.read.schema(schemas.RESULTS[name]).parquet(f"{out_dir}/{name}")
        for name in RESULT_NAMES
    }


def dashboard_tables(published: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine tables behind the dashboard's four tabs, from published results."""
    seg = published["hcp_segmentation"]
    plan = published["call_planning"]
    ic = published["incentive_compensation"]
    mkt = published["marketing_analytics"]
    summary = published["segment_summary"]
    return {
        "segment_revenue_share": segmentation.segment_revenue_share(summary),
        "segmentation_kpis": segmentation.segmentation_kpis(seg),
        "volume_vs_revenue": segmentation.volume_vs_revenue(seg),
        "action_distribution": call_plan.action_distribution(plan),
        "high_value_under_called": call_plan.high_value_under_called(plan),
        "incentive_kpis": incentives.incentive_kpis(ic),
        "rep_leaderboard": incentives.rep_leaderboard(ic),
        "monthly_product_trend": products.monthly_product_trend(mkt),
        "area_revenue": products.area_revenue(mkt),
    }


def refresh_dashboard_tables(analysis: CommercialAnalysis, out_dir: str) -> DataFrame:
    """Publish the results, then write the dashboard tables from what was published."""
    spark = analysis.feeds.hcps.sparkSession
    published_dir = f"{out_dir}/published"
    publish_results(analysis, published_dir)
    tables = dashboard_tables(read_results(spark, published_dir))
    dashboard_dir = f"{out_dir}/dashboard"
    write_tables({name: tables[name] for name in DASHBOARD_NAMES}, dashboard_dir)
    return written_counts(spark, dashboard_dir, DASHBOARD_NAMES)


# Prepared tables keyed by doctor; bucketing them on hcp_id co-locates their joins
# and per-doctor aggregates.
DOCTOR_KEYED = ("hcps", "calls", "prescriptions")


def write_named_table(df: DataFrame, name: str, path: str, buckets: int | None = None) -> None:
    """Replace the named Parquet table ``name`` stored at ``path``.

    With ``buckets`` the rows are hash-bucketed and sorted on ``hcp_id``: Spark then
    reads the table already partitioned by doctor, so grouping by doctor or joining
    two tables bucketed the same way needs no shuffle.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if buckets:
        writer = writer.bucketBy(buckets, "hcp_id").sortBy("hcp_id")
    writer.saveAsTable(name)


def prepare_commercial_tables(
    feeds: Feeds, out_dir: str, table_prefix: str | None = None, doctor_buckets: int | None = None
) -> DataFrame:
    """Write the analysis tables from the raw feeds and return rows written per table.

    Calls once per visit, current priced prescriptions, scored doctors, and reps with
    credited sales and attainment. With ``table_prefix`` the tables are also named
    (``<prefix><table>``), and with ``doctor_buckets`` the doctor-keyed ones are
    bucketed on ``hcp_id``: the feeds are then de-duplicated and shuffled once, and
    analyses run on the prepared tables (the operators take them directly) without
    shuffling the facts again.
    """
    spark = feeds.hcps.sparkSession
    analysis = CommercialAnalysis(feeds, reuse_facts=True)
    scored = feeds.hcps.join(potential_score(feeds.hcps), "hcp_id", "left")
    tables = {
        "products": feeds.products,
        "reps": analysis.attainment,
        "hcps": scored,
        "calls": dedupe_calls(feeds.calls),
        "prescriptions": analysis.priced,
    }
    if table_prefix is None:
        write_tables(tables, out_dir)
    else:
        for name, df in tables.items():
            buckets = doctor_buckets if name in DOCTOR_KEYED else None
            write_named_table(df, f"{table_prefix}{name}", f"{out_dir}/{name}", buckets)
    return written_counts(spark, out_dir, tuple(tables))
