"""Plan shape, restart safety and idempotent merges."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fieldforce.operators import segmentation
from fieldforce.operators.call_plan import calls_per_hcp
from fieldforce.operators.products import lapsed_prescribers, prescribed, products_prescribed_together
from fieldforce.operators.segmentation import hcp_monthly_revenue
from fieldforce.plans import jobs, publish
from fieldforce.plans.commercial import CommercialAnalysis
from fieldforce.plans.upsert import merge_deliveries, read_keyed
from fieldforce.sources.feeds import load_feeds
from tests.conftest import data_root
from tests.helpers import doctor, feeds, frame, rx


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["hcp_segmentation", "call_planning", "incentive_compensation", "marketing_analytics", "rep_leaderboard"]
)
def test_no_python_udfs_and_no_single_task_ntile(spark, folder, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, folder), capsys)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "ntile"):
        assert marker not in text


def test_filters_and_columns_reach_the_scan(spark, folder, capsys):
    text = plan_text(jobs.monthly_call_activity(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(rep_id), IsNotNull(call_date)]" in text
    text = plan_text(calls_per_hcp(load_feeds(spark, folder).calls), capsys)
    assert "ReadSchema: struct<call_id:string,hcp_id:string>" in text


def test_catalogue_is_broadcast(spark, folder, capsys):
    text = plan_text(jobs.price_prescriptions(spark, folder), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def _shuffles(df) -> int:
    """Shuffles by key in the plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _few_prescriptions(spark):
    # Made-up deliveries: one restated, one sent twice, one of an unknown doctor.
    rows = [rx("H1", "P1", "2025-01", 5), rx("H1", "P1", "2025-01", 7, days_late=3), rx("H1", "P2", "2025-02", 2),
            rx("H2", "P1", "2025-11", 4), rx("H2", "P2", "2025-01", 1), rx("H2", "P2", "2025-01", 1), rx("H9", "P1", "2025-01", 8)]
    few = feeds(spark, hcps=[doctor("H1"), doctor("H2")], prescriptions=rows,
                products=[("P1", "Avo", "Heart", 10), ("P2", "Bex", "Heart", 3)])
    return replace(few, hcps=F.broadcast(few.hcps), products=F.broadcast(few.products))


def test_lapsed_prescribers_deal_out_the_facts_once(spark):
    few = _few_prescriptions(spark)
    lapsed = lapsed_prescribers(prescribed(CommercialAnalysis(few).current, few.hcps, few.products))
    assert {tuple(r) for r in lapsed.collect()} == {("H1", "Avo", 70), ("H1", "Bex", 6), ("H2", "Bex", 3)}
    assert _shuffles(lapsed.select("*")) == 1


def test_monthly_revenue_deals_out_the_facts_once(spark):
    few = _few_prescriptions(spark)
    monthly = hcp_monthly_revenue(few.hcps, CommercialAnalysis(few).priced)
    assert {tuple(r) for r in monthly.collect()} == {
        ("H1", "2025-01", 7, 70), ("H1", "2025-02", 2, 6), ("H2", "2025-11", 4, 40), ("H2", "2025-01", 1, 3)
    }
    assert _shuffles(monthly.select("*")) == 1


def test_prescribed_pairs_read_the_facts_once(spark):
    few = _few_prescriptions(spark)
    pairs = products_prescribed_together(prescribed(CommercialAnalysis(few).current, few.hcps, few.products))
    assert [tuple(r) for r in pairs.collect()] == [("Avo", "Bex", 2, 2, 2, 1.0)]
    assert "received_at" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_tiering_sorts_stored_totals(spark, monkeypatch):
    few = _few_prescriptions(spark)
    given = []
    monkeypatch.setattr(segmentation, "assign_tiers", lambda totals, rules: given.append(totals) or totals)
    segmentation.segment_doctors(few.hcps, CommercialAnalysis(few).priced)
    assert _shuffles(given[0]) == 0  # sorting reads its input twice


def test_keyed_table_is_merged_after_the_shuffle(spark, tmp_path):
    # Made-up deliveries. Merging before the shuffle would hold nearly every row in memory.
    merge_deliveries(spark, frame(spark, "prescriptions", [rx("H1", "P1", "2025-01", 5), rx("H2", "P1", "2025-02", 3)]), str(tmp_path / "t"))
    plan = read_keyed(spark, str(tmp_path / "t"))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")


def test_publish_rerun_replaces_tables(spark, folder, tmp_path):
    analysis = CommercialAnalysis(load_feeds(spark, folder))
    out = str(tmp_path / "results")
    first = {r.table_name: r.row_count for r in publish.publish_results(analysis, out).collect()}
    second = {r.table_name: r.row_count for r in publish.publish_results(analysis, out).collect()}
    assert first == second
    assert first["hcp_segmentation"] == load_feeds(spark, folder).hcps.count()
    seg = spark.read.parquet(f"{out}/hcp_segmentation")
    assert seg.count() == seg.select("hcp_id").distinct().count()
    plan = spark.read.parquet(f"{out}/call_planning")
    tiers = seg.select("hcp_id", F.col("hcp_segment").alias("segment"))
    assert plan.join(tiers, ["hcp_id", "segment"]).count() == seg.count()


def test_prescription_merge_is_order_free_and_idempotent(spark, tmp_path):
    # Made-up deliveries: a restatement, a late older delivery and a re-sent copy.
    early = [rx("H1", "P1", "2025-01", 5), rx("H2", "P1", "2025-02", 3)]
    late = [rx("H1", "P1", "2025-01", 9, days_late=20), rx("H1", "P1", "2025-01", 4, days_late=-5),
            rx("H2", "P1", "2025-02", 3), rx("H3", "P2", "2025-03", None)]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    merge_deliveries(spark, frame(spark, "prescriptions", early), a)
    merge_deliveries(spark, frame(spark, "prescriptions", late), a)
    merge_deliveries(spark, frame(spark, "prescriptions", late), a)  # replayed batch
    merge_deliveries(spark, frame(spark, "prescriptions", late), b)
    merge_deliveries(spark, frame(spark, "prescriptions", early), b)
    rows_a = sorted(read_keyed(spark, a).collect())
    assert rows_a == sorted(read_keyed(spark, b).collect())
    counts = {(r.hcp_id, r.month): r.rx_count for r in rows_a}
    assert counts == {("H1", "2025-01"): 9, ("H2", "2025-02"): 3, ("H3", "2025-03"): None}


def test_landed_feeds_are_named_tables_with_a_quarantine(spark, tmp_path):
    from fieldforce.sources.raw import load_raw_feeds

    folder = str(data_root() / "odd")
    counts = {r.table_name: r for r in load_raw_feeds(spark, folder, str(tmp_path / "landing")).collect()}
    for name, row in counts.items():
        assert spark.table(f"landed_{name}").count() == row.rows_loaded
        assert spark.table(f"quarantine_{name}").count() == row.rows_rejected
    reasons = {r.reason for r in spark.table("quarantine_calls").select("reason").distinct().collect()}
    assert reasons <= {"missing call_id", "missing hcp_id", "missing received_at"}
    month = dict(spark.table("landed_prescriptions").dtypes)["month"]
    assert month == "string"


def test_bucketed_prepared_tables_need_no_shuffle_per_doctor(spark, folder, tmp_path, capsys):
    from fieldforce.operators.pricing import revenue_per_doctor
    from fieldforce.operators.segmentation import doctor_totals
    from fieldforce.plans.publish import prepare_commercial_tables

    counts = prepare_commercial_tables(load_feeds(spark, folder), str(tmp_path / "prepared"), "prep_", 8).collect()
    assert {r.table_name for r in counts} == {"products", "reps", "hcps", "calls", "prescriptions"}
    priced = spark.table("prep_prescriptions")
    hcps = spark.table("prep_hcps").drop("rx_potential_score")
    text = plan_text(revenue_per_doctor(priced), capsys)
    assert "Exchange" not in text
    # The same doctor totals as from the raw feeds, without shuffling the facts.
    raw = CommercialAnalysis(load_feeds(spark, folder))
    expected = sorted(doctor_totals(raw.feeds.hcps, raw.priced).collect())
    assert sorted(doctor_totals(hcps, priced).collect()) == expected


def test_publishing_from_prepared_tables_matches_the_feeds(spark, folder, tmp_path):
    from fieldforce.plans.commercial import PreparedAnalysis
    from fieldforce.plans.publish import prepare_commercial_tables

    feeds = load_feeds(spark, folder)
    prepare_commercial_tables(feeds, str(tmp_path / "prepared"), "prepd_", 4)
    raw_out, prep_out = str(tmp_path / "raw"), str(tmp_path / "prep")
    publish.publish_results(CommercialAnalysis(feeds), raw_out)
    publish.publish_results(PreparedAnalysis.from_tables(spark, "prepd_"), prep_out)
    with pytest.raises(ValueError, match="alignment"):
        PreparedAnalysis.from_tables(spark, "prepd_").sales
    for name in publish.RESULT_NAMES:
        a = sorted(spark.read.parquet(f"{raw_out}/{name}").collect())
        b = sorted(spark.read.parquet(f"{prep_out}/{name}").collect())
        assert a == b, name


def test_a_stopped_merge_keeps_stored_prescriptions(spark, tmp_path):
    # The second merge stops after its files are gone and before the new ones are in place.
    table = str(tmp_path / "current")
    merge_deliveries(spark, frame(spark, "prescriptions", [rx("H1", "P1", "2025-01", 5), rx("H2", "P1", "2025-01", 3)]), table, 0)
    second = frame(spark, "prescriptions", [rx("H1", "P1", "2025-01", 9, days_late=20)])
    merge_deliveries(spark, second, table, 1)
    (tmp_path / "current" / "batch_id=1").rename(tmp_path / "unfinished")
    assert {r.hcp_id: r.rx_count for r in read_keyed(spark, table).collect()} == {"H1": 5, "H2": 3}
    merge_deliveries(spark, second, table, 1)
    assert {r.hcp_id: r.rx_count for r in read_keyed(spark, table).collect()} == {"H1": 9, "H2": 3}


def test_quarantine_and_clean_calls_partition_the_log(spark):
    from fieldforce.operators import quality

    f = load_feeds(spark, str(data_root() / "odd"))
    reasons = quality.call_reasons(f.calls, f.hcps, f.reps, f.products)
    bad = quality.failed_checks(reasons).select("call_id").distinct()
    clean = quality.passing_calls(f.calls, reasons)
    total = f.calls.select("call_id").distinct().count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "call_id").count() == 0
