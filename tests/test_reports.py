"""Delivered reports, settled payouts, sample follow-up and coverage gaps on small made-up feeds."""

from datetime import date, datetime

from fieldforce.operators.incentives import settle_payouts
from fieldforce.operators.ordering import report_order
from fieldforce.operators.products import sample_effectiveness
from fieldforce.operators.territory import rep_coverage_gap
from fieldforce.plans.commercial import CommercialAnalysis
from fieldforce.plans.publish import REPORT_ITEMS, deliver_reports, result_tables
from fieldforce.sources.feeds import load_feeds
from tests.conftest import data_root
from tests.helpers import call, frame, rx


def test_reports_keep_their_order_and_replace_earlier_ones(spark, tmp_path):
    analysis = CommercialAnalysis(load_feeds(spark, str(data_root() / "sf0.001")), reuse_facts=True)
    deliver_reports(analysis, str(tmp_path))
    lines = deliver_reports(analysis, str(tmp_path)).collect()
    for name, df in result_tables(analysis).items():
        got = sorted((r.position, r.item) for r in lines if r.report == name)
        assert got == list(enumerate((r[REPORT_ITEMS[name]] for r in report_order(df, name).collect()), start=1))


def test_late_restatements_are_settled(spark):
    products = frame(spark, "products", [("P1", "Cardiozen", "Cardiology", 10)])
    reps = spark.createDataFrame(
        [("R1", "Ann", "North", 3, 1000), ("R2", "Bo", "North", 3, 1000)],
        "rep_id string, rep_name string, territory string, tenure_years int, annual_target_usd bigint",
    )
    pairs = frame(spark, "assignments", [("H1", "R1"), ("H2", "R2")])
    late = ("H1", "P1", "2025-12", 50, datetime(2026, 1, 15))
    sold = frame(spark, "prescriptions", [rx("H1", "P1", "2025-12", 100), rx("H2", "P1", "2025-12", 100), late])
    got = {r.rep_id: r for r in settle_payouts(sold, products, pairs, reps).collect()}
    assert (got["R1"].sales_at_close, got["R1"].sales_final, got["R1"].payout_final) == (1000, 500, 0)
    assert got["R1"].settlement_usd == -got["R1"].payout_at_close < 0
    assert (got["R2"].sales_final, got["R2"].settlement_usd) == (1000, 0)


def test_only_visits_with_full_follow_up_count(spark):
    calls = frame(spark, "calls", [call("C1", "H1", day=date(2025, 9, 30)), call("C2", "H1", day=date(2025, 10, 1))])
    current = frame(spark, "prescriptions", [rx("H1", "P1", "2025-12", 7)])
    products = frame(spark, "products", [("P1", "Cardiozen", "Cardiology", 10)])
    got = sample_effectiveness(calls, current, products).collect()
    assert [(r.month, r.sampled_rx_after) for r in got] == [("2025-09", 7)]


def test_blank_or_unknown_territories_are_no_gap(spark):
    doctors = [("H1", "North ", 5, "x"), ("H2", None, 5, "x"), ("H3", "South", 5, "x"), ("H4", " ", 5, "x")]
    tiers = spark.createDataFrame(doctors, "hcp_id string, territory string, total_revenue bigint, hcp_segment string")
    pairs = frame(spark, "assignments", [(d[0], "R1") for d in doctors])
    reps = spark.createDataFrame([("R1", "North")], "rep_id string, territory string")
    assert [r.hcp_id for r in rep_coverage_gap(tiers, pairs, reps).collect()] == ["H3"]
