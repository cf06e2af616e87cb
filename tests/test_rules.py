"""Business rules on small hand-made inputs (every row here is invented for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldforce.operators import call_plan, incentives, products, segmentation, territory
from fieldforce.operators.cleaning import current_prescriptions
from fieldforce.operators.ranking import equal_count_tiles
from fieldforce.operators.reports import key_insights
from fieldforce.operators.scoring import expected_activity, potential_score
from fieldforce.plans.commercial import CommercialAnalysis
from tests.helpers import call, doctor, feeds, frame, rx

PAY_EDGES = [
    # target, sales, attainment, payout, band
    (400000, 0, 0.0, 0.0, "Below Threshold - No Payout"),
    (400000, 319700, 79.9, 0.0, "Below Threshold - No Payout"),
    (400000, 319900, 80.0, 20000.0, "Threshold Met"),
    (400000, 321000, 80.2, 20000.0, "Threshold Met"),
    (400000, 399700, 99.9, 20000.0, "Threshold Met"),
    (400000, 399905, 100.0, 40000.0, "Target Achieved"),
    (400000, 400000, 100.0, 40000.0, "Target Achieved"),
    (400000, 479700, 119.9, 40000.0, "Target Achieved"),
    (400000, 479900, 120.0, 39985.0, "Accelerator Tier"),
    (400000, 480000, 120.0, 40000.0, "Accelerator Tier"),
    (400000, 1086240, 271.6, 130936.0, "Accelerator Tier"),
    (600000, 757545, 126.3, 65631.75, "Accelerator Tier"),
    (500000, 401325, 80.3, 25000.0, "Threshold Met"),
    (500000, 385855, 77.2, 0.0, "Below Threshold - No Payout"),
]


def test_pay_band_edges(spark):
    reps = frame(spark, "reps", [(f"R{i:02d}", "Rep", "North", 1.0, t) for i, (t, *_rest) in enumerate(PAY_EDGES)])
    sales = spark.createDataFrame(
        [(f"R{i:02d}", s) for i, (_t, s, *_rest) in enumerate(PAY_EDGES)], "rep_id string, actual_sales_usd long"
    )
    ic = incentives.incentive_compensation(incentives.rep_attainment(reps, sales))
    got = {r.rep_id: (r.attainment_pct, r.incentive_payout_usd, r.ic_tier) for r in ic.collect()}
    for i, (_t, _s, att, pay, band) in enumerate(PAY_EDGES):
        assert got[f"R{i:02d}"] == (att, pay, band)


def test_zero_or_missing_target_gives_nulls(spark):
    reps = frame(spark, "reps", [("R1", "Rep", "North", 1.0, 0), ("R2", "Rep", "North", 1.0, None)])
    sales = spark.createDataFrame([("R1", 5000), ("R2", 5000)], "rep_id string, actual_sales_usd long")
    rows = incentives.incentive_compensation(incentives.rep_attainment(reps, sales)).collect()
    assert all(r.attainment_pct is None and r.incentive_payout_usd is None and r.ic_tier is None for r in rows)


def test_rep_without_sales_is_kept(spark):
    reps = frame(spark, "reps", [("R1", "Rep", "North", 1.0, 400000)])
    sales = spark.createDataFrame([], "rep_id string, actual_sales_usd long")
    row = incentives.incentive_compensation(incentives.rep_attainment(reps, sales)).first()
    assert (row.actual_sales_usd, row.attainment_pct, row.incentive_payout_usd) == (0, 0.0, 0.0)


@pytest.mark.parametrize("n", list(range(0, 26)) + [97, 301])
def test_equal_count_tiles_match_ntile(spark, n):
    rows = [(f"H{i:04d}", (i * 7919) % 5) for i in range(n)]  # heavy ties on revenue
    df = spark.createDataFrame(rows, "hcp_id string, total_revenue long").repartition(5)
    got = equal_count_tiles(df, segmentation.revenue_order(), 3, "tile")
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    q, m = divmod(n, 3)
    sizes = [q + (1 if t < m else 0) for t in range(3)]
    expected, start = {}, 0
    for t, size in enumerate(sizes, start=1):
        for hcp_id, _rev in order[start:start + size]:
            expected[hcp_id] = t
        start += size
    assert {r.hcp_id: r.tile for r in got.collect()} == expected


def test_equal_revenue_doctors_split_by_id(spark):
    hcps = [doctor(f"H{i}") for i in range(1, 8)]
    f = feeds(spark, hcps=hcps)
    seg = {r.hcp_id: r.hcp_segment for r in CommercialAnalysis(f).segmentation.collect()}
    assert [seg[f"H{i}"][:6] for i in range(1, 8)] == ["Tier 1"] * 3 + ["Tier 2"] * 2 + ["Tier 3"] * 2


def test_two_doctors_fill_only_two_tiers(spark):
    f = feeds(spark, hcps=[doctor("H1"), doctor("H2")])
    segs = sorted(r.hcp_segment for r in CommercialAnalysis(f).segmentation.collect())
    assert segs == ["Tier 1 - High Value", "Tier 2 - Medium Value"]


def _plan_feeds(spark):
    products_rows = [("P1", "Cardiozen", "Cardiology", 100), ("P2", "Dermalux", None, None)]
    hcps = [doctor(f"H{i}") for i in range(1, 5)]
    prescriptions = [
        rx("H1", "P1", "2025-01", 50), rx("H1", "P1", "2025-02", 40),
        rx("H2", "P1", "2025-01", 30), rx("H2", "P1", "2025-01", 30),  # re-sent copy
        rx("H3", "P1", "2025-01", 5), rx("H3", "P1", "2025-01", 25, days_late=30),  # restated later
        rx("HX", "P1", "2025-01", 99),  # unknown doctor
        rx("H1", "PX", "2025-01", 99),  # unknown product
    ]
    calls_rows = [call("C1", "H1"), call("C2", "H1"), call("C3", "H1"), call("C3", "H1"), call("C9", "HX")]
    return feeds(spark, products=products_rows, hcps=hcps, prescriptions=prescriptions, calls=calls_rows)


def test_facts_are_counted_once(spark):
    f = _plan_feeds(spark)
    a = CommercialAnalysis(f)
    revenue = {r.hcp_id: r.total_revenue for r in segmentation.hcp_revenue(f.hcps, f.prescriptions, f.products).collect()}
    assert revenue == {"H1": 9000, "H2": 3000, "H3": 2500, "H4": 0}
    seg = {r.hcp_id: r for r in a.segmentation.collect()}
    assert seg["H1"].total_revenue == 9000 and seg["H1"].total_rx == 90
    assert seg["H2"].total_revenue == 3000
    assert seg["H3"].total_revenue == 2500  # the restatement replaces the first count
    assert seg["H4"].total_revenue == 0 and seg["H4"].hcp_segment == "Tier 3 - Low Value"
    plan = {r.hcp_id: r for r in a.call_planning.collect()}
    assert plan["H1"].actual_calls == 3
    assert (plan["H4"].call_gap, plan["H4"].call_plan_action) == (-3, "UNDER-CALLED - Increase Visits")
    assert "HX" not in plan


def test_unknown_doctor_counts_in_product_report_only(spark):
    a = CommercialAnalysis(_plan_feeds(spark))
    jan = [r for r in a.marketing.collect() if r.month == "2025-01"]
    assert len(jan) == 1 and jan[0].total_rx == 50 + 30 + 25 + 99


@pytest.mark.parametrize(
    "tile,calls,action",
    [(1, 11, "U"), (1, 12, "T"), (1, 15, "T"), (1, 16, "O"), (2, 5, "U"), (2, 6, "T"), (2, 7, "T"), (2, 8, "O"),
     (3, 2, "U"), (3, 3, "T"), (3, 4, "O")],
)
def test_on_target_band(spark, tile, calls, action):
    df = spark.createDataFrame([(tile, calls)], "tile int, actual_calls long").withColumn(
        "recommended_annual_calls", F.element_at(F.array(F.lit(12), F.lit(6), F.lit(3)), F.col("tile")).cast("long")
    )
    labels = {"U": "UNDER-CALLED - Increase Visits", "T": "ON TARGET", "O": "OVER-CALLED - Reallocate Time"}
    assert call_plan.call_gap_action(df).first().call_plan_action == labels[action]


def test_share_of_month_rules(spark):
    products_rows = [("P1", "Same", "Area", 1), ("P2", "Same", "Area", 1), ("P3", "Other", "Area", 1),
                     ("P4", "Zero", "Area", 0)]
    prescriptions = [rx("H1", "P1", "2025-01", 20), rx("H2", "P2", "2025-01", 9), rx("H3", "P3", "2025-01", 19971),
                     rx("H1", "P4", "2025-02", 5), rx("H1", "PX", "2025-01", 1000)]
    mkt = products.marketing_analytics(frame(spark, "prescriptions", prescriptions), frame(spark, "products", products_rows))
    rows = {(r.product_name, r.month): r for r in mkt.collect()}
    assert rows[("Same", "2025-01")].total_revenue == 29
    assert rows[("Same", "2025-01")].pct_of_month_revenue == 0.15
    assert rows[("Zero", "2025-02")].pct_of_month_revenue is None
    assert len(rows) == 3


def test_latest_delivery_wins_and_null_is_kept(spark):
    rows = [rx("H1", "P1", "2025-01", 5, days_late=10), rx("H1", "P1", "2025-01", 7, days_late=2),
            rx("H1", "P1", "2025-02", 5), rx("H1", "P1", "2025-02", None, days_late=3)]
    got = {r.month: r.rx_count for r in current_prescriptions(frame(spark, "prescriptions", rows)).collect()}
    assert got == {"2025-01": 5, "2025-02": None}


def test_empty_inputs_give_one_headline_row(spark):
    a = CommercialAnalysis(feeds(spark))
    row = key_insights(a.call_planning, a.incentive_compensation, a.marketing).collect()
    assert len(row) == 1
    assert (row[0].high_value_under_called, row[0].total_payout_usd, row[0].total_payout_text, row[0].top_product) == (
        0, 0.0, "$0", None)
    assert products.top_product(a.marketing).count() == 0
    assert incentives.incentive_kpis(a.incentive_compensation).first().total_payout_usd == 0.0


def test_top_product_tie_goes_to_first_name(spark):
    mkt = spark.createDataFrame([("Beta", 10), ("Alpha", 10), ("Gamma", 3)], "product_name string, total_revenue long")
    assert products.top_product(mkt).first().product_name == "Alpha"


def test_territory_without_reps_falls_back(spark):
    reps = frame(spark, "reps", [("R1", "A", "North", 1.0, 1), ("R2", "B", "North", 1.0, 1), ("R3", "C", "South", 1.0, 1)])
    hcps = frame(spark, "hcps", [doctor(f"H{i:03d}", "North") for i in range(200)] + [doctor("HW", "West"), doctor("HN", None)])
    got = {r.hcp_id: r for r in territory.assign_reps(hcps, reps).collect()}
    assert got["HW"].assigned_by_fallback and got["HW"].rep_id in {"R1", "R2", "R3"}
    assert got["HN"].assigned_by_fallback
    north = [got[f"H{i:03d}"].rep_id for i in range(200)]
    assert set(north) == {"R1", "R2"} and 60 <= north.count("R1") <= 140


def test_potential_score_examples(spark):
    hcps = frame(spark, "hcps", [("H1", "x", "t", 35, 1000, 1), ("H2", "x", "t", 70, 1000, 1), ("H3", "x", "t", 1, 10, 0),
                                 ("H4", "x", "t", None, 10, 0)])
    got = {r.hcp_id: r.rx_potential_score for r in potential_score(hcps).collect()}
    assert got["H1"] == pytest.approx(85.0) and got["H2"] == 100.0 and got["H4"] is None


def test_expected_activity_example(spark):
    # H1: half the top volume (25) + affiliated (15) + 35 years (20) = 60.
    hcps = frame(spark, "hcps", [("H1", "x", "t", 35, 500, 1), ("H2", "x", "t", 1, 1000, 0)])
    calls_rows = [call(f"C{i}", "H1") for i in range(4)]
    rows = {r.hcp_id: r for r in expected_activity(hcps, frame(spark, "calls", calls_rows)).collect()}
    h1 = rows["H1"]  # 25 + 15 + 20 = 60
    assert h1.rx_potential_score == pytest.approx(60.0)
    assert (h1.expected_calls, h1.baseline_rx_yearly, h1.baseline_rx_monthly) == pytest.approx((5.0, 102.0, 8.5))


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from fieldforce import schemas
    from fieldforce.sources.files import read_csv, write_csv

    rows = [("Name, with comma", 'Say "hi"', "2025-01", 1, 10, 0.15), ("Élan ünïcode " + "x" * 300, None, "2025-02", 2, None, None)]
    df = spark.createDataFrame(rows, schemas.MARKETING_ANALYTICS)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    write_csv(df, out)  # replaces the first write
    back = read_csv(spark, out, schemas.MARKETING_ANALYTICS)
    assert sorted(back.collect()) == sorted(df.collect())
    assert dict(back.dtypes)["month"] == "string"


def test_results_survive_repartitioning(spark):
    f = _plan_feeds(spark)
    base = sorted(CommercialAnalysis(f).segmentation.collect())
    shuffled = type(f)(**{k: v.repartition(7) for k, v in f.as_dict().items()})
    assert sorted(CommercialAnalysis(shuffled).segmentation.collect()) == base


def test_report_order_and_potential_noise(spark):
    from fieldforce.operators.ordering import report_order

    plan = spark.createDataFrame(
        [("H2", "Tier 1 - High Value", -3), ("H1", "Tier 1 - High Value", -3), ("H3", "Tier 2 - Medium Value", -9)],
        "hcp_id string, segment string, call_gap long",
    )
    assert [r.hcp_id for r in report_order(plan, "call_planning").collect()] == ["H1", "H2", "H3"]
    hcps = spark.createDataFrame(
        [("H1", "x", "t", 35, 1000, 1, 0.0), ("H2", "x", "t", 35, 1000, 1, 20.0), ("H3", "x", "t", 35, 1000, 1, -90.0)],
        "hcp_id string, specialty string, territory string, years_in_practice long, "
        "patient_volume_monthly long, hospital_affiliated long, noise double",
    )
    got = {r.hcp_id: r.rx_potential_score for r in potential_score(hcps, noise_col="noise").collect()}
    assert got == pytest.approx({"H1": 85.0, "H2": 100.0, "H3": 0.0})


def test_rank_within_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from fieldforce.operators.ranking import rank_within_groups

    rows = [(None if i % 11 == 0 else f"G{i % 3}", i % 4, f"K{i:03d}") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v long, k string").repartition(4)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {r.k: r.rank for r in rank_within_groups(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.k: r.rn for r in df.select("k", F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_pareto_on_no_doctors_and_on_zero_revenue(spark):
    empty = spark.createDataFrame([], "hcp_id string, total_revenue long")
    rows = sorted(segmentation.doctor_revenue_pareto(empty).collect())
    assert [(r.threshold_pct, r.doctors_needed, r.pct_of_doctors) for r in rows] == [
        (50, 0, None), (80, 0, None), (90, 0, None)]
    zero = spark.createDataFrame([("H1", 0), ("H2", 0)], "hcp_id string, total_revenue long")
    assert {r.doctors_needed for r in segmentation.doctor_revenue_pareto(zero).collect()} == {0}
    some = spark.createDataFrame([("H1", 50), ("H2", 30), ("H3", 20), ("H4", 0)], "hcp_id string, total_revenue long")
    got = {r.threshold_pct: (r.doctors_needed, r.pct_of_doctors) for r in segmentation.doctor_revenue_pareto(some).collect()}
    assert got == {50: (1, 25.0), 80: (2, 50.0), 90: (3, 75.0)}


def test_top_prescriber_at_exactly_one_percent_is_reported(spark):
    from fieldforce.operators.sketches import approx_top_prescribers

    # Made-up deliveries: H1 writes 3 of 300 prescriptions of P1 (exactly 1%).
    rows = [rx("H1", "P1", "2025-01", 3), rx("H2", "P1", "2025-01", 290), rx("H3", "P1", "2025-01", 7)]
    got = {r.hcp_id for r in approx_top_prescribers(frame(spark, "prescriptions", rows)).collect()}
    assert got == {"H1", "H2", "H3"}


def test_over_call_test_is_exact_for_any_target(spark):
    # 30 x 1.3 = 39 exactly: 39 calls are on target, 40 are over.
    from fieldforce.rules import CallPlanRules

    df = spark.createDataFrame([(39, 30), (40, 30), (13, 10), (14, 10)], "actual_calls long, recommended_annual_calls long")
    got = [r.call_plan_action for r in call_plan.call_gap_action(df, CallPlanRules()).orderBy("recommended_annual_calls", "actual_calls").collect()]
    assert got == ["ON TARGET", "OVER-CALLED - Reallocate Time", "ON TARGET", "OVER-CALLED - Reallocate Time"]
