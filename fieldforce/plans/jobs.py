"""Runnable jobs: each reads the feeds of a folder and returns one result DataFrame.

Every job has the signature ``job(spark, folder)``, where ``folder`` holds the six
feeds as ``<feed>.parquet``. Jobs that write tables put them in a fresh folder under
the session's shared checkpoint folder, or in ``tables_dir`` where they take one, and
return what they wrote or read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldforce import schemas
from fieldforce.operators import (
    activity,
    call_plan,
    cleaning,
    completeness,
    incentives,
    outlook,
    pricing,
    products,
    quality,
    realignment,
    reports,
    scoring,
    segmentation,
    sequences,
    sketches,
    territory,
    uptake,
    visits,
)
from fieldforce.plans import publish
from fieldforce.plans.commercial import CommercialAnalysis
from fieldforce.plans.upsert import upsert_prescriptions as merge_prescriptions
from fieldforce.session import reliable_checkpoint, work_dir
from fieldforce.sources import files, raw, tables
from fieldforce.sources.feeds import load_feeds

SAMPLE_REPORT_SQL = Path(__file__).with_name("territory_specialty_revenue.sql")


def _analysis(spark: SparkSession, folder: str, reuse_facts: bool = False) -> CommercialAnalysis:
    """The analyses over ``folder``; ``reuse_facts`` when a job reads the facts several times."""
    return CommercialAnalysis(load_feeds(spark, folder), reuse_facts=reuse_facts)


# Core analyses -------------------------------------------------------------


def hcp_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, prescriptions and value tier of every doctor."""
    return _analysis(spark, folder).segmentation


def call_planning(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended against actual visits per doctor, with gap and action."""
    return _analysis(spark, folder).call_planning


def rep_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Credited sales and rounded attainment of target per rep."""
    return _analysis(spark, folder).attainment


def incentive_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Payout and pay band of every rep."""
    return _analysis(spark, folder).incentive_compensation


def marketing_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions, revenue and share of month per product name, area and month."""
    return _analysis(spark, folder).marketing


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors and revenue per value tier."""
    return _analysis(spark, folder).segment_summary


def key_insights(spark: SparkSession, folder: str) -> DataFrame:
    """One headline row: under-called top-tier doctors, total payout, top product."""
    a = _analysis(spark, folder, reuse_facts=True)
    return reports.key_insights(a.call_planning, a.incentive_compensation, a.marketing)


# Segmentation reports --------------------------------------------------------


def volume_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per doctor: patient volume against revenue, with specialty and tier."""
    return segmentation.volume_vs_revenue(_analysis(spark, folder).segmentation)


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each tier's revenue and its share of all doctor revenue."""
    return segmentation.segment_revenue_share(_analysis(spark, folder).segment_summary)


def segmentation_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One headline row: doctors, revenue and top-tier doctors."""
    return segmentation.segmentation_kpis(_analysis(spark, folder).segmentation)


def specialty_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors and revenue per specialty and tier."""
    return segmentation.specialty_tier_mix(_analysis(spark, folder).segmentation)


def top_doctors_per_territory(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue doctors of each territory."""
    return segmentation.top_doctors_per_territory(_analysis(spark, folder).segmentation)


def doctor_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """How few top doctors hold 50, 80 and 90 percent of revenue."""
    a = _analysis(spark, folder)
    return segmentation.doctor_revenue_pareto(segmentation.doctor_totals(a.feeds.hcps, a.priced))


def territory_revenue_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each territory's revenue and share of the total."""
    a = _analysis(spark, folder)
    return segmentation.territory_revenue_contribution(segmentation.doctor_totals(a.feeds.hcps, a.priced))


def hcp_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and prescriptions per doctor and month."""
    a = _analysis(spark, folder)
    return segmentation.hcp_monthly_revenue(a.feeds.hcps, a.priced)


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Each doctor's tier in the first against the second half of the year."""
    a = _analysis(spark, folder, reuse_facts=True)
    return segmentation.tier_migration(a.feeds.hcps, a.priced)


# Call plan reports -------------------------------------------------------------


def under_called_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Call-plan rows of doctors visited less than their tier recommends."""
    return _analysis(spark, folder).under_called


def high_value_under_called(spark: SparkSession, folder: str) -> DataFrame:
    """Under-called doctors of the top tier."""
    return _analysis(spark, folder).high_value_under_called


def action_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors per call-plan action, most frequent first."""
    return call_plan.action_distribution(_analysis(spark, folder).call_planning)


def tier_action_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors per combination of tier and call-plan action."""
    return call_plan.tier_action_matrix(_analysis(spark, folder).call_planning)


def rep_call_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's aligned under-called top-tier doctors, biggest shortfall first."""
    a = _analysis(spark, folder)
    return call_plan.rep_call_worklist(a.high_value_under_called, a.feeds.assignments, a.feeds.reps)


def inactive_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors without visits, without prescriptions, or both."""
    f = load_feeds(spark, folder)
    return call_plan.inactive_doctors(f.hcps, f.calls, f.prescriptions, f.products)


def call_frequency_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per doctor by specialty and tier."""
    return call_plan.call_frequency_by_specialty(_analysis(spark, folder).planned)


def calls_per_hcp(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visits per doctor id of the call log."""
    return call_plan.calls_per_hcp(load_feeds(spark, folder).calls)


# Incentive reports -------------------------------------------------------------


def incentive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One headline row: total payout and reps at or above target."""
    return incentives.incentive_kpis(_analysis(spark, folder).incentive_compensation)


def rep_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Reps ranked by attainment, with payout and band."""
    return incentives.rep_leaderboard(_analysis(spark, folder).incentive_compensation)


def pay_plan_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """What-if payouts over alternative thresholds and accelerator rates."""
    return incentives.pay_plan_scenarios(_analysis(spark, folder).attainment)


def rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per rep: alignment size, calls, credited sales, attainment and pay."""
    a = _analysis(spark, folder)
    return incentives.rep_scorecard(a.feeds.reps, a.feeds.assignments, a.feeds.calls, a.incentive_compensation)


def rep_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per rep: recommended visits of the aligned doctors against visits made."""
    a = _analysis(spark, folder)
    return incentives.rep_workload(a.planned, a.feeds.assignments, a.feeds.reps, a.feeds.calls)


def settle_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's payout at the close of the books against the final one."""
    f = load_feeds(spark, folder)
    return incentives.settle_payouts(f.prescriptions, f.products, f.assignments, f.reps)


def sales_per_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Credited revenue per rep id."""
    a = _analysis(spark, folder)
    return a.sales


def credit_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Priced prescriptions once per rep aligned to the doctor."""
    a = _analysis(spark, folder)
    return pricing.credit_prescriptions(a.priced, a.feeds.assignments)


def price_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Current prescriptions of known products with price and revenue."""
    return _analysis(spark, folder).priced


# Product reports ---------------------------------------------------------------


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product name over all months."""
    return products.product_revenue(_analysis(spark, folder).marketing)


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product name with the most revenue."""
    return products.top_product(_analysis(spark, folder).marketing)


def monthly_product_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and product name."""
    return products.monthly_product_trend(_analysis(spark, folder).marketing)


def area_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per therapeutic area."""
    return products.area_revenue(_analysis(spark, folder).marketing)


def product_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue change per product group."""
    return products.product_month_over_month(_analysis(spark, folder).marketing)


def product_ytd_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date revenue per product group and month."""
    return products.product_ytd_revenue(_analysis(spark, folder).marketing)


def monthly_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each product name within its month by revenue."""
    trend = products.monthly_product_trend(_analysis(spark, folder).marketing)
    return products.monthly_product_rank(trend)


def new_prescribers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors first prescribing each product name, per month."""
    f = load_feeds(spark, folder)
    return products.new_prescribers_by_month(f.prescriptions, f.products)


def product_detailing_vs_rx(spark: SparkSession, folder: str) -> DataFrame:
    """Detailing calls and samples next to prescriptions per product and month."""
    f = load_feeds(spark, folder)
    return products.product_detailing_vs_rx(f.calls, f.prescriptions, f.products)


def detailing_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors detailed per product and how many of them prescribe it."""
    a = _analysis(spark, folder)
    return products.detailing_conversion(a.feeds.calls, a.current, a.feeds.products)


def sample_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions after detailing visits, with against without samples."""
    a = _analysis(spark, folder)
    return products.sample_effectiveness(a.feeds.calls, a.current, a.feeds.products)


def lapsed_prescribers(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors who prescribed a product in the first half of the year and not in the last quarter."""
    a = _analysis(spark, folder)
    return products.lapsed_prescribers(products.prescribed(a.current, a.feeds.hcps, a.feeds.products))


def products_prescribed_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products prescribed by the same doctors, and how far beyond chance."""
    a = _analysis(spark, folder)
    return products.products_prescribed_together(products.prescribed(a.current, a.feeds.hcps, a.feeds.products))


# Territory reports -------------------------------------------------------------


def rep_coverage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors aligned to a rep of another territory, with their value."""
    a = _analysis(spark, folder)
    return territory.rep_coverage_gap(a.tiers, a.feeds.assignments, a.feeds.reps)


def assign_reps(spark: SparkSession, folder: str) -> DataFrame:
    """One rep per doctor from its territory, or any rep as a fallback."""
    f = load_feeds(spark, folder)
    return territory.assign_reps(f.hcps, f.reps)


def territory_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors and reps per doctor territory."""
    f = load_feeds(spark, folder)
    return territory.territory_coverage(f.hcps, f.reps)


def territory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per territory: doctors, reps, revenue, visits and under-called top-tier doctors."""
    a = _analysis(spark, folder)
    return territory.territory_summary(
        a.planned, a.feeds.reps, a.tier_rules.top_label, a.call_rules.under_marker
    )


# Call-log reports --------------------------------------------------------------


def monthly_call_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rep and month: calls, doctors, samples and mean call length."""
    return activity.monthly_call_activity(load_feeds(spark, folder).calls)


def call_duration_by_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, median and maximum call length per rep."""
    return activity.call_duration_by_rep(load_feeds(spark, folder).calls)


def late_calls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per visit month that reached the feed late, and the worst delay."""
    return activity.late_calls_by_month(load_feeds(spark, folder).calls)


def rep_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's calls per product detailed, with the share."""
    return activity.rep_product_mix(load_feeds(spark, folder).calls)


def call_rep_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Calls by a rep not aligned to the visited doctor."""
    f = load_feeds(spark, folder)
    return activity.call_rep_mismatch(f.calls, f.assignments)


# Cleaning and data quality -----------------------------------------------------


def dedupe_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The call log with each visit once."""
    return cleaning.dedupe_calls(load_feeds(spark, folder).calls)


def standardise_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """The doctor master with each specialty and territory spelled one way."""
    return cleaning.standardise_doctors(load_feeds(spark, folder).hcps)


def current_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pairs of known doctors and reps, flagging shared doctors."""
    f = load_feeds(spark, folder)
    return cleaning.current_alignment(f.assignments, f.hcps, f.reps)


def validate_references(spark: SparkSession, folder: str) -> DataFrame:
    """Referential check of every foreign id column."""
    return quality.validate_references(load_feeds(spark, folder).as_dict())


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each feed as given."""
    return quality.table_row_counts(load_feeds(spark, folder).as_dict())


def quarantine_bad_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing calls with reasons and the clean calls; return the quarantine."""
    f = load_feeds(spark, folder)
    out = work_dir(spark, "call-quarantine")
    # Checked once, then split into the quarantine and the clean calls.
    reasons = reliable_checkpoint(quality.call_reasons(f.calls, f.hcps, f.reps, f.products))
    publish.write_table(quality.failed_checks(reasons), f"{out}/quarantine")
    publish.write_table(quality.passing_calls(f.calls, reasons), f"{out}/calls")
    return spark.read.parquet(f"{out}/quarantine")


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling revenue by price list, tier, product-month and rep."""
    a = _analysis(spark, folder, reuse_facts=True)
    return reports.revenue_reconciliation(
        a.priced, a.marketing, a.segment_summary, a.feeds.hcps, a.feeds.assignments, a.attainment
    )


# Scoring, models and approximate answers ---------------------------------------


def potential_score(spark: SparkSession, folder: str) -> DataFrame:
    """Prescribing-potential score of every doctor."""
    return scoring.potential_score(load_feeds(spark, folder).hcps)


def expected_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected calls and prescription baseline per doctor."""
    f = load_feeds(spark, folder)
    return scoring.expected_activity(f.hcps, f.calls)


def call_rx_response(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares response of prescriptions to calls and potential score."""
    a = _analysis(spark, folder)
    totals = segmentation.doctor_totals(a.feeds.hcps, a.priced)  # the fit needs no tiers
    return scoring.call_rx_response(totals, a.feeds.hcps, a.feeds.calls)


def hcp_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means value clusters on revenue and patient volume."""
    return scoring.hcp_value_clusters(_analysis(spark, folder).segmentation)


def approx_revenue_tier_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue at the tier boundaries."""
    a = _analysis(spark, folder)
    return sketches.approx_revenue_tier_cuts(segmentation.doctor_totals(a.feeds.hcps, a.priced))


def approx_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers from approximate cut points."""
    a = _analysis(spark, folder)
    doctors = segmentation.doctor_totals(a.feeds.hcps, a.priced)
    return sketches.approx_tiers(doctors)


def approx_distinct_doctors_called(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct doctors per rep and month."""
    return sketches.approx_distinct_doctors_called(load_feeds(spark, folder).calls)


def approx_call_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of call length per rep."""
    return sketches.approx_call_duration_quantiles(load_feeds(spark, folder).calls)


def approx_top_prescribers(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors writing at least 1% of a product's prescriptions."""
    return sketches.approx_top_prescribers(load_feeds(spark, folder).prescriptions)


# Loading, publishing and table IO ------------------------------------------------


def load_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the six feeds with declared schemas; report rows read, loaded and rejected."""
    return raw.load_raw_feeds(spark, folder, work_dir(spark, "landing"))


def prepare_commercial_tables(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Write the cleaned analysis tables; report rows written."""
    return publish.prepare_commercial_tables(load_feeds(spark, folder), tables_dir or work_dir(spark, "prepared"))


def publish_results(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Write the five result tables; report their rows."""
    out = tables_dir or work_dir(spark, "results")
    return publish.publish_results(_analysis(spark, folder, reuse_facts=True), out)


def deliver_reports(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Write the five results as CSV reports in reading order; list their lines."""
    out = tables_dir or work_dir(spark, "reports")
    return publish.deliver_reports(_analysis(spark, folder, reuse_facts=True), out)


def refresh_dashboard_tables(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Publish the results, write the dashboard tables; report their rows."""
    out = tables_dir or work_dir(spark, "dashboard")
    return publish.refresh_dashboard_tables(_analysis(spark, folder, reuse_facts=True), out)


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product-month result as CSV, then read it back with its schema."""
    out = work_dir(spark, "export") + "/marketing_analytics_csv"
    files.write_csv(_analysis(spark, folder).marketing, out)
    return files.read_csv(spark, out, schemas.MARKETING_ANALYTICS)


def replace_named_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product catalogue to a named table twice, then scan it by name."""
    feeds = load_feeds(spark, folder)
    location = work_dir(spark, "tables") + "/products"
    tables.replace_table(feeds.products, "products_catalogue", location)
    return tables.replace_table(feeds.products, "products_catalogue", location)


def run_sql_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bundled territory-by-specialty revenue report SQL over the feeds."""
    return tables.run_sql_file(spark, str(SAMPLE_REPORT_SQL), load_feeds(spark, folder).as_dict())


def upsert_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole prescription feed into a fresh keyed table and return it."""
    table = work_dir(spark, "prescriptions-current")
    return merge_prescriptions(spark, load_feeds(spark, folder).prescriptions, table)


# Visits and completeness ---------------------------------------------------------


def revenue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew and was revised as deliveries came in."""
    feeds = load_feeds(spark, folder)
    return completeness.revenue_completeness(feeds.prescriptions, feeds.products)


def visit_revenue_by_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Prescription revenue credited to the visits that presented the product beforehand."""
    a = _analysis(spark, folder)
    return visits.visit_revenue_by_rep(cleaning.dedupe_calls(a.feeds.calls), a.priced)


def plan_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's visit calendar, level over each rep's months."""
    a = _analysis(spark, folder)
    alignment = cleaning.current_alignment(a.feeds.assignments, a.feeds.hcps, a.feeds.reps)
    return visits.plan_visits(a.tiers, alignment, year=2026)


def reallocate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's surplus visits moved from over-called to under-called doctors."""
    a = _analysis(spark, folder)
    alignment = cleaning.current_alignment(a.feeds.assignments, a.feeds.hcps, a.feeds.reps)
    return realignment.reallocate_visits(a.planned, alignment, a.call_rules)


def balance_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors realigned so that the reps of a territory have equal visit loads."""
    a = _analysis(spark, folder)
    alignment = cleaning.current_alignment(a.feeds.assignments, a.feeds.hcps, a.feeds.reps)
    return realignment.balance_territories(a.tiers, alignment, a.feeds.reps, a.call_rules)


# Outlook and uptake ----------------------------------------------------------------


def forecast_doctor_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each doctor's prescriptions of the last quarter, forecast from before it, and the actual ones."""
    a = _analysis(spark, folder, reuse_facts=True)
    return outlook.forecast_prescriptions(a.feeds.hcps, a.feeds.calls, a.priced, first_month="2025-10")


def prescription_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors whose monthly prescriptions moved to another level during the year."""
    a = _analysis(spark, folder)
    return outlook.prescription_breaks(a.feeds.hcps, a.priced, first_month="2025-01")


def time_to_first_prescription(spark: SparkSession, folder: str) -> DataFrame:
    """How long doctors take to prescribe a product after it was first presented to them."""
    a = _analysis(spark, folder)
    return uptake.time_to_first_prescription(a.feeds.calls, a.current, a.feeds.products)


def visit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products presented, in order, before doctors' first prescriptions of a product."""
    a = _analysis(spark, folder)
    return sequences.visit_sequences(a.feeds.calls, a.current, a.feeds.products)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that each doctor is likeliest to take up next."""
    a = _analysis(spark, folder)
    return uptake.recommend_products(a.feeds.hcps, a.current, a.feeds.products, first_month="2025-10")


def reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors that each product was presented to, by month, quarter and year, from stored monthly sketches."""
    feeds = load_feeds(spark, folder)
    stored = uptake.store_monthly_reach(feeds.calls, feeds.products, work_dir(spark, "monthly-reach"))
    return uptake.reach_by_period(stored)
