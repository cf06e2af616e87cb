"""One consistent set of analyses over a set of feeds.

Each result is built once, lazily, and shared: the call plan uses the very tiering
of the segmentation, the incentives use the same priced prescriptions as the
product report. Tiering materialises its layout in the shared checkpoint folder,
so every result that reads it sees the same tiers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from fieldforce.operators import call_plan, incentives, pricing, products, segmentation
from fieldforce.operators.cleaning import current_prescriptions
from fieldforce.rules import (
    DEFAULT_CALL_PLAN,
    DEFAULT_PAY_PLAN,
    DEFAULT_TIERS,
    CallPlanRules,
    PayPlan,
    TierRules,
)
from fieldforce.session import stored
from fieldforce.sources.feeds import Feeds


@dataclass
class CommercialAnalysis:
    feeds: Feeds
    tier_rules: TierRules = field(default=DEFAULT_TIERS)
    call_rules: CallPlanRules = field(default=DEFAULT_CALL_PLAN)
    pay_plan: PayPlan = field(default=DEFAULT_PAY_PLAN)
    # Store the priced current prescriptions once, in the shared checkpoint folder,
    # when several results will read them.
    reuse_facts: bool = False

    @cached_property
    def current(self) -> DataFrame:
        """Latest delivery of every (doctor, product, month)."""
        return current_prescriptions(self.feeds.prescriptions)

    @cached_property
    def priced(self) -> DataFrame:
        """Current rows of known products with price and revenue.

        With ``reuse_facts`` these narrow rows are written once as Parquet: every later
        result reads only the columns it needs from that copy, instead of scanning and
        de-duplicating the raw feed again.
        """
        priced = pricing.price_current(self.current, self.feeds.products)
        return stored(priced, "priced-prescriptions") if self.reuse_facts else priced

    @cached_property
    def named(self) -> DataFrame:
        """The priced rows with product name and area."""
        if not self.reuse_facts:
            return products.attach_products(self.current, self.feeds.products)
        return self.priced.join(products.product_names(self.feeds.products), "product_id")

    @cached_property
    def doctor_revenue(self) -> DataFrame:
        """Revenue and prescriptions per doctor id, known to ``hcps`` or not."""
        return pricing.revenue_per_doctor(self.priced)

    @cached_property
    def tiers(self) -> DataFrame:
        """The shared tiering: doctors with totals, tile and tier label."""
        return segmentation.segment_doctors(self.feeds.hcps, self.priced, self.tier_rules)

    @cached_property
    def segmentation(self) -> DataFrame:
        return segmentation.segmentation_view(self.tiers)

    @cached_property
    def planned(self) -> DataFrame:
        """The tiering with visits, target, gap and action."""
        return call_plan.plan_doctors(self.tiers, self.feeds.calls, self.tier_rules, self.call_rules)

    @cached_property
    def call_planning(self) -> DataFrame:
        return call_plan.call_planning_view(self.planned)

    @cached_property
    def sales(self) -> DataFrame:
        return pricing.sales_from_doctor_revenue(self.doctor_revenue, self.feeds.assignments)

    @cached_property
    def attainment(self) -> DataFrame:
        return incentives.rep_attainment(self.feeds.reps, self.sales)

    @cached_property
    def incentive_compensation(self) -> DataFrame:
        return incentives.incentive_compensation(self.attainment, self.pay_plan)

    @cached_property
    def marketing(self) -> DataFrame:
        return products.marketing_from_named(self.named)

    @cached_property
    def segment_summary(self) -> DataFrame:
        return segmentation.segment_summary(self.segmentation)

    @cached_property
    def under_called(self) -> DataFrame:
        return call_plan.under_called(self.call_planning, self.call_rules)

    @cached_property
    def high_value_under_called(self) -> DataFrame:
        return call_plan.high_value_under_called(self.call_planning, self.tier_rules, self.call_rules)


@dataclass
class PreparedAnalysis(CommercialAnalysis):
    """The same analyses over tables written by ``prepare_commercial_tables``.

    The prescriptions are already current and priced, and the reps already carry
    credited sales and attainment, so nothing re-reads or re-shuffles the raw feeds.
    When the prepared doctor-keyed tables are bucketed on ``hcp_id``, per-doctor
    aggregates and joins read co-located data.
    """

    prepared_prescriptions: DataFrame | None = None
    prepared_reps: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, spark, prefix: str, assignments: DataFrame | None = None, **rules
    ) -> PreparedAnalysis:
        """Analyses over the named tables ``<prefix>products``, ``reps``, ``hcps``,
        ``calls`` and ``prescriptions``; ``assignments`` is only needed by results
        that look at the alignment itself, which raise an error without it."""
        from fieldforce import schemas

        def base(name: str) -> DataFrame:
            return spark.table(f"{prefix}{name}").select(*schemas.FEEDS[name].fieldNames())

        empty_rx = spark.createDataFrame([], schemas.PRESCRIPTIONS)
        feeds = Feeds(
            products=base("products"),
            reps=base("reps"),
            hcps=base("hcps"),
            assignments=assignments,
            calls=base("calls"),
            prescriptions=empty_rx,
        )
        return cls(
            feeds,
            prepared_prescriptions=spark.table(f"{prefix}prescriptions"),
            prepared_reps=spark.table(f"{prefix}reps"),
            **rules,
        )

    @cached_property
    def sales(self) -> DataFrame:
        if self.feeds.assignments is None:
            raise ValueError("credited sales need the alignment: pass assignments to from_tables")
        return super().sales

    @cached_property
    def current(self) -> DataFrame:
        return self.prepared_prescriptions.select("hcp_id", "product_id", "month", "rx_count")

    @cached_property
    def named(self) -> DataFrame:
        return self.prepared_prescriptions.join(products.product_names(self.feeds.products), "product_id")

    @cached_property
    def priced(self) -> DataFrame:
        return self.prepared_prescriptions.select(
            "hcp_id", "product_id", "month", "rx_count", "list_price_usd", "revenue_usd"
        )

    @cached_property
    def attainment(self) -> DataFrame:
        return self.prepared_reps.select(
            "rep_id", "rep_name", "territory", "tenure_years", "annual_target_usd", "actual_sales_usd", "attainment_pct"
        )
