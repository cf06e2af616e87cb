"""Doctor value segmentation: revenue per doctor and equal-count value tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.functions.columns import label_for_tile, pct_half_up
from fieldforce.operators.pricing import price_prescriptions, revenue_per_doctor
from fieldforce.operators.ranking import equal_count_tiles, running_totals
from fieldforce.rules import DEFAULT_TIERS, TierRules
from fieldforce.session import stored

HCP_COLUMNS = (
    "hcp_id",
    "specialty",
    "territory",
    "years_in_practice",
    "patient_volume_monthly",
    "hospital_affiliated",
)
SEGMENTATION_COLUMNS = (
    "hcp_id",
    "specialty",
    "territory",
    "patient_volume_monthly",
    "total_revenue",
    "total_rx",
    "hcp_segment",
)


def revenue_order() -> list:
    """Total revenue descending, then hcp_id ascending: the tiering order."""
    return [F.col("total_revenue").desc(), F.col("hcp_id").asc()]


def doctor_totals(hcps: DataFrame, priced: DataFrame) -> DataFrame:
    """Every doctor of ``hcps`` with ``total_revenue`` and ``total_rx`` (0 when none).

    Prescriptions are summed per doctor before the join, so the join moves one row
    per doctor; doctors unknown to ``hcps`` drop out here.
    """
    totals = revenue_per_doctor(priced)
    return hcps.select(*HCP_COLUMNS).join(totals, "hcp_id", "left").select(
        *HCP_COLUMNS,
        F.coalesce("total_revenue", F.lit(0)).alias("total_revenue"),
        F.coalesce("total_rx", F.lit(0)).alias("total_rx"),
    )


def hcp_revenue(hcps: DataFrame, prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Every doctor with revenue and prescriptions of current priced rows (0 when none)."""
    return doctor_totals(hcps, price_prescriptions(prescriptions, products))


def revenue_ntile(doctors: DataFrame, n: int = 3) -> DataFrame:
    """Add ``tile``: equal-count tiles by revenue, highest first, ties by hcp_id."""
    return equal_count_tiles(doctors, revenue_order(), n, name="tile")


def tier_label(df: DataFrame, labels: tuple[str, ...] = DEFAULT_TIERS.labels) -> DataFrame:
    """Add ``hcp_segment``: the label of each row's ``tile``."""
    return df.withColumn("hcp_segment", label_for_tile(F.col("tile"), labels))


def assign_tiers(doctors: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Add ``tile`` and ``hcp_segment``: equal-count tiles by revenue, highest first.

    Ties on revenue are broken by ``hcp_id`` ascending, so the tiering is the same on
    every run and every partitioning. When the count is not a multiple of the number
    of tiers, the first tiers take one more doctor.
    """
    return tier_label(revenue_ntile(doctors, rules.tiles), rules.labels)


def segment_doctors(hcps: DataFrame, priced: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Doctors with totals, ``tile`` and ``hcp_segment``: the one shared tiering.

    The totals are stored first, as a distributed sort reads its input twice: once for the
    bounds of its parts.
    """
    return assign_tiers(stored(doctor_totals(hcps, priced), "doctor-totals"), rules)


def segmentation_view(tiers: DataFrame) -> DataFrame:
    """The published columns of the segmentation result."""
    return tiers.select(*SEGMENTATION_COLUMNS)


def hcp_segmentation(
    hcps: DataFrame, prescriptions: DataFrame, products: DataFrame, rules: TierRules = DEFAULT_TIERS
) -> DataFrame:
    """Revenue and prescriptions of every doctor, split into equal-count value tiers."""
    priced = price_prescriptions(prescriptions, products)
    return segmentation_view(segment_doctors(hcps, priced, rules))


def segment_summary(seg: DataFrame) -> DataFrame:
    """Doctors and revenue per value tier that occurs."""
    return seg.groupBy("hcp_segment").agg(
        F.count("*").alias("hcp_count"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("total_revenue"),
    )


def segment_revenue_share(summary: DataFrame) -> DataFrame:
    """Each tier's revenue and its percentage of all doctor revenue (2 decimals, half up)."""
    everything = Window.partitionBy()  # one row per tier: a bounded window
    return summary.select(
        "hcp_segment",
        "total_revenue",
        pct_half_up(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias(
            "pct_of_revenue"
        ),
    )


def segmentation_kpis(seg: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """One headline row: doctors, their revenue and doctors in the top tier."""
    marker = rules.top_label.split(" - ")[0]
    return seg.agg(
        F.count("*").alias("hcp_count"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("total_revenue"),
        F.count_if(F.col("hcp_segment").contains(marker)).alias("tier1_count"),
    )


def volume_vs_revenue(seg: DataFrame) -> DataFrame:
    """Per doctor: patient volume against revenue, with specialty and tier."""
    return seg.select(
        "hcp_id", "specialty", "patient_volume_monthly", "total_revenue", "hcp_segment"
    )


def specialty_tier_mix(seg: DataFrame) -> DataFrame:
    """Doctors and revenue for each specialty (exact text) within each tier."""
    return seg.groupBy("specialty", "hcp_segment").agg(
        F.count("*").alias("hcp_count"), F.sum("total_revenue").alias("total_revenue")
    )


def territory_revenue_contribution(seg: DataFrame) -> DataFrame:
    """Each doctor territory's revenue and its share of all doctor revenue."""
    per_territory = seg.groupBy("territory").agg(
        F.count("*").alias("hcp_count"), F.sum("total_revenue").alias("total_revenue")
    )
    # One row per territory: the grand total is a window over that small table, so
    # the doctor totals are computed once.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return per_territory.select(
        "territory",
        "hcp_count",
        "total_revenue",
        pct_half_up(F.col("total_revenue"), grand).alias("pct_of_revenue"),
    )


def top_doctors_per_territory(seg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue doctors of each territory (null territory included).

    ``k`` is the size of the report. Filtering ``row_number() <= k`` lets Spark keep
    only the top ``k`` of each territory inside every map task before the shuffle,
    so a territory holding a large share of the doctors does not pile into one task.
    """
    w = Window.partitionBy("territory").orderBy(*revenue_order())
    ranked = seg.withColumn("revenue_rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("revenue_rank") <= k).select(
        "territory", "revenue_rank", "hcp_id", "total_revenue", "hcp_segment"
    )


def doctor_revenue_pareto(seg: DataFrame, thresholds: tuple[int, ...] = (50, 80, 90)) -> DataFrame:
    """How few top doctors hold each threshold percentage of all doctor revenue.

    Running revenue along the global order is computed with the distributed ranking
    (no single-task window); each threshold's answer is the smallest rank whose
    running revenue reaches it.
    """
    ordered = running_totals(seg.select("hcp_id", "total_revenue"), revenue_order(), ["total_revenue"])
    reached = [
        F.min(
            F.when(
                F.col("_cum_total_revenue") * F.lit(100) >= F.col("_all_total_revenue") * F.lit(t),
                F.col("_rank"),
            )
        ).alias(f"t{t}")
        for t in thresholds
    ]
    stats = ordered.agg(F.max("_total").alias("n"), F.max("_all_total_revenue").alias("rev"), *reached)
    rows = []
    for t in thresholds:
        needed = F.when(F.coalesce(F.col("rev"), F.lit(0)) == 0, F.lit(0)).otherwise(F.col(f"t{t}"))
        rows.append(
            F.struct(
                F.lit(t).cast("long").alias("threshold_pct"),
                needed.cast("long").alias("doctors_needed"),
                pct_half_up(needed, F.col("n")).alias("pct_of_doctors"),
            )
        )
    # n is NULL without doctors, which leaves the percentage NULL.
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def hcp_monthly_revenue(hcps: DataFrame, priced: DataFrame) -> DataFrame:
    """Revenue and prescriptions per known doctor and month.

    Summed per (doctor, month) first, so the check against ``hcps`` moves one row per
    doctor and month rather than every prescription row.
    """
    sums = priced.groupBy("hcp_id", "month").agg(
        F.coalesce(F.sum("rx_count"), F.lit(0)).cast("long").alias("total_rx"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("long").alias("total_revenue"),
    )
    return sums.join(hcps.select("hcp_id"), "hcp_id", "left_semi")


def tier_migration(
    hcps: DataFrame,
    priced: DataFrame,
    first_months: tuple[str, str] = ("2025-01", "2025-06"),
    second_months: tuple[str, str] = ("2025-07", "2025-12"),
    rules: TierRules = DEFAULT_TIERS,
) -> DataFrame:
    """Each doctor's tier over two periods and whether it moved up, down or stayed.

    The segmentation rule is applied to each period's prescriptions over all doctors;
    a lower tier number is a better tier.
    """
    def period(bounds: tuple[str, str], suffix: str) -> DataFrame:
        rows = priced.filter(F.col("month").between(bounds[0], bounds[1]))
        tiled = segment_doctors(hcps, rows, rules)
        return tiled.select(
            "hcp_id",
            F.col("tile").alias(f"_tile{suffix}"),
            F.col("hcp_segment").alias(f"tier{suffix}"),
        )

    both = period(first_months, "_h1").join(period(second_months, "_h2"), "hcp_id")
    movement = (
        F.when(F.col("_tile_h2") < F.col("_tile_h1"), "up")
        .when(F.col("_tile_h2") > F.col("_tile_h1"), "down")
        .otherwise("same")
    )
    return both.select("hcp_id", "tier_h1", "tier_h2", movement.alias("movement"))
