"""One-pass approximate answers: quantiles, distinct counts and heavy prescribers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.functions.columns import label_for_tile, month_of
from fieldforce.operators.activity import timed_calls
from fieldforce.operators.cleaning import current_prescriptions
from fieldforce.operators.ranking import global_rank
from fieldforce.rules import DEFAULT_TIERS, TierRules
from fieldforce.session import reliable_checkpoint

# Rank accuracy of percentile_approx: rank error at most N / ACCURACY.
ACCURACY = 10_000


def approx_revenue_tier_cuts(seg: DataFrame, tiles: int = 3) -> DataFrame:
    """Revenue at each tier boundary, from one streaming-quantile pass.

    Boundary ``b`` sits at position ``b x N / tiles`` of the descending order, which
    is the ascending quantile ``1 - b / tiles``.
    """
    quantiles = [1.0 - b / tiles for b in range(1, tiles)]
    cuts = seg.agg(F.percentile_approx("total_revenue", quantiles, ACCURACY).alias("q"))
    return cuts.select(F.posexplode("q").alias("pos", "cut_revenue")).select(
        (F.col("pos") + 1).cast("long").alias("boundary"), F.col("cut_revenue").cast("long")
    ).filter(F.col("cut_revenue").isNotNull())


def approx_tiers(doctors: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Value tiers from approximate cut points instead of a full sort.

    1. ``percentile_approx`` gives the revenue at each boundary (one pass).
    2. One more aggregate pass counts doctors above and at each cut value, and N.
    3. Doctors tied at a cut value are split by ``hcp_id``: a distributed ranking of
       the tie group alone gives the id at the needed position.
    Doctors strictly between cuts get their tier without any ordering work.
    """
    tiles = rules.tiles
    # Doctor totals are read by every pass below; materialise them once.
    base = reliable_checkpoint(doctors.select("hcp_id", "total_revenue"))
    quantiles = [1.0 - b / tiles for b in range(1, tiles)]
    cuts = base.agg(F.percentile_approx("total_revenue", quantiles, ACCURACY).alias("q")).first()["q"]
    if not cuts:
        return base.withColumn("hcp_segment", F.lit(None).cast("string")).limit(0)
    aggs = [F.count("*").alias("n")]
    for i, v in enumerate(cuts):
        aggs.append(F.count_if(F.col("total_revenue") > v).alias(f"gt{i}"))
        aggs.append(F.count_if(F.col("total_revenue") == v).alias(f"eq{i}"))
    stats = base.agg(*aggs).first()
    n = stats["n"]
    q, m = divmod(n, tiles)
    bounds = []
    position = 0
    for t in range(1, tiles):
        position += q + (1 if t <= m else 0)
        bounds.append(position)
    # Per boundary: None (no tied doctor goes above), True (all do) or the last id above.
    id_cuts: list = []
    for i, v in enumerate(cuts):
        above, tied = stats[f"gt{i}"], stats[f"eq{i}"]
        need = bounds[i] - above  # tie-group members that belong above the boundary
        if tied == 0 or need <= 0:
            id_cuts.append(None)
        elif need >= tied:
            id_cuts.append(True)
        else:
            group = base.filter(F.col("total_revenue") == v).select("hcp_id")
            ranked = global_rank(group, [F.col("hcp_id").asc()])
            id_cuts.append(ranked.filter(F.col("_rank") == need).first()["hcp_id"])
    tile = F.lit(tiles)
    for i in reversed(range(len(cuts))):
        v, u = cuts[i], id_cuts[i]
        above = F.col("total_revenue") > F.lit(v)
        if u is True:
            above = F.col("total_revenue") >= F.lit(v)
        elif u is not None:
            above = above | ((F.col("total_revenue") == F.lit(v)) & (F.col("hcp_id") <= F.lit(u)))
        tile = F.when(above, F.lit(i + 1)).otherwise(tile)
    return base.withColumn("hcp_segment", label_for_tile(tile, rules.labels))


def approx_distinct_doctors_called(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct doctors each rep visited per month (DataSketches HLL).

    Copies of a call add the same doctor again, which the sketch ignores, so no
    de-duplication shuffle is needed. Small groups stay in the sketch's list mode and
    come out exact; large ones have about 0.8% relative standard error at
    ``lg_config_k = 14``. The per-task sketches are merged in the shuffle, and the
    same sketches could be kept to roll months up into quarters.
    """
    sketch = F.hll_sketch_agg("hcp_id", lg_config_k)
    return (
        calls.filter(F.col("rep_id").isNotNull() & F.col("call_date").isNotNull())
        .groupBy("rep_id", month_of(F.col("call_date")).alias("month"))
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("doctors_called_approx"))
    )


def approx_call_duration_quantiles(calls: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of call length per rep."""
    q = F.percentile_approx("call_duration_min", [0.5, 0.9], ACCURACY)
    return (
        timed_calls(calls)
        .groupBy("rep_id")
        .agg(F.count("*").alias("timed_calls"), q.alias("q"))
        .select(
            "rep_id",
            "timed_calls",
            F.col("q")[0].cast("long").alias("p50_duration_min"),
            F.col("q")[1].cast("long").alias("p90_duration_min"),
        )
    )


def approx_top_prescribers(prescriptions: DataFrame, share: float = 0.01) -> DataFrame:
    """Doctors writing at least ``share`` of a product's current prescriptions.

    The per-product totals add up the sums per product and doctor, so the feed is
    shuffled once. The reported counts are exact.
    """
    current = current_prescriptions(prescriptions).filter(F.col("rx_count").isNotNull())
    per_pair = current.groupBy("product_id", "hcp_id").agg(F.sum("rx_count").alias("rx_estimate"))
    totals = per_pair.groupBy("product_id").agg(F.sum("rx_estimate").alias("_total"))
    # Exact integer test rx / total >= num / den, so a doctor at exactly the share
    # is always reported.
    num, den = Decimal(str(share)).as_integer_ratio()
    reaches = F.col("rx_estimate") * F.lit(den) >= F.col("_total") * F.lit(num)
    return (
        per_pair.join(totals, "product_id")
        .filter((F.col("_total") > 0) & reaches)
        .select("product_id", "hcp_id", F.col("rx_estimate").cast("long"))
    )
