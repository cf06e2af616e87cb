"""Which products, presented in which order, come before a first prescription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.uptake import prescribed_names
from fieldforce.session import stored


def _next_day(days: Column, after: Column) -> Column:
    """First of ``days`` later than ``after``, or null."""
    return F.array_min(F.filter(days, lambda d: d > after))


def visit_sequences(calls: DataFrame, current: DataFrame, products: DataFrame, min_pct: int = 2) -> DataFrame:
    """Sequences of two or three products presented before doctors started to prescribe a product.

    A start is a doctor's first month with a product name. It follows a sequence if visits
    before that month presented its products in this order, each on a later day than the one
    before; other visits may lie between. ``lift`` compares the share of the product's starts
    that follow the sequence with the share among the starts of all products. Sequences that
    fewer than ``min_pct`` percent of a product's starts follow are left out.

    Whoever follows a sequence follows its beginning and each of its products too. So starts
    are counted for single products first, then for pairs and triples of what enough starts
    follow; rare sequences, of which a large catalogue has very many, are never formed. Only the
    earliest day by which a doctor has seen a sequence matters.
    """
    starts = stored(
        prescribed_names(current, products)
        .groupBy("hcp_id", "product_name")
        .agg(F.to_date(F.concat(F.min("month"), F.lit("-01"))).alias("started")),
        "first-prescriptions",
    )
    names = products.select(F.col("product_id").alias("product_discussed"), F.col("product_name").alias("seen"))
    last_start = starts.groupBy("hcp_id").agg(F.max("started").alias("last_start"))
    seen = stored(
        calls.where("call_date IS NOT NULL")
        .join(names, "product_discussed")
        .groupBy("hcp_id", "seen")
        .agg(F.collect_set("call_date").alias("days"))
        .join(last_start, "hcp_id")
        .select("hcp_id", "seen", F.filter("days", lambda d: d < F.col("last_start")).alias("days"))
        .where(F.size("days") > 0),
        "presentation-days",
    )
    per_name = starts.groupBy("product_name").agg(F.count("*").alias("name_starts"))

    def frequent(followed: DataFrame, *sequence: str) -> DataFrame:
        counts = followed.groupBy("product_name", *sequence).agg(F.count("*").alias("starts"))
        enough = F.col("starts") * 100 >= F.col("name_starts") * min_pct
        return stored(counts.join(per_name, "product_name").where(enough), "frequent-sequences")

    def follow(sequences: DataFrame, later: DataFrame, *keys: str) -> DataFrame:
        longer = sequences.join(later, list(keys))
        return longer.withColumn("done", _next_day(F.col("days"), F.col("done"))).where("done IS NOT NULL").drop("days")

    single = starts.join(seen, "hcp_id").where(F.array_min("days") < F.col("started"))
    known = single.join(frequent(single, "seen").select("product_name", "seen"), ["product_name", "seen"])
    known = stored(known, "frequent-presentations")
    later = known.drop("started")
    first = known.select("hcp_id", "product_name", "started", F.col("seen").alias("product_1"), F.array_min("days").alias("done"))
    pairs = follow(first, later.withColumnRenamed("seen", "product_2"), "hcp_id", "product_name").where("done < started")
    two = frequent(pairs, "product_1", "product_2")
    begun = pairs.join(two.select("product_name", "product_1", "product_2"), ["product_name", "product_1", "product_2"])
    triples = follow(begun, later.withColumnRenamed("seen", "product_3"), "hcp_id", "product_name").where("done < started")
    three = frequent(triples, "product_1", "product_2", "product_3")

    # How many starts of any product follow the sequences found.
    first = seen.select("hcp_id", F.col("seen").alias("product_1"), F.array_min("days").alias("done"))
    wanted = two.select("product_1", "product_2").distinct()
    of_two = follow(first.join(wanted, "product_1"), seen.withColumnRenamed("seen", "product_2"), "hcp_id", "product_2")
    wanted = three.select("product_1", "product_2", "product_3").distinct()
    begun = of_two.join(wanted, ["product_1", "product_2"])
    of_three = follow(begun, seen.withColumnRenamed("seen", "product_3"), "hcp_id", "product_3")

    sequence = ["product_1", "product_2", "product_3"]
    all_followed = (
        of_two.unionByName(of_three, allowMissingColumns=True)
        .join(starts.select("hcp_id", "started"), "hcp_id")
        .where("done < started")
        .groupBy(*sequence)
        .agg(F.count("*").alias("all_followed"))
    )
    found = two.unionByName(three, allowMissingColumns=True)
    all_starts = per_name.agg(F.sum("name_starts")).scalar()
    same = [found[c].eqNullSafe(all_followed[c]) for c in sequence]
    lift = (F.col("starts") / F.col("name_starts")) / (F.col("all_followed") / all_starts)
    return found.join(all_followed, same).select("product_name", *[found[c] for c in sequence], "starts", lift.alias("lift"))
