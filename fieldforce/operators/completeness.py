"""How complete the latest months are, judged by how earlier ones grew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.functions.columns import month_of, pct_half_up
from fieldforce.operators.cleaning import PRESCRIPTION_KEY
from fieldforce.operators.pricing import price_list


def revenue_completeness(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of every prescription month as it was known at the end of each later month.

    A delivery changes its month's revenue by the difference to the delivery before it, in the
    month in which it arrived. Running sums of these changes give what was known when, so the
    feed is grouped once, whatever the number of months. Unknown products and missing counts
    or prices bring no revenue, but their deliveries count as arrivals.
    """
    delivered = F.trunc("received_at", "month").alias("as_of")
    latest = prescriptions.groupBy(*PRESCRIPTION_KEY, delivered).agg(F.max_by("rx_count", "received_at").alias("rx_count"))
    priced = latest.join(price_list(products), "product_id", "left").withColumn(
        "revenue", F.coalesce(F.col("rx_count") * F.col("list_price_usd"), F.lit(0))
    )
    before = F.lag("revenue", 1, 0).over(Window.partitionBy(*PRESCRIPTION_KEY).orderBy("as_of"))
    changes = (
        priced.withColumn("change", F.col("revenue") - before).groupBy("month", "as_of").agg(F.sum("change").alias("change"))
    )
    # From here on there is one row for each pair of months.
    arrivals = changes.withColumn("last", F.max("as_of").over(Window.partitionBy()))
    spans = arrivals.groupBy("month").agg(F.min("as_of").alias("first"), F.max("last").alias("last"))
    grid = spans.select("month", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("as_of"))
    of_month = Window.partitionBy("month")
    known = grid.join(changes, ["month", "as_of"], "left").withColumn(
        "known_revenue", F.coalesce(F.sum("change").over(of_month.orderBy("as_of")), F.lit(0))
    )
    final = F.max_by("known_revenue", "as_of").over(of_month)
    return known.select(
        "month", month_of(F.col("as_of")).alias("as_of_month"), "known_revenue", pct_half_up(F.col("known_revenue"), final).alias("pct_of_final")
    )
