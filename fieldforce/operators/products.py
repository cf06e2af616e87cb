"""Product performance: monthly prescriptions, revenue and share of the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.functions.columns import month_of, pct_half_up
from fieldforce.operators.cleaning import current_prescriptions, distinct_call_ids
from fieldforce.session import stored

GROUP = ("product_name", "therapeutic_area")
MARKETING_COLUMNS = (
    "product_name",
    "therapeutic_area",
    "month",
    "total_rx",
    "total_revenue",
    "pct_of_month_revenue",
)


def catalogue(products: DataFrame) -> DataFrame:
    """Product id, name, area and price."""
    return products.select("product_id", "product_name", "therapeutic_area", "list_price_usd")


def product_names(products: DataFrame) -> DataFrame:
    """Product id, name and area."""
    return products.select("product_id", *GROUP)


def attach_products(current: DataFrame, products: DataFrame) -> DataFrame:
    """Current rows of known products with name, area, price and ``revenue_usd``.

    Rows of unknown products drop out; rows of unknown doctors stay.
    """
    return current.join(catalogue(products), "product_id").withColumn(
        "revenue_usd", F.col("rx_count") * F.col("list_price_usd")
    )


def product_month_totals(named: DataFrame) -> DataFrame:
    """Prescriptions and revenue per product name, area and month.

    Ids sharing a name and area merge; a NULL area is its own group. Each task sums
    its rows before the shuffle, so the product with the most rows is not a hot key.
    """
    return named.groupBy(*GROUP, "month").agg(
        F.sum("rx_count").alias("total_rx"), F.sum("revenue_usd").alias("total_revenue")
    )


def share_of_month(totals: DataFrame) -> DataFrame:
    """Add each row's percentage of its month's revenue (2 decimals, halves up).

    The window is per month over already-grouped rows (one per product group), a
    bounded number of rows per month.
    """
    month_total = F.sum("total_revenue").over(Window.partitionBy("month"))
    return totals.withColumn(
        "pct_of_month_revenue",
        F.when(F.col("total_revenue").isNotNull(), pct_half_up(F.col("total_revenue"), month_total)),
    )


def marketing_analytics(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Prescriptions, revenue and share of month per product name, area and month."""
    named = attach_products(current_prescriptions(prescriptions), products)
    return marketing_from_named(named)


def marketing_from_named(named: DataFrame) -> DataFrame:
    return share_of_month(product_month_totals(named)).select(*MARKETING_COLUMNS)


def product_revenue(mkt: DataFrame) -> DataFrame:
    """Revenue per product name over all months (names shared by ids or areas merge)."""
    return mkt.groupBy("product_name").agg(F.sum("total_revenue").alias("total_revenue"))


def top_product(mkt: DataFrame) -> DataFrame:
    """The product name with the most revenue; a tie goes to the name that sorts first.

    A top-1 report: Spark keeps the best row of each task and merges them.
    """
    return (
        product_revenue(mkt)
        .filter(F.col("total_revenue").isNotNull() & F.col("product_name").isNotNull())
        .orderBy(F.col("total_revenue").desc(), F.col("product_name").asc())
        .limit(1)
    )


def monthly_product_trend(mkt: DataFrame) -> DataFrame:
    """Revenue per month and product name; months without rows stay missing."""
    return mkt.groupBy("month", "product_name").agg(F.sum("total_revenue").alias("total_revenue"))


def area_revenue(mkt: DataFrame) -> DataFrame:
    """Revenue per therapeutic area (NULL area is its own row)."""
    return mkt.groupBy("therapeutic_area").agg(F.sum("total_revenue").alias("total_revenue"))


def _previous_month(month: str) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(month), F.lit("-01"))), -1), "yyyy-MM")


def product_month_over_month(mkt: DataFrame) -> DataFrame:
    """Revenue change against the same product group's previous calendar month.

    The window is per product group (a bounded number of months each).
    """
    w = Window.partitionBy(*GROUP).orderBy("month")
    prior = mkt.select(
        *GROUP,
        "month",
        "total_revenue",
        F.lag("month").over(w).alias("_prev_month"),
        F.lag("total_revenue").over(w).alias("_prev_revenue"),
    )
    adjacent = F.col("_prev_month") == _previous_month("month")
    prev = F.when(adjacent, F.col("_prev_revenue"))
    with_prev = prior.withColumn("prev_month_revenue", prev)
    change = F.when(
        F.col("total_revenue").isNotNull()
        & F.col("prev_month_revenue").isNotNull()
        & (F.col("prev_month_revenue") != 0),
        pct_half_up(F.col("total_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")),
    )
    return with_prev.select(
        *GROUP, "month", "total_revenue", "prev_month_revenue", change.alias("mom_change_pct")
    )


def product_ytd_revenue(mkt: DataFrame) -> DataFrame:
    """Running revenue of each product group within its year, month by month."""
    year = F.substring("month", 1, 4)
    w = (
        Window.partitionBy(*GROUP, year)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return mkt.select(
        *GROUP,
        "month",
        "total_revenue",
        F.coalesce(F.sum("total_revenue").over(w), F.lit(0)).cast("long").alias("ytd_revenue"),
    )


def monthly_product_rank(trend: DataFrame) -> DataFrame:
    """Rank of each product name in its month by revenue; ties share a rank."""
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc())
    return trend.filter(F.col("total_revenue").isNotNull()).select(
        "month", "product_name", "total_revenue", F.rank().over(w).cast("long").alias("revenue_rank")
    )


def new_prescribers_by_month(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Doctors whose first month with a prescription of a product name is that month."""
    names = products.select("product_id", "product_name")
    active = (
        current_prescriptions(prescriptions)
        .filter(F.col("rx_count") > 0)
        .join(names, "product_id")
    )
    first = active.groupBy("product_name", "hcp_id").agg(F.min("month").alias("month"))
    return first.groupBy("product_name", "month").agg(F.count("*").alias("new_prescribers"))


def product_detailing_vs_rx(calls: DataFrame, prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month: detailing calls and samples next to prescriptions."""
    known = products.select("product_id")
    visits = distinct_call_ids(
        calls.filter(F.col("call_date").isNotNull() & F.col("product_discussed").isNotNull()),
        "product_discussed",
        "call_date",
        "samples_dropped",
    )
    detailing = (
        visits.select(
            F.col("product_discussed").alias("product_id"),
            month_of(F.col("call_date")).alias("month"),
            "samples_dropped",
        )
        .groupBy("product_id", "month")
        .agg(F.count("*").alias("detail_calls"), F.sum("samples_dropped").alias("samples"))
    )
    rx = (
        current_prescriptions(prescriptions)
        .groupBy("product_id", "month")
        .agg(
            F.sum("rx_count").alias("total_rx"),
            F.count_distinct(F.when(F.col("rx_count") > 0, F.col("hcp_id"))).alias("prescribers"),
        )
    )
    joined = detailing.join(rx, ["product_id", "month"], "full").join(known, "product_id", "left_semi")
    return joined.select(
        "product_id",
        "month",
        F.coalesce("detail_calls", F.lit(0)).cast("long").alias("detail_calls"),
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("total_rx", F.lit(0)).cast("long").alias("total_rx"),
        F.coalesce("prescribers", F.lit(0)).cast("long").alias("prescribers"),
    )


def detailing_conversion(calls: DataFrame, current: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: doctors it was detailed to, and how many of them prescribe it.

    A doctor converts when a current prescription row of the product has a positive
    count. Both sides are reduced to distinct (product, doctor) pairs before the join.
    """
    known = products.select("product_id")
    detailed = (
        calls.filter(F.col("product_discussed").isNotNull())
        .select(F.col("product_discussed").alias("product_id"), "hcp_id")
        .distinct()
        .join(known, "product_id", "left_semi")
    )
    prescribing = (
        current.filter(F.col("rx_count") > 0)
        .select("product_id", "hcp_id")
        .distinct()
        .withColumn("_converted", F.lit(True))
    )
    flagged = detailed.join(prescribing, ["product_id", "hcp_id"], "left")
    counts = flagged.groupBy("product_id").agg(
        F.count("*").alias("detailed_doctors"), F.count_if(F.col("_converted")).alias("converted_doctors")
    )
    return counts.withColumn("conversion_pct", pct_half_up(F.col("converted_doctors"), F.col("detailed_doctors")))


def sample_effectiveness(calls: DataFrame, current: DataFrame, products: DataFrame, months_after: int = 3) -> DataFrame:
    """Prescriptions in the months after a detailing visit, with and without samples.

    For each known product and visit month, doctors detailed on the product are split
    into those who received samples in that month and those who did not. Each group's
    prescriptions of the product over the next ``months_after`` calendar months are
    summed. Each (product, doctor, month) visit fans out to exactly ``months_after``
    target months, so the join with prescriptions is an equi-join with no pairing of
    all months against all months. Visit months whose follow-up goes beyond the last
    month of ``current`` are left out, as their counts would be too low.
    """
    known = products.select("product_id")
    visits = (
        calls.filter(F.col("product_discussed").isNotNull() & F.col("call_date").isNotNull())
        .select(
            "call_id",
            F.col("product_discussed").alias("product_id"),
            "hcp_id",
            month_of(F.col("call_date")).alias("month"),
            (F.coalesce(F.col("samples_dropped"), F.lit(0)) > 0).alias("sampled"),
        )
        .distinct()
        .join(known, "product_id", "left_semi")
        .groupBy("product_id", "hcp_id", "month")
        .agg(F.bool_or("sampled").alias("sampled"))
    )
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    last_month = current.agg(F.max("month")).scalar()
    followed = visits.filter(F.date_format(F.add_months(first_day, months_after), "yyyy-MM") <= last_month)
    ahead = followed.select(
        "product_id",
        "hcp_id",
        "month",
        "sampled",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(months_after)),
                lambda k: F.date_format(F.add_months(first_day, k), "yyyy-MM"),
            )
        ).alias("rx_month"),
    )
    rx = current.groupBy("product_id", "hcp_id", F.col("month").alias("rx_month")).agg(
        F.sum("rx_count").alias("rx")
    )
    per_doctor = (
        ahead.join(rx, ["product_id", "hcp_id", "rx_month"], "left")
        .groupBy("product_id", "month", "hcp_id", "sampled")
        .agg(F.coalesce(F.sum("rx"), F.lit(0)).alias("rx_after"))
    )
    per_group = per_doctor.groupBy("product_id", "month").agg(
        F.count_if(F.col("sampled")).alias("sampled_doctors"),
        F.coalesce(F.sum(F.when(F.col("sampled"), F.col("rx_after"))), F.lit(0)).alias("sampled_rx_after"),
        F.count_if(~F.col("sampled")).alias("unsampled_doctors"),
        F.coalesce(F.sum(F.when(~F.col("sampled"), F.col("rx_after"))), F.lit(0)).alias("unsampled_rx_after"),
    )
    def per_doc(rx_col: str, n_col: str) -> F.Column:
        return F.when(F.col(n_col) > 0, F.col(rx_col) / F.col(n_col))

    return per_group.select(
        "product_id",
        "month",
        F.col("sampled_doctors").cast("long"),
        F.col("sampled_rx_after").cast("long"),
        F.col("unsampled_doctors").cast("long"),
        F.col("unsampled_rx_after").cast("long"),
        per_doc("sampled_rx_after", "sampled_doctors").alias("rx_per_sampled_doctor"),
        per_doc("unsampled_rx_after", "unsampled_doctors").alias("rx_per_unsampled_doctor"),
    )


def prescribed(current: DataFrame, hcps: DataFrame, products: DataFrame) -> DataFrame:
    """Current rows of known doctors and products with a count above 0, with name and revenue."""
    written = current.filter(F.col("rx_count") > 0).join(hcps.select("hcp_id"), "hcp_id", "left_semi")
    return attach_products(written, products)


def lapsed_prescribers(
    rows: DataFrame, earlier: tuple[str, str] = ("2025-01", "2025-06"), later: tuple[str, str] = ("2025-10", "2025-12")
) -> DataFrame:
    """Doctors who prescribed a product in the ``earlier`` months and not in the ``later`` ones.

    ``rows`` are those of ``prescribed``. Products are told apart by name, so a doctor who
    moves to another pack has not lapsed; ``first_half_revenue`` is that of the earlier months.
    """
    before, after = F.col("month").between(*earlier), F.col("month").between(*later)
    per_name = rows.groupBy("hcp_id", "product_name").agg(
        F.coalesce(F.sum(F.when(before, F.col("revenue_usd"))), F.lit(0)).cast("long").alias("first_half_revenue"),
        F.bool_or(before).alias("_before"),
        F.bool_or(after).alias("_after"),
    )
    return per_name.filter(F.col("_before") & ~F.col("_after")).drop("_before", "_after")


def products_prescribed_together(rows: DataFrame) -> DataFrame:
    """Pairs of product names that the same doctors prescribe, from the rows of ``prescribed``.

    ``lift`` above 1 means that more doctors prescribe both than chance would give. A
    doctor's pairs are bounded by the catalogue. Who prescribes what is read four times, so
    it is worked out once and stored.
    """
    names = stored(rows.select("hcp_id", "product_name").distinct(), "prescribed-names")
    doctors = names.groupBy("product_name").agg(F.count("*").alias("_doctors"))
    first = names.withColumnRenamed("product_name", "product_a")
    second = names.withColumnRenamed("product_name", "product_b")
    both = (
        first.join(second, "hcp_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("doctors_both"))
    )
    of_a = doctors.toDF("product_a", "doctors_a")
    of_b = doctors.toDF("product_b", "doctors_b")
    everyone = names.agg(F.count_distinct("hcp_id")).scalar()
    lift = F.col("doctors_both") * everyone / (F.col("doctors_a") * F.col("doctors_b"))
    return both.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "doctors_a", "doctors_b", "doctors_both", lift.alias("lift")
    )
