"""What doctors' monthly prescriptions say about the months to come, and where they changed level."""

from __future__ import annotations

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldforce.functions.columns import month_of
from fieldforce.operators.cleaning import distinct_call_ids

QUARTER = 3
EXACT, HALF = T.DecimalType(38, 0), T.DecimalType(18, 0)  # whole numbers, and those whose product is still exact


def months_from(first: str, n: int) -> list[str]:
    """``n`` month keys from ``first`` (``YYYY-MM``); a negative ``n`` gives the ones before it."""
    start = int(first[:4]) * 12 + int(first[5:]) - 1
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start + min(n, 0), start + max(n, 0))]


def monthly_prescriptions(hcps: DataFrame, priced: DataFrame, months: Sequence[str]) -> DataFrame:
    """Every doctor of ``hcps`` with ``series``: prescriptions in each of ``months``, 0 where there are none."""
    sums = priced.where(F.col("month").isin(*months)).groupBy("hcp_id").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("month") == m, F.col("rx_count"))), F.lit(0)) for m in months]).alias("series")
    )
    nothing = F.array_repeat(F.lit(0).cast("bigint"), len(months))
    return hcps.select("hcp_id").join(sums, "hcp_id", "left").withColumn("series", F.coalesce("series", nothing))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, n: total + n)


def forecast_prescriptions(hcps: DataFrame, calls: DataFrame, priced: DataFrame, first_month: str) -> DataFrame:
    """Prescriptions of every doctor in the quarter from ``first_month``, forecast from what came before it.

    A linear regression learns how the quarter before followed from the two quarters before
    that one, from visits in them and from the doctor's attributes. It is then applied one
    quarter later. Missing attributes count as 0 and are marked. Besides the forecast there is
    ``actual_rx``, which the model never sees.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    before = months_from(first_month, -3 * QUARTER)
    series = monthly_prescriptions(hcps, priced, before + months_from(first_month, QUARTER))
    visits = distinct_call_ids(calls, "hcp_id", "call_date").withColumn("month", month_of(F.col("call_date")))
    visited = visits.where(F.col("month").isin(*before)).groupBy("hcp_id").agg(
        *[F.count_if(F.col("month").isin(*before[i : i + 2 * QUARTER])).alias(f"visits_{i}") for i in (0, QUARTER)]
    )
    attributes = ["patient_volume_monthly", "years_in_practice", "hospital_affiliated"]
    doctors = series.join(hcps.select("hcp_id", *attributes), "hcp_id").join(visited, "hcp_id", "left")

    def seen_from(i: int) -> DataFrame:
        """Doctors as they look after the two quarters that start at month ``i``, and their next quarter."""
        quarters = [_sum(F.slice("series", j + 1, QUARTER)) for j in range(i, i + 3 * QUARTER, QUARTER)]
        known = [quarters[0], quarters[1], F.col(f"visits_{i}"), *map(F.col, attributes)]
        return doctors.select(
            "hcp_id",
            quarters[2].alias("next"),
            *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"x{n}") for n, c in enumerate(known)],
            *[F.col(a).isNull().cast("double").alias(f"no_{a}") for a in attributes],
        )

    features = [c for c in seen_from(0).columns if c not in ("hcp_id", "next")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    # A slight penalty keeps the weights finite where a column is constant.
    regression = LinearRegression(labelCol="next", predictionCol="forecast", regParam=1e-3, solver="normal")
    now = assembler.transform(seen_from(QUARTER))
    if hcps.isEmpty():
        forecast = now.withColumn("forecast", F.lit(0.0))
    else:
        forecast = regression.fit(assembler.transform(seen_from(0))).transform(now)
    return forecast.select(
        "hcp_id", F.greatest("forecast", F.lit(0.0)).alias("predicted_rx"), F.col("next").alias("actual_rx")
    )


def prescription_breaks(
    hcps: DataFrame, priced: DataFrame, first_month: str, months: int = 12, min_part: int = 3, min_percent: int = 70
) -> DataFrame:
    """Doctors whose monthly prescriptions moved to another level, and from which month on.

    Every split of the months into two parts of ``min_part`` or more is tried. Its strength is
    the share of the months' squared deviations that the two levels explain; the strongest
    split counts, the earliest of equals, if it reaches ``min_percent``. For sums a and b of
    parts with i and j months that share is (a j - b i)^2 / (i j (n squares - sum^2)), so
    comparisons are made in whole numbers. Steady series have no break.
    """
    names = months_from(first_month, months)
    lengths = range(min_part, months - min_part + 1)
    common = lcm(*[i * (months - i) for i in lengths])
    splits = F.array(
        *[
            F.struct(
                F.lit(i).alias("length"), F.lit(common // (i * (months - i))).alias("weight"), F.lit(names[i]).alias("month")
            )
            for i in lengths
        ]
    )

    def judge(split: Column) -> Column:
        length, rest = split["length"], F.lit(months) - split["length"]
        first, second = _sum(F.slice("series", F.lit(1), length)), _sum(F.slice("series", length + 1, rest))
        apart = (first * rest - second * length).cast(HALF)
        return F.struct(
            (apart * apart * split["weight"].cast(HALF)).cast(EXACT).alias("explained"),
            (-length).alias("earliest"),
            split["month"].alias("break_month"),
            (first / length).alias("mean_before"),
            (second / rest).alias("mean_after"),
        )

    total, squares = _sum(F.col("series")).cast(HALF), _sum(F.transform("series", lambda n: n * n)).cast(EXACT)
    best = monthly_prescriptions(hcps, priced, names).select(
        "hcp_id",
        F.array_max(F.transform(splits, judge)).alias("best"),
        ((squares * months - total * total) * common).cast(EXACT).alias("all"),
    )
    enough = (F.col("all") > 0) & (F.col("best.explained") * 100 >= F.col("all") * min_percent)
    return best.where(enough).select(
        "hcp_id",
        "best.break_month",
        "best.mean_before",
        "best.mean_after",
        (F.col("best.explained").cast("double") / F.col("all").cast("double")).alias("strength"),
    )
