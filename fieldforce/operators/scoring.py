"""Doctor potential: scoring, expected activity, call response and value clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.operators.call_plan import calls_per_hcp
from fieldforce.rules import DEFAULT_ACTIVITY, DEFAULT_WEIGHTS, ActivityRules, ScoreWeights


def potential_score(
    hcps: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS, noise_col: str | None = None
) -> DataFrame:
    """Prescribing-potential score on ``[low, high]`` for every doctor.

    volume / (largest volume) x w1 + affiliated x w2 + years / experience_years x w3,
    plus the optional ``noise_col`` of ``hcps``, clipped. The largest volume is a
    one-row aggregate used as a scalar subquery. NULL when any input is NULL or the
    largest volume is NULL or 0.
    """
    top_volume = hcps.agg(F.max("patient_volume_monthly")).scalar()
    raw = (
        F.col("patient_volume_monthly").cast("double") / top_volume.cast("double") * F.lit(weights.volume)
        + F.col("hospital_affiliated").cast("double") * F.lit(weights.affiliation)
        + F.col("years_in_practice").cast("double") / F.lit(weights.experience_years) * F.lit(weights.experience)
    )
    if noise_col is not None:
        raw = raw + F.col(noise_col).cast("double")
    usable = (
        F.col("patient_volume_monthly").isNotNull()
        & F.col("hospital_affiliated").isNotNull()
        & F.col("years_in_practice").isNotNull()
        & top_volume.isNotNull()
        & (top_volume != 0)
    )
    clipped = F.least(F.greatest(raw, F.lit(weights.low)), F.lit(weights.high))
    return hcps.select("hcp_id", F.when(usable, clipped).alias("rx_potential_score"))


def expected_activity(
    hcps: DataFrame, calls: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS,
    rules: ActivityRules = DEFAULT_ACTIVITY,
) -> DataFrame:
    """Expected yearly calls and prescription baseline per doctor."""
    scored = potential_score(hcps, weights)
    counts = calls_per_hcp(calls)
    joined = scored.join(counts, "hcp_id", "left").withColumn(
        "actual_calls", F.coalesce("call_count", F.lit(0)).cast("long")
    )
    score = F.col("rx_potential_score")
    yearly = score * F.lit(rules.rx_per_score_point) + F.col("actual_calls") * F.lit(rules.rx_per_call)
    return joined.select(
        "hcp_id",
        "rx_potential_score",
        "actual_calls",
        (F.lit(rules.base_calls) + score / F.lit(rules.score_per_call)).alias("expected_calls"),
        yearly.alias("baseline_rx_yearly"),
        (yearly / F.lit(rules.months)).alias("baseline_rx_monthly"),
    )


def least_squares_plane(obs: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares ``y = a + b1 x1 + b2 x2`` from one aggregate pass.

    Means, variances and covariances are merged across tasks by Spark's numerically
    stable aggregates; the 2 x 2 normal equations are then solved in column
    arithmetic on the one-row result. Fewer than 3 observations or a singular
    design (a constant or collinear regressor) gives NULL coefficients.
    """
    moments = obs.agg(
        F.count("*").alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.var_pop(y).alias("vyy"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"),
    )
    det = F.col("v11") * F.col("v22") - F.col("c12") * F.col("c12")
    solvable = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("v11") * F.col("v22")) & (det > 0)
    b1 = (F.col("c1y") * F.col("v22") - F.col("c2y") * F.col("c12")) / det
    b2 = (F.col("c2y") * F.col("v11") - F.col("c1y") * F.col("c12")) / det
    fitted = moments.select(
        "n", "my", "m1", "m2", "vyy", "c1y", "c2y",
        F.when(solvable, b1).alias("b1"), F.when(solvable, b2).alias("b2"),
    )
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    return fitted.select(
        F.col("n").cast("long").alias("n_doctors"),
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_calls"),
        F.col("b2").alias("coef_score"),
        F.when(F.col("vyy") > 0, explained / F.col("vyy")).alias("r_squared"),
    )


def call_rx_response(seg: DataFrame, hcps: DataFrame, calls: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Least-squares response of each doctor's yearly prescriptions to calls and score.

    ``seg`` needs ``hcp_id`` and ``total_rx`` per doctor (segmentation rows or plain
    doctor totals).
    """
    scored = potential_score(hcps, weights).filter(F.col("rx_potential_score").isNotNull())
    obs = (
        scored.join(seg.select("hcp_id", "total_rx"), "hcp_id")
        .join(calls_per_hcp(calls), "hcp_id", "left")
        .select(
            F.col("total_rx").cast("double").alias("y"),
            F.coalesce("call_count", F.lit(0)).cast("double").alias("x1"),
            F.col("rx_potential_score").alias("x2"),
        )
    )
    return least_squares_plane(obs, "y", "x1", "x2")


def hcp_value_clusters(
    seg: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 30, tol: float = 1e-4
) -> DataFrame:
    """Value clusters of doctors on revenue and patient volume, by k-means.

    Both features are log-scaled (revenue and volume have long right tails) and
    standardised, then Spark ML's distributed k-means groups them. Clusters are
    numbered 1..k by their mean revenue, highest first. Doctors without a volume
    get no cluster. ``tol`` is the centre movement at which the iterations stop. Without
    any doctor to group the result has no clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    base = seg.select("hcp_id", "total_revenue", "patient_volume_monthly", "hcp_segment")
    feats = base.filter(F.col("patient_volume_monthly").isNotNull()).select(
        "hcp_id",
        F.log1p(F.greatest(F.col("total_revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.greatest(F.col("patient_volume_monthly").cast("double"), F.lit(0.0))).alias("log_volume"),
    )
    if feats.isEmpty():
        return base.withColumn("value_cluster", F.lit(None).cast("long")).select(
            "hcp_id", "total_revenue", "patient_volume_monthly", "hcp_segment", "value_cluster"
        )
    assembled = VectorAssembler(inputCols=["log_revenue", "log_volume"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled
    ).transform(assembled)
    means = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="_c")
    model = means.fit(scaled)
    while model.summary.numIter >= means.getMaxIter():  # not settled yet
        model = means.setMaxIter(2 * means.getMaxIter()).fit(scaled)
    assigned = model.transform(scaled).select("hcp_id", "_c")
    labelled = base.join(assigned, "hcp_id", "left")
    # One row per cluster: a bounded table, numbered by mean revenue.
    means = labelled.filter(F.col("_c").isNotNull()).groupBy("_c").agg(F.avg("total_revenue").alias("_m"))
    by_value = Window.orderBy(F.col("_m").desc(), "_c")
    order = means.select("_c", F.row_number().over(by_value).cast("long").alias("value_cluster"))
    return labelled.join(F.broadcast(order), "_c", "left").select(
        "hcp_id", "total_revenue", "patient_volume_monthly", "hcp_segment", "value_cluster"
    )
