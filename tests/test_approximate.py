"""Approximate and model queries checked against exact answers by brute force."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import numpy as np
import pytest

from fieldforce.plans import jobs
from tests.conftest import data_root, duck_views


@pytest.fixture(scope="module", params=tuple(os.environ.get("APPROX_SETS", "sf0.001,odd").split(",")))
def dataset(request, spark):
    folder = data_root() / request.param
    seg = jobs.hcp_segmentation(spark, str(folder)).collect()
    return str(folder), duck_views(folder), seg


def _desc_positions(values):
    """value -> (first, last) 1-based positions in the descending order."""
    order = sorted(values, reverse=True)
    spans = {}
    for pos, v in enumerate(order, start=1):
        first, _ = spans.get(v, (pos, pos))
        spans[v] = (first, pos)
    return spans


def test_tier_cuts_within_rank_error(spark, dataset):
    folder, _con, seg = dataset
    n = len(seg)
    spans = _desc_positions([r.total_revenue for r in seg])
    cuts = {r.boundary: r.cut_revenue for r in jobs.approx_revenue_tier_cuts(spark, folder).collect()}
    assert set(cuts) == {1, 2}
    assert cuts[2] <= cuts[1]
    for b, v in cuts.items():
        first, last = spans[v]
        target = b * n / 3
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_approx_tiers_close_to_exact(spark, dataset):
    folder, _con, seg = dataset
    n = len(seg)
    exact = {r.hcp_id: r.hcp_segment for r in seg}
    order = sorted(seg, key=lambda r: (-r.total_revenue, r.hcp_id))
    position = {r.hcp_id: i for i, r in enumerate(order, start=1)}
    got = jobs.approx_tiers(spark, folder).collect()
    assert len(got) == n
    for r in got:
        if r.hcp_segment != exact[r.hcp_id]:
            p = position[r.hcp_id]
            assert min(abs(p - n / 3), abs(p - 2 * n / 3)) <= 0.01 * n
    sizes = defaultdict(int)
    for r in got:
        sizes[r.hcp_segment] += 1
    exact_sizes = defaultdict(int)
    for r in seg:
        exact_sizes[r.hcp_segment] += 1
    for label, size in exact_sizes.items():
        assert abs(sizes[label] - size) <= 0.01 * n
    revenue = {r.hcp_id: r.total_revenue for r in seg}
    ranked = sorted(got, key=lambda r: -revenue[r.hcp_id])
    tiers = [int(r.hcp_segment[5]) for r in ranked]
    for (a, ta), (b, tb) in zip(zip(ranked, tiers), zip(ranked[1:], tiers[1:])):
        if revenue[a.hcp_id] > revenue[b.hcp_id]:
            assert ta <= tb


def test_distinct_doctors_within_five_percent(spark, dataset):
    folder, con, _seg = dataset
    exact = dict(
        ((rep, month), n)
        for rep, month, n in con.execute(
            "SELECT rep_id, strftime(call_date, '%Y-%m'), count(DISTINCT hcp_id) FROM calls "
            "WHERE rep_id IS NOT NULL AND call_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.rep_id, r.month): r.doctors_called_approx for r in jobs.approx_distinct_doctors_called(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark, dataset):
    folder, con, _seg = dataset
    per_rep = defaultdict(list)
    for rep, minutes in con.execute(
        "SELECT rep_id, call_duration_min FROM (SELECT DISTINCT call_id, rep_id, call_duration_min FROM calls "
        "WHERE rep_id IS NOT NULL AND call_duration_min IS NOT NULL)"
    ).fetchall():
        per_rep[rep].append(minutes)
    got = jobs.approx_call_duration_quantiles(spark, folder).collect()
    assert {r.rep_id for r in got} == set(per_rep)
    for r in got:
        values = sorted(per_rep[r.rep_id])
        n = len(values)
        assert r.timed_calls == n
        for q, v in ((0.5, r.p50_duration_min), (0.9, r.p90_duration_min)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "the quantile must be a value that occurs"
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_top_prescribers_meet_thresholds(spark, dataset):
    folder, con, _seg = dataset
    rows = con.execute(
        "WITH c AS (SELECT hcp_id, product_id, rx_count FROM prescriptions QUALIFY row_number() OVER "
        "(PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1) "
        "SELECT product_id, hcp_id, sum(rx_count) FROM c WHERE rx_count IS NOT NULL GROUP BY ALL"
    ).fetchall()
    totals = defaultdict(int)
    for product, _hcp, n in rows:
        totals[product] += n
    got = {(r.product_id, r.hcp_id): r.rx_estimate for r in jobs.approx_top_prescribers(spark, folder).collect()}
    for product, hcp, n in rows:
        share = n / totals[product] if totals[product] else 0
        if share >= 0.01:
            assert (product, hcp) in got
        if share < 0.009:
            assert (product, hcp) not in got
        if (product, hcp) in got:
            assert abs(got[(product, hcp)] - n) <= 0.001 * totals[product]


def test_call_response_matches_least_squares(spark, dataset):
    folder, con, seg_rows = dataset
    score = {r.hcp_id: r.rx_potential_score for r in jobs.potential_score(spark, folder).collect()}
    calls = dict(con.execute("SELECT hcp_id, count(DISTINCT call_id) FROM calls GROUP BY 1").fetchall())
    seg = {r.hcp_id: r.total_rx for r in seg_rows}
    obs = [(seg[h], calls.get(h, 0), s) for h, s in score.items() if s is not None and h in seg]
    y = np.array([o[0] for o in obs], dtype=float)
    x = np.column_stack([np.ones(len(obs)), [o[1] for o in obs], [o[2] for o in obs]])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = jobs.call_rx_response(spark, folder).first()
    assert got.n_doctors == len(obs)
    assert (got.intercept, got.coef_calls, got.coef_score, got.r_squared) == pytest.approx(
        (coef[0], coef[1], coef[2], r2), rel=1e-6, abs=1e-9
    )


def test_value_clusters_cover_every_doctor(spark, dataset):
    folder, _con, seg = dataset
    got = jobs.hcp_value_clusters(spark, folder).collect()
    assert len(got) == len(seg)
    assert {r.value_cluster for r in got if r.patient_volume_monthly is not None} <= {1, 2, 3}
    assert all(r.value_cluster is None for r in got if r.patient_volume_monthly is None)
    means = defaultdict(list)
    for r in got:
        if r.value_cluster is not None:
            means[r.value_cluster].append(r.total_revenue)
    avg = [np.mean(means[k]) for k in sorted(means)]
    assert avg == sorted(avg, reverse=True)


def test_value_clusters_are_a_lloyd_fixed_point(spark, dataset):
    """Brute force: run to convergence, every doctor sits with the nearest cluster mean."""
    from fieldforce.operators.scoring import hcp_value_clusters

    folder, _con, _seg = dataset
    seg = jobs.hcp_segmentation(spark, folder)
    clusters = hcp_value_clusters(seg, max_iter=500, tol=0.0)
    rows = [r for r in clusters.collect() if r.value_cluster is not None]
    feats = np.array(
        [[np.log1p(max(r.total_revenue, 0)), np.log1p(max(r.patient_volume_monthly, 0))] for r in rows], dtype=float
    )
    feats = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r.value_cluster for r in rows])
    centres = {k: feats[labels == k].mean(axis=0) for k in set(labels)}
    keys = sorted(centres)
    dist = np.stack([((feats - centres[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    own = dist[np.arange(len(rows)), [keys.index(k) for k in labels]]
    assert np.all(own <= dist.min(axis=1) + 1e-6)


def test_approx_tiers_split_a_huge_tie(spark):
    """Two thirds of the doctors tied at zero revenue straddle a boundary (made-up data)."""
    from pyspark.sql import functions as F

    from fieldforce.operators.sketches import approx_tiers

    n = 30_000
    doctors = spark.range(n).select(
        F.format_string("H%06d", F.col("id")).alias("hcp_id"),
        F.when(F.col("id") % 3 != 0, F.lit(0)).otherwise(F.col("id") * 7 % 1000 + 1).cast("long").alias("total_revenue"),
    )
    got = approx_tiers(doctors).collect()
    order = sorted(got, key=lambda r: (-r.total_revenue, r.hcp_id))
    q, m = divmod(n, 3)
    bounds = [q + (1 if m > 0 else 0), 2 * q + min(m, 2)]
    for pos, r in enumerate(order, start=1):
        exact = 1 if pos <= bounds[0] else 2 if pos <= bounds[1] else 3
        if int(r.hcp_segment[5]) != exact:
            assert min(abs(pos - n / 3), abs(pos - 2 * n / 3)) <= 0.01 * n
    sizes = [sum(1 for r in got if r.hcp_segment.startswith(f"Tier {t}")) for t in (1, 2, 3)]
    assert all(abs(s - n / 3) <= 0.01 * n + 1 for s in sizes)


def test_no_doctors_have_no_clusters(spark):
    from fieldforce.operators.scoring import hcp_value_clusters

    seg = spark.createDataFrame([], "hcp_id string, total_revenue long, patient_volume_monthly long, hcp_segment string")
    assert hcp_value_clusters(seg).collect() == []
