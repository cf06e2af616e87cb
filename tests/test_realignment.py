"""Moving visits and doctors between reps, and sequences of visits, against plain versions over whole feeds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from fieldforce.operators import realignment
from fieldforce.operators.sequences import visit_sequences
from fieldforce.plans import jobs
from fieldforce.session import checkpoint_dir, stored
from fieldforce.sources.feeds import load_feeds
from tests.conftest import data_root
from tests.helpers import call, frame, rx


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return str(data_root() / request.param)


def owners(spark, folder):
    """First rep by id of every known doctor, and the alignment itself."""
    pairs = [(r.hcp_id, r.rep_id) for r in jobs.current_alignment(spark, folder).collect()]
    first = {}
    for hcp, rep in sorted(pairs, reverse=True):
        first[hcp] = rep
    return first, pairs


def test_surplus_visits_move_to_the_doctors_who_lack_most(spark, folder):
    first, _ = owners(spark, folder)
    by_rep = defaultdict(lambda: ([], []))
    for r in jobs.call_planning(spark, folder).collect():
        if r.hcp_id in first and r.call_plan_action != "ON TARGET":
            gives = r.call_gap > 0
            tier = int(r.segment[5])
            by_rep[first[r.hcp_id]][gives].append((-tier if gives else tier, -abs(r.call_gap), r.hcp_id, r))
    want = {}
    for rep, sides in by_rep.items():
        movable = min(sum(-row[1] for row in side) for side in sides)
        for sign, side in zip((1, -1), sides):
            left = movable
            for *_, r in sorted(side, key=lambda row: row[:3]):
                visits = min(left, abs(r.call_gap))
                left -= visits
                if visits:
                    want[r.hcp_id] = (rep, r.segment, sign * visits, r.actual_calls + sign * visits)
    got = jobs.reallocate_visits(spark, folder).collect()
    assert want and {r.hcp_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_each_turn_starts_from_stored_loads(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(realignment, "stored", lambda df, purpose: kept.append(stored(df, purpose)) or kept[-1])
    tiers = spark.createDataFrame([(f"H{i}", "North", 1) for i in range(4)], "hcp_id string, territory string, tile int")
    alignment = spark.createDataFrame([(f"H{i}", "R1") for i in range(4)], "hcp_id string, rep_id string")
    reps = frame(spark, "reps", [("R1", "Ann", "North", 1.0, 1), ("R2", "Bo", "North", 1.0, 1)])
    plan = realignment.balance_territories(tiers, alignment, reps).collect()
    assert Counter(r.new_rep_id for r in plan) == {"R1": 2, "R2": 2}
    assert [len(loads.collect()) for loads in kept] == [2, 2, 2]  # one for each of the three visit targets


def test_territories_are_level_and_few_doctors_move(spark, folder):
    feeds = load_feeds(spark, folder)
    home = {r.hcp_id: r.territory for r in feeds.hcps.collect()}
    staff = {r.rep_id: r.territory for r in feeds.reps.collect()}
    target = {r.hcp_id: r.recommended_annual_calls for r in jobs.call_planning(spark, folder).collect()}
    old = {}
    for hcp, rep in sorted(owners(spark, folder)[1], reverse=True):
        if staff[rep] is not None and staff[rep] == home[hcp]:
            old[hcp] = rep
    rows = jobs.balance_territories(spark, folder).collect()
    assert len(rows) == len(home)
    assert {r.hcp_id: (r.visits, r.old_rep_id) for r in rows} == {h: (target[h], old.get(h)) for h in home}

    reps_of = defaultdict(list)
    for rep, territory in staff.items():
        if territory is not None:
            reps_of[territory].append(rep)
    before, after, given, total = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        assert r.new_rep_id in staff
        territory = home[r.hcp_id]
        if territory not in reps_of:
            continue
        assert staff[r.new_rep_id] == territory
        total[territory] += r.visits
        before[r.old_rep_id] += r.visits
        after[r.new_rep_id] += r.visits
        if r.old_rep_id != r.new_rep_id:
            given[r.old_rep_id] += r.visits
    for territory, reps in reps_of.items():
        loads = [after[rep] for rep in reps]
        assert max(loads) - min(loads) <= 12
        mean = total[territory] / len(reps)
        for rep in reps:
            assert given[rep] == 0 if before[rep] <= mean else given[rep] < before[rep] - mean + 12


def plain_sequences(feeds):
    names = {r.product_id: r.product_name for r in feeds.products.collect()}
    latest = {}
    for r in feeds.prescriptions.collect():
        key = (r.hcp_id, r.product_id, r.month)
        latest[key] = max(latest.get(key, (r.received_at, r.rx_count)), (r.received_at, r.rx_count), key=lambda v: v[0])
    starts = {}
    for (hcp, pack, month), (_, count) in latest.items():
        if count and pack in names:
            key = (hcp, names[pack])
            starts[key] = min(starts.get(key, month), month)
    visits = defaultdict(set)
    for r in feeds.calls.collect():
        if r.call_date and r.product_discussed in names:
            visits[r.hcp_id].add((r.call_date, names[r.product_discussed]))
    followed, everywhere, per_name = Counter(), Counter(), Counter(name for _, name in starts)
    for (hcp, name), month in starts.items():
        seen = [v for v in visits[hcp] if v[0].isoformat() < month + "-01"]
        found = {(a[1], b[1], None) for a, b in product(seen, seen) if a[0] < b[0]}
        found |= {(a[1], b[1], c[1]) for a, b in product(seen, seen) if a[0] < b[0] for c in seen if b[0] < c[0]}
        for s in found:
            followed[name, s] += 1
            everywhere[s] += 1
    return {
        (name, *s): (n, (n / per_name[name]) / (everywhere[s] / len(starts)))
        for (name, s), n in followed.items()
        if n * 100 >= 2 * per_name[name]
    }


def test_sequences_on_whole_feeds(spark, folder):
    want = plain_sequences(load_feeds(spark, folder))
    rows = jobs.visit_sequences(spark, folder).collect()
    got = {tuple(r)[:4]: (r.starts, pytest.approx(r.lift)) for r in rows}
    assert want and got == want and len(rows) == len(want)


def test_sequences_need_later_days_before_the_first_month(spark):
    products = frame(spark, "products", [("P1", "Cardiozen", "Cardiology", 10), ("P2", "Neurolux", "Neurology", 10)])
    calls = [
        call("C1", "H1", day=date(2025, 1, 5), product="P1"),
        call("C2", "H1", day=date(2025, 1, 5), product="P2"),  # the same day: no order
        call("C3", "H1", day=date(2025, 2, 28), product="P1"),
        call("C4", "H1", day=date(2025, 3, 1), product="P2"),  # in the month of the start
    ]
    current = frame(spark, "prescriptions", [rx("H1", "P1", "2025-03", 4), rx("H1", "P1", "2025-01", 0), rx("H2", "P1", "2025-03", 4)])
    got = {tuple(r) for r in visit_sequences(frame(spark, "calls", calls), current, products).collect()}
    assert got == {("Cardiozen", "Cardiozen", "Cardiozen", None, 1, 1.0), ("Cardiozen", "Neurolux", "Cardiozen", None, 1, 1.0)}


def test_rare_sequences_are_left_out_but_count_for_the_lift(spark):
    """Made-up starts: one of two with Cardiozen and one of fifty with Neurolux follow the same two visits."""
    products = frame(spark, "products", [("P1", "Cardiozen", "Cardiology", 10), ("P2", "Neurolux", "Neurology", 10)])
    calls = [call(f"C{h}{d}", h, day=date(2025, 1, d), product=f"P{d}") for h in ("H0", "N0") for d in (1, 2)]
    sold = [rx(f"H{i}", "P1", "2025-03", 4) for i in range(2)] + [rx(f"N{i}", "P2", "2025-03", 4) for i in range(50)]
    got = visit_sequences(frame(spark, "calls", calls), frame(spark, "prescriptions", sold), products, min_pct=3).collect()
    assert [tuple(r) for r in got] == [("Cardiozen", "Cardiozen", "Neurolux", None, 1, pytest.approx((1 / 2) / (2 / 52)))]
    folders = Path(checkpoint_dir(spark).removeprefix("file:")).glob("fieldforce-frequent-presentations-*")
    newest = max(folders, key=lambda f: f.stat().st_mtime_ns)
    assert {r.product_name for r in spark.read.parquet(str(newest)).collect()} == {"Cardiozen"}
