"""Visit calendars, revenue by visit and completeness on small made-up feeds, and their laws on whole ones."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from fieldforce.operators.completeness import revenue_completeness
from fieldforce.plans import jobs
from tests.conftest import data_root
from tests.helpers import frame


def test_restatements_change_revenue_when_they_arrive(spark):
    products = frame(spark, "products", [("P1", "Cardiozen", "Cardiology", 10)])
    rows = [
        ("H1", "P1", "2025-01", 10, datetime(2025, 2, 3)),
        ("H1", "P1", "2025-01", 10, datetime(2025, 2, 3)),
        ("H1", "P1", "2025-01", 4, datetime(2025, 4, 3)),
        ("H2", "P1", "2025-01", 6, datetime(2025, 4, 5)),
        ("H2", "P9", "2025-02", 6, datetime(2025, 3, 5)),
    ]
    got = sorted(tuple(r) for r in revenue_completeness(frame(spark, "prescriptions", rows), products).collect())
    assert got == [
        ("2025-01", "2025-02", 100, 100.0),
        ("2025-01", "2025-03", 100, 100.0),
        ("2025-01", "2025-04", 100, 100.0),
        ("2025-02", "2025-03", 0, None),
        ("2025-02", "2025-04", 0, None),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_laws_hold_on_whole_feeds(spark, name):
    folder = str(data_root() / name)
    plan = jobs.plan_visits(spark, folder).collect()
    load, months = defaultdict(Counter), defaultdict(list)
    for r in plan:
        load[r.rep_id, r.segment][r.visit_month] += 1
        months[r.hcp_id].append((r.visit_number, int(r.visit_month[5:])))
    for (rep, _), by_month in load.items():
        counts = [by_month[f"2026-{m:02d}"] for m in range(1, 13)]
        assert rep is None or max(counts) - min(counts) <= 1
    for visits in months.values():
        visits.sort()
        assert [b[1] - a[1] for a, b in zip(visits, visits[1:])] == [12 // len(visits)] * (len(visits) - 1)
    assert len(months) == spark.read.parquet(f"{folder}/hcps.parquet").count()

    known = jobs.revenue_completeness(spark, folder).collect()
    last = max(r.as_of_month for r in known)
    final = Counter()
    for r in jobs.marketing_analytics(spark, folder).collect():
        final[r.month] += r.total_revenue or 0
    assert {r.month: r.known_revenue for r in known if r.as_of_month == last and r.known_revenue} == {m: v for m, v in final.items() if v}
