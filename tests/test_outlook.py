"""Forecasts, breaks and product uptake on small made-up feeds, and their laws on whole ones."""
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldforce.operators import outlook
from fieldforce.plans import jobs
from fieldforce.sources.feeds import load_feeds
from tests.conftest import data_root
from tests.helpers import doctor, frame

MONTHS = outlook.months_from("2025-01", 12)


def priced(spark, series: dict[str, list[int]]):
    rows = [(h, "P1", m, n, 1, n) for h, counts in series.items() for m, n in zip(MONTHS, counts)]
    return spark.createDataFrame(
        rows, "hcp_id string, product_id string, month string, rx_count long, list_price_usd long, revenue_usd long"
    )


def test_months_run_over_years():
    assert outlook.months_from("2025-02", -3) == ["2024-11", "2024-12", "2025-01"]
    assert outlook.months_from("2024-12", 2) == ["2024-12", "2025-01"]


def test_breaks_are_found_and_steady_series_left_alone(spark):
    series = {
        "H1": [5] * 6 + [2] * 6,
        "H2": [7] * 12,
        "H3": [1, 2] * 6,
        "H4": [0, 0, 0, 9, 9, 9, 9, 9, 9, 0, 0, 0],  # both splits explain a third
        "H5": [0] * 11 + [50],  # one high month is no level
        "H6": [10**8] * 3 + [0] * 9,
    }
    hcps = frame(spark, "hcps", [doctor(h) for h in [*series, "H7"]])
    got = sorted(tuple(r) for r in outlook.prescription_breaks(hcps, priced(spark, series), "2025-01").collect())
    assert got[0] == ("H1", "2025-07", 5.0, 2.0, 1.0)
    assert got[1:] == [("H6", "2025-04", 1e8, 0.0, 1.0)]


def test_forecast_ignores_what_came_later_and_beats_the_average(spark):
    folder = str(data_root() / "sf0.001")
    feeds = load_feeds(spark, folder)
    facts = jobs.price_prescriptions(spark, folder)
    before = outlook.forecast_prescriptions(feeds.hcps, feeds.calls, facts, "2025-10").collect()
    early = facts.where("month < '2025-10'")
    later = outlook.forecast_prescriptions(feeds.hcps, feeds.calls.where("call_date < '2025-10-01'"), early, "2025-10")
    after = {r.hcp_id: r for r in later.collect()}
    assert all(after[r.hcp_id].predicted_rx == pytest.approx(r.predicted_rx) for r in before)
    assert {r.actual_rx for r in after.values()} == {0}
    sums = dict(early.groupBy("hcp_id").agg(F.sum("rx_count")).collect())
    plain = sum(((sums.get(r.hcp_id) or 0) / 3 - r.actual_rx) ** 2 for r in before)
    assert sum((r.predicted_rx - r.actual_rx) ** 2 for r in before) < 0.95 * plain
    assert min(r.predicted_rx for r in before) >= 0
