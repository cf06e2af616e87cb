"""Small made-up feeds for rule tests (all ids, names and figures are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldforce import schemas
from fieldforce.sources.feeds import Feeds

T0 = dt.datetime(2025, 2, 5, 9, 0, 0)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.FEEDS[name])


def feeds(spark: SparkSession, **tables: list[tuple]) -> Feeds:
    """Feeds from row lists; feeds not given are empty."""
    return Feeds(**{name: frame(spark, name, tables.get(name, [])) for name in schemas.FEEDS})


def doctor(hcp_id: str, territory: str = "North", volume: int | None = 100) -> tuple:
    return (hcp_id, "Cardiologist", territory, 10, volume, 1)


def rx(hcp_id: str, product_id: str, month: str, count: int | None, days_late: int = 0) -> tuple:
    return (hcp_id, product_id, month, count, T0 + dt.timedelta(days=days_late))


def call(call_id: str, hcp_id: str, rep_id: str | None = "R1", day: dt.date | None = dt.date(2025, 3, 3),
         product: str | None = "P1", minutes: int | None = 20, samples: int | None = 1,
         received: dt.datetime | None = None) -> tuple:
    received = received or dt.datetime(2025, 3, 4, 8, 0, 0)
    return (call_id, hcp_id, rep_id, day, product, minutes, samples, received)
