"""Reading the six field-sales feeds with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldforce import schemas

FEED_NAMES = tuple(schemas.FEEDS)


def feed_path(folder: str, name: str) -> str:
    """Location of one feed inside a folder of Parquet feeds."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet feed with the declared schema of ``name``; nothing is inferred."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The six feeds as lazy DataFrames."""

    products: DataFrame
    reps: DataFrame
    hcps: DataFrame
    assignments: DataFrame | None  # None where an analysis does without it
    calls: DataFrame
    prescriptions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FEED_NAMES}


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Lazily read every feed of ``folder`` (``<folder>/<feed>.parquet``)."""
    return Feeds(**{name: read_feed(spark, feed_path(folder, name), name) for name in FEED_NAMES})
