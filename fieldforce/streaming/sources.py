"""Streaming reads of feed deliveries landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldforce import schemas


# A micro-batch takes files up to this size together, and always at least one.
BYTES_PER_BATCH = 10 * 1024**3


def feed_stream(
    spark: SparkSession, landing_dir: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the delivery files of feed ``name`` from ``landing_dir`` in arrival order.

    Files are taken oldest first, up to ``bytes_per_batch`` in a micro-batch, with the
    feed's declared schema.
    """
    return (
        spark.readStream.schema(schemas.FEEDS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )
