"""Keyed prescription table kept current by merging deliveries.

A merge adds the latest delivery of each key in the batch as a partition of its own, and
reading keeps the latest delivery of each key over all partitions. Stored rows are never
rewritten, so a merge that stops half way loses nothing, and replaying a batch or
rerunning a job ends in the same table. The table is split by month, so that a job which
needs a few months reads no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce import schemas
from fieldforce.operators.cleaning import current_prescriptions
from fieldforce.streaming.keyed import next_batch_id, stored_rows, write_batch_rows

KEYED_COLUMNS = ("hcp_id", "product_id", "month", "rx_count", "received_at")


def month_part() -> Column:
    """The month as a number, such as 202501; 0 for any other text."""
    return F.coalesce(F.replace("month", F.lit("-"), F.lit("")).try_cast("int"), F.lit(0))


def read_keyed(spark: SparkSession, table_path: str, months: Sequence[int] | None = None) -> DataFrame:
    """The current rows of the keyed table; none when it has not been written yet.

    With ``months`` (numbers as in ``month_part``), only the rows of these months.
    """
    stored = stored_rows(spark, table_path, parts=months)
    if stored is None:
        stored = spark.createDataFrame([], schemas.PRESCRIPTIONS)
    return current_prescriptions(stored).select(*KEYED_COLUMNS)


def merge_deliveries(
    spark: SparkSession, deliveries: DataFrame, table_path: str, batch_id: int | None = None
) -> None:
    """Merge a batch of prescription deliveries into the keyed table at ``table_path``.

    A streamed batch passes its ``batch_id``, so that a replay replaces its first attempt.
    """
    if batch_id is None:
        batch_id = next_batch_id(spark, table_path)
    batch = current_prescriptions(deliveries.select(*KEYED_COLUMNS))
    write_batch_rows(batch, batch_id, table_path, current_prescriptions, part=month_part())


def upsert_prescriptions(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge ``deliveries`` into the keyed table and return the table's rows."""
    merge_deliveries(spark, deliveries, table_path)
    return read_keyed(spark, table_path)
