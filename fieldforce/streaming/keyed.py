"""A keyed table that grows batch by batch and is merged when read.

Each batch writes its rows into its own ``batch_id`` partition with dynamic partition
overwrite, so a replayed batch replaces its own earlier attempt and never adds rows
twice, and no batch touches the rows of another. A merge function makes the current
rows of all that is stored; for results that replace earlier ones it is ``latest``.

Every ``compact_every`` batches the current rows are written as a new base snapshot
(``<table>_base/v=<batch>``). Readers take the newest snapshot plus only the batch
partitions after it, so reads stop growing with the number of batches. Snapshots
are versioned rather than replaced: a replayed batch or compaction rewrites only its
own version, and nothing is deleted.

A table can also be split into parts by a whole number worked out from its rows, such as
the month. Readers who name the parts they need then read no others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldforce.session import reliable_checkpoint

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "v"
PART_COLUMN = "part"
# Keyed tables get a new base snapshot every this many batches.
COMPACT_EVERY = 50

Merge = Callable[[DataFrame], DataFrame]


def _base_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_base"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the path
    except AnalysisException:
        return None
    return df


def stored_rows(
    spark: SparkSession, table_path: str, before: int | None = None, parts: Sequence[int] | None = None
) -> DataFrame | None:
    """Newest snapshot plus the batch partitions written after it, or None for no table.

    With ``before``, the table as it was before that batch, also while the batch is replayed.
    With ``parts``, only these parts of a table that is split into parts.
    """
    deltas = _read(spark, table_path)
    base = _read(spark, _base_path(table_path))
    if before is not None:
        deltas = deltas and deltas.filter(F.col(BATCH_COLUMN) < before)
        base = base and base.filter(F.col(VERSION_COLUMN) < before)
    newest = base and base.agg(F.max(VERSION_COLUMN)).first()[0]  # one number per table
    if parts is not None:
        deltas = deltas and deltas.filter(F.col(PART_COLUMN).isin(*parts))
        base = base and base.filter(F.col(PART_COLUMN).isin(*parts))
    if newest is None:
        return deltas
    snapshot = base.filter(F.col(VERSION_COLUMN) == newest).drop(VERSION_COLUMN)
    return snapshot.unionByName(deltas.filter(F.col(BATCH_COLUMN) > newest), allowMissingColumns=True)


def parts_of_batch(spark: SparkSession, table_path: str, batch_id: int) -> list[int]:
    """Parts of the table that a stored batch has rows in; there must be a bounded number."""
    stored = _read(spark, table_path)
    if stored is None or PART_COLUMN not in stored.columns:  # an empty batch makes no folders
        return []
    return [r[0] for r in stored.filter(F.col(BATCH_COLUMN) == batch_id).select(PART_COLUMN).distinct().collect()]


def next_batch_id(spark: SparkSession, table_path: str) -> int:
    """A number above those of all batches of the table."""
    deltas = _read(spark, table_path)
    newest = deltas and deltas.agg(F.max(BATCH_COLUMN)).first()[0]
    return 0 if newest is None else newest + 1


def latest(*keys: str) -> Merge:
    """Merge function that keeps, per key, the rows of the highest batch."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return lambda stored: stored.withColumn("_n", F.rank().over(newest_first)).filter("_n = 1").drop("_n")


def _write(rows: DataFrame, path: str, column: str, number: int, part: Column | None) -> None:
    """Replace the folders of ``column=number`` that ``rows`` has rows for.

    The rows of a part are brought together first, as else every task writes a file for every part.
    """
    labels = {column: F.lit(number).cast("long")} | ({} if part is None else {PART_COLUMN: part})
    labelled = rows.withColumns(labels)
    (
        (labelled if part is None else labelled.hint("rebalance", F.col(PART_COLUMN)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*labels)
        .parquet(path)
    )


def compact(spark: SparkSession, table_path: str, merge: Merge, batch_id: int, part: Column | None = None) -> None:
    """Write the current rows as snapshot ``v=batch_id`` of the table."""
    stored = stored_rows(spark, table_path, before=batch_id + 1)
    if stored is None:
        return
    _write(reliable_checkpoint(merge(stored)), _base_path(table_path), VERSION_COLUMN, batch_id, part)


def write_batch_rows(
    rows: DataFrame,
    batch_id: int,
    table_path: str,
    merge: Merge | None = None,
    compact_every: int = COMPACT_EVERY,
    part: Column | None = None,
) -> None:
    """Replace this batch's partition of the keyed table with ``rows``.

    With ``merge``, every ``compact_every``-th batch also writes a new base snapshot. ``part``
    splits the table into parts; it is the same for all batches of a table.
    """
    _write(rows, table_path, BATCH_COLUMN, batch_id, part)
    if merge and batch_id > 0 and batch_id % compact_every == 0:
        compact(rows.sparkSession, table_path, merge, batch_id, part)


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current rows of the keyed table: per key, those written by the latest batch."""
    stored = stored_rows(spark, table_path)
    if stored is None:
        return spark.createDataFrame([], schema)
    return latest(*keys)(stored).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
