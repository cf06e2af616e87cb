"""Exact equal-count tiles over a global order, computed without a single-task window.

Spark's ``ntile`` over an unpartitioned window sorts every row in one task. Here the
order is established by a distributed range sort instead:

1. sort the rows on the full order (sampled range partitioning) and tag each row with
   its partition and its position inside the partition;
2. materialise that layout in the shared checkpoint folder, so every later pass sees
   the same partitions (a fresh sort could sample different range bounds);
3. count rows per partition; running totals of those counts (one row per partition)
   give each partition's offset and the total ``N``;
4. a row's rank is its offset plus its position, and its tile follows from the rank:
   with ``q = N div n`` and ``m = N mod n`` the first ``m`` tiles take ``q + 1`` rows.

The order must be total (include a unique key) so that ties are split the same way
on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def tile_of_rank(rank: str, total: str, tiles: int) -> Column:
    """Tile (1-based) of the 1-based rank in column ``rank`` among ``total`` rows.

    Integer arithmetic only: with ``q = total div tiles`` and ``m = total mod tiles``
    the first ``m`` tiles hold ``q + 1`` rows and the rest ``q``.
    """
    q = f"({total} div {tiles})"
    m = f"({total} % {tiles})"
    big = f"({m} * ({q} + 1))"
    return F.expr(
        f"CASE WHEN {rank} <= {big} THEN ({rank} - 1) div ({q} + 1) + 1 "
        f"ELSE {m} + ({rank} - 1 - {big}) div greatest({q}, 1) + 1 END"
    )


def sorted_layout(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-sorted on ``order``, materialised, with ``_part`` and ``_row``.

    ``_part`` is the sort partition and ``_row`` the position inside it; both come
    from ``monotonically_increasing_id`` taken right after the sort, and the
    checkpoint fixes them for every later pass.
    """
    tagged = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    layout = reliable_checkpoint(tagged)
    return (
        layout.withColumn("_part", F.shiftright("_pos", _ROW_BITS))
        .withColumn("_row", F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_pos")
    )


def global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``_rank`` (1..N, distinct) and ``_total`` (N) following ``order``.

    ``order`` must be a total order. Only the per-partition counts (one row per sort
    partition) pass through a single task.
    """
    layout = sorted_layout(df, order)
    counts = layout.groupBy("_part").agg(F.count("*").alias("_n"))
    ordered_parts = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(ordered_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per sort partition: a bounded table, safe to broadcast.
    ranked = layout.join(F.broadcast(offsets), "_part")
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_row") + F.lit(1)).drop(
        "_part", "_row", "_offset"
    )


def equal_count_tiles(df: DataFrame, order: Sequence[Column], tiles: int, name: str = "tile") -> DataFrame:
    """Add column ``name``: the 1-based equal-count tile of each row along ``order``.

    Matches ``ntile(tiles)`` over the same total order: earlier tiles take the extra
    rows when the count is not a multiple of ``tiles``.
    """
    ranked = global_rank(df, order)
    return ranked.withColumn(name, tile_of_rank("_rank", "_total", tiles)).drop(
        "_rank", "_total"
    )


def running_totals(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Add ``_rank``, ``_total`` and, per column, ``_cum_<c>`` (inclusive running sum
    along ``order``) and ``_all_<c>`` (grand sum).

    Running sums inside a sort partition use a window over that partition only; the
    sums of earlier partitions come from the bounded per-partition table.
    """
    layout = sorted_layout(df, order)
    aggs = [F.count("*").alias("_n")] + [F.coalesce(F.sum(c), F.lit(0)).alias(f"_s_{c}") for c in columns]
    per_part = layout.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
        *[F.sum(f"_s_{c}").over(everything).alias(f"_all_{c}") for c in columns],
    )
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    ranked = layout.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.col("_row") + F.lit(1))
    for c in columns:
        ranked = ranked.withColumn(
            f"_cum_{c}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))
        )
    return ranked.drop("_part", "_row", "_offset", *[f"_off_{c}" for c in columns])


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3... inside each group along ``order`` (distinct, no gaps).

    Equivalent to ``row_number()`` over a window partitioned by ``groups``, but the
    ranking is one distributed range sort on (groups, order): a group holding a large
    share of the rows is spread over many sort partitions instead of one window task.
    A row's rank is its global rank minus the first global rank of its group; the
    per-group first ranks are a partial aggregate.
    """
    ranked = global_rank(df, [F.col(g).asc_nulls_first() for g in groups] + list(order))
    firsts = ranked.groupBy(*groups).agg(F.min("_rank").alias("_first"))
    joined = ranked.join(firsts, [ranked[g].eqNullSafe(firsts[g]) for g in groups])
    for g in groups:
        joined = joined.drop(firsts[g])
    return joined.withColumn(name, F.col("_rank") - F.col("_first") + F.lit(1)).drop("_rank", "_total", "_first")


def running_sum_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], column: str, name: str = "before"
) -> DataFrame:
    """Add ``name``: the sum of ``column`` over the rows of the group that come earlier in ``order``.

    ``column`` holds no negative numbers and no nulls, nor do ``groups`` hold nulls. As in
    ``rank_within_groups``, a group with many rows is spread over many sort partitions.
    """
    summed = running_totals(df, [F.col(g).asc() for g in groups] + list(order), [column])
    summed = summed.withColumn("_earlier", F.col(f"_cum_{column}") - F.col(column))
    starts = summed.groupBy(*groups).agg(F.min("_earlier").alias("_start"))
    return summed.join(starts, list(groups)).select(*df.columns, (F.col("_earlier") - F.col("_start")).alias(name))
