"""Mix sources to target weights, evenly at every point of the mix.

Each source's documents are shuffled by hash and laid end to end, as often as its target
needs; this stream is cut into blocks of equal word counts. A schedule of slots decides
whose block comes next: slot t has the point frac(t * golden ratio), and cumulative target
shares map the point to a source. Such points fill the unit interval evenly, so every
stretch of the schedule holds the sources close to their shares. The n-th slot of a source
takes its n-th block.

Everything is sorted and joined by ranges of rows, never gathered by source, so a source
may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.llm.storage import free_name, match, text_key
from fieldforce.operators.ranking import rank_within_groups, running_totals
from fieldforce.session import stored

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in order of their names, repeating; null comes last.

    The mix has as many words as the corpus. No source is taken more than ``max_epochs``
    times; what it cannot give goes to the others by weight.
    """

    weights: Sequence[float] = (5, 2, 1)
    max_epochs: int = 3
    block_words: int = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """``source``, ``number`` (0, 1, ... by name), ``source_size``, ``before`` (words of the
    sources ahead) and ``target`` (words) from ``sizes(source, size)``.

    Targets are ``min(max_epochs * source_size, level * weight)`` with the one level that
    makes them add up to all words. Sorted by the level at which they are full, the full
    sources come first; the level that the rest would have grows with each source that is
    rightly taken as full and falls after that, so it is the greatest of these. One row
    per source passes through these windows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    named = (
        totals.withColumn("number", F.row_number().over(by_name).cast("bigint") - 1)
        .withColumn("before", F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size"))
        .withColumn("weight", F.get(weights, (F.col("number") % len(plan.weights)).cast("int")))
        .withColumn("most", plan.max_epochs * F.col("source_size"))
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "number")
    ahead = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(ahead), F.lit(0))) / F.sum("weight").over(onward)
    return named.withColumn("level", level).withColumn("level", F.max("level").over(all_rows)).select(
        "source",
        "number",
        "source_size",
        "before",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
    )


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``number`` (source) and ``nth`` (0, 1, ... among the source's slots).

    Points meet the sources' shares in cells of the unit interval, an equi-join whose keys
    the points fill evenly whatever the shares are.
    """
    by_number = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("blocks > 0").select(
        "number", (F.sum("blocks").over(by_number) / slots).alias("to"), (F.col("blocks") / slots).alias("share")
    )
    shares = shares.withColumn("from", F.lag("to", 1, 0.0).over(Window.orderBy("number")))
    cells = 4096
    ranges = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("from") * cells), F.floor(F.col("to") * cells)))
    )
    spark = targets.sparkSession
    product = F.col("id") * F.lit(GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot"), (product - F.floor(product)).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    chosen = points.join(ranges, "cell").where("point >= from AND point < to").select("slot", "number")
    return rank_within_groups(chosen, ["number"], [F.col("slot")], name="nth").withColumn("nth", F.col("nth") - 1)


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, text)``; returns the documents and the mix.

    Documents: one row per row of ``docs`` with ``row`` (a number), ``doc_id``,
    ``text_key``, ``size`` (words), ``source_size`` and ``target`` of the source.

    The mix: pieces of documents in the order of ``slot``, then ``piece``: ``row``,
    ``epoch`` (0, 1, ... for each time round), ``from_word`` and ``words``. Where the schedule ends before a source has had all its
    blocks, they follow at the end, so the words taken of a source equal its target,
    rounded. Runs on the same rows agree. Documents without words are never taken; ids may
    be null or repeat.
    """
    sizes = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "source", word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    blocks = F.ceil(F.round("target") / plan.block_words)
    targets = stored(source_targets(sizes, plan).withColumn("blocks", blocks), "mix-targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source", "blocks")
    order = [F.col("number"), F.xxhash64("doc_id", "text_key"), F.col("doc_id"), F.col("text_key")]
    laid = stored(
        running_totals(numbered, order, ["size"]).select(
            F.col("_rank").alias("row"),
            "doc_id",
            "text_key",
            "size",
            "number",
            "source_size",
            "target",
            (F.col("_cum_size") - F.col("size") - F.col("before")).alias("start"),
        ),
        "mix-layout",
    )
    # Where each document lies in its source's stream, once for each time round.
    end = F.round("target").cast("bigint")
    times = laid.where("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(plan.max_epochs - 1))))
    times = times.withColumn("first", F.col("epoch") * F.col("source_size") + F.col("start")).where(F.col("first") < end)
    times = times.withColumn("last", F.least(F.col("first") + F.col("size"), end) - 1)
    width = plan.block_words
    pieces = times.withColumn("nth", F.explode(F.expr(f"sequence(first div {width}, last div {width})")))
    pieces = pieces.withColumn("begin", F.greatest("first", F.col("nth") * width)).select(
        "row",
        "epoch",
        "number",
        "nth",
        F.col("begin").alias("piece"),
        (F.col("begin") - F.col("first")).alias("from_word"),
        (F.least("last", (F.col("nth") + 1) * width - 1) - F.col("begin") + 1).alias("words"),
    )
    slots = int(targets.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0])
    mix = pieces.join(_schedule(targets, slots), ["number", "nth"], "left").select(
        F.coalesce("slot", F.lit(slots) + F.col("nth")).alias("slot"), "number", "piece", "row", "epoch", "from_word", "words"
    )
    return laid.drop("start", "number"), mix


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words that the mix takes of each, repeats counted.

    ``first_slot`` and ``last_slot`` say where in the mix they are; null if none is taken.
    """
    taken = mix.groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def repeat_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as its words are taken, rounded.

    Rows are sorted by the slot in which each copy begins, so every stretch of them holds
    the sources close to their shares, and copies of a document lie apart. Rows with the
    same doc_id and text share their slots.
    """
    documents, mix = mix_sources(docs, plan)
    begins = [f"_begin_{epoch}" for epoch in range(plan.max_epochs)]
    place = F.struct("slot", "piece")
    taken = mix.groupBy("row").agg(
        F.sum("words").alias("taken"), *[F.min(F.when(F.col("epoch") == i, place)).alias(b) for i, b in enumerate(begins)]
    )
    times = documents.join(taken, "row", "left").groupBy("doc_id", "text_key").agg(
        F.round(F.coalesce(F.sum("taken"), F.lit(0)) / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_times"),
        *[F.min(b).alias(b) for b in begins],
    )
    key, begin = free_name(docs, "_text_key"), free_name(docs, "_begin")
    times = times.where("_times > 0").select(
        "doc_id", F.col("text_key").alias(key), F.slice(F.array(*begins), F.lit(1), F.col("_times")).alias(begin)
    )
    keyed = docs.withColumn(key, text_key(F.col("text")))
    drawn = keyed.join(times, match(keyed, times, "doc_id", key)).select(keyed["*"], F.explode(times[begin]).alias(begin))
    return drawn.orderBy(begin, "doc_id", key).drop(key, begin)
