"""Near-duplicate documents: similarity sketches, banding and exact verification.

1. Every text becomes its set of word shingles, a sketch of it (``sketches``) and one
   key for each band of the sketch. Texts with equal sets form one class and go on as one.
2. Classes that share a band key form a bucket. Buckets with the same members count once.
3. The texts of a bucket are brought together and compared on their full shingle sets.
   Only links that join parts of a bucket not yet joined leave the task, so a bucket of
   n classes gives at most n - 1 links. A bucket too large for one task is cut into
   blocks, and each pair of blocks is compared in a task of its own: none is capped.
4. Connected components of the links are the groups of near duplicates.

With 32 bands of 4 coordinates two sets of similarity 0.75 share a band with a
probability above 0.99999.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.llm.components import connected_components
from fieldforce.llm.sketches import band_keys, sketch_sets
from fieldforce.llm.storage import free_name, match, text_key
from fieldforce.llm.word_arrays import TextBytes, Words, mix, shingle_sets, slices
from fieldforce.session import stored

BANDS, ROWS = 32, 4
BLOCK_CLASSES = 2_000
BLOCK_SHINGLES = 1_000_000


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Groups of near duplicates among ``docs(doc_id, text)``; other columns are ignored.

    Words are lower-cased (A-Z) runs without ASCII white space. Two texts are linked if
    ``100 * |A and B| >= percent * |A or B|`` for their sets of ``shingle_words``-word
    shingles; a shorter text has its word sequence as its one shingle. The bands are laid
    out for a ``percent`` of 75 or more.

    One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (least doc_id that links lead to) and ``kept`` (the one that stays).

    Null and blank texts have an empty set and stay, linked with nothing. Repeated rows
    share one verdict, as they are the same document. Of rows that share a doc_id but not
    a text, or that have none, one of each group stays; a null doc_id comes last.
    """
    features = stored(_features(docs, shingle_words), "near-features")
    classes = stored(
        features.where("n_shingles > 0")
        .groupBy("class")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("bands").alias("bands"),
        ),
        "near-classes",
    )
    links = _links(docs, classes, percent, shingle_words)
    groups = connected_components(links).select(F.col("node").alias("class"), "root")
    rooted = classes.select("class", "first").join(groups, "class")
    keepers = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    joined = rooted.join(keepers, "root").select("class", "keeper")
    verdicts = classes.select("class", "first").join(joined, "class", "left").select(
        "class", F.coalesce("keeper", "first").alias("keeper")
    )
    out = features.drop("bands").join(verdicts, "class", "left")
    alone = F.col("keeper").isNull()
    return out.select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (
            alone
            | (F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("text_key") == F.col("keeper.text_key")))
        ).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """``docs`` without the rows that :func:`near_duplicates` does not keep; all columns stay."""
    gone = near_duplicates(docs, percent, shingle_words).where("NOT kept").select("doc_id", "text_key").distinct()
    key = free_name(docs, "_text_key")
    keyed, gone = docs.withColumn(key, text_key(F.col("text"))), gone.withColumnRenamed("text_key", key)
    return keyed.join(gone, match(keyed, gone, "doc_id", key), "left_anti").drop(key)


def _features(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: class (128-bit hash of its shingle set), set size and band keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, first = shingle_sets(Words.of(TextBytes.of(batch.column("text")), any_case=True), shingle_words)
            sizes = np.diff(first)
            bands = band_keys(sketch_sets(sets, first, BANDS * ROWS), ROWS)
            bands = bands[sizes > 0].view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    _set_hashes(sets, first),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32()), pa.array(bands)
                    ),
                ],
                names=["doc_id", "text_key", "n_shingles", "class", "bands"],
            )

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        measure, f"doc_id {id_type}, text_key bigint, n_shingles bigint, class binary, bands array<bigint>"
    )


def _set_hashes(sets: np.ndarray, first: np.ndarray) -> pa.Array:
    """16-byte hashes of whole sets, equal for equal sets."""
    halves = []
    for salt in (0x51ED270B, 0x2545F491):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)])
        halves.append(mix(total[first[1:]] - total[first[:-1]]))
    data = np.stack(halves, axis=1)
    ends = np.arange(0, 16 * len(data) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])


def _links(docs: DataFrame, classes: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links ``(a, b)`` between classes that keep every bucket's linked classes connected."""
    banded = classes.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.sum("n_shingles").alias("weight"),
            F.bit_xor(F.xxhash64("class")).alias("one"),
            F.bit_xor(F.xxhash64(F.lit(1), "class")).alias("two"),
        )
        .where("members > 1")
        .groupBy("members", "weight", "one", "two")  # buckets of several bands often have the same members
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.ceil(F.greatest(F.col("members") / BLOCK_CLASSES, F.col("weight") / BLOCK_SHINGLES)).alias("blocks"),
        )
    )
    members = banded.join(buckets, "bucket").withColumn("block", F.expr("pmod(xxhash64(class, 7), blocks)"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = members.withColumn("other", other).select(
        "class", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    placed = placed.join(classes.select("class", "first.doc_id", "first.text_key"), "class")
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    met = placed.join(texts, match(placed, texts, "doc_id", "text_key")).select("bucket", "low", "high", "class", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sets in _buckets(batches, shingle_words):
            pairs = spanning_links(sets, percent)
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[p[k]] for p in pairs], pa.binary()) for k in (0, 1)], names=["a", "b"]
                )

    together = met.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "class")
    return together.mapInArrow(compare, "a binary, b binary")


def _buckets(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """The classes and shingle sets of one bucket after another, from rows sorted by bucket.

    A class whose text came more than once (repeated rows) is taken once.
    """
    key, names, sets = None, [], []
    for batch in slices(batches, "text"):
        values, first = shingle_sets(Words.of(TextBytes.of(batch.column("text")), any_case=True), shingle_words)
        keys = zip(*(batch.column(c).to_pylist() for c in ("bucket", "low", "high")), strict=True)
        for i, (now, name) in enumerate(zip(keys, batch.column("class").to_pylist(), strict=True)):
            if now != key:
                if len(names) > 1:
                    yield names, sets
                key, names, sets = now, [], []
            if not names or names[-1] != name:
                names.append(name)
                sets.append(values[first[i] : first[i + 1]].copy())
    if len(names) > 1:
        yield names, sets


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among ``sets`` (sorted, distinct values) that connect all linked ones, at most n - 1.

    Once links join a set to half of the later ones, it is compared with the others only, so
    the work on a group of near copies grows with their number, not with its square.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    distinct, values = np.unique(np.concatenate(sets), return_inverse=True)
    part = np.arange(len(sets))
    marked = np.zeros(len(distinct), dtype=np.int32)
    links = []
    for i in range(len(sets) - 1):
        apart = np.flatnonzero(part[i + 1 :] != part[i]) + i + 1
        if not len(apart):
            continue
        if 2 * len(apart) > len(sets) - i - 1:
            apart, others = np.arange(i + 1, len(sets)), values[starts[i + 1] :]
        else:
            others = np.concatenate([values[starts[j] : starts[j + 1]] for j in apart])
        own = values[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[others], np.cumsum(sizes[apart]) - sizes[apart])
        marked[own] = 0
        for j in apart[100 * common >= percent * (sizes[i] + sizes[apart] - common)]:
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
    return links
