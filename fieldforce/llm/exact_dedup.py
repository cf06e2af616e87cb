"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the
text's SHA-256. A new batch is grouped by digest first, so a text repeated any number of
times is one row, which a sort-merge anti-join checks against the index without moving
the index; unseen digests are appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.storage import free_name, match
from fieldforce.session import stored, work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the normalised text in UTF-8."""
    return F.unhex(F.sha2(normalised(text), 256))


@dataclass(frozen=True)
class DigestIndex:
    """The index kept in folder ``path`` on shared storage, with the settings that it was started with."""

    spark: SparkSession
    path: str
    id_type: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 200) -> DigestIndex:
        """Open the index in ``path``, or start an empty one there.

        ``id_type`` and ``buckets`` count for a new index only; an existing one keeps its own.
        Buckets should hold about 128 MB each at the expected size; a row takes about 40 bytes.
        """
        settings = f"{path}/settings"
        try:
            id_type, buckets = spark.read.parquet(settings).select("id_type", "buckets").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            started = spark.range(1).select(F.lit(id_type).alias("id_type"), F.lit(int(buckets)).alias("buckets"))
            started.coalesce(1).write.parquet(settings)
        return cls(spark, path, id_type, buckets)

    @contextmanager
    def _by_bucket(self) -> Iterator[str]:
        """Name of a table that reads and writes the entries by bucket, in the catalogue for this use only."""
        table = f"digest_index_{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id {self.id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}/entries'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")  # the files stay

    def add(self, batch: DataFrame) -> None:
        """Append the digests of ``batch(digest, keep_id)``, one row each, that the index lacks."""
        with self._by_bucket() as table:
            known = self.spark.table(table).select("digest")
            new = batch.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id")
            fresh = stored(new, "new-digests")  # the table that is read is also written
            (
                fresh.repartition(self.buckets, "digest")
                .write.bucketBy(self.buckets, "digest")
                .sortBy("digest")
                .format("parquet")
                .mode("append")
                .saveAsTable(table)
            )

    def entries(self) -> DataFrame:
        """All entries, read by path: a join on a digest with very many copies can then be split."""
        path = f"{self.path}/entries"
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(f"digest binary, keep_id {self.id_type}").parquet(path)


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Check ``docs(doc_id, text)`` against ``index`` and add the texts that are new to it.

    One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (doc_id of the row
    that stays), ``group_size`` (rows of ``docs`` with the text) and ``kept``. The text's
    first batch decides who stays: its row with the least doc_id. Adding a batch again
    gives the same answer.

    Null texts count as empty, and all empty texts are equal. Rows that repeat both
    doc_id and text count in ``group_size``, and one of them is kept. A null doc_id stays
    only if no row with the text has an id; other columns are ignored.
    """
    rows = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .groupBy("digest", "doc_id")
        .agg(F.count("*").alias("copies")),
        "digests",
    )
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    index.add(groups.select("digest", "keep_id"))
    # Stored, so that the join below shuffles both sides and a digest with very many rows can be split.
    keepers = stored(groups.select("digest", "group_size").join(index.entries(), "digest"), "keepers")
    judged = rows.join(keepers, "digest")
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return judged.withColumn("copy", copy).select(
        "doc_id",
        "digest",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
    )


def new_index(spark: SparkSession, docs: DataFrame, buckets: int = 200) -> DigestIndex:
    """An empty index for the ids of ``docs`` in a new folder under ``spark.checkpoint.dir``."""
    return DigestIndex.open(
        spark, work_dir(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString(), buckets
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    verdicts = stored(exact_duplicates(docs, index), "exact-verdicts")
    digest = free_name(docs, "_digest")
    kept = verdicts.where("kept").select("doc_id", F.col("digest").alias(digest))
    keyed = docs.withColumn(digest, text_digest(F.col("text")))
    left = keyed.join(kept, match(keyed, kept, "doc_id", digest), "left_semi")
    repeated = verdicts.groupBy("doc_id", "digest").count().where("count > 1").select("doc_id", F.col("digest").alias(digest))
    if not repeated.isEmpty():  # rows that repeat id and text: only these are grouped with their texts
        again = match(left, repeated, "doc_id", digest)
        once = left.join(repeated, again, "left_semi").dropDuplicates(["doc_id", digest])
        left = left.join(repeated, again, "left_anti").unionByName(once)
    return left.drop(digest)
