"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.llm.storage import match, text_key
from fieldforce.session import stored

BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key has ``min_chars`` code points or more and is found in
    ``min_documents`` documents or more.

    One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_lines`` (before),
    ``n_dropped`` and ``text`` (the other lines in order, joined by line feeds).

    Lines are exploded as hashes with their positions; a document counts a line once, so a
    line that every document has is summed before the shuffle. The common lines are written
    before the join with them, so that Spark knows their size and can split the most frequent
    ones. Only positions of lines to drop return to the documents, whose texts move once. A null or empty text is one empty
    line. Rows that repeat doc_id and text are one document when counting, and each gets
    its row; other columns are ignored.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    placed = rows.select("doc_id", "text_key", F.posexplode(lines).alias("position", "line")).withColumn(
        "key", line_key(F.col("line"))
    )
    hashed = stored(
        placed.where(F.length("key") >= min_chars).select(
            "doc_id", "text_key", "position", F.unhex(F.md5("key")).alias("line_hash")
        ),
        "line-hashes",
    )
    documents = hashed.select("line_hash", "doc_id", "text_key").distinct().groupBy("line_hash").agg(F.count("*").alias("n"))
    common = stored(documents.where(F.col("n") >= min_documents).select("line_hash"), "common-lines")
    drops = (
        hashed.join(common, "line_hash", "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("position").alias("positions"))
    )
    found = rows.join(drops, match(rows, drops, "doc_id", "text_key"), "left").select(
        rows["doc_id"], lines.alias("lines"), F.coalesce("positions", F.array().cast("array<int>")).alias("positions")
    )
    # Looked up by position: the time grows with the lines, not with lines times dropped ones.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("positions"))
    kept = F.transform(left, lambda i: F.get("lines", i))
    return found.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("positions").cast("bigint").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"),
    )
