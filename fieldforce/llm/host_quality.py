"""Quality rules for documents and verdicts for the hosts that they come from.

Each text is measured against simple rules. Failures are then summed by host, and the
failure rates are shrunk towards the rate of all hosts: the prior is a beta distribution
fitted to the hosts' own rates, so a host with few documents needs more than a few
failures to be judged. A host whose rate stays above the limit loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.llm.word_arrays import TextBytes, Words, counts_between, mix, slices, span_hashes, windows
from fieldforce.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # UTF-8 bytes that do not begin a code point
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; see :func:`fails_rules` and :func:`judge_hosts`."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window_words: int = 5
    max_host_failure_rate: float = 0.5


def fails_rules(rules: QualityRules) -> Column:
    """Too few words, or too many of them in word windows that the text repeats."""
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )


def measure_texts(docs: DataFrame, rules: QualityRules = QualityRules(), columns: Sequence[str] = ("*",)) -> DataFrame:
    """``row`` (``columns`` of ``docs`` as a struct) and, per row, the counts in ``MEASURES``.

    ``n_words`` words without ASCII white space, of ``word_chars`` code points in all;
    ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal
    an earlier line; ``n_repeat_words`` words inside word windows that the text has twice
    or more. Null and blank texts have zeros.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = text_measures(batch.column("text"), rules.window_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(counts[m], pa.int64()) for m in MEASURES)], names=["row", *MEASURES]
            )

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(measure, f"row {row_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def text_measures(texts: pa.Array, window_words: int) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text."""
    batch = TextBytes.of(texts)
    words = Words.of(batch)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _word_chars(batch, words),
        "n_symbols": batch.per_text(SYMBOLS[batch.data]),
        "n_dup_lines": _repeated_lines(batch, words),
        "n_repeat_words": _repeated_words(words, window_words),
    }


def _word_chars(batch: TextBytes, words: Words) -> np.ndarray:
    word_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.first]
    return np.diff(word_bytes) - batch.per_text(CONTINUES[batch.data])


def _first_seen(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its owner has it earlier, and whether its owner has it more than once."""
    keyed = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    earlier, several = np.zeros((2, len(keyed)), dtype=bool)
    earlier[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return earlier, several


def _repeated_lines(batch: TextBytes, words: Words) -> np.ndarray:
    feeds = np.flatnonzero(batch.data == 0x0A)
    starts = np.union1d(batch.offsets[:-1], feeds + 1)
    starts = starts[starts < len(batch.data)]
    ends = np.append(starts[1:], len(batch.data))
    ends = ends - (batch.data[ends - 1] == 0x0A)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(batch.offsets, starts, side="right") - 1
    earlier, _ = _first_seen(owner, span_hashes(batch.data, starts, ends))
    return counts_between(starts[earlier], batch.offsets)


def _repeated_words(words: Words, size: int) -> np.ndarray:
    hashes, first = windows(words, size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, several = _first_seen(owner, hashes)
    at = np.flatnonzero(several)
    at = at + (words.first[:-1] - first[:-1])[owner[at]]  # from window to word numbers
    inside = np.zeros(len(words.starts), dtype=bool)
    for k in range(size):
        inside[at + k] = True
    return counts_between(np.flatnonzero(inside), words.first)


def judge_hosts(measured: DataFrame, host: Column, rules: QualityRules = QualityRules()) -> DataFrame:
    """``host``, ``documents``, ``failures``, ``failure_rate`` (shrunk) and ``host_kept``.

    The beta prior has the mean of all documents and the spread of the hosts' rates beyond
    what chance gives (method of moments); without such spread all hosts get the common
    rate. Null is a host like any other.
    """
    hosts = measured.groupBy(host.alias("host")).agg(
        F.count("*").alias("documents"), F.sum(fails_rules(rules).cast("bigint")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    whole = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("documents").alias("n"),
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.sum(F.col("documents") * F.col("documents")).alias("n_squared"),
        F.sum(F.col("documents") * rate * rate).alias("rate_squared"),
    )
    # Between-host variance after taking off the binomial part, then alpha + beta of the prior.
    within = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("rate_squared") - F.col("n") * F.col("mean") * F.col("mean") - (F.col("hosts") - 1) * within
    scale = F.col("n") - F.col("n_squared") / F.col("n") - (F.col("hosts") - 1)
    variance = F.when(scale > 0, spread / F.when(scale > 0, scale)).otherwise(0.0)
    strength = F.when(variance > 0, F.greatest(within / F.when(variance > 0, variance) - 1, F.lit(0.0)))
    prior = whole.select("mean", strength.alias("strength"))
    shrunk = F.when(F.col("strength").isNull(), F.col("mean")).otherwise(
        (F.col("failures") + F.col("strength") * F.col("mean")) / (F.col("documents") + F.col("strength"))
    )
    return (
        hosts.join(F.broadcast(prior))  # one row
        .withColumn("failure_rate", shrunk)
        .select(
            "host", "documents", "failures", "failure_rate", (F.col("failure_rate") <= rules.max_host_failure_rate).alias("host_kept")
        )
    )


def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules(), columns: Sequence[str] = ("*",)
) -> DataFrame:
    """``columns`` of every row of ``docs`` as struct ``row``, its ``MEASURES``, ``base_failed``, ``failure_rate`` of its host and ``kept``.

    ``docs`` needs ``text`` and the ``host`` column, which must be among ``columns``; a document stays if it passes the
    rules and its host is kept. Repeated rows are judged alike, and an empty table gives
    an empty result.
    """
    measured = stored(measure_texts(docs, rules, columns), "text-measures")
    hosts = judge_hosts(measured, F.col(f"row.`{host}`"), rules).select("host", "failure_rate", "host_kept")
    judged = measured.join(hosts, F.col(f"row.`{host}`").eqNullSafe(F.col("host")))
    return judged.select(
        "row",
        *MEASURES,
        fails_rules(rules).alias("base_failed"),
        "failure_rate",
        (~fails_rules(rules) & F.col("host_kept")).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps."""
    return judge_documents(docs, host, rules).where("kept").select("row.*")
