"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

All words form a trie, and all reversed words another. A word passes one node of the first
for each of its beginnings and one of the second for each of its endings, so a word with one
letter left out is a pair of node numbers (beginning, ending), and so is the gap between two
letters of a word. Two words are one letter apart exactly if such pairs meet:

* skipped against skipped: the letter at that place was replaced,
* skipped against a gap: the letter was inserted, or deleted seen from the other word.

A node's number is a 64-bit hash of the path to it, which tasks can work out on their own; a
pair has 128 bits. Words that share a pair are at most one for each letter that can stand
there, and what a word needs of them is their number and the most frequent one, so no pairs
of words are listed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldforce.llm.word_arrays import mix
from fieldforce.operators.ranking import global_rank
from fieldforce.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
GAP, SKIP_AGAIN, SKIP = 0, 1, 2  # SKIP_AGAIN: leaving out the letter before gives the same word
PAIRS_PER_BATCH = 1 << 16

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def lower_case_words(text: Column) -> Column:
    """All maximal runs of letters in a text, with A-Z in lower case; null has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def word_counts(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its count ``n`` for the frequent, not too short words of ``words(word)``."""
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _path_numbers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Trie node after each letter of words laid end to end: a hash of the word up to there."""
    places = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(initial=0) + 1, _STEP, dtype=np.uint64))
    total = np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * powers[places], dtype=np.uint64)
    before = np.concatenate([np.zeros(1, dtype=np.uint64), total])[starts]
    return mix(total - np.repeat(before, lengths) + places.astype(np.uint64))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes for every letter that can be left out of a word, and for every gap in it."""
    for batch in batches:
        words, ranks = batch.column("word").to_pylist(), batch.column("rank").to_numpy()
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(lengths)
        first = 0
        while first < len(words):  # a slice of words at a time; a longer word is a slice of its own
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + PAIRS_PER_BATCH, side="right")))
            yield _pairs_of("".join(words[first:last]), lengths[first:last], ranks[first:last])
            first = last


def _pairs_of(text: str, lengths: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    starts = np.cumsum(lengths) - lengths
    n = len(letters)
    forward = _path_numbers(letters, starts, lengths)
    backward = _path_numbers(letters[::-1], n - starts[::-1] - lengths[::-1], lengths[::-1])[::-1]
    root = np.uint64(0)
    # Beginnings and endings at each gap: words have one gap more than letters.
    at = np.arange(n) + np.repeat(np.arange(len(lengths)), lengths)  # the gap before each letter
    begin = np.full(n + len(lengths), root, dtype=np.uint64)
    end = begin.copy()
    begin[at + 1], end[at] = forward, backward
    again = np.zeros(n, dtype=bool)
    again[1:] = letters[1:] == letters[:-1]
    again[starts[lengths > 0]] = False
    kinds = np.concatenate([np.where(again, SKIP_AGAIN, SKIP), np.full(len(begin), GAP)])
    return pa.RecordBatch.from_pydict(
        {
            "begin": np.concatenate([begin[at], begin]).view(np.int64),
            "end": np.concatenate([end[at + 1], end]).view(np.int64),
            "rank": np.concatenate([np.repeat(ranks, lengths), np.repeat(ranks, lengths + 1)]),
            "kind": kinds.astype(np.int8),
        }
    )


def near_words(ranked: DataFrame) -> DataFrame:
    """For ``ranked(word, rank)``, distinct words with distinct ranks: ``rank``, the number ``n_near`` of
    words one letter away, and the least rank ``best`` among them. Words without any are absent."""
    pairs = ranked.select("word", "rank").mapInArrow(_node_pairs, "begin long, end long, rank long, kind tinyint")
    kind, rank = F.col("kind"), F.col("rank")
    meeting = Window.partitionBy("begin", "end")
    in_order = meeting.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipped = F.when(kind != GAP, rank)
    met = pairs.select(
        "rank",
        "kind",
        F.count(skipped).over(in_order).alias("skips"),
        F.nth_value(skipped, 1, ignoreNulls=True).over(in_order).alias("least"),
        F.nth_value(skipped, 2, ignoreNulls=True).over(in_order).alias("second"),
        F.count(F.when(kind == SKIP, rank)).over(in_order).alias("longer"),
        F.min(F.when(kind == SKIP, rank)).over(in_order).alias("best_longer"),
        F.min(F.when(kind == GAP, rank)).over(in_order).alias("shorter"),
    )
    others = F.when(F.col("least") == rank, F.col("second")).otherwise(F.col("least"))
    shorter = F.when(kind == SKIP, F.col("shorter"))
    found = met.select(
        "rank",
        F.when(kind == GAP, F.col("longer")).otherwise(F.col("skips") - 1 + shorter.isNotNull().cast("int")).alias("n"),
        F.when(kind == GAP, F.col("best_longer")).otherwise(F.least(others, shorter)).alias("best"),
    )
    return found.where(F.col("n") > 0).groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Group the distinct words of ``counts(word, n)`` by spelling.

    Words are near if they differ by one inserted, deleted or replaced letter. The form of a
    word is its near word with the largest ``n`` (of equal ones the first in code-point
    order), provided that is at least ``times`` its own; ``times`` is 2 or more, so forms lead
    to ever more frequent words. Result, one row per word: ``word``, ``form`` (or null),
    ``root`` (the last word that forms lead to, the word itself without one), ``n``,
    ``n_near`` (how many near words) and ``form_n`` (``n`` of the form, or null).

    Words of any length and script work; an empty word is near every word of one letter. Rows
    without a word are left out; no words give an empty result. Other columns are ignored.
    """
    given = counts.where(F.col("word").isNotNull()).select("word", "n")
    words = global_rank(given, [F.col("n").desc(), F.col("word").asc()]).select("word", "n", F.col("_rank").alias("rank"))
    best = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = stored(near_words(words).join(best, "best"), "near-words")
    own = words.join(near, "rank", "left")
    is_form = F.col("form_n") >= F.col("n") * times
    judged = stored(
        own.select(
            "word",
            "rank",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n", "best")],
        ),
        "forms",
    )
    roots = _last_of_chain(judged.where("best IS NOT NULL").select("rank", F.col("best").alias("last")))
    named = roots.join(words.select(F.col("rank").alias("last"), F.col("word").alias("root")), "last").select("rank", "root")
    return judged.join(named, "rank", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_of_chain(links: DataFrame) -> DataFrame:
    """Follow ``links(rank, last)`` to where no link leads on, by doubling the distance in each step."""
    while True:
        links = stored(links, "roots")
        onward = links.select(F.col("rank").alias("last"), F.col("last").alias("further"))
        if links.join(onward, "last", "left_semi").isEmpty():
            return links
        links = links.join(onward, "last", "left").select("rank", F.coalesce("further", "last").alias("last"))
