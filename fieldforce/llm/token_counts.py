"""Exact token counts, also of every prefix, without encoding a prefix again.

For a piece of text the table of prefix counts is filled from left to right: the encoding
of a prefix ends in the one token that fits behind the encoding of what precedes it, so
its count is one more than the count stored there. Counts of whole texts are sums over
their pieces, and a token budget is answered from the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.llm.byte_pairs import PIECES, BytePairs, ByWord
from fieldforce.llm.shipped import ship
from fieldforce.llm.word_arrays import slices


class PrefixCounter:
    """Token counts for one byte-level vocabulary; ``special`` strings are one token each."""

    def __init__(self, pairs: BytePairs, special: str = "<|endoftext|>") -> None:
        self.pairs, self.special = pairs, special
        self.by_word = ByWord(lambda piece: self.prefix_counts(piece.encode())[-1], sum)

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Tokens of ``piece[:n]`` for every n from 0 to its length."""
        counts = [0] * (len(piece) + 1)
        after: list = [None] * (len(piece) + 1)  # what may follow the last token of each prefix
        fits = self.pairs.fits
        for last, (token, length) in self.pairs.automaton.iter(piece.decode("latin-1")):
            end = last + 1
            if after[end] is None:
                start = end - length
                if not start or after[start][token]:
                    counts[end] = counts[start] + 1
                    after[end] = fits[token]
        return counts

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if self.special in text:
            parts = text.split(self.special)
            return sum(map(self.by_word, parts)) + len(parts) - 1
        return self.by_word(text)

    def fitting_chars(self, text: str, budget: int) -> int:
        """Length of a longest start of ``text`` that has at most ``budget`` tokens.

        Contractions ('ll) and special strings are not cut.
        """
        chars = 0
        for i, part in enumerate(text.split(self.special)):
            if i:
                if not budget:
                    return chars
                budget, chars = budget - 1, chars + len(self.special)
            for piece in PIECES.finditer(part):
                n_tokens = self.by_word.piece[piece[0]]
                if n_tokens > budget:
                    counts = self.prefix_counts(piece[0].encode())
                    ends = range(0 if piece[0][0] == "'" else len(piece[0]) - 1, 0, -1)
                    return chars + next((n for n in ends if counts[len(piece[0][:n].encode())] <= budget), 0)
                budget, chars = budget - n_tokens, chars + len(piece[0])
        return chars


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Token counts of ``docs(doc_id, text)`` for the byte-level merges in file ``vocabulary``.

    One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` and ``fitting_chars`` (characters that fit into ``limit`` tokens). Null
    texts count as empty, with no tokens; other columns are ignored.
    """
    vocabulary_of_task = ship(docs.sparkSession, vocabulary, _counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = vocabulary_of_task()
        for batch in slices(batches, "text", 1 << 22):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = [counter.count(text) for text in texts]
            fitting = [
                counter.fitting_chars(text, limit) if n > limit else len(text) for text, n in zip(texts, counts, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64()), pa.array(fitting, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"],
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, fitting_chars bigint")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def _counter(content: bytes) -> PrefixCounter:
    return PrefixCounter(BytePairs.from_merges(content))
