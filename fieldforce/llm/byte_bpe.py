"""Byte-level BPE encoding by longest match, and decoding.

All tokens in a piece are found in one pass of an Aho-Corasick automaton over its bytes,
each mapped to the Latin-1 letter of its value. The encoder takes the longest token that
fits behind the one before and steps back where none does. A position that led nowhere is
not tried again, so the time is linear in the piece.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldforce.llm.byte_pairs import BytePairs, ByWord, ranked_tokens
from fieldforce.llm.shipped import ship
from fieldforce.llm.word_arrays import slices


class Encoder:
    """Encodes texts to token ids, as packed 32-bit integers."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        self.lengths = list(map(len, pairs.tokens))
        self.reach = max(self.lengths)
        self.shorter = [self._shorter(token) for token in pairs.tokens]
        self.encode = ByWord(lambda piece: self._packed(piece.encode()), b"".join, limit=450_000)

    def _shorter(self, token: bytes) -> int:
        """The longest other token that ``token`` begins with, or -1."""
        return next((self.pairs.number[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.pairs.number), -1)

    def _packed(self, piece: bytes) -> bytes:
        return array("i", self.encode_piece(piece)).tobytes()

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of at least one byte."""
        fits, lengths, shorter = self.pairs.fits, self.lengths, self.shorter
        longest, letters, reach = self.pairs.automaton.iter_long, piece.decode("latin-1"), self.reach
        ids: list[int] = []
        dead: set[int] = set()
        at, size, token = 0, len(piece), next(longest(letters[:reach]))[1][0]
        after = None  # what may follow the last token
        while at < size:
            while token >= 0 and ((after is not None and not after[token]) or (dead and at + lengths[token] in dead)):
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                after = fits[token]
                at += lengths[token]
                if at < size:
                    token = next(longest(letters[at : at + reach]))[1][0]  # a search reads all it is given
            else:  # step back and try the next shorter token there
                dead.add(at)
                last = ids.pop()
                at, token = at - lengths[last], shorter[last]
                after = fits[ids[-1]] if ids else None
        return ids


def _encoder(content: bytes) -> Encoder:
    return Encoder(BytePairs.from_ranks(content))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of each row of ``docs(doc_id, text)``.

    ``vocabulary`` is a rank file. Strings that look like special tokens are ordinary
    text. Null and empty texts have no ids; other columns are ignored.
    """
    encoder_of_task = ship(docs.sparkSession, vocabulary, _encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of_task()
        for batch in slices(batches, "text", 1 << 22):
            packed = [encoder.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed])
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``decoded``: the bytes that the ids stand for (null: none)."""
    tokens_of_task = ship(encoded.sparkSession, vocabulary, ranked_tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens_of_task().__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, lengths = part.column("ids").flatten().to_numpy(), part.column("ids").value_lengths().fill_null(0).to_numpy()
                ends = np.cumsum(lengths)
                texts = [b"".join(map(token, ids[end - n : end].tolist())) for end, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"]
                )

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
