"""Token ids of a corpus in compressed binary files, ordered by document.

A data set has two parts: ``frequencies`` holds how often each id occurs in the corpus,
and ``blocks`` holds the ids, coded with that one table (``rans``). A block has the ids of
whole documents in ascending doc_id order and says which. The folders ``part=0``,
``part=1``, ... follow the same order, and ``first`` orders the blocks in all of them. The
container is Parquet, so any storage that Spark knows will do, and a failed task leaves
nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldforce.llm import rans
from fieldforce.llm.byte_pairs import byte_letters
from fieldforce.llm.shipped import ship
from fieldforce.llm.word_arrays import slices
from fieldforce.operators.ranking import running_totals
from fieldforce.session import stored

BLOCK_IDS = 1_000_000
_ORDER_BITS = 33  # monotonically_increasing_id: partition above, row below


def id_width(tokenizer: Tokenizer) -> int:
    """Bytes that an id of the tokenizer needs: 2 or 4."""
    return 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


class WordTokenizer:
    """Encodes text with a tokenizer that drops white space and joins nothing across it.

    Such a tokenizer treats every word alike wherever it stands, so each distinct word is
    encoded once and kept while it is in use. A word of lower-case letters is one piece for
    the tokenizer's model and goes there directly; any other takes the whole way through
    the tokenizer.
    """

    def __init__(self, content: bytes, limit: int = 800_000) -> None:
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.width = id_width(self.tokenizer)
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.stops = {stop: self._ids(stop) for stop in (b".", b",")}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        if low.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):  # final sigma has two lower cases
            ids = [token.id for token in self.model.tokenize(low.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _find(self, word: bytes) -> bytes:
        """Ids of a word that is not in ``known``; one that ends in a letter and a stop is made of the two."""
        ids = self.older.get(word)
        if ids is None:
            stop = self.stops.get(word[-1:]) if word[-2:-1].isalpha() else None
            if stop is None:
                return self._ids(word)
            stem = word[:-1]
            ids = (self.known.get(stem) or self.older.get(stem) or self._ids(stem)) + stop
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the text as packed little-endian integers of ``width`` bytes."""
        raw = text.encode()
        words = raw.split() if b"<|" in raw else raw.lower().split()  # the case of special strings matters
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._find(word)
        out = b"".join(map(known.__getitem__, words))
        if len(known) > self.limit:
            self.known, self.older = {}, {word: ids for word, ids in known.items() if len(word) <= 64}
        return out


def tokenise(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``at`` (ascending with doc_id), ``doc_id`` and packed ``ids`` of ``docs(doc_id, text)``.

    ``vocabulary`` is the JSON file of a tokenizer that drops white space. ``end_id`` is
    added to every document, so null and empty texts have that one id.
    """
    tokenizer_of_task = ship(docs.sparkSession, vocabulary, WordTokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of_task()
        end = end_id.to_bytes(tokenizer.width, "little")
        for batch in slices(batches, "text"):
            packed = [tokenizer.encode(text or "") + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("doc_id"), pa.array(packed, pa.binary())], names=["at", "doc_id", "ids"])

    rows = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rows = rows.select(F.monotonically_increasing_id().alias("at"), "doc_id", "text")
    return rows.mapInArrow(encode, f"at bigint, doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def _unpacked(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and where each row's end."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    ids = np.frombuffer(column.buffers()[2], f"<u{width}", (ends[-1] - ends[0]) // width, ends[0])
    return ids, (ends[1:] - ends[0]) // width


def count_ids(tokens: DataFrame, width: int) -> DataFrame:
    """``id`` and ``seen``: how often each id occurs in ``tokens(ids)``. One row per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            seen = np.bincount(_unpacked(batch.column("ids"), width)[0])
            total = np.pad(total, (0, max(0, len(seen) - len(total))))
            total[: len(seen)] += seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], names=["id", "seen"])

    return tokens.select("ids").mapInArrow(count, "id int, seen bigint").groupBy("id").agg(F.sum("seen").alias("seen"))


def _table(frequencies: DataFrame) -> rans.Frequencies:
    rows = frequencies.toPandas()
    seen = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    seen[rows["id"]] = rows["seen"]
    return rans.Frequencies.of(seen)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode ``docs(doc_id, text)`` and write the data set in the new folder ``path``."""
    spark = docs.sparkSession
    tokens = stored(tokenise(docs, vocabulary, end_id), "token-ids")
    width = id_width(Tokenizer.from_file(vocabulary))
    count_ids(tokens, width).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    id_arrow = pa.string() if id_type == "string" else None

    def block(held: list[tuple[int, object, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([h[2] for h in held])
        columns = [
            pa.array([held[0][0] >> _ORDER_BITS]),
            pa.array([held[0][0]]),
            pa.array([[h[1] for h in held]], pa.list_(id_arrow or pa.int64())),
            pa.array([[len(h[2]) for h in held]], pa.list_(pa.int64())),
            pa.array([len(ids)]),
            pa.array([rans.encode(ids, table.value)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["part", "first", "doc_ids", "lengths", "n_ids", "coded"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, object, np.ndarray]] = []
        size = 0
        for batch in batches:
            ids, ends = _unpacked(batch.column("ids"), width)
            for at, doc_id, start, end in zip(
                batch.column("at").to_pylist(), batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends, strict=True
            ):
                if held and (size >= BLOCK_IDS or at != held[-1][0] + 1):
                    yield block(held)
                    held, size = [], 0
                held.append((at, doc_id, ids[start:end].copy()))
                size += end - start
        if held:
            yield block(held)

    blocks = tokens.mapInArrow(code, _block_schema(id_type))
    blocks.sortWithinPartitions("part", "first").write.partitionBy("part").parquet(f"{path}/blocks")


def _block_schema(id_type: str) -> str:
    return f"part bigint, first bigint, doc_ids array<{id_type}>, lengths array<bigint>, n_ids bigint, coded binary"


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document of a data set.

    ``ids`` are packed as little-endian 32-bit integers; ``id_type`` is the type of the doc_ids.
    """
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.schema(_block_schema(id_type)).parquet(f"{path}/blocks")
    starts = running_totals(blocks.select("first", "n_ids"), [F.col("first")], ["n_ids"]).select(
        "first", (F.col("_cum_n_ids") - F.col("n_ids")).alias("start")
    )
    placed = blocks.join(starts, "first").select("start", "doc_ids", "lengths", "coded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = rans.decode(row.column("coded")[0].as_py(), table.value).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(row.column("lengths").flatten().to_numpy())])
                begins = pa.array(ends[:-1] + row.column("start")[0].as_py())
                bounds = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
                packed = pa.Array.from_buffers(pa.binary(), len(begins), [None, bounds, pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([row.column("doc_ids").flatten(), begins, packed], names=["doc_id", "start", "ids"])

    return placed.mapInArrow(decode, f"doc_id {id_type}, start bigint, ids binary")
