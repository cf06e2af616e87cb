"""Words and word shingles of Arrow text batches as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Words are found and hashed for a whole batch at
once, on the UTF-8 bytes that Arrow holds, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20250101))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

HASH_BLOCK = 1 << 18  # bytes hashed at a time: the work arrays stay in the CPU's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > HASH_BLOCK * 4:  # a single giant word: do not keep such tables
            return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWERS = _PowerTable()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, any_case: bool = False) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ascending spans that do not overlap.

    ``any_case`` gives A-Z the hash of a-z.
    """
    table = _BYTE_ANY_CASE if any_case else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, origin + HASH_BLOCK, side="right")))
        size = int(ends[last - 1]) - origin
        up, down = _POWERS.upto(size + 1)
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[origin : origin + size]] * up[:size], out=total[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)


@dataclass
class TextBytes:
    """The UTF-8 bytes of a batch of texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """Null texts count as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if len(texts) == 0 or texts.buffers()[2] is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Count of true ``marks`` (one per byte) in each text."""
        return counts_between(np.flatnonzero(marks), self.offsets)


def counts_between(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending ``positions`` lie in each ``[offsets[i], offsets[i + 1])``."""
    return np.diff(np.searchsorted(positions, offsets))


@dataclass
class Words:
    """The words of a batch: byte spans and hashes; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: TextBytes, any_case: bool = False) -> Words:
        n = len(texts.data)
        inside = np.zeros(n + 1, dtype=bool)
        np.logical_not(SPACE[texts.data], out=inside[:n])
        edge = np.zeros(n + 1, dtype=bool)  # a text begins here
        edge[texts.offsets] = True
        before = np.zeros(n + 1, dtype=bool)
        before[1:] = inside[:n]
        starts = np.flatnonzero(inside & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~inside))
        return cls(starts, ends, span_hashes(texts.data, starts, ends, any_case), np.searchsorted(starts, texts.offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words inside one text, and the first window of each text.

    The second array has one entry more than there are texts, as ``Words.first`` has.
    """
    counts = np.maximum(np.diff(words.first) - (size - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += words.hashes[at + k] * _PLACE[k]
    return mix(total), first


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, ascending, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    hashes, first = windows(words, size)
    n_words = np.diff(words.first)
    sets = []
    for i, n in enumerate(n_words):
        if n >= size:
            own = np.sort(hashes[first[i] : first[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(mix(np.array([np.sum(own * _PLACE[:n]) + np.uint64(n)], dtype=np.uint64)))
        else:
            sets.append(hashes[:0])
    ends = np.cumsum([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else hashes[:0]), ends


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in ``column`` hold about ``max_bytes`` at a time.

    A longer single text forms a slice of its own, whole.
    """
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
