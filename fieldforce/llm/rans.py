"""Static range asymmetric numeral systems (rANS) for arrays of token ids.

After Duda, "Asymmetric numeral systems" (2013), with interleaved states as in Giesen,
"Interleaved entropy coders" (2014). All blocks share one frequency table and are coded
on their own. Within a block the ids lie in rows of ``lanes``; every lane has a state, and
numpy codes a row at a time. The states at every ``STRIDE``-th row are kept as
checkpoints, so the parts of a block can be decoded in parallel, or one alone. Each part
has a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE = 20  # frequencies add up to 2**SCALE
LOW = 1 << 31  # states stay between LOW and LOW << 32
STRIDE = 256
LANES = 4096
_HEAD = struct.Struct("<4sIII")  # mark, ids, lanes, parts
_MARK = b"RNS1"


@dataclass(frozen=True)
class Frequencies:
    """Scaled frequencies of the ids 0, 1, ... and where each begins on the scale."""

    counts: np.ndarray
    begins: np.ndarray
    ids: np.ndarray  # the id at every place of the scale

    @classmethod
    def of(cls, seen: np.ndarray) -> Frequencies:
        """From the number of times that each id occurs; ids that occur get a frequency of 1 or more."""
        occurs = seen > 0
        room = (1 << SCALE) - int(occurs.sum())
        if room < 0:
            raise ValueError("more ids occur than the scale has places")
        scaled = np.floor(seen / max(1, seen.sum()) * room).astype(np.int64) + occurs
        if occurs.any():
            scaled[np.argmax(seen)] += (1 << SCALE) - scaled.sum()
        ends = np.cumsum(scaled)
        return cls(scaled.astype(np.uint64), (ends - scaled).astype(np.uint64), np.repeat(np.arange(len(seen), dtype=np.uint32), scaled))


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """One block; all ``ids`` must occur in ``table``."""
    lanes = int(min(LANES, max(1, -(-len(ids) // STRIDE))))
    n_rows = -(-len(ids) // lanes)
    counts, begins = table.counts[ids], table.begins[ids]
    states = np.full(lanes, LOW, dtype=np.uint64)
    out: list[bytes] = []  # parts, the last first
    words: list[np.ndarray] = []
    scale, limit = np.uint64(SCALE), np.uint64((LOW >> SCALE) << 32)
    for row in range(n_rows - 1, -1, -1):
        f, begin = counts[row * lanes : (row + 1) * lanes], begins[row * lanes : (row + 1) * lanes]
        x = states[: len(f)]
        full = x >= f * limit
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // f
        states[: len(f)] = (quotient << scale) + (x - quotient * f) + begin
        if row % STRIDE == 0:
            coded = np.concatenate(words[::-1]).tobytes()
            check = zlib.crc32(ids[row * lanes : (row + STRIDE) * lanes].astype("<u4").tobytes())
            out.append(struct.pack("<II", len(coded), check) + states.tobytes() + coded)
            words = []
    return _HEAD.pack(_MARK, len(ids), lanes, len(out)) + b"".join(out[::-1])


def decode(block: bytes, table: Frequencies, part: int | None = None) -> np.ndarray:
    """The ids of a block, or of one part of it; raises ValueError if a checksum does not match."""
    mark, n_ids, lanes, n_parts = _HEAD.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    at, out = _HEAD.size, []
    for k in range(n_parts):
        n_bytes, check = struct.unpack_from("<II", block, at)
        start = at + 8
        at = start + 8 * lanes + n_bytes
        if part in (None, k):
            states = np.frombuffer(block, np.uint64, lanes, start).copy()
            words = np.frombuffer(block, np.uint32, n_bytes // 4, start + 8 * lanes)
            ids = _decode_part(states, words, min(STRIDE * lanes, n_ids - k * STRIDE * lanes), table)
            if zlib.crc32(ids.astype("<u4").tobytes()) != check:
                raise ValueError(f"part {k} of the block is damaged")
            out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _decode_part(states: np.ndarray, words: np.ndarray, n_ids: int, table: Frequencies) -> np.ndarray:
    lanes, used = len(states), 0
    ids = np.empty(n_ids, dtype=np.uint32)
    mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for first in range(0, n_ids, lanes):
        x = states[: min(lanes, n_ids - first)]
        place = x & mask
        row = table.ids[place]
        ids[first : first + len(x)] = row
        x = table.counts[row] * (x >> scale) + place - table.begins[row]
        short = np.flatnonzero(x < np.uint64(LOW))
        x[short] = (x[short] << np.uint64(32)) | words[used : used + len(short)]
        used += len(short)
        states[: len(x)] = x
    return ids
