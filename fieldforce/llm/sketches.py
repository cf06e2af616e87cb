"""Fast similarity sketching of sets of 64-bit values.

After Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017): a sketch
has ``t`` coordinates. In round i < t every element is hashed to one coordinate and
brings the value i + v with a hashed 0 <= v < 1; in round t + k every element goes to
coordinate k. A coordinate keeps its least value, and a set is done after the first
round that leaves none of its coordinates empty, which round 2t - 1 guarantees. Two
sets agree in a coordinate with a probability equal to their Jaccard similarity, and
the share of agreeing coordinates is concentrated around it as for sampling without
replacement. Large sets need one or two rounds, so the work is near |A| + t log t.
"""

from __future__ import annotations

import numpy as np

from fieldforce.llm.word_arrays import mix

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(50)
_SPREAD = np.uint64(0xA0761D6478BD642F)


def sketch_sets(values: np.ndarray, first: np.ndarray, t: int) -> np.ndarray:
    """Sketches, one row of ``t`` coordinates for each set ``values[first[i]:first[i + 1]]``.

    Rows of empty sets hold only the largest 64-bit value.
    """
    n_sets = len(first) - 1
    out = np.full(n_sets * t, _EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(first))
    for i in range(2 * t):
        if not len(values):
            break
        hashed = mix(values + np.uint64((i + 1) * int(_SPREAD) % 2**64))
        if i < t:
            place = (((hashed >> np.uint64(32)) * np.uint64(t)) >> np.uint64(32)).astype(np.int64)
        else:
            place = i - t
        value = (np.uint64(i) << _VALUE_BITS) | ((hashed * _SPREAD) >> (np.uint64(64) - _VALUE_BITS))
        np.minimum.at(out, owner * t + place, value)
        open_sets = (out.reshape(n_sets, t) == _EMPTY).any(axis=1)
        still = open_sets[owner]
        values, owner = values[still], owner[still]
    return out.reshape(n_sets, t)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` successive coordinates; bands do not share keys."""
    n_sets, t = sketches.shape
    bands = t // rows
    place = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    grouped = mix(sketches[:, : bands * rows]).reshape(n_sets, bands, rows)
    return mix((grouped * place).sum(axis=2, dtype=np.uint64) + mix(np.arange(bands, dtype=np.uint64) + np.uint64(77)))
