"""Byte-pair vocabularies: their tokens, how each is merged, and which tokens may be neighbours.

Byte-pair encoding merges the earliest known pair first. A sequence of tokens is the
encoding of its bytes exactly if every two neighbours are the encoding of theirs, so an
encoder needs only to find tokens that fit together, not to replay the merges.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import Any

import ahocorasick
import regex

# Splits text into the pieces that are encoded separately.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def ranked_tokens(content: bytes) -> list[bytes]:
    """The tokens of a rank file by number."""
    ranks = {int(n): base64.b64decode(token) for token, n in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


class BytePairs:
    """A vocabulary whose token numbers are also the order of the merges, bytes first."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.number = {token: i for i, token in enumerate(tokens)}
        self.halves = [self._halves(i) for i in range(len(tokens))]
        self.joined = {pair: i for i, pair in enumerate(self.halves) if pair}
        self.fits = _Neighbours(self)
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()

    @classmethod
    def from_ranks(cls, content: bytes) -> BytePairs:
        """From a rank file: a line for each token, its bytes in base64 and its number."""
        return cls(ranked_tokens(content))

    @classmethod
    def from_merges(cls, content: bytes) -> BytePairs:
        """From a tokenizer's JSON file with byte-level merges; tokens are numbered by merge."""
        merges = json.loads(content)["model"]["merges"]
        as_byte = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        return cls([bytes([b]) for b in range(256)] + [bytes(as_byte[c] for c in a + b) for a, b in pairs])

    def _halves(self, number: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; None for a byte."""
        parts = [self.number[bytes([b])] for b in self.tokens[number]]
        while len(parts) > 2:
            merged = [self.number.get(self.tokens[a] + self.tokens[b], number) for a, b in pairwise(parts)]
            at = merged.index(min(merged))
            parts[at : at + 2] = [merged[at]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether ``a`` followed by ``b`` is how their bytes are encoded.

        Undo the merges next to the border, the last first. The tokens stay apart if at no
        point a merge across the border comes before the one that was undone; of equal
        merges the left one is first.
        """
        due = len(self.tokens)
        while True:
            if self.joined.get((a, b), due) < due:
                return False
            left, right = self.halves[a], self.halves[b]
            if left and (a > b or not right):
                due, a = a, left[1]
            elif right:
                due, b = b + 1, right[0]
            else:
                return True


class _Neighbours(dict):
    """``fits[a][b]``: whether token ``b`` may follow ``a``; every answer is kept."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, a: int) -> _After:
        after = self[a] = _After(self.pairs, a)
        return after


class _After(dict):
    def __init__(self, pairs: BytePairs, a: int) -> None:
        super().__init__()
        self.pairs, self.a = pairs, a

    def __missing__(self, b: int) -> bool:
        apart = self[b] = self.pairs.stay_apart(self.a, b)
        return apart


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable
    and no space, otherwise the next free one from code point 256.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Cached(dict):
    """A function's values by argument, kept while they are in use.

    When ``limit`` values are held they become the older half; those asked for again come
    back, and the others go when the next half is full.
    """

    def __init__(self, function: Callable[[str], Any], limit: int = 300_000, longest: int = 64) -> None:
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest
        self.older: dict[str, Any] = {}

    def __missing__(self, key: str) -> Any:
        value = self.older[key] if key in self.older else self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByWord:
    """Applies a function of pieces to whole texts, word by word.

    ``PIECES`` never matches across a space that stands between two other characters, so
    text between such spaces can be looked up as a whole. ``combine`` makes one value of
    several. Texts with white space beside a space are split into pieces outright. ``limit``
    bounds the values kept of each kind.
    """

    def __init__(self, of_piece: Callable[[str], Any], combine: Callable[[Iterable], Any], limit: int = 300_000) -> None:
        self.combine = combine
        self.piece = Cached(of_piece, limit)
        self.first = Cached(lambda word: self._word(word, word), limit)
        self.later = Cached(lambda word: self._word(word, " " + word), limit)

    def _word(self, word: str, text: str) -> Any:
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self.piece[text] if word.isascii() and word.isalpha() else self.whole(text)

    def whole(self, text: str) -> Any:
        return self.combine(map(self.piece.__getitem__, PIECES.findall(text)))

    def __call__(self, text: str) -> Any:
        words = text.split(" ")
        values = [self.first[words[0]], *map(self.later.__getitem__, words[1:])]
        try:
            return self.combine(values)
        except TypeError:  # a None among them, which neither joins nor adds up
            return self.whole(text)
