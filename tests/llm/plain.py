"""Plain single-machine versions of the corpus operators, to compare their results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact(rows):
    """{doc_id: (keep_id, group_size, kept, sha256)} for unique doc_ids."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {d: (min(ids), len(ids), d == min(ids), sha(t)) for t, ids in groups.items() for d in ids}


def shingles(text, size=5):
    words = WORD.findall((text or "").translate(LOWER))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near(rows, percent=75):
    """{doc_id: (n_shingles, component_id, kept)} by comparing every pair that shares a shingle."""
    sets = {d: shingles(t) for d, t in rows}
    having = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            having[x].append(d)
    common = Counter()
    for ids in having.values():
        common.update(combinations(sorted(ids), 2))
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def lines(rows, min_documents=10):
    """{doc_id: (n_lines, n_dropped, kept text)}"""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    seen = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    out = {}
    for d, t in rows:
        own = (t or "").split("\n")
        left = [x for x in own if not key(x) or seen[key(x)] < min_documents]
        out[d] = (len(own), len(own) - len(left), "\n".join(left))
    return out


def measures(text, size=5):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"""
    text = text or ""
    words = WORD.findall(text)
    at = defaultdict(list)
    for i in range(len(words) - size + 1):
        at[tuple(words[i : i + size])].append(i)
    repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(size)}
    worded = Counter(x for x in text.split("\n") if WORD.search(x))
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(n - 1 for n in worded.values()),
        len(repeated),
    )


def targets(sizes, weights=(5, 2, 1), most=3):
    """{source: target} from {source: words}, giving back the excess until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: most * sizes[s] for s, x in share.items() if x > most * sizes[s]}
        if not above:
            return full | share
        full |= above
