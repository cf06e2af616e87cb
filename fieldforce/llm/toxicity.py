"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text. Every
window of a text is compressed with the ordinary one alone and with the toxic one in front
of it; what the second saves is evidence of toxic wording and is close to nothing
elsewhere. The savings of a text's windows are turned into a probability with weights
calibrated on labelled texts whose toxic wording was left out of the dictionary.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.llm.word_arrays import slices

LEVEL = 12  # lower ones miss the longer of two matches, which is what telling words differ by
WINDOW_WORDS = 8
EDGES = b".,;:!?\"'()|#*$%&-"
FOLDS = 4
STEM_BYTES = 4
RUN_WORDS = 3
TIMES_AS_OFTEN = 10  # in toxic texts against ordinary ones
WORD_EVIDENCE, RUN_EVIDENCE = 20.0, 30.0  # likelihood ratios beyond chance; there are far more runs than words


@dataclass(frozen=True)
class TrainingSample:
    """Bounds of what is collected to train on: rows of each label. Their texts are whole."""

    toxic: int = 3_000
    ordinary: int = 6_000


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _windows(words: list[bytes]) -> list[bytes]:
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _wordings(text: str) -> set[bytes]:
    """The words of a text, their beginnings (which inflected forms share) and its short runs of words."""
    bare = [b for w in _words(text) if (b := w.strip(EDGES))]
    found = {w[:i] for w in set(bare) for i in range(min(STEM_BYTES, len(w)), len(w) + 1)}
    return found.union(b" ".join(bare[i : i + n]) for n in range(2, RUN_WORDS + 1) for i in range(len(bare) - n + 1))


def _copy_key(text: str) -> int:
    """The same for most near copies of a text: the lowest hash of its runs of five words."""
    words = _words(text)
    return min(zlib.crc32(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4)))


def _telling(counts: dict[bytes, tuple[int, int]], toxic: int, ordinary: int) -> list[bytes]:
    """The wordings that tell toxic texts from ordinary ones, the most telling first.

    ``counts`` has how many toxic and ordinary texts hold each wording, of ``toxic`` and
    ``ordinary`` texts. Rates are compared, so a word stays telling when some ordinary texts
    quote it. Of wordings that contain each other the most telling one is
    taken, and of equals the longest.
    """
    evidence = {}
    for wording, (a, b) in counts.items():
        if a > 2 and a * ordinary > TIMES_AS_OFTEN * b * toxic:
            rate = (a + b) / (toxic + ordinary)
            ratio = 2 * (a * np.log(a / toxic / rate) + (b * np.log(b / ordinary / rate) if b else 0.0))
            if ratio > (RUN_EVIDENCE if b" " in wording else WORD_EVIDENCE):
                evidence[wording] = ratio
    chosen: list[bytes] = []
    for wording in sorted(evidence, key=lambda w: (-evidence[w], -len(w), w)):
        if not any(c in wording or wording in c for c in chosen):
            chosen.append(wording)
    return chosen


def _dictionary(samples: list[bytes], size: int, **shape: int) -> bytes:
    """A dictionary trained on ``samples``; too few to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples, **shape).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@dataclass
class _Part:
    """Labelled texts, and how many of them hold each wording; near copies of a toxic text count once."""

    toxic: list[str]
    ordinary: list[str]

    def __post_init__(self) -> None:
        self.unlike = {_copy_key(t): t for t in self.toxic}.values()  # what near copies share would look like evidence
        self.in_toxic = Counter(w for t in self.unlike for w in _wordings(t))

    def compare(self, wordings: set[bytes]) -> None:
        """Count only ``wordings``, in the ordinary texts too."""
        self.in_toxic = Counter({w: n for w, n in self.in_toxic.items() if w in wordings})
        self.in_ordinary = Counter(w for t in self.ordinary for w in _wordings(t) & wordings)


def _marks(parts: Sequence[_Part]) -> tuple[list[bytes], list[bytes]]:
    """The wording that toxic texts have far more often than ordinary ones, and its forms in full, rarest first."""
    having, quoting = sum((p.in_toxic for p in parts), Counter()), sum((p.in_ordinary for p in parts), Counter())
    counts = {w: (n, quoting[w]) for w, n in having.items()}
    marks = [b" " + w for w in _telling(counts, sum(len(p.unlike) for p in parts), sum(len(p.ordinary) for p in parts))]
    words = ({b" " + w.strip(EDGES) for w in _words(t)} for p in parts for t in p.unlike)
    forms = Counter(f for own in words for f in own if f.startswith(tuple(marks)))
    return marks, sorted(forms.keys() - {*marks}, key=lambda f: (forms[f], f))


def _toxic_dictionary(marks: list[bytes], forms: list[bytes]) -> bytes:
    return b"".join([*forms, *reversed(marks)]) + b" "


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that make a probability of a text's savings."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    @classmethod
    def train(cls, toxic: Sequence[str], ordinary: Sequence[str]) -> ToxicityModel:
        """Train on whole texts of both kinds.

        The toxic dictionary holds telling wording only, as all other words say nothing about
        toxicity. The ordinary one learns from windows without such wording, which it would
        otherwise hide. All texts feed both. For the weights, a text's savings are measured with
        toxic wording learnt without it: the texts are cut into ``FOLDS`` parts, near copies in
        the same one. Without texts of both kinds every score is the share of toxic ones.
        """
        none = np.array([np.log((len(toxic) + 0.5) / (len(ordinary) + 0.5)), 0.0, 0.0, 0.0])
        if len(toxic) < 2 or len(ordinary) < 2:
            return cls(b" ", b" ", none)
        folds = [[(t, _copy_key(t) % FOLDS) for t in texts] for texts in (toxic, ordinary)]
        parts = [_Part(*([t for t, fold in texts if fold == i] for texts in folds)) for i in range(FOLDS)]
        found = sum((p.in_toxic for p in parts), Counter())
        for part in parts:
            part.compare({w for w, n in found.items() if n > 2})
        marks, forms = _marks(parts)
        marked = re.compile(b"|".join(map(re.escape, marks)) or b"(?!)")
        plain = [w for t in ordinary for w in _windows(_words(t)) if not marked.search(w)]
        usual = _dictionary(plain or [b" "], 110_000, k=32, d=8)
        savings = []
        for part in parts:
            learnt = _toxic_dictionary(*_marks([p for p in parts if p is not part]))
            own = [*part.toxic, *part.ordinary]
            savings.append(cls(usual, learnt, none).savings(own) if own else np.empty((0, len(none))))
        positive = np.concatenate([np.repeat([True, False], [len(p.toxic), len(p.ordinary)]) for p in parts])
        return cls(usual, _toxic_dictionary(marks, forms), _fit(np.concatenate(savings), positive))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """With the ordinary dictionary, and with the toxic one in front of it."""
        out = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            out.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return out

    def savings(self, texts: Sequence[str], compressors: list[zstandard.ZstdCompressor] | None = None) -> np.ndarray:
        """Per text: a constant, the mean and the greatest saving of its windows, and their product."""
        compressors = compressors or self.compressors()
        windows = [_windows(_words(text)) or [b" "] for text in texts]
        flat = [w for own in windows for w in own]
        plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(flat)), np.int64, len(flat)) for c in compressors)
        first = np.cumsum([0] + [len(own) for own in windows])
        saved = (plain - toxic).clip(0)
        mean = np.log1p(np.add.reduceat(saved, first[:-1]) / np.diff(first))
        most = np.log1p(np.maximum.reduceat(saved, first[:-1]))
        return np.stack([np.ones(len(texts)), mean, most, mean * most], axis=1)

    def scores(self, texts: Sequence[str], compressors: list[zstandard.ZstdCompressor] | None = None) -> np.ndarray:
        """Probability of being toxic, 0 to 1."""
        return 1 / (1 + np.exp(-(self.savings(texts, compressors) @ self.weights).clip(-30, 30)))


def _fit(features: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero (Newton's method)."""
    weights = np.zeros(features.shape[1])
    pull = np.diag([1e-6] + [0.1] * (features.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(features @ weights).clip(-30, 30)))
        slope = features.T @ (positive - p) - pull @ weights
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + pull, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, sample: TrainingSample = TrainingSample()) -> ToxicityModel:
    """Train on ``labels(doc_id, toxic)`` for which ``usable`` (a condition on doc_id) holds.

    Which rows are taken, if there are more than ``sample`` allows, is decided by a hash of
    the doc_id. Equal texts are taken once.
    """
    chosen = [
        labels.where(usable & (F.col("toxic") == label)).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id")).limit(n)
        for label, n in ((1, sample.toxic), (0, sample.ordinary))
    ]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most as many rows as the sample has
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    rows = sorted({(r.text or "", r.toxic) for r in texts.select("text", "toxic").toLocalIterator()})
    order = np.random.Generator(np.random.PCG64(7)).permutation(len(rows))
    by_label = {label: [rows[i][0] for i in order if rows[i][1] == label] for label in (0, 1)}
    return ToxicityModel.train(by_label[1], by_label[0])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs(doc_id, text)``.

    Whole texts are scored. Null, empty and blank texts get the score of a text without
    any toxic window; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in slices(batches, "text", 1 << 22):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            scores = pa.array(model.scores(texts, compressors), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
