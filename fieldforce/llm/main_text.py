"""Main text of web pages, found with a tree-structured graphical model.

Every node of a page's tree is main text or not. How likely that is depends on the node
itself (its tag, the words in its class, id and role, its length and share of links) and on
its parent: one potential for each pair of labels. Messages passed from the leaves up to the
root and down again (sum-product) give the exact probability of every node, which trains the
potentials on labelled pages and picks the texts of new ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldforce.llm.page_layouts import labelled_pages
from fieldforce.llm.page_tree import PageTree, read_page
from fieldforce.llm.word_arrays import slices

_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"""\bdata-main\s*=\s*["']?([01])""", re.I)


def _features(tree: PageTree) -> list[list[str]]:
    """What the model sees of each node."""
    n = len(tree.parents)
    chars, linked = [len(t) for t in tree.texts], list(tree.linked)
    for i in range(n - 1, 0, -1):
        chars[tree.parents[i]] += chars[i]
        linked[tree.parents[i]] += linked[i]
    found = []
    for i, (name, attributes) in enumerate(tree.tags):
        kind = "text" if name == "#text" else "block"
        own = [kind, f"{kind} length {min(chars[i].bit_length(), 10)}", f"{kind} links {3 * linked[i] // max(chars[i], 1)}"]
        if kind == "text":
            own.append(f"in {tree.tags[tree.parents[i]][0]}")
        else:
            own.append(f"tag {name}")
            own.extend({f"named {w.lower()}" for value in _NAMED.findall(attributes) for w in _WORD.findall(value)})
        found.append(own)
    return found


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Forest:
    """The trees of several pages as arrays, level by level."""

    parents: np.ndarray
    levels: list[np.ndarray]  # nodes at depth 1, 2, ...

    @classmethod
    def of(cls, trees: Sequence[PageTree]) -> Forest:
        first = np.cumsum([0] + [len(t.parents) for t in trees])
        parents = np.concatenate([np.array(t.parents) + at for t, at in zip(trees, first)])
        depths = np.concatenate([np.array(t.depths) for t in trees])
        order = np.argsort(depths, kind="stable")
        return cls(parents, np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))[1:])

    def marginals(self, score: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every node to be main text, and the expected count of each pair of labels."""
        up = np.stack([np.zeros_like(score), score], axis=1)
        sent, down, pairs = np.zeros_like(up), np.zeros_like(up), np.zeros((2, 2))
        for nodes in reversed(self.levels):
            sent[nodes] = _logsumexp(pair[None] + up[nodes][:, None, :], 2)
            np.add.at(up, self.parents[nodes], sent[nodes])
        for nodes in self.levels:
            above = self.parents[nodes]
            rest = (up[above] + down[above] - sent[nodes])[:, :, None] + pair[None]
            down[nodes] = _logsumexp(rest, 1)
            both = rest + up[nodes][:, None, :]
            both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        belief = up + down
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


@dataclass
class MainTextModel:
    weights: dict[str, float]
    pair: np.ndarray

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """The main text of each page, its blocks joined by line feeds; empty if there is none."""
        trees = [read_page(page) for page in pages]
        if not trees:
            return []
        score = np.array([sum(self.weights.get(f, 0.0) for f in own) for tree in trees for own in _features(tree)])
        likely = Forest.of(trees).marginals(score, self.pair)[0] >= 0.5
        texts, first = [], 0
        for tree in trees:
            texts.append("\n".join(t for t, main in zip(tree.texts, likely[first:]) if t and main))
            first += len(tree.texts)
        return texts


def _labels(tree: PageTree) -> list[int]:
    labels = [0]
    for parent, (_, attributes) in zip(tree.parents[1:], tree.tags[1:]):
        mark = _MARK.search(attributes)
        labels.append(int(mark[1]) if mark else labels[parent])
    return labels


def train(pages: Sequence[str], steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> MainTextModel:
    """Fit the potentials to pages labelled as :mod:`fieldforce.llm.page_layouts` describes (some hundred suffice)."""
    trees = [read_page(page) for page in pages]
    found = [own for tree in trees for own in _features(tree)]
    names = {f: i for i, f in enumerate(sorted({f for own in found for f in own}))}
    node = np.repeat(np.arange(len(found)), [len(own) for own in found])
    feature = np.array([names[f] for own in found for f in own])
    truth = np.concatenate([_labels(tree) for tree in trees])
    forest = Forest.of(trees)
    below = np.concatenate(forest.levels)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parents[below]], truth[below]), 1)
    values = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):  # Adam on the exact log-likelihood
        score = np.bincount(node, values[feature], len(found))
        main, pairs = forest.marginals(score, values[-4:].reshape(2, 2))
        slope = np.concatenate([np.bincount(feature, (truth - main)[node], len(names)), (seen - pairs).ravel()]) / len(trees)
        slope -= decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return MainTextModel(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages(page_id, url, html)``.

    Without a ``model`` one is trained on composed example pages. A null or empty page, or one
    without main text, has an empty text. Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result.
    """
    model = model or train(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = model.main_texts([html or "" for html in part.column("html").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    given = pages.select("page_id", "url", "html")
    kinds = [f"{c} {given.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return given.mapInArrow(extract, ", ".join([*kinds, "text string"]))
