"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the least node of its component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Each step links nodes to the least neighbour they
    know, keeps the components, and needs about log(n) steps even for long chains. A
    step is a grouped minimum and a join, so a node with very many links is combined
    before the shuffle and its join is split. Every step is stored in the shared folder.

    Works for any orderable node type; no links give an empty result.
    """
    links = stored(_ordered(links), "links")
    before = _fingerprint(links)
    while True:
        big = _ordered(_to_least(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), large=True))
        links = stored(_ordered(_to_least(big, large=False)), "links")
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the greater node first; no node is linked to itself."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_least(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the least of ``a`` and its neighbours.

    ``large``: only neighbours greater than ``a``; otherwise all, and ``a`` itself.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = links.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )
