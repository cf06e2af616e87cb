"""Merkle manifest of a table: one root digest that vouches for every row, and a proof for each.

The rows of a part (say, a language) are the leaves of a binary tree in their given order,
and the roots of the parts are the leaves of one more tree. A level is a table of nodes with
their slots. Each node finds its sibling by an equi-join on the slot with the last bit
flipped (slot XOR 1), and the nodes in even slots emit their parents, so every level is half
as large as the one below and no task sees more than its share of a part. On the way back
down, each node takes over the proof of its parent.

Digests are SHA-256. A parent is the digest of its children's digests as lowercase hex text,
the left one first; a last node without a sibling is hashed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.ranking import global_rank
from fieldforce.session import stored


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (32 bytes) of a row's values.

    A value enters as its length in UTF-8 bytes, a colon and its text, and null as ``-``, so
    no two different rows of values give the same input.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def hex_text(digest: Column) -> Column:
    """A digest as lowercase hex text."""
    return F.lower(F.hex(digest))


def _parent(left: Column, right: Column) -> Column:
    return F.unhex(F.sha2(F.concat(hex_text(left), F.coalesce(hex_text(right), F.lit(""))), 256))


def fold_proof(digest: Column, proof: Column, sides: Column) -> Column:
    """The root that follows from a row's digest and its proof, as :func:`merkle_manifest` gives them."""

    def up(state: Column, sibling: Column) -> Column:
        to_left = state["sides"] % 2 == 1
        joined = F.when(to_left, _parent(sibling, state["digest"])).otherwise(_parent(state["digest"], sibling))
        return F.struct(joined.alias("digest"), F.shiftright(state["sides"], 1).alias("sides"))

    start = F.struct(digest.alias("digest"), sides.cast("bigint").alias("sides"))
    return F.aggregate(proof, start, up, lambda state: state["digest"])


def merkle_manifest(rows: DataFrame, part: str, order: str, digest: str) -> DataFrame:
    """Build the trees over ``rows`` and return every row with its proof.

    ``part`` names the column whose values get a tree each, ``order`` the column that orders
    the leaves of a part, ``digest`` the leaf digests (see :func:`row_digest`). Result, one
    row per row: ``row`` (a struct of all given columns), ``subroot`` (root of its part),
    ``root`` (of the whole table), ``proof`` (the siblings from the leaf up to the root, null
    where a last node had none) and ``sides`` (bit k is set if sibling k stands to the left).

    Parts are ordered by value, null first. Null in ``order`` comes first as well; rows that
    are equal in it are ordered by digest, so repeated rows cannot change the root. A single
    leaf is the root of its part. An empty table gives an empty result and has no root.
    """
    leaves = rows.select(
        F.struct("*").alias("row"), F.col(part).alias("part"), F.col(order).alias("place"), F.col(digest).alias("digest")
    )
    ranked = global_rank(leaves, [F.col(c).asc_nulls_first() for c in ("part", "place", "digest")])
    parts = global_rank(
        ranked.groupBy("part").agg(F.min("_rank").alias("first"), F.count("*").alias("size")), [F.col("part").asc_nulls_first()]
    ).select(F.col("part").alias("of"), "first", "size", (F.col("_rank") - 1).alias("tree"), F.col("_total").alias("parts"))
    parts = stored(parts, "merkle-parts")
    nodes = ranked.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        "row", "tree", (F.col("_rank") - F.col("first")).alias("slot"), "size", "digest"
    )
    largest, n_parts = parts.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    levels, subroots = _grow(nodes, largest)
    tops = subroots.join(parts.select("tree", "parts"), "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("slot"), F.col("parts").alias("size"), "digest"
    )
    upper, roots = _grow(tops, n_parts)
    root = roots.select("tree", "slot", F.col("digest").alias("root"), F.array().cast("array<binary>").alias("proof"), F.lit(0).cast("bigint").alias("sides"))
    proofs = _descend(upper, root).select(
        F.col("slot").alias("tree"), F.lit(0).cast("bigint").alias("slot"), F.col("digest").alias("subroot"), "root", "proof", "sides"
    )
    return _descend(levels, proofs).select("row", "subroot", "root", "proof", "sides")


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes(tree, slot, size, digest)``, leaves first, and their roots.

    ``size`` is the number of nodes of the tree on that level, ``largest`` its maximum. A tree
    that is down to one node stays as it is on later levels, until the largest tree is done.
    """
    levels = []
    for _ in range(max(1, (largest - 1).bit_length())):
        other = nodes.select(
            F.col("tree").alias("other_tree"), F.col("slot").bitwiseXOR(F.lit(1)).alias("other_slot"), F.col("digest").alias("sibling")
        )
        beside = (F.col("tree") == F.col("other_tree")) & (F.col("slot") == F.col("other_slot"))
        levels.append(stored(nodes.join(other, beside, "left").drop("other_tree", "other_slot"), "merkle-level"))
        parent = F.when(F.col("size") == 1, F.col("digest")).otherwise(_parent(F.col("digest"), F.col("sibling")))
        nodes = levels[-1].where(F.col("slot") % 2 == 0).select(
            "tree", F.shiftright("slot", 1).alias("slot"), F.shiftright(F.col("size") + 1, 1).alias("size"), parent.alias("digest")
        )
    return levels, nodes


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand the proofs of the roots down to the leaves, each node putting its sibling in front."""
    for level in reversed(levels):
        above = proofs.drop("digest", "row").withColumnsRenamed({"tree": "up_tree", "slot": "up_slot", "proof": "up", "sides": "up_sides"})
        joined = level.join(above, (F.col("tree") == F.col("up_tree")) & (F.shiftright("slot", 1) == F.col("up_slot")))
        done = F.col("size") == 1
        own = F.shiftleft("up_sides", 1) + F.col("slot") % 2
        proofs = joined.withColumns(
            {
                "proof": F.when(done, F.col("up")).otherwise(F.concat(F.array("sibling"), F.col("up"))),
                "sides": F.when(done, F.col("up_sides")).otherwise(own),
            }
        ).drop("up_tree", "up_slot", "up", "up_sides", "sibling", "size")
    return proofs
