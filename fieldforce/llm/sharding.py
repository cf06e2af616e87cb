"""Deal documents into weighted shards by rendezvous hashing.

Every shard draws a score for a record's key, and the record goes to the best one. A new
shard only takes records that it wins; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.ranking import rank_within_groups
from fieldforce.session import stored

_DRAWS = float(2**53)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key``; shard i gets a share of ``weights[i]`` of all keys.

    The score of shard i is ``-ln(u) / weights[i]`` for a uniform ``u`` hashed from key and
    shard, and the least score wins: an exponential race, whose odds are the weights. The
    score of a shard depends on nothing else, so adding a shard or raising its weight
    moves records to it only.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(_DRAWS)
        scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown_weight: float | None = None) -> DataFrame:
    """Place every row of ``docs(doc_id, text)`` in a shard.

    Adds ``shard``, ``slot`` (0, 1, ... without gaps inside a shard, by doc_id) and
    ``grown_shard`` (where the row would be with one more shard of ``grown_weight``, by
    default the mean weight). ``size`` is the UTF-8 bytes of the text and one, ``text_crc32``
    their checksum; null texts count as empty. The text itself is not returned.

    Rows with equal doc_ids share a shard. Rows without one are spread by their texts.
    """
    weights = list(weights)
    grown = [*weights, grown_weight or sum(weights) / len(weights)]
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown).alias("grown_shard"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("doc_id", "size", "text_crc32")]
    placed = stored(placed, "shards")  # so that the sort below does not read the texts twice
    return rank_within_groups(placed, ["shard"], order, name="slot").withColumn("slot", F.col("slot") - 1)
