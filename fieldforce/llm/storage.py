"""Working columns, and keys that tell documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """64-bit hash of a text; with the doc_id it tells rows apart where ids repeat or are null."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def match(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition: equal in ``columns``, where null equals null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition
