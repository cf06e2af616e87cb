"""CSV exchange files with a header and a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_EMPTY = "\ue000empty\ue000"  # stands for an empty string while reading


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder or file that has a header, with ``schema``; never inferred.

    Quoted fields may hold commas, quotes and line breaks; an empty unquoted field is
    NULL and a quoted one an empty string.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY)  # else "" is read as NULL
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``: a header, no index column, UTF-8 text.

    Quotes are escaped by doubling, so any text reads back unchanged; NULL is written
    as an empty field and an empty string as ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
