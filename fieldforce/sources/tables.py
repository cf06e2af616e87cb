"""Named tables and user SQL over them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace the named table ``name`` from ``df`` and return a scan of it.

    With ``path`` the table's files live there (an external table on shared storage);
    otherwise in the session's warehouse folder. A second call replaces the first.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run one SQL statement (Spark's dialect) over the given named tables."""
    register_views(tables)
    return spark.sql(sql)


def run_sql_file(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a user's one-statement SQL file over the given named tables."""
    text = Path(path).read_text(encoding="utf-8").strip().rstrip(";")
    return run_sql(spark, text, tables)
