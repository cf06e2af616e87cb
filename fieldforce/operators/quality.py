"""Data-quality checks on the feeds: bad calls, broken references and load audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldforce.operators.cleaning import distinct_call_ids

# Reason texts of the call quarantine, in the order they are checked.
MISSING_DATE = "missing call_date"
MISSING_REP = "missing rep_id"
UNKNOWN_HCP = "unknown hcp_id"
UNKNOWN_REP = "unknown rep_id"
UNKNOWN_PRODUCT = "unknown product"


def _flag_known(df: DataFrame, column: str, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the value of ``column`` is a ``key`` of ``dimension``, where keys are unique."""
    keys = dimension.select(F.col(key).alias(column), F.lit(True).alias(flag))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def call_reasons(calls: DataFrame, hcps: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct call with an array of every reason it cannot be used as it is."""
    visits = distinct_call_ids(calls, "hcp_id", "rep_id", "call_date", "product_discussed")
    checked = _flag_known(visits, "hcp_id", hcps, "hcp_id", "_hcp_ok")
    checked = _flag_known(checked, "rep_id", reps, "rep_id", "_rep_ok")
    checked = _flag_known(checked, "product_discussed", products, "product_id", "_product_ok")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("call_date").isNull(), F.lit(MISSING_DATE)),
            F.when(F.col("rep_id").isNull(), F.lit(MISSING_REP)),
            F.when(~F.col("_hcp_ok"), F.lit(UNKNOWN_HCP)),
            F.when(F.col("rep_id").isNotNull() & ~F.col("_rep_ok"), F.lit(UNKNOWN_REP)),
            F.when(F.col("product_discussed").isNotNull() & ~F.col("_product_ok"), F.lit(UNKNOWN_PRODUCT)),
        )
    )
    return checked.select("call_id", reasons.alias("reasons"))


def quarantine_bad_calls(calls: DataFrame, hcps: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (call_id, reason) for every call that fails a check."""
    return failed_checks(call_reasons(calls, hcps, reps, products))


def failed_checks(reasons: DataFrame) -> DataFrame:
    """``call_id, reason`` rows from the per-call reason arrays."""
    return reasons.select("call_id", F.explode("reasons").alias("reason"))


def clean_calls(calls: DataFrame, hcps: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct calls that pass every check."""
    return passing_calls(calls, call_reasons(calls, hcps, reps, products))


def passing_calls(calls: DataFrame, reasons: DataFrame) -> DataFrame:
    """Distinct calls whose reason array is empty."""
    clean = reasons.filter(F.size("reasons") == 0).select("call_id")
    return calls.distinct().join(clean, "call_id", "left_semi")


# The seven foreign references of the feeds: (table, column, dimension, key).
REFERENCES = (
    ("prescriptions", "hcp_id", "hcps", "hcp_id"),
    ("calls", "hcp_id", "hcps", "hcp_id"),
    ("assignments", "hcp_id", "hcps", "hcp_id"),
    ("calls", "rep_id", "reps", "rep_id"),
    ("assignments", "rep_id", "reps", "rep_id"),
    ("prescriptions", "product_id", "products", "product_id"),
    ("calls", "product_discussed", "products", "product_id"),
)


def check_reference(table: DataFrame, column: str, dimension: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null value, those whose value is not a key, and distinct misses.

    Values are counted per distinct value first, so the join with the dimension moves
    one row per value rather than every fact row.
    """
    per_value = (
        table.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    keys = dimension.select(F.col(key).alias(column)).distinct().withColumn("_known", F.lit(True))
    joined = per_value.join(keys, column, "left")
    missing = F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("long").alias("rows_unmatched"),
        F.count_if(missing).cast("long").alias("distinct_unmatched"),
    )


def validate_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Referential check of every foreign id column of the facts and the alignment."""
    parts = [
        check_reference(tables[table], column, tables[dim], key).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, dim, key in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Load audit: rows of each table as given, repeats included."""
    parts = [
        df.agg(F.count("*").cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
