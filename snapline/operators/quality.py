"""Data-quality checks that report violations as rows instead of failing silently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """A table failed a not-null or uniqueness check and was not published."""


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, n_null), all counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, n_null)"
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys that occur more than once (NULLs group together), with count ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def key_report(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """(table_name, n_rows, n_null_keys, n_dup_keys) of a table and its key.

    n_null_keys counts rows with a NULL in any key column; n_dup_keys counts
    key values that occur more than once (NULL keys group together).
    """
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_nulls")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count_if(F.col("_n") > 1).cast("long").alias("n_dup_keys"),
    )
