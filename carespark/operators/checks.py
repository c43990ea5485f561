"""Generic data tests that return offending rows; an empty result passes.

Each test is one grouped aggregate or anti join, so it runs distributed and
only the (small) offending groups are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows: (relation, column_name, value, n)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "n")
    )


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns]
        )
    ).alias("_c")
    return counts.select(stacked).select(
        F.lit(relation).alias("relation"), "_c.column_name", "_c.null_rows"
    )


def orphan_keys(
    child: DataFrame, relation: str, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Non-NULL child values matching no parent key: (relation, <column>, child_rows)."""
    parents = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(column))
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .join(parents, F.col(column) == F.col("_key"), "left_anti")
        .select(F.lit(relation).alias("relation"), column, "child_rows")
    )


def unaccepted_values(
    df: DataFrame, relation: str, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact text): (relation, column_name, value, n)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "n")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
