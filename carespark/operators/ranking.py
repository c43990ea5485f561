"""Global running sums and row numbers without a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into
one task.  Here rows are range-partitioned on the ordering instead; each
range partition computes its own running sums, and the totals of the earlier
partitions (one small row per partition and group, a bounded table that is
broadcast) are added as offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.sources.warehouse import Warehouse


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    partitions: int | None = None,
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Inclusive running sums within each group, in ``order``.

    The partitioned rows are stored once (``store``, by default a snapshot in
    the warehouse).  Range limits come from a sample, so partitioning twice
    would give rows and totals that don't belong together.

    ``order`` must be a total order within a group (add a unique tie-breaker)
    when row-level running sums are wanted; rows that tie get an arbitrary
    but consistent order.
    """
    group_cols = list(group_cols)
    values = dict(sums)
    ranged = (
        df.withColumns({f"_v_{k}": v for k, v in values.items()})
        .repartitionByRange(_partitions(df, partitions), *[F.col(g) for g in group_cols], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = (store or Warehouse(df.sparkSession).snapshot)(ranged, "ranged")
    within = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(within) for k in values})
    totals = ranged.groupBy("_part", *group_cols).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_t_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    # One row per range partition and group: bounded by partitions x groups.
    joined = local.join(F.broadcast(offsets), ["_part", *group_cols], "inner")
    out = joined.withColumns({k: F.col(f"_l_{k}") + F.col(f"_o_{k}") for k in values})
    drop = ["_part"] + [f"_{p}_{k}" for k in values for p in ("v", "l", "o")]
    return out.drop(*drop)


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """1-based row number within each group, in a total ``order``."""
    return running_sums(df, group_cols, order, {output: F.lit(1).cast("long")}, partitions)
