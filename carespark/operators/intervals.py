"""Joining overlapping time intervals of one key into runs, also where a key has very many of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.calendar import epoch_micros
from carespark.operators.temporal import time_bucket


def with_run_start(df: DataFrame, keys: Sequence[str], start: str, end: str, output: str, bucket_width: int) -> DataFrame:
    """Add the start of the run of intervals that each row belongs to.

    Two intervals of a key are in one run when they share at least an
    instant, ends included, directly or through others.  ``start`` and
    ``end`` are timestamps without NULLs, and no end lies before its start.

    An interval begins a run when it starts after everything before it has
    ended.  Windows run per key and time bucket; what earlier buckets
    contribute (their latest end, their last run start) comes from one
    summary row per bucket, so a key with very many rows is spread over tasks.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, "_bucket").orderBy(start)
    buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)

    def with_earlier(rows: DataFrame, value: str) -> DataFrame:
        """Add the highest ``value`` of the key's earlier buckets as ``_earlier``."""
        summary = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_highest"))
        return rows.join(summary.select(*keys, "_bucket", F.max("_highest").over(buckets).alias("_earlier")), [*keys, "_bucket"])

    rows = with_earlier(df.withColumn("_bucket", time_bucket(epoch_micros(start), bucket_width)), end)
    ended = F.greatest(F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)), "_earlier")
    opens = F.when(ended.isNull() | (F.col(start) > ended), F.col(start))
    rows = with_earlier(rows.withColumn("_opens", opens).drop("_earlier"), "_opens")
    # A range, since of rows with equal starts only one opens the run and their order may differ here.
    so_far = F.max("_opens").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*df.columns, F.coalesce(so_far, "_earlier").alias(output))
