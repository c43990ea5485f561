"""Reconciliation of the warehouse against its source export.

Row counts compare a fresh read of the source, the stored raw tables and the
typed staging relations for five tables.  The claim-cost check compares the
exact decimal total of the source text with the total of the typed doubles.
Both totals are accumulated as decimals, so the comparison does not depend on
the order in which partitions are summed and the tolerance holds at any
scale.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.operators.checks import union_all
from carespark.sources.export import present

# Source tables reconciled, with the raw tables and staging relation that hold them.
RECONCILED: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("patients", ("patients",), "stg_patients"),
    ("encounters", ("encounters",), "stg_encounters"),
    ("conditions", ("conditions",), "stg_conditions"),
    ("medications", ("medications",), "stg_medications"),
    ("procedures", ("procedures", "legacy_procedures"), "stg_procedures"),
)
COST_CHECK = "encounter total_claim_cost sum"
COST_TOLERANCE = 0.01
EXACT = "decimal(38,10)"


def _count(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("_t"), "n")


def reconcile_row_counts(
    source: Callable[[str], DataFrame],
    raw: Callable[[str], DataFrame],
    staging: Mapping[str, DataFrame],
) -> DataFrame:
    """(table, csv_rows, raw_rows, staging_rows, passed) for the five tables.

    ``source`` must read the export afresh (not the raw tables), so a row
    lost on the way to the raw layer shows up as a difference.
    """
    parts = []
    for table, sources, stg in RECONCILED:
        csv = union_all([_count(df, table) for df in present(source, *sources).values()]).groupBy("_t").agg(F.sum("n").alias("csv_rows"))
        rawc = union_all([_count(df, table) for df in present(raw, *sources).values()]).groupBy("_t").agg(F.sum("n").alias("raw_rows"))
        stgc = _count(staging[stg], table).withColumnRenamed("n", "staging_rows")
        parts.append(csv.join(rawc, "_t").join(stgc, "_t"))
    rows = union_all(parts)
    return rows.select(
        F.col("_t").alias("table"),
        F.col("csv_rows").cast("long").alias("csv_rows"),
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("staging_rows").cast("long").alias("staging_rows"),
        ((F.col("csv_rows") == F.col("raw_rows")) & (F.col("raw_rows") == F.col("staging_rows"))).alias("passed"),
    )


def reconcile_claim_cost(source_encounters: DataFrame, stg_encounters: DataFrame) -> DataFrame:
    """(csv_total, warehouse_total, abs_diff, passed) for encounter claim costs."""
    csv = source_encounters.agg(
        F.sum(F.nullif(F.col("total_claim_cost"), F.lit("")).cast(EXACT)).cast(EXACT).alias("csv_total")
    )
    wh = stg_encounters.agg(
        F.sum(F.col("total_claim_cost").cast(EXACT)).cast("double").alias("warehouse_total")
    )
    diff = F.abs(F.col("csv_total").cast("double") - F.col("warehouse_total"))
    return csv.crossJoin(wh).select(
        "csv_total",
        "warehouse_total",
        diff.alias("abs_diff"),
        F.coalesce(diff < COST_TOLERANCE, F.lit(False)).alias("passed"),
    )


def reconciliation_report(counts: DataFrame, cost: DataFrame) -> DataFrame:
    """Five count rows and one cost row, each with its own outcome and a shared verdict."""
    count_rows = counts.select(
        F.col("table").alias("check"),
        "csv_rows",
        "raw_rows",
        "staging_rows",
        F.lit(None).cast(EXACT).alias("csv_total"),
        F.lit(None).cast("double").alias("warehouse_total"),
        F.lit(None).cast("double").alias("abs_diff"),
        "passed",
    )
    cost_row = cost.select(
        F.lit(COST_CHECK).alias("check"),
        F.lit(None).cast("long").alias("csv_rows"),
        F.lit(None).cast("long").alias("raw_rows"),
        F.lit(None).cast("long").alias("staging_rows"),
        "csv_total",
        "warehouse_total",
        "abs_diff",
        "passed",
    )
    rows = count_rows.unionByName(cost_row)
    verdict = rows.agg(F.bool_and("passed").alias("verdict"))
    return rows.crossJoin(F.broadcast(verdict))


def gate_rows(counts: DataFrame, cost: DataFrame) -> DataFrame:
    """Reconciliation outcomes named as quality-gate checks."""
    return counts.select(F.concat(F.lit("row_count:"), "table").alias("check"), "passed").unionByName(
        cost.select(F.lit("claim_cost").alias("check"), "passed")
    )
