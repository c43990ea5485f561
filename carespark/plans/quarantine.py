"""Setting aside the rows that break the declared data tests, so that the rest can be built.

The tests are those of :mod:`carespark.plans.quality`, applied to single raw
rows through the staging expressions of their columns.  They depend on each
other: encounters and conditions must belong to patients that are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.checks import union_all
from carespark.plans.quality import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE
from carespark.plans.staging import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS, StagingSpec
from carespark.sources.warehouse import Warehouse, new_build_id

REASON = "quarantine_reason"
# Patients first: the others refer to those that are kept.
CHECKED = (PATIENTS, ENCOUNTERS, CONDITIONS, OBSERVATIONS)


def with_reasons(rows: DataFrame, spec: StagingSpec, kept_patients: DataFrame | None) -> DataFrame:
    """Raw rows with the first declared test that each breaks, or NULL.

    Where a column is declared unique, identical rows become one first; what
    still shares its value is set aside, since nothing says which row is right.
    ``kept_patients`` has one row per kept ``patient_id``.
    """
    columns = rows.columns
    typed = {c: F.expr(expression) for c, expression in spec.columns}

    def declared(tests: tuple) -> list:
        return [test[1:] for test in tests if test[0] == spec.relation]

    reasons = [F.when(typed[c].isNull(), f"{c} is missing") for (c,) in declared(NOT_NULL)]
    reasons += [F.when(~typed[c].isin(*values), f"{c} is not an accepted value") for c, values in declared(ACCEPTED_VALUES)]
    for (c,) in declared(UNIQUE):
        rows = rows.repartition(typed[c]).distinct()  # identical rows meet where equal values do, so one shuffle serves both
        reasons.append(F.when(F.count(F.lit(1)).over(Window.partitionBy(typed[c])) > 1, f"{c} is not unique"))
    rows = rows.withColumn("_reason", F.coalesce(*reasons, F.lit(None).cast("string")))
    for (c,) in declared(RELATIONSHIPS):
        known = kept_patients.select(F.col("patient_id").alias("_known"))
        rows = rows.join(known, typed[c] == F.col("_known"), "left")
        rows = rows.withColumn("_reason", F.coalesce("_reason", F.when(F.col("_known").isNull(), f"{c} matches no kept patient")))
    # Rows that staging leaves out break no test.
    reason = F.when(F.expr(spec.where or "true"), F.col("_reason"))
    return rows.select(*columns, reason.alias(REASON))


def check_rows(warehouse: Warehouse) -> None:
    """Store the loaded clinical tables again as ``checked.<table>``, with each row's reason to be set aside."""
    build_id = new_build_id()
    staged, patients = {}, None
    for spec in CHECKED:
        path = warehouse.stage("checked", spec.source, with_reasons(warehouse.raw(spec.source), spec, patients), build_id)
        staged[spec.source] = path
        if spec is PATIENTS:
            patients = warehouse.spark.read.parquet(path).where(F.col(REASON).isNull()).select(F.col("id").alias("patient_id"))
    warehouse.publish({("checked", table): path for table, path in staged.items()})


def kept_rows(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Raw tables without the rows set aside; tables without declared tests are whole."""
    checked = {spec.source for spec in CHECKED}

    def table(name: str) -> DataFrame:
        return warehouse.table("checked", name).where(F.col(REASON).isNull()).drop(REASON) if name in checked else warehouse.raw(name)

    return table


def quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """(table, reason, record) of every row set aside; ``record`` is the row as JSON."""
    parts = []
    for spec in CHECKED:
        rows = warehouse.table("checked", spec.source).where(F.col(REASON).isNotNull())
        record = F.to_json(F.struct(*[c for c in rows.columns if c != REASON]), {"ignoreNullFields": "false"})
        parts.append(rows.select(F.lit(spec.source).alias("table"), F.col(REASON).alias("reason"), record.alias("record")))
    return union_all(parts)
