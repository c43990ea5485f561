"""The declared data tests of the warehouse and the quality gate.

Tests are declared as data (:data:`UNIQUE`, :data:`NOT_NULL`, ...), so the
same declarations drive the check reports, the per-relation test runs of the
warehouse build, and the gate summary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.operators.checks import (
    null_counts,
    orphan_keys,
    unaccepted_values,
    unique_violations,
    union_all,
)
from carespark.plans.measures import MEASURE_IDS

ENCOUNTER_CLASSES = ("ambulatory", "emergency", "inpatient", "outpatient", "urgentcare", "wellness")

# (relation, column) pairs declared unique, not null, and so on.
UNIQUE = (
    ("stg_patients", "patient_id"),
    ("stg_encounters", "encounter_id"),
    ("mart_readmissions", "encounter_id"),
)
NOT_NULL = (
    ("stg_patients", "patient_id"),
    ("stg_patients", "birth_date"),
    ("stg_encounters", "encounter_id"),
    ("stg_encounters", "patient_id"),
    ("stg_observations", "loinc_code"),
    ("mart_readmissions", "encounter_id"),
    ("mart_readmissions", "readmitted_30d"),
    ("mart_quality_measures", "measure_id"),
)
RELATIONSHIPS = (("stg_encounters", "patient_id"), ("stg_conditions", "patient_id"))
ACCEPTED_VALUES = (
    ("stg_encounters", "encounter_class", ENCOUNTER_CLASSES),
    ("mart_quality_measures", "measure_id", MEASURE_IDS),
)
# Tests over whole relations, with the relation they belong to.
RELATION_TESTS = (
    ("measure_grain", "mart_quality_measures"),
    ("numerator_bound", "mart_quality_measures"),
    ("readmission_window", "mart_readmissions"),
)


def check_unique(rel: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([unique_violations(rel[r], r, c) for r, c in UNIQUE])


def check_not_null(rel: Mapping[str, DataFrame]) -> DataFrame:
    by_relation: dict[str, list[str]] = {}
    for r, c in NOT_NULL:
        by_relation.setdefault(r, []).append(c)
    return union_all([null_counts(rel[r], r, cols) for r, cols in by_relation.items()])


def check_relationships(rel: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [orphan_keys(rel[r], r, c, rel["stg_patients"], "patient_id") for r, c in RELATIONSHIPS]
    )


def check_accepted_values(rel: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([unaccepted_values(rel[r], r, c, vals) for r, c, vals in ACCEPTED_VALUES])


def check_measure_grain(measures: DataFrame) -> DataFrame:
    """(measure, year) pairs held by two or more rows; NULLs group like values."""
    return (
        measures.groupBy("measure_id", "measurement_year")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_numerator_bound(measures: DataFrame) -> DataFrame:
    return measures.where(
        (F.col("rate_unit") == "proportion") & (F.col("numerator") > F.col("denominator"))
    )


def check_readmission_window(
    mart: DataFrame, stays_with_next: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Flagged stays whose next unplanned admission is missing or outside the window."""
    window = F.expr(f"INTERVAL {int(settings.readmission_window_days)} DAYS")
    flagged = mart.where(F.col("readmitted_30d")).select("encounter_id").distinct()
    nxt, dis = F.col("next_unplanned_admitted_at"), F.col("discharged_at")
    return (
        stays_with_next.select("encounter_id", "discharged_at", "next_unplanned_admitted_at")
        .join(flagged, "encounter_id", "left_semi")
        .where(nxt.isNull() | dis.isNull() | (nxt <= dis) | (nxt > dis + window))
        .distinct()
    )


def _named(df: DataFrame, name: str, failures) -> DataFrame:
    return df.agg(failures.cast("long").alias("failures")).select(F.lit(name).alias("check"), "failures")


def declared_tests(
    rel: Mapping[str, DataFrame], settings: Settings = DEFAULT
) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    """Every declared test as (check name, owning relation, builder of its one-row result)."""
    out: list[tuple[str, str, Callable[[], DataFrame]]] = []
    for r, c in UNIQUE:
        out.append(
            (f"unique:{r}.{c}", r, lambda r=r, c=c: _named(unique_violations(rel[r], r, c), f"unique:{r}.{c}", F.count(F.lit(1))))
        )
    for r, c in NOT_NULL:
        out.append(
            (f"not_null:{r}.{c}", r, lambda r=r, c=c: _named(rel[r], f"not_null:{r}.{c}", F.count_if(F.col(c).isNull())))
        )
    for r, c in RELATIONSHIPS:
        out.append(
            (
                f"relationships:{r}.{c}",
                r,
                lambda r=r, c=c: _named(
                    orphan_keys(rel[r], r, c, rel["stg_patients"], "patient_id"),
                    f"relationships:{r}.{c}",
                    F.coalesce(F.sum("child_rows"), F.lit(0)),
                ),
            )
        )
    for r, c, vals in ACCEPTED_VALUES:
        out.append(
            (
                f"accepted_values:{r}.{c}",
                r,
                lambda r=r, c=c, vals=vals: _named(
                    unaccepted_values(rel[r], r, c, vals), f"accepted_values:{r}.{c}", F.count(F.lit(1))
                ),
            )
        )
    singular = {
        "measure_grain": lambda: check_measure_grain(rel["mart_quality_measures"]),
        "numerator_bound": lambda: check_numerator_bound(rel["mart_quality_measures"]),
        "readmission_window": lambda: check_readmission_window(
            rel["mart_readmissions"], rel["int_inpatient_stays"], settings
        ),
    }
    for name, owner in RELATION_TESTS:
        out.append((name, owner, lambda name=name: _named(singular[name](), name, F.count(F.lit(1)))))
    return out


def test_summaries(rel: Mapping[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """One row per declared test: (check, relation, failures)."""
    return union_all(
        [build().withColumn("relation", F.lit(owner)) for _, owner, build in declared_tests(rel, settings)]
    ).select("check", "relation", "failures")


def gate_summary(tests: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Quality gate: test failures plus reconciliation outcomes, with one verdict.

    ``reconciliation`` has (check, passed); a failed reconciliation counts as
    one failure.  The verdict, repeated on every row, is true when all pass.
    """
    recon = reconciliation.select(
        "check", F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures")
    )
    rows = tests.select("check", "failures").unionByName(recon)
    verdict = rows.agg(F.coalesce(F.max("failures"), F.lit(0)).alias("_worst")).select(
        (F.col("_worst") == 0).alias("verdict")
    )
    return rows.crossJoin(F.broadcast(verdict)).select(
        "check", "failures", (F.col("failures") == 0).alias("passed"), "verdict"
    )


class QualityGateFailed(RuntimeError):
    """Raised after the gate summary is written, when any check failed."""
