"""Each data test and reconciliation check catches its injected fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carespark.functions.parsing import parses_as_timestamp_sql, strict_date_sql, strict_timestamp_sql
from carespark.plans import quality as Q
from carespark.plans import reconcile as C
from carespark.plans.model import Relations
from carespark.plans.staging import stg_encounters
from tests.fixtures import ENCOUNTER_COLUMNS, PATIENT_COLUMNS, boundary_export, encounter, patient, text_frame


def _relations(export):
    r = Relations(export)
    return {
        "stg_patients": r.stg_patients,
        "stg_encounters": r.stg_encounters,
        "stg_conditions": r.stg_conditions,
        "stg_observations": r.stg_observations,
        "int_inpatient_stays": r.int_inpatient_stays,
        "mart_readmissions": r.mart_readmissions,
        "mart_quality_measures": r.mart_quality_measures,
    }


def test_clean_fixture_passes_every_test(spark):
    summary = Q.test_summaries(_relations(boundary_export(spark))).collect()
    assert summary and all(r.failures == 0 for r in summary)


def test_faults_are_reported(spark):
    export = boundary_export(spark)
    export["patients"] = export["patients"].unionByName(
        text_frame(spark, PATIENT_COLUMNS, [patient("A", "1950-12-31", "F"), patient("E", None, "M")])
    )
    export["encounters"] = export["encounters"].unionByName(
        text_frame(
            spark,
            ENCOUNTER_COLUMNS,
            [encounter("e11", "ZZ", "Inpatient", "2020-08-01T00:00:00Z", "2020-08-02T00:00:00Z"),
             encounter("e12", None, "emergency", "2020-08-01T00:00:00Z", "2020-08-02T00:00:00Z")],
        )
    )
    rel = _relations(export)
    failures = {r.check: r.failures for r in Q.test_summaries(rel).collect()}
    assert failures["unique:stg_patients.patient_id"] == 1
    assert failures["not_null:stg_patients.birth_date"] == 1
    assert failures["not_null:stg_encounters.patient_id"] == 1
    assert failures["relationships:stg_encounters.patient_id"] == 1
    assert failures["accepted_values:stg_encounters.encounter_class"] == 1
    assert [r.value for r in Q.check_accepted_values(rel).collect()] == ["Inpatient"]
    assert [(r.relation, r.patient_id, r.child_rows) for r in Q.check_relationships(rel).collect()] == [
        ("stg_encounters", "ZZ", 1)
    ]


def test_mart_checks_catch_bad_rows(spark):
    measures = spark.createDataFrame(
        [("hba1c_control_lt8", 2020, 5, 4, 1.25, "proportion"),
         ("hba1c_control_lt8", 2020, 1, 4, 0.25, "proportion"),
         ("ed_visits_per_1000_patients", 2020, 9, 4, 2250.0, "per_1000"),
         (None, None, 1, 1, 1.0, "proportion"),
         (None, None, 1, 1, 1.0, "proportion")],
        "measure_id string, measurement_year int, numerator bigint, denominator bigint, rate double, rate_unit string",
    )
    grain = {(r.measure_id, r.measurement_year): r.n for r in Q.check_measure_grain(measures).collect()}
    assert grain == {("hba1c_control_lt8", 2020): 2, (None, None): 2}
    assert [r.numerator for r in Q.check_numerator_bound(measures).collect()] == [5]

    rel = _relations(boundary_export(spark))
    stays = rel["int_inpatient_stays"]
    bad = rel["mart_readmissions"].withColumn("readmitted_30d", F.lit(True))
    flagged = {r.encounter_id for r in Q.check_readmission_window(bad, stays).collect()}
    assert flagged == {"e4"}


def test_reconciliation_catches_a_dropped_row_and_a_cost_change(spark):
    export = boundary_export(spark)
    source = export["encounters"]
    raw = source.where(F.col("id") != "e1")
    staged = stg_encounters(raw)
    counts = C.reconcile_row_counts(
        lambda t: export[t] if t != "encounters" else source,
        lambda t: export[t] if t != "encounters" else raw,
        {**{n: v for n, v in _relations(export).items()}, "stg_encounters": staged,
         "stg_medications": Relations(export).stg_medications, "stg_procedures": Relations(export).stg_procedures},
    )
    outcome = {r.table: (r.csv_rows, r.raw_rows, r.staging_rows, r.passed) for r in counts.collect()}
    assert outcome["encounters"] == (10, 9, 9, False)
    assert outcome["patients"][3] and outcome["procedures"] == (2, 2, 2, True)

    changed = stg_encounters(source).withColumn(
        "total_claim_cost", F.when(F.col("encounter_id") == "e2", F.col("total_claim_cost") + 0.02).otherwise(F.col("total_claim_cost"))
    )
    cost = C.reconcile_claim_cost(source, changed).first()
    assert str(cost.csv_total) == "1005.0000000000"
    assert cost.abs_diff > 0.01 and cost.passed is False
    assert C.reconcile_claim_cost(source, stg_encounters(source)).first().passed is True


def test_gate_verdict(spark):
    tests = spark.createDataFrame([("a", "r", 0), ("b", "r", 2)], "check string, relation string, failures bigint")
    recon = spark.createDataFrame([("row_count:patients", True), ("claim_cost", False)], "check string, passed boolean")
    rows = {r.check: (r.failures, r.passed, r.verdict) for r in Q.gate_summary(tests, recon).collect()}
    assert rows == {
        "a": (0, True, False),
        "b": (2, False, False),
        "row_count:patients": (0, True, False),
        "claim_cost": (1, False, False),
    }


def test_gate_run_fails_after_a_failed_check(spark):
    import pytest

    from carespark.pipeline import run_quality_gate

    passing = spark.createDataFrame([("a", 0, True, True)], "check string, failures bigint, passed boolean, verdict boolean")
    assert run_quality_gate(passing) is passing
    failing = spark.createDataFrame(
        [("a", 0, True, False), ("b", 3, False, False)], "check string, failures bigint, passed boolean, verdict boolean"
    )
    with pytest.raises(Q.QualityGateFailed, match="b"):
        run_quality_gate(failing)


@pytest.mark.parametrize("text", ["2020-01", "2020", "2020-01-05 junk", "2020-02-30"])
def test_text_that_is_no_whole_date_fails(spark, text):
    dates = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception, match="malformed date"):
        dates.selectExpr(strict_date_sql("d")).collect()
    with pytest.raises(Exception, match="malformed timestamp"):
        dates.selectExpr(strict_timestamp_sql("d")).collect()
    assert not dates.selectExpr(parses_as_timestamp_sql("d")).first()[0]
