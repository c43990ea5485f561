"""Hand-derived answers on a small export that sits on every rule boundary."""

from __future__ import annotations

import pytest

from carespark.plans.model import Relations
from tests.fixtures import boundary_export, encounter, text_frame, ENCOUNTER_COLUMNS


@pytest.fixture()
def rel(spark):
    return Relations(boundary_export(spark))


def test_readmission_mart(rel):
    rows = {r.encounter_id: r for r in rel.mart_readmissions.collect()}
    assert set(rows) == {"e2", "e4"}
    e2, e4 = rows["e2"], rows["e4"]
    assert (e2.age_at_admit, e2.length_of_stay_days) == (70, 49 / 24)
    assert (e2.prior_inpatient_365d, e2.ed_visits_180d, e2.active_medications_at_admit) == (0, 1, 2)
    assert (e2.has_diabetes, e2.has_hypertension, e2.readmitted_30d) == (True, False, True)
    assert (e4.age_at_admit, e4.length_of_stay_days) == (70, 2.0)
    assert (e4.prior_inpatient_365d, e4.ed_visits_180d, e4.active_medications_at_admit) == (2, 1, 1)
    assert (e4.has_diabetes, e4.has_hypertension, e4.readmitted_30d) == (True, True, False)
    assert not any([e2.has_copd, e2.has_heart_failure, e4.has_chronic_kidney_disease, e4.has_coronary_heart_disease])


def test_quality_measures(rel):
    got = {(r.measure_id, r.measurement_year): (r.numerator, r.denominator, r.rate) for r in rel.mart_quality_measures.collect()}
    assert got == {
        ("ed_visits_per_1000_patients", 2020): (2, 4, 500.0),
        ("readmission_30d_unplanned", 2020): (1, 2, 0.5),
        ("hba1c_poor_control_gt9", 2020): (1, 2, 0.5),
        ("hba1c_control_lt8", 2020): (1, 2, 0.5),
        ("bp_control_lt140_90", 2020): (1, 2, 0.5),
    }


def test_stays_flags(rel):
    stays = {r.encounter_id: r for r in rel.int_inpatient_stays.collect()}
    assert stays["e3"].is_planned and stays["e5"].is_planned
    assert not stays["e6"].is_acute
    assert str(stays["e2"].next_unplanned_admitted_at) == "2020-02-11 11:01:00"
    assert stays["e4"].next_unplanned_admitted_at is None


def test_one_second_later_is_not_a_readmission(spark):
    export = boundary_export(spark)
    rows = [r.asDict() for r in export["encounters"].collect()]
    for r in rows:
        if r["id"] == "e4":
            r["start"] = "2020-02-11T11:01:01Z"
    export["encounters"] = text_frame(spark, ENCOUNTER_COLUMNS, rows)
    flags = {r.encounter_id: r.readmitted_30d for r in Relations(export).mart_readmissions.collect()}
    assert flags["e2"] is False


def test_admission_at_discharge_instant_and_open_stays(spark):
    export = boundary_export(spark)
    extra = [
        encounter("x1", "D", "inpatient", "2020-05-01T00:00:00Z", "2020-05-03T00:00:00Z"),
        encounter("x2", "D", "inpatient", "2020-05-03T00:00:00Z", "2020-05-04T00:00:00Z"),
        encounter("x3", "D", "inpatient", "2020-05-02T00:00:00Z", None),
        encounter("x4", "D", "inpatient", "2020-06-10T00:00:00Z", "2020-06-09T00:00:00Z"),
    ]
    export["encounters"] = export["encounters"].unionByName(text_frame(spark, ENCOUNTER_COLUMNS, extra))
    stays = {r.encounter_id: r for r in Relations(export).int_inpatient_stays.collect()}
    # x2 starts at x1's discharge instant: not strictly after, so x1's next is the later stay.
    assert str(stays["x1"].next_unplanned_admitted_at) == "2020-06-10 00:00:00"
    assert stays["x3"].is_acute is None and stays["x3"].next_unplanned_admitted_at is None
    # A stay discharged before its admission is its own next admission.
    assert str(stays["x4"].next_unplanned_admitted_at) == "2020-06-10 00:00:00"
    assert stays["x4"].length_of_stay_days == -1.0


def test_malformed_dates_and_amounts_fail_the_job(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from tests.fixtures import PATIENT_COLUMNS, patient

    for bad in ({"birthdate": "1950-13-45"}, {"deathdate": "soon"}):
        row = {**patient("Z", "1950-01-01", "F"), **bad}
        rel = Relations({"patients": text_frame(spark, PATIENT_COLUMNS, [row])})
        with pytest.raises((PySparkException, Py4JJavaError)):
            rel.stg_patients.collect()
    row = encounter("z", "A", "wellness", "2020-01-01T00:00:00Z", "", cost="12,5")
    rel = Relations({"encounters": text_frame(spark, ENCOUNTER_COLUMNS, [row])})
    with pytest.raises((PySparkException, Py4JJavaError)):
        rel.stg_encounters.collect()
    ok = encounter("y", "A", "wellness", "2020-01-01T00:00:00Z", "", cost="87")
    typed = Relations({"encounters": text_frame(spark, ENCOUNTER_COLUMNS, [ok])}).stg_encounters.first()
    assert typed.ended_at is None and typed.total_claim_cost == 87.0 and typed.reason_code is None
