"""Small hand-made exports built in the tests.

All names, ids and values here are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PATIENT_COLUMNS = ["id", "birthdate", "deathdate", "gender", "race", "ethnicity", "state", "county"]
ENCOUNTER_COLUMNS = [
    "id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
    "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode", "reasondescription",
]
CONDITION_COLUMNS = ["start", "stop", "patient", "encounter", "code", "description"]
OBSERVATION_COLUMNS = ["date", "patient", "encounter", "category", "code", "description", "value", "units", "type"]
MEDICATION_COLUMNS = [
    "start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost", "payer_coverage",
    "dispenses", "totalcost", "reasoncode",
]
PROCEDURE_COLUMNS = ["start", "stop", "patient", "encounter", "code", "description", "base_cost", "reasoncode"]
LEGACY_PROCEDURE_COLUMNS = ["date", "patient", "encounter", "code", "description", "base_cost"]


def text_frame(spark: SparkSession, columns: list[str], rows: list[dict]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def patient(pid, birth, gender, death=None):
    return {"id": pid, "birthdate": birth, "deathdate": death, "gender": gender, "race": "white",
            "ethnicity": "nonhispanic", "state": "State", "county": "County"}


def encounter(eid, pid, cls, start, stop, description="Hospital admission", cost="100.5"):
    return {"id": eid, "start": start, "stop": stop, "patient": pid, "organization": "o1", "provider": "p1",
            "payer": "y1", "encounterclass": cls, "code": "1", "description": description,
            "base_encounter_cost": "10", "total_claim_cost": cost, "payer_coverage": "0", "reasoncode": "",
            "reasondescription": None}


def condition(pid, code, start, stop=None):
    return {"start": start, "stop": stop, "patient": pid, "encounter": "e0", "code": code, "description": "c"}


def observation(pid, code, date, value, kind="numeric"):
    return {"date": date, "patient": pid, "encounter": "", "category": "lab", "code": code,
            "description": "o", "value": value, "units": "%", "type": kind}


def medication(pid, start, stop=None):
    return {"start": start, "stop": stop, "patient": pid, "payer": "y1", "encounter": "e0", "code": "m",
            "description": "m", "base_cost": "1", "payer_coverage": "0", "dispenses": "1", "totalcost": "1",
            "reasoncode": None}


def procedure(pid, eid, code, start):
    return {"start": start, "stop": start, "patient": pid, "encounter": eid, "code": code,
            "description": "p", "base_cost": "1", "reasoncode": None}


def boundary_export(spark: SparkSession) -> dict[str, DataFrame]:
    """Ten encounters of four patients around every rule boundary."""
    patients = [
        patient("A", "1950-12-31", "F"),
        patient("B", "1980-06-15", "M", "2020-03-05"),
        patient("C", "2002-12-31", "F", ""),
        patient("D", "1944-01-01", "M"),
    ]
    encounters = [
        encounter("e1", "A", "emergency", "2020-01-01T10:59:00Z", "2020-01-01T12:00:00Z"),
        encounter("e2", "A", "inpatient", "2020-01-10T10:59:00Z", "2020-01-12T11:01:00Z"),
        encounter("e3", "A", "inpatient", "2020-01-20T00:00:00Z", "2020-01-22T00:00:00Z",
                  "Drug rehabilitation and detoxification"),
        encounter("e4", "A", "inpatient", "2020-02-11T11:01:00Z", "2020-02-13T11:01:00Z"),
        encounter("e5", "A", "inpatient", "2020-02-20T00:00:00Z", "2020-02-21T00:00:00Z"),
        encounter("e6", "A", "inpatient", "2020-03-01T00:00:00Z", "2020-04-15T00:00:00Z"),
        encounter("e7", "B", "inpatient", "2020-03-01T08:00:00Z", "2020-03-05T09:00:00Z"),
        encounter("e8", "C", "wellness", "2020-06-01T00:00:00Z", "2020-06-01T00:30:00Z"),
        encounter("e9", "D", "emergency", "2020-07-01T00:00:00Z", "2020-07-01T02:00:00Z"),
        encounter("e10", "D", "inpatient", "2021-01-10T00:00:00Z", "2021-01-15T00:00:00Z"),
    ]
    conditions = [
        condition("A", "44054006", "2020-01-10"),
        condition("B", "44054006", "2010-01-01"),
        condition("C", "44054006", "2019-01-01"),
        condition("D", "44054006", "2000-01-01"),
        condition("A", "59621000", "2020-02-01", "2020-02-05"),
        condition("D", "59621000", "2000-01-01"),
    ]
    observations = [
        observation("A", "4548-4", "2020-03-01T00:00:00Z", "9.5"),
        observation("A", "4548-4", "2020-09-01T00:00:00Z", "7.9"),
        observation("A", "4548-4", "2020-10-01T00:00:00Z", "n/a"),
        observation("A", "8480-6", "2020-05-01T00:00:00Z", "139"),
        observation("A", "8462-4", "2020-05-01T00:00:00Z", "89"),
        observation("A", "8480-6", "2020-11-01T00:00:00Z", "150"),
        observation("D", "8480-6", "2020-07-01T00:00:00Z", "140"),
        observation("D", "8462-4", "2020-07-01T00:00:00Z", "80"),
    ]
    medications = [
        medication("A", "2019-01-01T00:00:00Z", ""),
        medication("A", "2020-01-10T10:59:00Z", "2020-02-11T11:01:00Z"),
        medication("A", "2019-06-01T00:00:00Z", "2020-01-10T10:59:00Z"),
    ]
    procedures = [
        procedure("A", "e5", "367336001", "2020-02-20T01:00:00Z"),
        procedure("A", "e5", "367336001", "2020-02-20T02:00:00Z"),
    ]
    return {
        "patients": text_frame(spark, PATIENT_COLUMNS, patients),
        "encounters": text_frame(spark, ENCOUNTER_COLUMNS, encounters),
        "conditions": text_frame(spark, CONDITION_COLUMNS, conditions),
        "observations": text_frame(spark, OBSERVATION_COLUMNS, observations),
        "medications": text_frame(spark, MEDICATION_COLUMNS, medications),
        "procedures": text_frame(spark, PROCEDURE_COLUMNS, procedures),
        "legacy_procedures": text_frame(spark, LEGACY_PROCEDURE_COLUMNS, []),
    }
