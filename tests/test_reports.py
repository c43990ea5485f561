"""Report files and the cohort summary of the risk models."""

from __future__ import annotations

import glob
import json

from carespark.plans.risk import risk_cohort_summary
from carespark.sources.reports import reconciliation_document, write_json_document, write_measures_csv


def only_file(folder: str, pattern: str) -> str:
    (path,) = glob.glob(f"{folder}/{pattern}")
    with open(path, encoding="utf-8") as file:
        return file.read()


def test_measures_are_one_sorted_csv_file(spark, scratch_dir):
    rows = [("b", 2020, 1, 4, 0.25, "proportion"), ("a", 2021, 0, 0, None, "proportion"), ("a", 2020, 3, 2, 1500.0, "per_1000")]
    schema = "measure_id string, measurement_year int, numerator bigint, denominator bigint, rate double, rate_unit string"
    write_measures_csv(spark.createDataFrame(rows, schema).repartition(3), f"{scratch_dir}/csv")
    assert only_file(f"{scratch_dir}/csv", "*.csv").splitlines() == [
        "measure_id,measurement_year,numerator,denominator,rate,rate_unit",
        "a,2020,3,2,1500.0,per_1000",
        "a,2021,0,0,,proportion",
        "b,2020,1,4,0.25,proportion",
    ]


def test_reconciliation_is_one_document(spark, scratch_dir):
    schema = (
        "check string, csv_rows bigint, raw_rows bigint, staging_rows bigint, csv_total decimal(38,10), "
        "warehouse_total double, abs_diff double, passed boolean, verdict boolean"
    )
    report = spark.createDataFrame([("patients", 3, 3, 2, None, None, None, False, False), ("payers", 1, 1, 1, None, None, None, True, False)], schema)
    write_json_document(reconciliation_document(report), f"{scratch_dir}/json")
    document = json.loads(only_file(f"{scratch_dir}/json", "*.json"))
    assert document["passed"] is False
    assert {c["check"]: (c["staging_rows"], c["passed"]) for c in document["checks"]} == {"patients": (2, False), "payers": (1, True)}


def test_cohort_summary(spark):
    stays = spark.createDataFrame([("p1", 1.0), ("p1", 0.0), ("p2", 0.0)], "patient_id string, label double")
    assert tuple(risk_cohort_summary(stays).first()) == (3, 2, 1, 0.3333)
    assert tuple(risk_cohort_summary(stays.limit(0)).first()) == (0, 0, 0, None)
