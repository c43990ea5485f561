"""Sketch estimates stay within their stated error on the sample export."""

from __future__ import annotations

import math

from carespark import jobs
from tests.conftest import data_dir


def _rank_ok(sorted_values, estimate, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_quantiles_and_distinct_counts(spark):
    export = data_dir("sf0.01")
    rel = jobs.relations(spark, export)
    values = {}
    for r in rel.stg_observations.where("loinc_code = '4548-4' AND value_numeric IS NOT NULL").collect():
        values.setdefault(r.observed_at.year, []).append(r.value_numeric)
    for r in jobs.approx_hba1c_quantiles(spark, export).collect():
        vals = sorted(values[r.measurement_year])
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)

    stays = {}
    for r in rel.inpatient_stays.where("length_of_stay_days IS NOT NULL").collect():
        stays.setdefault(r.discharged_at.year, []).append(r.length_of_stay_days)
    for r in jobs.approx_length_of_stay_quantiles(spark, export).collect():
        vals = sorted(stays[r.discharge_year])
        assert r.n_stays == len(vals)
        assert all(_rank_ok(vals, est, q) for est, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))

    exact = {}
    for r in rel.stg_encounters.select("started_at", "patient_id").collect():
        exact.setdefault(r.started_at.year, [set(), 0])
        exact[r.started_at.year][1] += 1
        if r.patient_id is not None:
            exact[r.started_at.year][0].add(r.patient_id)
    for r in jobs.approx_active_patients_by_year(spark, export).collect():
        distinct, rows = exact[r.measurement_year]
        assert r.exact_rows == rows
        assert abs(r.approx_patients - len(distinct)) <= 0.05 * len(distinct)
