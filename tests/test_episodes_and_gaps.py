"""Hospital episodes and the outreach worklist against brute-force answers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from carespark.config import Settings
from carespark.plans.care_gaps import care_gap_worklist, yearly_gaps
from carespark.plans.episodes import hospital_episodes

BASE = datetime(2020, 1, 1)
STAY = (
    "encounter_id string, patient_id string, admitted_at timestamp_ntz, discharged_at timestamp_ntz, total_claim_cost double, "
    "is_planned boolean, is_acute boolean"
)


def made_up_stays(seed: int):
    pick = random.Random(seed)
    stays = []
    for i in range(400):
        start = BASE + timedelta(hours=6 * pick.randint(0, 2400))
        end = start + timedelta(hours=6 * pick.choice((0, 1, 4, 10, 40, 200)))
        if pick.random() < 0.05:
            end = pick.choice((None, start - timedelta(hours=1)))
        patient = pick.choice((*"aaaabcdefg", None))
        stays.append((f"e{i}", patient, start, end, float(pick.randint(1, 99)), pick.random() < 0.2, pick.random() < 0.8))
    return stays + stays[:20]


def brute_force_episodes(stays):
    by_patient = {}
    for stay in set(stays):
        if stay[1] is not None and stay[3] is not None and stay[3] >= stay[2]:
            by_patient.setdefault(stay[1], []).append(stay)
    for patient, own in by_patient.items():
        groups = []
        for stay in own:
            touching = [g for g in groups if any(s[2] <= stay[3] and stay[2] <= s[3] for s in g)]
            groups = [g for g in groups if g not in touching] + [[stay, *(s for g in touching for s in g)]]
        for g in groups:
            end = max(s[3] for s in g)
            again = any(not s[5] and s[6] and end < s[2] <= end + timedelta(days=30) for s in own)
            yield patient, min(s[2] for s in g), end, len(g), sum(s[4] for s in g), any(s[5] for s in g), again


@pytest.mark.parametrize("bucket_days", [1, 30, 5000])
def test_episodes_equal_merging_by_hand(spark, bucket_days):
    stays = made_up_stays(bucket_days)
    found = hospital_episodes(spark.createDataFrame(stays, STAY).repartition(5), Settings(time_bucket_days=bucket_days)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force_episodes(stays))
    assert hospital_episodes(spark.createDataFrame([], STAY)).collect() == []


def test_gaps_start_with_their_unbroken_run(spark):
    pick = random.Random(8)
    years = range(2010, 2021)
    members = {m: {(p, y) for p in "abcdefgh" for y in years if pick.random() < 0.8} for m in ("a1c", "bp")}
    a1c = {(p, y): pick.choice((None, 7.0, 9.0, 9.1)) for p in "abcdefgh" for y in years if pick.random() < 0.7}
    bp = {(p, y): pick.choice(((139.0, 89.0), (140.0, 80.0), (120.0, 90.0))) for p in "abcdefgh" for y in years if pick.random() < 0.7}

    def reason(measure, key):
        if key not in members[measure]:
            return None
        value = (a1c if measure == "a1c" else bp).get(key)
        if value is None:
            return "no_reading"
        bad = value > 9.0 if measure == "a1c" else not (value[0] < 140 and value[1] < 90)
        return "out_of_range" if bad else None

    expected = set()
    names = {"a1c": "hba1c_poor_control_gt9", "bp": "bp_control_lt140_90"}
    for patient in "abcdefgh":
        for measure, name in names.items():
            since = 2019
            while reason(measure, (patient, since)):
                since -= 1
            if since < 2019:
                provider = {"a": "p2", "b": "p3"}.get(patient)
                expected.add((patient, name, reason(measure, (patient, 2019)), since + 1, provider))

    def cohort(measure):
        return spark.createDataFrame([(y, p) for p, y in members[measure]] * 2, "measurement_year int, patient_id string")

    gaps = yearly_gaps(
        cohort("a1c"),
        spark.createDataFrame([(*k, v) for k, v in a1c.items()], "patient_id string, measurement_year int, a1c double"),
        cohort("bp"),
        spark.createDataFrame([(*k, *v) for k, v in bp.items()], "patient_id string, measurement_year int, systolic double, diastolic double"),
    )
    encounters = spark.createDataFrame(
        [("e1", "a", BASE, "p1"), ("e3", "a", datetime(2021, 1, 1), "p3"), ("e2", "a", datetime(2021, 1, 1), "p2"), ("e4", "b", BASE, "p3")],
        "encounter_id string, patient_id string, started_at timestamp_ntz, provider_id string",
    )
    measured = spark.createDataFrame([(2018,), (2019,)], "measurement_year int")
    found = care_gap_worklist(gaps, measured, encounters).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 3
