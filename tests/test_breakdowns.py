"""Breakdowns against plain Python over the relations they start from."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from carespark import jobs
from carespark.sources.code_lists import CHRONIC_CONDITION_CODES, CONDITION_GROUPS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base(spark):
    """The small export's relations as lists of rows."""
    folder = data_dir("sf0.001")
    r = jobs.relations(spark, folder, stored=True)
    names = ["stg_encounters", "stg_patients", "int_inpatient_stays", "index_stays", "active_patients", "diabetes_cohort"]
    names += ["int_patient_chronic_conditions", "patient_year_age", "latest_hba1c"]
    rows = {n: getattr(r, n).collect() for n in names}
    rows["years"] = {y.measurement_year for y in r.measurement_years.collect()}
    rows["medications"] = r.raw("medications").collect()
    rows["measures"] = {(m.measure_id, m.measurement_year): m for m in r.mart_quality_measures.collect()}
    return folder, rows


def rounded(numerator, denominator):
    return pytest.approx(numerator / denominator, abs=5.1e-5)


def test_rates_by_organization(spark, base):
    folder, rows = base
    organization = {e.encounter_id: e.organization_id for e in rows["stg_encounters"]}
    total, again = Counter(), Counter()
    for s in rows["index_stays"]:
        key = organization[s.encounter_id], s.discharged_at.year
        if key[1] in rows["years"]:
            total[key] += 1
            again[key] += s.next_unplanned_admitted_at is not None and s.next_unplanned_admitted_at <= s.discharged_at + timedelta(days=30)
    found = jobs.readmission_rate_by_organization(spark, folder).collect()
    assert {(r.organization_id, r.measurement_year): (r.numerator, r.denominator) for r in found} == {k: (again[k], n) for k, n in total.items()}
    assert all(r.organization_name and r.rate == rounded(r.numerator, r.denominator) for r in found)


def test_prevalence_has_every_group_and_year(spark, base):
    folder, rows = base
    onset = {(c.patient_id, c.condition_group): c.first_onset_date.year for c in rows["int_patient_chronic_conditions"]}
    active = defaultdict(set)
    for a in rows["active_patients"]:
        active[a.measurement_year].add(a.patient_id)
    found = {(r.measurement_year, r.condition_group): (r.numerator, r.denominator) for r in jobs.condition_prevalence_by_year(spark, folder).collect()}
    assert found == {
        (y, g): (sum(onset.get((p, g), 9999) <= y for p in active[y]), len(active[y])) for y in rows["years"] for g in CONDITION_GROUPS
    }


def test_cost_of_stays_and_their_readmissions(spark, base):
    folder, rows = base
    index = {s.encounter_id: s for s in rows["index_stays"]}.values()
    stays = {s.encounter_id: s for s in rows["int_inpatient_stays"] if not s.is_planned and s.is_acute}
    cost, again = defaultdict(list), defaultdict(dict)
    for s in index:
        cost[s.discharged_at.year].append(s.total_claim_cost)
        if s.next_unplanned_admitted_at and s.next_unplanned_admitted_at <= s.discharged_at + timedelta(days=30):
            following = {i: x.total_claim_cost for i, x in stays.items() if (x.patient_id, x.admitted_at) == (s.patient_id, s.next_unplanned_admitted_at)}
            again[s.discharged_at.year].update(following)
    found = {r.discharge_year: tuple(r)[1:] for r in jobs.stay_cost_summary(spark, folder).collect()}
    assert set(found) == set(cost)
    for year, own in cost.items():
        more = again[year].values()
        expected = (len(own), sum(own), sum(own) / len(own), len(more), sum(more), sum(more) / len(more) if more else None)
        assert found[year] == tuple(pytest.approx(v) if v else v for v in expected)


def test_payers_add_up_to_the_measures(spark, base):
    folder, rows = base
    found = jobs.measure_trend_by_payer(spark, folder).collect()
    total, denominators = Counter(), Counter()
    for r in found:
        total[r.measure_id, r.measurement_year] += r.numerator
        denominators[r.measure_id, r.measurement_year] += r.denominator
    for key, measure in rows["measures"].items():
        if key[0] in ("readmission_30d_unplanned", "ed_visits_per_1000_patients"):
            assert total[key] == measure.numerator
        if key[0] == "readmission_30d_unplanned":
            assert denominators[key] == measure.denominator
    payers = defaultdict(set)
    for e in rows["stg_encounters"]:
        payers[e.patient_id, e.started_at.year].add(e.payer_id)
    a1c = {(r.patient_id, r.measurement_year): r.a1c for r in rows["latest_hba1c"]}
    poor = defaultdict(lambda: [0, 0])
    for c in rows["diabetes_cohort"]:
        if c.measurement_year in rows["years"]:
            value = a1c.get((c.patient_id, c.measurement_year))
            for payer in payers[c.patient_id, c.measurement_year]:
                poor[c.measurement_year, payer][0] += value is None or value > 9
                poor[c.measurement_year, payer][1] += 1
    assert {(r.measurement_year, r.payer_id): [r.numerator, r.denominator] for r in found if r.measure_id == "hba1c_poor_control_gt9"} == poor


def test_days_covered_by_medication(spark, base):
    folder, rows = base
    groups = dict(CHRONIC_CONDITION_CODES)
    known = {(r.patient_id, r.measurement_year) for r in rows["patient_year_age"]}
    end = date(max(rows["years"]), 12, 31)
    covered = defaultdict(set)
    for m in rows["medications"]:
        if m.reasoncode in groups:
            start = datetime.fromisoformat(m.start[:19])
            stop = datetime.fromisoformat(m.stop[:19]) if m.stop else datetime(9000, 1, 1)
            day = start.date()
            while stop > start and day <= end and datetime(day.year, day.month, day.day) < stop:
                covered[day.year, m.patient, groups[m.reasoncode]].add(day)
                day += timedelta(days=1)
    expected = {}
    for (year, patient, group), days in covered.items():
        if year in rows["years"] and (patient, year) in known:
            span = (date(year, 12, 31) - min(days)).days + 1
            expected[year, patient, group] = (span, len(days), pytest.approx(len(days) / span), len(days) >= 0.8 * span)
    found = {(r.measurement_year, r.patient_id, r.condition_group): tuple(r)[3:] for r in jobs.medication_adherence(spark, folder).collect()}
    assert found == expected and found


def test_share_free_of_readmission_by_day(spark, base):
    folder, rows = base
    data_end = max(e.ended_at for e in rows["stg_encounters"] if e.ended_at)
    deaths = defaultdict(list)
    for p in rows["stg_patients"]:
        deaths[p.patient_id].append(p.death_date or date(9000, 1, 1))
    onset = {(c.patient_id, c.condition_group): c.first_onset_date for c in rows["int_patient_chronic_conditions"]}
    stays = defaultdict(list)
    for s in {s.encounter_id: s for s in rows["int_inpatient_stays"] if not s.is_planned and s.is_acute}.values():
        if s.patient_id in deaths and min(deaths[s.patient_id]) > s.discharged_at.date():
            death = min(deaths[s.patient_id]) + timedelta(days=1)
            until = min(data_end, datetime(death.year, death.month, death.day))
            for group in ("all", *CONDITION_GROUPS):
                if group == "all" or onset.get((s.patient_id, group), date(9000, 1, 1)) <= s.admitted_at.date():
                    stays[group].append((s.discharged_at, until, s.next_unplanned_admitted_at))
    found = defaultdict(dict)
    for r in jobs.readmission_free_curve(spark, folder).collect():
        found[r.condition_group][r.day] = (r.at_risk, r.readmissions, r.readmission_free)
    assert set(found) == set(stays)
    for group, own in stays.items():
        free = 1.0
        for day in range(1, max(found[group]) + 2):
            now, before = timedelta(days=day), timedelta(days=day - 1)
            at_risk = [s for s in own if s[0] + now <= s[1] and not (s[2] and s[2] <= s[0] + before)]
            if not at_risk:
                assert day not in found[group]
                continue
            again = sum(bool(s[2]) and s[2] <= s[0] + now for s in at_risk)
            free *= 1 - again / len(at_risk)
            assert found[group][day] == (len(at_risk), again, pytest.approx(free))


def test_expected_readmissions_add_up(spark, base):
    folder, rows = base
    found = jobs.risk_adjusted_readmissions(spark, folder).collect()
    assert sum(r.index_stays for r in found) == sum(s.gender is not None and s.birth_date is not None for s in rows["index_stays"])
    assert sum(r.expected_readmissions for r in found) == pytest.approx(sum(r.readmissions for r in found), rel=1e-3)
    assert all(r.ratio == pytest.approx(r.readmissions / r.expected_readmissions) for r in found)
