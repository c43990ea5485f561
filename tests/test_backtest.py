"""The yearly test of the readmission model, against the exact minimizer and plain metrics."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.plans.backtest import MODEL_SCHEMA, ReadmissionModel, fit_readmission_model, risk_model_backtest
from carespark.plans.readmissions import MART_COLUMNS
from carespark.plans.risk import FEATURES


def made_up_mart(spark, n=900):
    pick = random.Random(11)
    rows = []
    for i in range(n):
        out = datetime(2016, 1, 1) + timedelta(hours=pick.randint(0, 24 * 365 * 4))
        row = dict.fromkeys(MART_COLUMNS, 0) | {f: pick.random() < 0.3 for f in FEATURES if f.startswith("has_")}
        prior = pick.randint(0, 5)
        row |= {"encounter_id": f"e{i}", "patient_id": f"p{i % 200}", "discharged_at": out, "admitted_at": out, "discharge_year": out.year}
        row |= {"gender": pick.choice("FM") if i % 50 else None, "age_at_admit": pick.randint(18, 90), "length_of_stay_days": pick.random() * 20}
        row |= {"prior_inpatient_365d": prior, "encounter_description": "stay", "total_claim_cost": 1.0}
        row["readmitted_30d"] = out.year > 2016 and pick.random() < 0.1 + 0.12 * prior
        rows.append(tuple(row[c] for c in MART_COLUMNS))
    kinds = {"encounter_id": "string", "patient_id": "string", "admitted_at": "timestamp_ntz", "discharged_at": "timestamp_ntz", "gender": "string"}
    kinds |= {"encounter_description": "string", "length_of_stay_days": "double", "total_claim_cost": "double", "readmitted_30d": "boolean"}
    schema = ", ".join(f"{c} {kinds.get(c, 'boolean' if c.startswith('has_') else 'long')}" for c in MART_COLUMNS)
    return spark.createDataFrame(rows, schema)


def exact_scores(x, y, test):
    """Newton steps on the summed weighted loss plus half the squared length of the coefficients."""
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
    z, w = np.c_[(x - mean) / scale, np.ones(len(x))], np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    b = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve((z * (w * p * (1 - p))[:, None]).T @ z + penalty, z.T @ (w * (p - y)) + penalty @ b)
    return 1 / (1 + np.exp(-np.c_[(test - mean) / scale, np.ones(len(test))] @ b))


def test_each_year_is_scored_by_what_was_known_before_it(spark):
    mart = made_up_mart(spark)
    rows = [r for r in mart.collect() if r.gender]
    values = np.array([[float(r.gender == "F") if f == "is_female" else float(r[f]) for f in FEATURES] for r in rows])
    labels = np.array([float(r.readmitted_30d) for r in rows])
    expected = {}
    for year in (2018, 2019):
        train = np.array([r.discharged_at + timedelta(days=30) < datetime(year, 1, 1) for r in rows])
        test = np.array([r.discharge_year == year for r in rows])
        scores, truth = exact_scores(values[train], labels[train], values[test]), labels[test]
        pairs = [(a > b) + (a == b) / 2 for a in scores[truth == 1] for b in scores[truth == 0]]
        top = np.argsort(-scores)[: max(1, len(scores) // 10)]
        expected[year] = (train.sum(), test.sum(), truth.sum(), np.mean(pairs), truth[top].sum() / truth.sum())
    found = {r[0]: tuple(r)[1:] for r in risk_model_backtest(mart).collect()}
    assert set(found) == {2018, 2019}  # nobody was readmitted before 2017
    for year, row in expected.items():
        assert found[year][:3] == row[:3]
        assert found[year][3] == pytest.approx(row[3], abs=2e-3)
        assert found[year][4] == pytest.approx(row[4], abs=0.05)

    later = mart.where("discharge_year <= 2018")
    assert [tuple(r) for r in risk_model_backtest(later).collect()] == [(2018, *found[2018])]
    assert risk_model_backtest(mart.limit(0)).collect() == []


def test_a_stored_model_scores_like_the_fitted_one(spark):
    table = spark.createDataFrame([([float(i % 7), 5.0], float(i % 7 > i % 5)) for i in range(200)], "features array<double>, label double")
    model = fit_readmission_model(table, ("a", "constant"))
    stored = ReadmissionModel.read(spark.createDataFrame(model.frame(spark).collect(), MODEL_SCHEMA))
    assert stored == model and model.coefficients[1] == 0
    scores = table.select(stored.probability(F.col("features")).alias("p"), "features").distinct().collect()
    for r in scores:
        assert r.p == pytest.approx(1 / (1 + math.exp(-model.intercept - model.coefficients[0] * r.features[0])))
    assert spark.range(1).select(model.probability(F.expr("array(CAST(NULL AS double), 1D)"))).first()[0] is None
    assert fit_readmission_model(table.where("label = 1"), ("a", "constant")) is None
