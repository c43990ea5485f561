"""Folds, fold statistics and the logistic model against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.config import Settings
from carespark.plans.risk import (
    FEATURES,
    RiskModels,
    balanced_class_weights,
    risk_features,
    standardize_features,
    stratified_group_folds,
    with_folds,
)


def _features(spark, n_patients=60, seed=11, signal=True):
    rnd = random.Random(seed)
    rows = []
    for p in range(n_patients):
        for s in range(rnd.randint(1, 4)):
            x = [float(rnd.randint(20, 90)), float(rnd.random() < 0.5), rnd.random() * 10] + [
                float(rnd.randint(0, 3)) for _ in range(3)
            ] + [float(rnd.random() < 0.2) for _ in range(6)]
            logit = (x[0] - 55) / 10 if signal else 0.0
            y = float(rnd.random() < 1 / (1 + np.exp(-logit)))
            rows.append((f"s{p}-{s}", f"p{p:03d}", x, y))
    rows.append(("s-null", "p999", [None] + [0.0] * 11, 0.0))
    return spark.createDataFrame(rows, "encounter_id string, patient_id string, features array<double>, label double")


def test_folds_keep_patients_together_and_balance_readmissions(spark):
    df = _features(spark)
    folds = stratified_group_folds(df).collect()
    by_patient = {}
    for r in folds:
        by_patient.setdefault(r.patient_id, set()).add(r.fold)
    assert all(len(f) == 1 for f in by_patient.values())
    positives = {}
    per_patient = {}
    for r in folds:
        positives[r.fold] = positives.get(r.fold, 0) + r.label
        per_patient[r.patient_id] = per_patient.get(r.patient_id, 0) + r.label
    mean = sum(positives.values()) / 5
    assert set(positives) == set(range(5))
    assert all(abs(v - mean) <= max(per_patient.values()) for v in positives.values())
    again = {r.encounter_id: r.fold for r in stratified_group_folds(df).collect()}
    assert again == {r.encounter_id: r.fold for r in folds}


def test_standardization_and_weights_match_numpy(spark):
    folded = with_folds(_features(spark)).cache()
    rows = [r for r in folded.collect() if all(v is not None for v in r.features)]
    stats = {(r.fold, r.feature): (r.mean, r.scale) for r in standardize_features(folded).collect()}
    weights = {(r.fold, r.label): r.weight for r in balanced_class_weights(folded).collect()}
    for fold in [None, 0, 1, 2, 3, 4]:
        train = [r for r in rows if fold is None or r.fold != fold]
        x = np.array([r.features for r in train])
        for i, name in enumerate(FEATURES):
            sd = x[:, i].std()
            assert stats[(fold, name)][0] == pytest.approx(x[:, i].mean(), rel=1e-9, abs=1e-9)
            assert stats[(fold, name)][1] == pytest.approx(sd if sd > 0 else 1.0, rel=1e-7)
        y = np.array([r.label for r in train])
        for label in (0.0, 1.0):
            assert weights[(fold, label)] == pytest.approx(len(y) / (2 * (y == label).sum()))


def _newton(z, y, w, iters=50):
    """Minimise 0.5 |b|^2 + sum w * logloss over (b, c) by Newton steps."""
    X = np.hstack([z, np.ones((len(z), 1))])
    theta = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ theta))
        grad = X.T @ (w * (p - y)) + reg @ theta
        hess = (X * (w * p * (1 - p))[:, None]).T @ X + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_fit_reaches_the_penalized_optimum(spark):
    df = _features(spark, n_patients=80)
    models = RiskModels(df)
    coefs = {r.feature: r.coefficient for r in models.logistic_coefficients().collect()}
    rows = [r for r in models.rows.collect()]
    stats = {r.feature: (r.mean, r.scale) for r in models.stats.where(F.col("fold").isNull()).collect()}
    x = np.array([r.features for r in rows])
    z = np.column_stack([(x[:, i] - stats[f][0]) / stats[f][1] for i, f in enumerate(FEATURES)])
    y = np.array([r.label for r in rows])
    w = np.where(y == 1.0, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    theta = _newton(z, y, w)
    for i, f in enumerate(FEATURES):
        assert coefs[f] == pytest.approx(theta[i], abs=2e-3), f
    ranked = sorted(coefs, key=lambda f: -abs(coefs[f]))
    assert ranked[0] == "age_at_admit"


def test_fits_read_stored_scales_and_weights(spark):
    stored = {}

    def store(df, name):
        stored[name] = spark.createDataFrame(df.collect(), df.schema)
        return stored[name]

    models = RiskModels(_features(spark), store=store)
    assert models.stats is stored["risk_scales"] and models.weights is stored["risk_weights"]
    assert models.stats.count() == 6 * len(FEATURES) and models.weights.count() == 6 * 2


def test_single_class_training_data_fails_clearly(spark):
    df = _features(spark, signal=False).withColumn("label", F.lit(0.0))
    with pytest.raises(ValueError, match="both labels"):
        RiskModels(df, Settings()).probabilities("logistic_regression")


def test_feature_vector_order_and_gender(spark):
    mart = spark.createDataFrame(
        [("e1", "p1", 70, "F", 2.5, 1, 0, 3, True, False, False, False, False, True, True),
         ("e2", "p2", None, "f", 1.0, 0, 2, 0, False, False, False, False, False, False, False),
         ("e3", "p3", 40, None, 1.0, 0, 0, 0, False, False, False, False, False, False, False)],
        "encounter_id string, patient_id string, age_at_admit bigint, gender string, length_of_stay_days double, "
        "prior_inpatient_365d bigint, ed_visits_180d bigint, active_medications_at_admit bigint, has_diabetes boolean, "
        "has_hypertension boolean, has_heart_failure boolean, has_coronary_heart_disease boolean, "
        "has_chronic_kidney_disease boolean, has_copd boolean, readmitted_30d boolean",
    )
    got = {r.encounter_id: (r.features, r.label) for r in risk_features(mart).collect()}
    assert got["e1"] == ([70.0, 1.0, 2.5, 1.0, 0.0, 3.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0], 1.0)
    assert got["e2"][0][:2] == [None, 0.0]
    assert got["e3"][0][1] is None


def test_content_fingerprint_ignores_order_and_sees_changes(spark):
    from carespark.plans.risk import content_fingerprint

    df = _features(spark, n_patients=20)
    key = content_fingerprint(df, "p")
    assert content_fingerprint(df.repartition(7).orderBy(F.rand(3)), "p") == key
    assert content_fingerprint(df, "other parameters") != key
    flipped = df.withColumn("label", F.when(F.col("encounter_id") == "s0-0", 1.0 - F.col("label")).otherwise(F.col("label")))
    assert content_fingerprint(flipped, "p") != key
    assert content_fingerprint(df.unionByName(df.limit(1)), "p") != key
