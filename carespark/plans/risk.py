"""Readmission risk models with patient-grouped cross-validation.

The modelling table is the readmission mart: one row per index stay with
twelve features, a label and the patient as group.  Folds keep every patient
in exactly one fold and spread readmissions evenly; each fold's logistic
model is standardized and class-weighted on its own training rows.  Model
fitting is distributed (MLlib's L-BFGS for the logistic model,
:mod:`carespark.plans.boosting` for the trees); only coefficients, sums by
bin, trees and metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.functions.rounding import round_half_away
from carespark.operators.ranking import row_numbers
from carespark.plans.boosting import BoostingParams, fit_boosted_trees

FEATURES = (
    "age_at_admit",
    "is_female",
    "length_of_stay_days",
    "prior_inpatient_365d",
    "ed_visits_180d",
    "active_medications_at_admit",
    "has_diabetes",
    "has_hypertension",
    "has_heart_failure",
    "has_coronary_heart_disease",
    "has_chronic_kidney_disease",
    "has_copd",
)
MODELS = ("logistic_regression", "gradient_boosting")


def risk_features(mart: DataFrame, features: tuple[str, ...] = FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """(encounter_id, patient_id, features array<double>, label) per mart row, and the columns in ``keep``."""
    female = F.when(F.col("gender").isNull(), F.lit(None).cast("double")).otherwise(
        F.when(F.col("gender") == "F", F.lit(1.0)).otherwise(F.lit(0.0))
    )
    value = {f: F.col(f).cast("double") for f in features}
    if "is_female" in value:
        value["is_female"] = female
    return mart.select(
        "encounter_id",
        "patient_id",
        F.array(*[value[f] for f in features]).alias("features"),
        F.when(F.col("readmitted_30d"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        *keep,
    )


def risk_cohort_summary(features: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    readmissions = F.count_if(F.col("label") == 1.0)
    return features.agg(
        n.alias("index_stays"),
        F.count_distinct("patient_id").alias("patients"),
        readmissions.alias("readmissions"),
        F.when(n > 0, round_half_away(readmissions / n, 4)).alias("base_rate"),
    )


def stratified_group_folds(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Assign each patient to one of k folds, balancing readmissions.

    Patients are ordered by readmissions (descending), stays (descending)
    and a seeded hash of the id, then dealt round-robin.  Each fold's
    readmission count then differs from the mean by at most the largest
    count of one patient.  The ordering uses range-partitioned row numbers,
    not a global single-task window.
    """
    per_patient = features.groupBy("patient_id").agg(
        F.count_if(F.col("label") == 1.0).alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    seeded = F.md5(F.concat(F.lit(f"{settings.seed}:"), F.col("patient_id")))
    ranked = row_numbers(
        per_patient.withColumn("_g", F.lit(0)).withColumn("_h", seeded),
        ["_g"],
        [F.col("_pos").desc(), F.col("_n").desc(), F.col("_h").asc(), F.col("patient_id").asc()],
        "_rank",
    )
    folds = ranked.select("patient_id", ((F.col("_rank") - 1) % settings.folds).cast("int").alias("fold"))
    return features.join(folds, "patient_id", "left").select("encounter_id", "patient_id", "label", "fold")


def with_folds(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    folds = stratified_group_folds(features, settings).select("patient_id", "fold").distinct()
    return features.join(folds, "patient_id", "left")


def content_fingerprint(features: DataFrame, *parameters: object) -> str:
    """A short key for the modelling table's content and the model parameters.

    Two order-independent sums of per-row hashes plus the row count, so the
    same rows give the same key however they are partitioned; used to reuse
    stored out-of-fold scores when nothing they depend on has changed.
    """
    row = F.struct("encounter_id", "patient_id", "features", "label")
    stats = features.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64(row), F.lit(2_147_483_647))).alias("a"),
        F.sum(F.pmod(F.hash(row), F.lit(2_147_483_629))).alias("b"),
    ).first()
    text = f"{stats['n']}-{stats['a']}-{stats['b']}-{parameters!r}"
    digest = features.sparkSession.range(1).select(F.sha2(F.lit(text), 256).alias("d")).first()["d"]
    return digest[:24]


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows whose features are all non-NULL."""
    return features.where(F.forall("features", lambda x: x.isNotNull()))


def standardize_features(
    folded: DataFrame, settings: Settings = DEFAULT, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Mean and population standard deviation of each feature on each fold's training rows.

    One aggregation pass gives per-fold count, shifted sums, sums of squares,
    minimum and maximum; each fold's training statistics are the totals less
    that fold's own.  Values are shifted by the overall mean first, which
    keeps the subtraction of squares accurate.  A feature that is constant on
    the training rows gets scale 1.
    """
    rows = complete_rows(folded)
    k = len(features)
    centre = rows.agg(*[F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(k)])
    shifted = rows.crossJoin(F.broadcast(centre))
    x = [F.col("features")[i] - F.col(f"c{i}") for i in range(k)]
    per_fold = shifted.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(k)],
        *[F.sum(x[i] * x[i]).alias(f"q{i}") for i in range(k)],
        *[F.min(F.col("features")[i]).alias(f"lo{i}") for i in range(k)],
        *[F.max(F.col("features")[i]).alias(f"hi{i}") for i in range(k)],
    )
    targets = F.explode(F.array(*[F.lit(f) for f in range(settings.folds)], F.lit(None).cast("int"))).alias(
        "target"
    )
    # Each fold's partial sums feed the training statistics of every other fold.
    contrib = per_fold.select("*", targets).where(
        F.col("target").isNull() | F.col("fold").isNull() | (F.col("fold") != F.col("target"))
    )
    train = contrib.groupBy("target").agg(
        F.sum("n").alias("n"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)],
        *[F.sum(f"q{i}").alias(f"q{i}") for i in range(k)],
        *[F.min(f"lo{i}").alias(f"lo{i}") for i in range(k)],
        *[F.max(f"hi{i}").alias(f"hi{i}") for i in range(k)],
    ).crossJoin(F.broadcast(centre))
    stats = []
    for i, name in enumerate(features):
        mean_shift = F.col(f"s{i}") / F.col("n")
        var = F.greatest(F.col(f"q{i}") / F.col("n") - mean_shift * mean_shift, F.lit(0.0))
        scale = F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(1.0)).otherwise(F.sqrt(var))
        stats.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(i).alias("position"),
                (F.col(f"c{i}") + mean_shift).alias("mean"),
                scale.alias("scale"),
            )
        )
    return (
        train.select(F.col("target").alias("fold"), F.explode(F.array(*stats)).alias("s"))
        .select(
            F.col("fold").cast("int").alias("fold"),
            "s.feature",
            "s.position",
            F.col("s.mean").cast("double").alias("mean"),
            F.col("s.scale").cast("double").alias("scale"),
        )
    )


def balanced_class_weights(folded: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per fold and label present in its training rows: n_train / (2 x class rows)."""
    rows = complete_rows(folded)
    per = rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("c"))
    targets = F.explode(F.array(*[F.lit(f) for f in range(settings.folds)], F.lit(None).cast("int"))).alias(
        "target"
    )
    contrib = per.select("*", targets).where(
        F.col("target").isNull() | F.col("fold").isNull() | (F.col("fold") != F.col("target"))
    )
    by_label = contrib.groupBy("target", "label").agg(F.sum("c").alias("class_rows"))
    totals = by_label.groupBy(F.col("target").alias("_target")).agg(F.sum("class_rows").alias("n_train"))
    return (
        by_label.join(totals, F.col("target").eqNullSafe(F.col("_target")))
        .select(
            F.col("target").cast("int").alias("fold"),
            "label",
            F.col("n_train").cast("long").alias("n_train"),
            F.col("class_rows").cast("long").alias("class_rows"),
            (F.col("n_train") / (F.lit(2.0) * F.col("class_rows"))).alias("weight"),
        )
        .where(F.col("class_rows") > 0)
    )


def _prepared(rows: DataFrame, stats: DataFrame, weights: DataFrame, fold: int | None, n: int) -> DataFrame:
    """Rows with standardized vector ``z`` and weight ``w`` for one fold."""
    fold_match = F.col("fold").isNull() if fold is None else F.col("fold") == fold
    s = stats.where(fold_match).orderBy("position").collect()
    w = {r["label"]: r["weight"] for r in weights.where(fold_match).collect()}
    if len(s) != n:
        raise ValueError("no training rows for the requested fold")
    z = F.array(*[(F.col("features")[i] - F.lit(r["mean"])) / F.lit(r["scale"]) for i, r in enumerate(s)])
    weight = F.lit(None).cast("double")
    for label, value in w.items():
        weight = F.when(F.col("label") == label, F.lit(float(value))).otherwise(weight)
    return rows.select(
        "*",
        array_to_vector(z).alias("z"),
        weight.alias("w"),
    )


def _check_two_classes(weights: DataFrame, fold: int | None) -> None:
    fold_match = F.col("fold").isNull() if fold is None else F.col("fold") == fold
    labels = {r["label"] for r in weights.where(fold_match).select("label").collect()}
    if labels != {0.0, 1.0}:
        where = "all rows" if fold is None else f"the training rows of fold {fold}"
        raise ValueError(f"risk model needs both labels among {where}; found {sorted(labels)}")


def logistic_estimator(total_weight: float) -> LogisticRegression:
    """L2-penalized logistic regression with penalty 0.5 |b|^2 on the summed weighted loss.

    MLlib averages the weighted loss, so C = 1 corresponds to a penalty of
    1 / (sum of weights).
    """
    return LogisticRegression(
        featuresCol="z",
        labelCol="label",
        weightCol="w",
        maxIter=1000,
        regParam=1.0 / total_weight,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
    )


def fit_logistic(train: DataFrame) -> LogisticRegressionModel:
    # The estimator keeps its own compact copy of the columns it reads.
    return logistic_estimator(float(train.agg(F.sum("w")).first()[0])).fit(train)


def _logistic_scores(fitted: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    return fitted.transform(rows).withColumn("score", vector_to_array("probability")[1])


class RiskModels:
    """Folds, fold statistics and fitted models over one modelling table."""

    def __init__(
        self,
        features: DataFrame,
        settings: Settings = DEFAULT,
        boosting: BoostingParams = BoostingParams(),
        feature_names: tuple[str, ...] = FEATURES,
        store: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        """``store`` writes a DataFrame and returns it read back; the folded
        table, its scales and its class weights are stored once so the many
        fits do not recompute them."""
        self.settings = settings
        self.boosting = boosting
        self.feature_names = feature_names
        folded = with_folds(features, settings)
        self.folded = store(folded, "risk_folds") if store else folded
        self.rows = complete_rows(self.folded)
        stats = standardize_features(self.folded, settings, feature_names)
        weights = balanced_class_weights(self.folded, settings)
        self.stats = store(stats, "risk_scales") if store else stats
        self.weights = store(weights, "risk_weights") if store else weights

    def fold_data(self, fold: int | None) -> tuple[DataFrame, DataFrame]:
        _check_two_classes(self.weights, fold)
        prepared = _prepared(self.rows, self.stats, self.weights, fold, len(self.feature_names))
        if fold is None:
            return prepared, prepared
        train = prepared.where((F.col("fold") != fold) | F.col("fold").isNull())
        return train, prepared.where(F.col("fold") == fold)

    def boosted_scores(self, fits: Sequence[int | None]) -> DataFrame:
        """The rows with ``score``, each by the fit that leaves out its fold, or by that of all rows."""
        for fold in fits:
            _check_two_classes(self.weights, fold)
        weights = {(r["fold"], r["label"]): r["weight"] for r in self.weights.collect()}
        fitted = fit_boosted_trees(self.rows, weights, fits, self.boosting)
        if None in fits:
            return self.rows.withColumn("score", fitted.probability(F.col("features"), F.lit(None).cast("int")))
        return self.rows.where(F.col("fold").isNotNull()).withColumn("score", fitted.probability(F.col("features"), F.col("fold")))

    def probabilities(self, model: str) -> DataFrame:
        """Probability of every complete row from a fit on all rows."""
        if model == "logistic_regression":
            train, test = self.fold_data(None)
            scored = _logistic_scores(fit_logistic(train), test)
        elif model == "gradient_boosting":
            scored = self.boosted_scores([None])
        else:
            raise ValueError(f"unknown model {model}")
        return scored.select("encounter_id", F.col("score").alias("probability"))

    def out_of_fold_scores(self, models: tuple[str, ...] = MODELS) -> DataFrame:
        """Each row scored once per model by a fit on the other folds only.

        The logistic fits are independent Spark jobs and run concurrently,
        with each other and with the boosted trees of all folds.
        """
        folds = range(self.settings.folds)

        def logistic(fold: int) -> DataFrame:
            train, test = self.fold_data(fold)
            return _logistic_scores(fit_logistic(train), test)

        with ThreadPoolExecutor(max_workers=len(folds) + 1) as pool:
            running = []
            for model in models:
                if model == "logistic_regression":
                    running += [(model, pool.submit(logistic, fold)) for fold in folds]
                elif model == "gradient_boosting":
                    running.append((model, pool.submit(self.boosted_scores, folds)))
                else:
                    raise ValueError(f"unknown model {model}")
            parts = [
                scored.result().select(
                    "encounter_id",
                    "patient_id",
                    F.lit(model).alias("model"),
                    F.col("fold").cast("int").alias("fold"),
                    "label",
                    F.col("score").cast("double").alias("score"),
                )
                for model, scored in running
            ]
        return reduce(DataFrame.unionByName, parts)

    def logistic_coefficients(self) -> DataFrame:
        """Standardized coefficients of the full logistic fit, largest magnitude first."""
        train, _ = self.fold_data(None)
        fitted = fit_logistic(train)
        coefs = sorted(
            zip(self.feature_names, (float(c) for c in fitted.coefficients.toArray())),
            key=lambda fc: (-abs(fc[1]), fc[0]),
        )
        df = self.rows.sparkSession.createDataFrame(
            [(name, c, rank) for rank, (name, c) in enumerate(coefs, start=1)],
            "feature string, coefficient double, rank int",
        )
        return df.select("feature", round_half_away(F.col("coefficient"), 4).alias("coefficient"), "rank")
