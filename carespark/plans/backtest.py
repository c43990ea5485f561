"""A stored readmission model, and a test of it year by year on outcomes that were still unknown when it was fitted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.plans.metrics import roc_auc, top_decile_capture
from carespark.plans.risk import FEATURES, complete_rows, logistic_estimator, risk_features

MODEL_SCHEMA = "intercept double, coefficients array<double>, features array<string>"


@dataclass(frozen=True)
class ReadmissionModel:
    """A logistic model over plain feature values; standardization is part of its coefficients."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...]

    def probability(self, features: Column) -> Column:
        """The probability for an array of feature values; NULL when one is NULL."""
        logit = F.lit(self.intercept)
        for i, coefficient in enumerate(self.coefficients):
            logit = logit + F.lit(coefficient) * features[i]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))

    def frame(self, spark: SparkSession) -> DataFrame:
        """The model as one row, to be stored as a table."""
        return spark.createDataFrame([(self.intercept, list(self.coefficients), list(self.features))], MODEL_SCHEMA)

    @classmethod
    def read(cls, stored: DataFrame) -> ReadmissionModel:
        row = stored.first()
        return cls(row["intercept"], tuple(row["coefficients"]), tuple(row["features"]))


def fit_readmission_model(rows: DataFrame, names: tuple[str, ...] = FEATURES, balanced: bool = True) -> ReadmissionModel | None:
    """Fit the L2-penalized logistic model on (features, label) rows; ``None`` unless both labels occur.

    Features are standardized and, when ``balanced``, classes weighted by
    statistics of these rows alone, which come from a single aggregate.
    """
    x = [F.col("features")[i] for i in range(len(names))]
    columns = [F.struct(F.avg(v).alias("mean"), F.stddev_pop(v).alias("scale"), (F.min(v) == F.max(v)).alias("constant")) for v in x]
    positive = F.count_if(F.col("label") == 1.0)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), positive.alias("positive"), F.array(*columns).alias("x")).first()
    n, positives = stats["n"], stats["positive"]
    if positives in (0, n):
        return None
    means = [s["mean"] for s in stats["x"]]
    scales = [1.0 if s["constant"] else s["scale"] for s in stats["x"]]
    weights = (n / (2.0 * positives), n / (2.0 * (n - positives))) if balanced else (1.0, 1.0)
    train = rows.select(
        array_to_vector(F.array(*[(v - m) / s for v, m, s in zip(x, means, scales)])).alias("z"),
        "label",
        F.when(F.col("label") == 1.0, weights[0]).otherwise(weights[1]).alias("w"),
    ).cache()
    try:
        fitted = logistic_estimator(float(n)).fit(train)
    finally:
        train.unpersist()
    coefficients = [float(c) / s for c, s in zip(fitted.coefficients, scales)]
    intercept = float(fitted.intercept) - sum(c * m for c, m in zip(coefficients, means))
    return ReadmissionModel(intercept, tuple(coefficients), names)


def risk_model_backtest(mart: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How well a model fitted before each year ranks that year's stays.

    For a year, the model learns from the stays whose whole follow-up ended
    before it, so nothing later has any effect, and scores the stays
    discharged in it.  Years without stays, and those before which only one
    outcome is known, are left out.  ``mart`` is the stored readmission mart.
    """
    follow_up_end = F.col("discharged_at") + F.expr(f"INTERVAL {int(settings.readmission_window_days)} DAYS")
    extra = {"_year": F.col("discharge_year").cast("int"), "_known": F.year(follow_up_end) + 1}
    rows = complete_rows(risk_features(mart.withColumns(extra), keep=tuple(extra)))
    years = sorted(r["_year"] for r in rows.select("_year").distinct().collect())  # calendar years
    scored = None
    sizes = []
    for year in years:
        train = rows.where(F.col("_known") <= year)
        model = fit_readmission_model(train)
        if model is None:
            continue
        sizes.append((year, train.count()))
        scores = rows.where(F.col("_year") == year).select(
            F.lit(year).alias("model"), "encounter_id", "label", model.probability(F.col("features")).alias("score")
        )
        scored = scores if scored is None else scored.unionByName(scores)
    schema = "test_year int, train_stays bigint"
    if scored is None:
        return mart.sparkSession.createDataFrame([], f"{schema}, test_stays bigint, test_readmissions bigint, roc_auc double, top_decile_capture double")
    tested = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_stays"), F.count_if(F.col("label") == 1.0).alias("test_readmissions")
    )
    result = tested.join(roc_auc(scored), "model", "left").join(top_decile_capture(scored, settings.top_fraction_denominator), "model", "left")
    trained = mart.sparkSession.createDataFrame(sizes, schema)
    return trained.join(result.withColumnRenamed("model", "test_year"), "test_year")
