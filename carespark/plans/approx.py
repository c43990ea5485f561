"""Cheap estimates of yearly distinct counts and quantiles.

Sketch aggregates (HyperLogLog++ and Greenwald-Khanna quantile summaries)
merge partial results from every partition, so they need one pass and no
per-group sort regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# yearly estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000, far inside 1%.
QUANTILE_ACCURACY = 10_000


def approx_active_patients_by_year(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy(F.year("started_at").cast("int").alias("measurement_year")).agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_hba1c_quantiles(observations: DataFrame, code: str = "4548-4") -> DataFrame:
    values = observations.where((F.col("loinc_code") == code) & F.col("value_numeric").isNotNull())
    q = F.percentile_approx("value_numeric", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        values.groupBy(F.year("observed_at").cast("int").alias("measurement_year"))
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("measurement_year", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_length_of_stay_quantiles(stays: DataFrame) -> DataFrame:
    values = stays.where(F.col("length_of_stay_days").isNotNull())
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        values.groupBy(F.year("discharged_at").cast("int").alias("discharge_year"))
        .agg(F.count(F.lit(1)).alias("n_stays"), q.alias("_q"))
        .select(
            "discharge_year",
            "n_stays",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
