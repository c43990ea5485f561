"""The outreach worklist: patients who missed a target in the last measurement year, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.functions.calendar import epoch_micros

NO_READING, OUT_OF_RANGE = "no_reading", "out_of_range"


def _gaps(cohort: DataFrame, readings: DataFrame, measure_id: str, value: Column, in_range: Column) -> DataFrame:
    """(patient_id, measurement_year, measure_id, reason) of cohort members without a reading in range."""
    return (
        cohort.distinct()
        .join(readings, ["patient_id", "measurement_year"], "left")
        .where(value.isNull() | ~in_range)
        .select(
            "patient_id",
            F.col("measurement_year").cast("int").alias("measurement_year"),
            F.lit(measure_id).alias("measure_id"),
            F.when(value.isNull(), NO_READING).otherwise(OUT_OF_RANGE).alias("reason"),
        )
    )


def yearly_gaps(diabetes: DataFrame, a1c: DataFrame, hypertension: DataFrame, bp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every cohort year in which a patient missed the HbA1c or the blood pressure target."""
    controlled = (F.col("systolic") < settings.systolic_below) & (F.col("diastolic") < settings.diastolic_below)
    return _gaps(diabetes, a1c, "hba1c_poor_control_gt9", F.col("a1c"), F.col("a1c") <= settings.hba1c_poor_above).unionByName(
        _gaps(hypertension, bp, "bp_control_lt140_90", F.col("systolic") + F.col("diastolic"), controlled)
    )


def latest_provider(encounters: DataFrame) -> DataFrame:
    """(patient_id, provider_id) of each patient's latest encounter; the smallest encounter id wins a tie."""
    latest = F.min(F.struct((-epoch_micros("started_at")).alias("t"), "encounter_id", "provider_id"))
    seen = encounters.where("patient_id IS NOT NULL AND started_at IS NOT NULL")
    return seen.groupBy("patient_id").agg(latest.alias("_latest")).select("patient_id", "_latest.provider_id")


def care_gap_worklist(gaps: DataFrame, years: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients with a gap in the last of ``years``, its reason, its first year, and whom to ask.

    ``open_since`` is the first year of the unbroken run of gap years that
    ends in the last year.  A year outside the cohort breaks the run.
    """
    last = years.agg(F.max("measurement_year").alias("_last"))  # one row
    ordered = Window.partitionBy("patient_id", "measure_id").orderBy("measurement_year")
    begins = F.coalesce(F.lag("measurement_year").over(ordered) < F.col("measurement_year") - 1, F.lit(True))
    runs = (
        gaps.join(F.broadcast(last), F.col("measurement_year") <= F.col("_last"))
        .withColumn("_begins", F.when(begins, F.col("measurement_year")))
        .groupBy("patient_id", "measure_id")
        .agg(
            F.max("_begins").alias("open_since"),
            F.max(F.when(F.col("measurement_year") == F.col("_last"), F.col("reason"))).alias("reason"),
        )
        .where("reason IS NOT NULL")
    )
    return runs.join(latest_provider(encounters), "patient_id", "left").select(
        "patient_id", "measure_id", "reason", "open_since", "provider_id"
    )
