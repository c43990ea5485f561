"""Hospital episodes: a patient's overlapping or adjoining inpatient stays as one, so transfers aren't readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import DAY_MICROS, DEFAULT, Settings
from carespark.operators.intervals import with_run_start
from carespark.operators.temporal import attach_next_event
from carespark.plans.stays import unplanned_acute


def hospital_episodes(stays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per episode, with its stays, their cost, and whether an unplanned readmission followed.

    Stays count once per encounter, planned and long ones too; those without
    a patient or discharge, or discharged before admission, are left out.  A
    stay that begins at another's discharge instant is a transfer.  An
    episode is readmitted when an unplanned acute stay of the patient begins
    after its end and within the readmission window.
    """
    width = settings.time_bucket_days * DAY_MICROS
    valid = stays.where("patient_id IS NOT NULL AND discharged_at >= admitted_at").dropDuplicates(["encounter_id"])
    episodes = (
        with_run_start(valid, ["patient_id"], "admitted_at", "discharged_at", "_episode", width)
        .groupBy("patient_id", "_episode")
        .agg(
            F.max("discharged_at").alias("discharged_at"),
            F.count(F.lit(1)).alias("stays"),
            F.sum("total_claim_cost").alias("total_claim_cost"),
            F.bool_or("is_planned").alias("has_planned_stay"),
        )
        .withColumnRenamed("_episode", "admitted_at")
    )
    readmissions = unplanned_acute(valid).select("patient_id", "admitted_at")
    followed = attach_next_event(episodes, readmissions, ["patient_id"], "discharged_at", "admitted_at", "_next", width)
    window = F.expr(f"INTERVAL {24 * int(settings.readmission_window_days)} HOURS")
    readmitted = F.coalesce(F.col("_next") <= F.col("discharged_at") + window, F.lit(False))
    return followed.select(
        "patient_id", "admitted_at", "discharged_at", "stays", "total_claim_cost", "has_planned_stay", readmitted.alias("readmitted_30d")
    )
