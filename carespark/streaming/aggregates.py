"""Stateful streaming aggregates: yearly emergency counts and latest blood pressure.

* Emergency visits and active patients per start year come from two
  streaming aggregations in Spark's own state store: a count per year, and a
  de-duplication of (year, patient) followed by a count.  Each result is at
  most one row per calendar year and is replaced whole on every trigger.
* The latest complete blood pressure reading per patient and year comes from a
  streaming aggregation that joins the halves of each reading, which may
  arrive apart and late.  Every trigger logs the readings that it completed
  or raised; the table takes the latest one of each patient and year, so a
  late earlier reading never replaces a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.plans.staging import ENCOUNTERS, OBSERVATIONS, stage
from carespark.streaming.feeds import (
    ENCOUNTER_COLUMNS,
    OBSERVATION_COLUMNS,
    read_feed,
    run_available,
    write_batch,
)


def _replace_file(batch: DataFrame, path: str) -> None:
    """Write a small complete result (one row per year) over its previous version."""
    batch.coalesce(1).write.mode("overwrite").parquet(path)


def run_ed_visit_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the per-year emergency visit and active patient counts from new files."""
    typed = stage(read_feed(spark, landing_dir, ENCOUNTER_COLUMNS, files_per_batch), ENCOUNTERS)
    year = F.year("started_at").cast("int").alias("measurement_year")
    visits = typed.groupBy(year).agg(
        F.count_if(F.col("encounter_class") == "emergency").cast("long").alias("ed_visits")
    )
    active = (
        typed.select(year, "patient_id")
        .dropDuplicates(["measurement_year", "patient_id"])
        .groupBy("measurement_year")
        .agg(F.count(F.lit(1)).alias("active_patients"))
    )
    run_available(
        visits.writeStream.outputMode("complete").foreachBatch(
            lambda b, _: _replace_file(b, f"{output_dir}/ed_visits")
        ),
        f"{checkpoint_dir}/ed_visits",
    )
    run_available(
        active.writeStream.outputMode("complete").foreachBatch(
            lambda b, _: _replace_file(b, f"{output_dir}/active_patients")
        ),
        f"{checkpoint_dir}/active_patients",
    )


def ed_visit_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    visits = spark.read.parquet(f"{output_dir}/ed_visits")
    active = spark.read.parquet(f"{output_dir}/active_patients")
    return visits.join(active, "measurement_year", "full").select(
        "measurement_year",
        F.coalesce("ed_visits", F.lit(0)).cast("long").alias("ed_visits"),
        F.coalesce("active_patients", F.lit(0)).cast("long").alias("active_patients"),
    )


BP_OUTPUT_SCHEMA = (
    "patient_id string, measurement_year int, observed_at timestamp_ntz, systolic double, diastolic double"
)


def run_latest_bp(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    files_per_batch: int | None = None,
) -> None:
    """Keep the latest complete reading per patient and year as observation files land.

    Each trigger appends the complete readings that changed to ``log_dir``
    (idempotently per batch); :func:`latest_bp_table` resolves the log to one
    row per key.
    """
    typed = stage(read_feed(spark, landing_dir, OBSERVATION_COLUMNS, files_per_batch), OBSERVATIONS)
    code = F.col("loinc_code")
    value = F.when(~F.isnan("value_numeric"), F.col("value_numeric"))
    readings = (
        typed.where(code.isin(settings.systolic_code, settings.diastolic_code))
        .groupBy("patient_id", F.year("observed_at").cast("int").alias("measurement_year"), "observed_at")
        .agg(
            F.max(F.when(code == settings.systolic_code, value)).alias("systolic"),
            F.max(F.when(code == settings.diastolic_code, value)).alias("diastolic"),
        )
    )
    updates = readings.where("systolic IS NOT NULL AND diastolic IS NOT NULL")
    run_available(
        updates.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, log_dir, i)),
        checkpoint_dir,
    )


def latest_bp_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The keyed table: per (patient, year) the newest reading in the update log.

    A reading that is logged again has only raised a half, so the maximum of
    (instant, systolic, diastolic) is the current value regardless of batch order.
    """
    log = spark.read.schema(BP_OUTPUT_SCHEMA).parquet(log_dir)
    return (
        log.groupBy("patient_id", "measurement_year")
        .agg(F.max(F.struct("observed_at", "systolic", "diastolic")).alias("_r"))
        .select("patient_id", "measurement_year", F.col("_r.systolic").alias("systolic"), F.col("_r.diastolic").alias("diastolic"))
    )
