"""Inpatient stays, their next unplanned admission, and chronic-condition onsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import DAY_MICROS, DEFAULT, Settings
from carespark.functions.calendar import hour_boundaries
from carespark.operators.temporal import attach_next_event
from carespark.sources.code_lists import (
    CHRONIC_CONDITION_CODES,
    planned_procedure_code_values,
    planned_type_descriptions,
)

STAY_COLUMNS = [
    "encounter_id",
    "patient_id",
    "admitted_at",
    "discharged_at",
    "encounter_description",
    "total_claim_cost",
    "length_of_stay_days",
    "is_planned",
    "is_acute",
]


def planned_procedure_encounters(
    procedures: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Distinct encounters with at least one always-planned procedure.

    The code test is a literal ``IN`` list, which Spark pushes into the scan;
    ``distinct`` pre-aggregates on the map side before its shuffle.
    """
    codes = list(codes) if codes is not None else planned_procedure_code_values()
    return (
        procedures.where(F.col("snomed_code").isin(codes) & F.col("encounter_id").isNotNull())
        .select("encounter_id")
        .distinct()
    )


def inpatient_stays(
    encounters: DataFrame,
    procedures: DataFrame,
    settings: Settings = DEFAULT,
    planned_types: Sequence[str] | None = None,
    planned_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Inpatient encounters with length of stay, planned and acute flags.

    Length of stay counts hour boundaries crossed, divided by 24.  A stay is
    planned when its description is a planned admission type (exact text) or
    it contains an always-planned procedure; it is acute when its length is
    at most the acute limit (NULL for an open stay).
    """
    types = list(planned_types) if planned_types is not None else planned_type_descriptions()
    planned = planned_procedure_encounters(procedures, planned_codes).select(
        "encounter_id", F.lit(True).alias("_has_planned_procedure")
    )
    stays = (
        encounters.where(F.col("encounter_class") == "inpatient")
        .select(
            "encounter_id",
            "patient_id",
            F.col("started_at").alias("admitted_at"),
            F.col("ended_at").alias("discharged_at"),
            "encounter_description",
            "total_claim_cost",
        )
        .join(planned, "encounter_id", "left")
    )
    length = hour_boundaries("admitted_at", "discharged_at").cast("double") / F.lit(24.0)
    return stays.select(
        "encounter_id",
        "patient_id",
        "admitted_at",
        "discharged_at",
        "encounter_description",
        "total_claim_cost",
        length.alias("length_of_stay_days"),
        (
            F.coalesce(F.col("encounter_description").isin(types), F.lit(False))
            | F.col("_has_planned_procedure").isNotNull()
        ).alias("is_planned"),
        (length <= F.lit(float(settings.max_acute_stay_days))).alias("is_acute"),
    )


def unplanned_acute(stays: DataFrame) -> DataFrame:
    return stays.where(~F.col("is_planned") & F.col("is_acute"))


def next_unplanned_admission(stays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every stay with the patient's earliest unplanned acute admission after its discharge.

    A forward as-of join: candidates are unplanned acute admissions, probes
    are discharges, and the match is the smallest candidate time strictly
    after the probe, with no upper bound.
    """
    candidates = unplanned_acute(stays).select("patient_id", "admitted_at")
    return attach_next_event(
        stays.select(*STAY_COLUMNS),
        candidates,
        ["patient_id"],
        probe_time="discharged_at",
        event_time="admitted_at",
        output="next_unplanned_admitted_at",
        bucket_width=settings.time_bucket_days * DAY_MICROS,
    )


def chronic_condition_onset(conditions: DataFrame) -> DataFrame:
    """Earliest onset date per patient and chronic condition group.

    The code list has eleven entries, so the group is a ``CASE`` over literal
    codes rather than a join; resolution dates are ignored.
    """
    group = F.lit(None).cast("string")
    for code, name in reversed(CHRONIC_CONDITION_CODES):
        group = F.when(F.col("snomed_code") == code, F.lit(name)).otherwise(group)
    codes = [c for c, _ in CHRONIC_CONDITION_CODES]
    return (
        conditions.where(F.col("snomed_code").isin(codes))
        .groupBy("patient_id", group.alias("condition_group"))
        .agg(F.min("onset_date").alias("first_onset_date"))
    )
