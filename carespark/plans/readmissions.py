"""Index stays and the 30-day readmission mart with point-in-time features.

Every feature is computed once per distinct ``(patient_id, admission
instant)`` by a time-bucketed window operator and joined back on that key, so
repeated stay rows never multiply.  No step is a correlated subquery or a
nested-loop join over facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.config import DAY_MICROS, DEFAULT, Settings
from carespark.functions.calendar import year_difference
from carespark.operators.temporal import attach_window_sums
from carespark.plans.stays import STAY_COLUMNS, unplanned_acute
from carespark.sources.code_lists import CONDITION_GROUPS

INDEX_COLUMNS = [*STAY_COLUMNS, "next_unplanned_admitted_at", "gender", "birth_date", "death_date"]

MART_COLUMNS = [
    "encounter_id",
    "patient_id",
    "admitted_at",
    "discharged_at",
    "discharge_year",
    "encounter_description",
    "gender",
    "age_at_admit",
    "length_of_stay_days",
    "total_claim_cost",
    "prior_inpatient_365d",
    "ed_visits_180d",
    "active_medications_at_admit",
    *[f"has_{g}" for g in CONDITION_GROUPS],
    "readmitted_30d",
]


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def data_end(encounters: DataFrame) -> DataFrame:
    """One row: the latest encounter end over all classes."""
    return encounters.agg(F.max("ended_at").alias("data_end_at"))


def index_stays(
    stays_with_next: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Unplanned acute stays of known patients alive at discharge, with full follow-up.

    A stay pairs with every patients row of its patient id.  The data end is
    a one-row aggregate joined by broadcast.
    """
    people = patients.select("patient_id", "gender", "birth_date", "death_date")
    return (
        unplanned_acute(stays_with_next)
        .join(people, "patient_id", "inner")
        .crossJoin(F.broadcast(data_end(encounters)))
        .where(
            (F.col("death_date").isNull() | (F.col("death_date") > F.to_date("discharged_at")))
            & (F.col("discharged_at") + _days(settings.readmission_window_days) <= F.col("data_end_at"))
        )
        .select(*INDEX_COLUMNS)
    )


def readmitted_within(settings: Settings = DEFAULT) -> Column:
    return F.coalesce(
        F.col("next_unplanned_admitted_at")
        <= F.col("discharged_at") + _days(settings.readmission_window_days),
        F.lit(False),
    )


def readmission_flag(index: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return index.select(
        "encounter_id", "patient_id", "discharged_at", readmitted_within(settings).alias("readmitted_30d")
    )


def age_at_admit(index: DataFrame) -> DataFrame:
    return index.select(
        "encounter_id",
        "patient_id",
        year_difference("birth_date", "admitted_at").alias("age_at_admit"),
        F.year("discharged_at").cast("long").alias("discharge_year"),
    )


def with_admission_history(
    index: DataFrame,
    stays: DataFrame,
    encounters: DataFrame,
    medications: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Index rows with three counts of the patient's history at admission ``t``.

    * ``prior_inpatient_365d``: stays (every row, planned and long ones too)
      admitted in ``[t - 365 days, t)``;
    * ``ed_visits_180d``: emergency encounters started in ``[t - 180 days, t)``;
    * ``active_medications_at_admit``: medication records started at or
      before ``t`` and not stopped by ``t``; records stopping at or before
      their start never count.

    All three come from one bucketed window pass over the patient's events.
    """
    inpatient = stays.select(
        "patient_id",
        F.col("admitted_at").alias("t"),
        F.lit(1).alias("w_inpatient"),
        F.lit(0).alias("w_emergency"),
        F.lit(0).alias("w_medication"),
    )
    emergency = encounters.where(F.col("encounter_class") == "emergency").select(
        "patient_id",
        F.col("started_at").alias("t"),
        F.lit(0).alias("w_inpatient"),
        F.lit(1).alias("w_emergency"),
        F.lit(0).alias("w_medication"),
    )
    valid = medications.where(
        F.col("stopped_at").isNull() | (F.col("stopped_at") > F.col("started_at"))
    )
    starts = valid.select(
        "patient_id",
        F.col("started_at").alias("t"),
        F.lit(0).alias("w_inpatient"),
        F.lit(0).alias("w_emergency"),
        F.lit(1).alias("w_medication"),
    )
    stops = valid.where(F.col("stopped_at").isNotNull()).select(
        "patient_id",
        F.col("stopped_at").alias("t"),
        F.lit(0).alias("w_inpatient"),
        F.lit(0).alias("w_emergency"),
        F.lit(-1).alias("w_medication"),
    )
    events = inpatient.unionByName(emergency).unionByName(starts).unionByName(stops)
    return attach_window_sums(
        index,
        events,
        ["patient_id"],
        probe_time="admitted_at",
        event_time="t",
        bucket_width=settings.time_bucket_days * DAY_MICROS,
        lookbacks={
            "prior_inpatient_365d": ("w_inpatient", settings.inpatient_lookback_days * DAY_MICROS),
            "ed_visits_180d": ("w_emergency", settings.emergency_lookback_days * DAY_MICROS),
        },
        running={"active_medications_at_admit": "w_medication"},
    )


def onset_by_group(onsets: DataFrame) -> DataFrame:
    """One row per patient with a first-onset column per condition group."""
    return (
        onsets.groupBy("patient_id")
        .pivot("condition_group", list(CONDITION_GROUPS))
        .agg(F.min("first_onset_date"))
        .select("patient_id", *[F.col(g).alias(f"_onset_{g}") for g in CONDITION_GROUPS])
    )


def comorbidity_columns(onset_prefix: str = "_onset_") -> list:
    admit_date = F.to_date("admitted_at")
    return [
        F.coalesce(F.col(f"{onset_prefix}{g}") <= admit_date, F.lit(False)).alias(f"has_{g}")
        for g in CONDITION_GROUPS
    ]


def with_comorbidity_flags(index: DataFrame, onsets: DataFrame) -> DataFrame:
    """Index rows plus six never-NULL flags: group onset on or before the admission date.

    Onsets are pivoted to one row per patient (at most six dates), so the
    join adds columns without multiplying rows.
    """
    joined = index.join(onset_by_group(onsets), "patient_id", "left")
    return joined.select(*index.columns, *comorbidity_columns())


def prior_inpatient_365d(index, stays, encounters, medications, settings: Settings = DEFAULT) -> DataFrame:
    return with_admission_history(index, stays, encounters, medications, settings).select(
        "encounter_id", "patient_id", "admitted_at", "prior_inpatient_365d"
    )


def ed_visits_180d(index, stays, encounters, medications, settings: Settings = DEFAULT) -> DataFrame:
    return with_admission_history(index, stays, encounters, medications, settings).select(
        "encounter_id", "patient_id", "admitted_at", "ed_visits_180d"
    )


def active_medications_at_admit(
    index, stays, encounters, medications, settings: Settings = DEFAULT
) -> DataFrame:
    return with_admission_history(index, stays, encounters, medications, settings).select(
        "encounter_id", "patient_id", "admitted_at", "active_medications_at_admit"
    )


def comorbidity_flags(index: DataFrame, onsets: DataFrame) -> DataFrame:
    return with_comorbidity_flags(index, onsets).select(
        "encounter_id", "patient_id", *[f"has_{g}" for g in CONDITION_GROUPS]
    )


def mart_readmissions(
    index: DataFrame,
    stays: DataFrame,
    encounters: DataFrame,
    medications: DataFrame,
    onsets: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One row per index stay: outcome plus features known at admission."""
    history = with_admission_history(index, stays, encounters, medications, settings)
    out = history.join(onset_by_group(onsets), "patient_id", "left")
    derived = {
        "discharge_year": F.year("discharged_at").cast("long"),
        "age_at_admit": year_difference("birth_date", "admitted_at"),
        "readmitted_30d": readmitted_within(settings),
    }
    columns = []
    for name in MART_COLUMNS:
        if name in derived:
            columns.append(derived[name].alias(name))
        elif name.startswith("has_"):
            group = name[len("has_"):]
            columns.append(
                F.coalesce(F.col(f"_onset_{group}") <= F.to_date("admitted_at"), F.lit(False)).alias(name)
            )
        else:
            columns.append(F.col(name))
    return out.select(*columns)
