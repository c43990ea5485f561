"""Yearly clinical quality measures.

Five measures, each a numerator and denominator per measurement year:
unplanned 30-day readmission, emergency visits per 1,000 active patients,
HbA1c poor control (> 9.0 or missing) and control (< 8.0) in the diabetes
cohort, and blood pressure control (< 140/90) in the hypertension cohort.
All aggregates are grouped and combinable, so Spark pre-aggregates on the
map side and a patient with a very large history never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.functions.rounding import round_half_away

MEASURE_IDS = (
    "readmission_30d_unplanned",
    "ed_visits_per_1000_patients",
    "hba1c_poor_control_gt9",
    "hba1c_control_lt8",
    "bp_control_lt140_90",
)
MEASURE_COLUMNS = ["measure_id", "measurement_year", "numerator", "denominator", "rate", "rate_unit"]
COUNT_COLUMNS = ["measurement_year", "numerator", "denominator"]


def _year(c: str) -> Column:
    return F.year(c).cast("int")


def measurement_years(
    encounters: DataFrame, settings: Settings = DEFAULT, encounter_ends: DataFrame | None = None
) -> DataFrame:
    """Encounter start years from the first measurement year to the year before the data end."""
    ends = encounters if encounter_ends is None else encounter_ends
    last = ends.agg((F.year(F.max("ended_at")) - 1).alias("_last_year"))
    return (
        encounters.select(_year("started_at").alias("measurement_year"))
        .distinct()
        .crossJoin(F.broadcast(last))
        .where(F.col("measurement_year").between(F.lit(settings.first_measurement_year), F.col("_last_year")))
        .select("measurement_year")
    )


def active_patients(encounters: DataFrame) -> DataFrame:
    """Distinct (start year, patient) pairs over every encounter class."""
    return encounters.select(_year("started_at").alias("measurement_year"), "patient_id").distinct()


def patient_year_age(active: DataFrame, patients: DataFrame) -> DataFrame:
    """Active patient-years of known patients alive past the year's end, with age."""
    return (
        active.join(patients.select("patient_id", "birth_date", "death_date"), "patient_id", "inner")
        .where(F.col("death_date").isNull() | (F.year("death_date") > F.col("measurement_year")))
        .select(
            "measurement_year",
            "patient_id",
            (F.col("measurement_year") - F.year("birth_date")).cast("long").alias("age_end_of_year"),
        )
    )


def condition_cohort(
    ages: DataFrame, onsets: DataFrame, group: str, min_age: int, max_age: int
) -> DataFrame:
    """Patient-years in an age band whose condition began in or before the year."""
    onset = onsets.where(F.col("condition_group") == group).select(
        "patient_id", F.year("first_onset_date").alias("_onset_year")
    )
    return (
        ages.where(F.col("age_end_of_year").between(min_age, max_age))
        .join(onset, "patient_id", "inner")
        .where(F.col("_onset_year") <= F.col("measurement_year"))
        .select("measurement_year", "patient_id")
    )


def diabetes_cohort(ages: DataFrame, onsets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return condition_cohort(ages, onsets, "diabetes", settings.diabetes_min_age, settings.diabetes_max_age)


def hypertension_cohort(ages: DataFrame, onsets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return condition_cohort(
        ages, onsets, "hypertension", settings.hypertension_min_age, settings.hypertension_max_age
    )


def latest_hba1c(observations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest non-NULL HbA1c per patient and year; the higher value wins a tie."""
    reading = F.when(
        F.col("value_numeric").isNotNull(), F.struct("observed_at", "value_numeric")
    )
    return (
        observations.where(F.col("loinc_code") == settings.hba1c_code)
        .groupBy("patient_id", _year("observed_at").alias("measurement_year"))
        .agg(F.max(reading).alias("_latest"))
        .select("patient_id", "measurement_year", F.col("_latest.value_numeric").alias("a1c"))
    )


def bp_readings(observations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Systolic and diastolic taken at the same patient and instant, as one reading."""
    code = F.col("loinc_code")
    return (
        observations.where(code.isin(settings.systolic_code, settings.diastolic_code))
        .groupBy("patient_id", "observed_at")
        .agg(
            F.max(F.when(code == settings.systolic_code, F.col("value_numeric"))).alias("systolic"),
            F.max(F.when(code == settings.diastolic_code, F.col("value_numeric"))).alias("diastolic"),
        )
    )


def latest_bp(readings: DataFrame) -> DataFrame:
    """Latest complete reading per patient and year; incomplete readings are dropped first."""
    return (
        readings.where(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull())
        .groupBy("patient_id", _year("observed_at").alias("measurement_year"))
        .agg(F.max(F.struct("observed_at", "systolic", "diastolic")).alias("_latest"))
        .select(
            "patient_id",
            "measurement_year",
            F.col("_latest.systolic").alias("systolic"),
            F.col("_latest.diastolic").alias("diastolic"),
        )
    )


def readmission_30d_unplanned(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy(F.col("discharge_year").cast("int").alias("measurement_year"))
        .agg(
            F.count_if(F.col("readmitted_30d")).alias("numerator"),
            F.count(F.lit(1)).alias("denominator"),
        )
        .select(*COUNT_COLUMNS)
    )


def ed_visits_per_1000_patients(encounters: DataFrame, years: DataFrame) -> DataFrame:
    """Emergency encounters over active patients, per measurement year.

    One pass: emergency counts per (year, patient) pair, then per year the
    sum of those counts (numerator) and the number of pairs (denominator,
    a NULL patient being one pair).
    """
    per_pair = encounters.groupBy(_year("started_at").alias("measurement_year"), "patient_id").agg(
        F.count_if(F.col("encounter_class") == "emergency").alias("_visits")
    )
    per_year = per_pair.groupBy("measurement_year").agg(
        F.sum("_visits").cast("long").alias("numerator"), F.count(F.lit(1)).alias("denominator")
    )
    return (
        years.join(per_year, "measurement_year", "left")
        .select(
            "measurement_year",
            F.coalesce("numerator", F.lit(0)).cast("long").alias("numerator"),
            F.coalesce("denominator", F.lit(0)).cast("long").alias("denominator"),
        )
    )


def hba1c_counts(cohort: DataFrame, a1c: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Denominator, poor-control and control counts per year in one aggregate."""
    value = F.col("a1c")
    return (
        cohort.join(a1c, ["patient_id", "measurement_year"], "left")
        .groupBy("measurement_year")
        .agg(
            F.count(F.lit(1)).alias("denominator"),
            F.count_if(value.isNull() | (value > settings.hba1c_poor_above)).alias("poor"),
            F.count_if(value < settings.hba1c_controlled_below).alias("controlled"),
        )
    )


def hba1c_poor_control_gt9(cohort: DataFrame, a1c: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return hba1c_counts(cohort, a1c, settings).select(
        "measurement_year", F.col("poor").alias("numerator"), "denominator"
    )


def hba1c_control_lt8(cohort: DataFrame, a1c: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return hba1c_counts(cohort, a1c, settings).select(
        "measurement_year", F.col("controlled").alias("numerator"), "denominator"
    )


def bp_control_lt140_90(cohort: DataFrame, bp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    controlled = (F.col("systolic") < settings.systolic_below) & (F.col("diastolic") < settings.diastolic_below)
    return (
        cohort.join(bp, ["patient_id", "measurement_year"], "left")
        .groupBy("measurement_year")
        .agg(F.count_if(controlled).alias("numerator"), F.count(F.lit(1)).alias("denominator"))
        .select(*COUNT_COLUMNS)
    )


def rate(numerator: Column, denominator: Column, unit: Column) -> Column:
    """Rounded rate: per 1,000 to one decimal, proportions to four; NULL for a zero denominator."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(denominator == 0, F.lit(None).cast("double"))
        .when(unit == "per_1000", round_half_away(F.lit(1000.0) * num / den, 1))
        .otherwise(round_half_away(num / den, 4))
    )


def publish_measures(
    years: DataFrame,
    readmission: DataFrame,
    ed: DataFrame,
    a1c_counts: DataFrame,
    bp: DataFrame,
) -> DataFrame:
    """Stack the five measures, keep measurement years, and add rounded rates."""

    def tag(df: DataFrame, measure: str, unit: str, numerator: str = "numerator") -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure_id"),
            F.col("measurement_year").cast("int").alias("measurement_year"),
            F.col(numerator).cast("long").alias("numerator"),
            F.col("denominator").cast("long").alias("denominator"),
            F.lit(unit).alias("rate_unit"),
        )

    stacked = (
        tag(readmission, "readmission_30d_unplanned", "proportion")
        .unionByName(tag(ed, "ed_visits_per_1000_patients", "per_1000"))
        .unionByName(tag(a1c_counts, "hba1c_poor_control_gt9", "proportion", "poor"))
        .unionByName(tag(a1c_counts, "hba1c_control_lt8", "proportion", "controlled"))
        .unionByName(tag(bp, "bp_control_lt140_90", "proportion"))
    )
    return (
        # One row per calendar year at most, so the broadcast side is bounded.
        stacked.join(F.broadcast(years), "measurement_year", "left_semi")
        .withColumn("rate", rate(F.col("numerator"), F.col("denominator"), F.col("rate_unit")))
        .select(*MEASURE_COLUMNS)
    )
