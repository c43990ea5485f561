"""Incremental maintenance of stays and measures as new export rows arrive.

* :func:`merge_stays` upserts a batch of encounters into the stays table by
  encounter id and recomputes the next unplanned admission only for the
  patients the batch touched; :func:`upsert_stays` does so in a stored table
  and replaces only the partitions of these patients.
* Measures are kept as per-patient contributions (numerator and denominator
  of each measure, year and patient).  Every measure is a sum over patients,
  so a refresh recomputes the contributions of the affected patients only,
  swaps them into the contribution table, and re-aggregates; the published
  mart equals a full rebuild.  :class:`StoredMeasures` replaces only the
  affected partitions, and only the years whose measures changed.  Affected patients are those with new rows of
  any table, plus, when the data end moves, those whose stays were waiting
  for their follow-up window to close.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.plans import measures as M
from carespark.plans.model import Relations
from carespark.plans.staging import stg_encounters as type_encounters
from carespark.plans.stays import STAY_COLUMNS, inpatient_stays, next_unplanned_admission
from carespark.sources.partitioned import PartitionedTable, by_patient
from carespark.sources.warehouse import Warehouse

CONTRIBUTION_COLUMNS = ["measure_id", "measurement_year", "patient_id", "numerator", "denominator"]


def merge_stays(
    current: DataFrame | None,
    encounters: DataFrame,
    procedures: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Stays table after upserting a batch of typed encounters by encounter id.

    A re-sent encounter replaces its earlier row, also when it is no
    inpatient stay any more.  Next admissions are
    recomputed for every patient with a new or replaced stay; all other rows
    are kept as they were.
    """
    new = inpatient_stays(encounters, procedures, settings).dropDuplicates(["encounter_id"])
    if current is None:
        return next_unplanned_admission(new, settings)
    new_ids = encounters.select("encounter_id").distinct()
    replaced = current.join(new_ids, "encounter_id", "left_semi")
    touched = (
        new.select("patient_id").unionByName(replaced.select("patient_id")).where(F.col("patient_id").isNotNull())
    ).distinct()
    kept = current.join(new_ids, "encounter_id", "left_anti")
    base = kept.select(*STAY_COLUMNS).unionByName(new.select(*STAY_COLUMNS))
    to_refresh = base.join(touched, "patient_id", "left_semi").unionByName(
        new.where(F.col("patient_id").isNull()).select(*STAY_COLUMNS)
    )
    untouched = kept.join(touched, "patient_id", "left_anti")
    merged = untouched.unionByName(next_unplanned_admission(to_refresh, settings))
    return merged.select(*STAY_COLUMNS, "next_unplanned_admitted_at")


def stays_table(warehouse: Warehouse, settings: Settings = DEFAULT) -> PartitionedTable:
    return PartitionedTable(warehouse, "intermediate", "stays_by_patient", by_patient(settings.patient_parts))


def upsert_stays(table: PartitionedTable, encounters: DataFrame, procedures: DataFrame, settings: Settings = DEFAULT) -> set[int]:
    """Merge a batch of typed encounters into the stored stays; returns the partitions rewritten."""
    stored = table.read()
    touched = encounters.where("encounter_class = 'inpatient'").select("patient_id")
    if stored is not None:
        # Rows replaced by the batch may belong to other patients than their new ones.
        touched = touched.unionByName(stored.join(encounters.select("encounter_id").distinct(), "encounter_id", "left_semi").select("patient_id"))
    parts = table.parts_of(touched)
    if parts:
        table.replace(merge_stays(table.read(parts), encounters, procedures, settings), parts)
    return parts


def measure_contributions(rel: Relations) -> DataFrame:
    """Numerator and denominator of every measure per (measure, year, patient)."""
    readmit = rel.mart_readmissions.groupBy(
        F.col("discharge_year").cast("int").alias("measurement_year"), "patient_id"
    ).agg(F.count_if(F.col("readmitted_30d")).alias("numerator"), F.count(F.lit(1)).alias("denominator"))
    ed = rel.stg_encounters.groupBy(F.year("started_at").cast("int").alias("measurement_year"), "patient_id").agg(
        F.count_if(F.col("encounter_class") == "emergency").alias("numerator"), F.lit(1).cast("long").alias("denominator")
    )
    s = rel.settings
    a1c = (
        rel.diabetes_cohort.join(rel.latest_hba1c, ["patient_id", "measurement_year"], "left")
        .groupBy("measurement_year", "patient_id")
        .agg(
            F.count_if(F.col("a1c").isNull() | (F.col("a1c") > s.hba1c_poor_above)).alias("poor"),
            F.count_if(F.col("a1c") < s.hba1c_controlled_below).alias("controlled"),
            F.count(F.lit(1)).alias("denominator"),
        )
    )
    controlled = (F.col("systolic") < s.systolic_below) & (F.col("diastolic") < s.diastolic_below)
    bp = (
        rel.hypertension_cohort.join(rel.latest_bp, ["patient_id", "measurement_year"], "left")
        .groupBy("measurement_year", "patient_id")
        .agg(F.count_if(controlled).alias("numerator"), F.count(F.lit(1)).alias("denominator"))
    )

    def tag(df: DataFrame, measure: str, numerator: str = "numerator") -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure_id"),
            "measurement_year",
            "patient_id",
            F.col(numerator).cast("long").alias("numerator"),
            F.col("denominator").cast("long").alias("denominator"),
        )

    return (
        tag(readmit, "readmission_30d_unplanned")
        .unionByName(tag(ed, "ed_visits_per_1000_patients"))
        .unionByName(tag(a1c, "hba1c_poor_control_gt9", "poor"))
        .unionByName(tag(a1c, "hba1c_control_lt8", "controlled"))
        .unionByName(tag(bp, "bp_control_lt140_90"))
    )


def measures_from_contributions(
    contributions: DataFrame, data_end: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """The measures mart from per-patient contributions and the data end (one row)."""
    totals = contributions.groupBy("measure_id", "measurement_year").agg(
        F.sum("numerator").cast("long").alias("numerator"), F.sum("denominator").cast("long").alias("denominator")
    )
    years = (
        contributions.where(F.col("measure_id") == "ed_visits_per_1000_patients")
        .select("measurement_year")
        .distinct()
        .crossJoin(F.broadcast(data_end.select((F.year("data_end_at") - 1).alias("_last"))))
        .where(F.col("measurement_year").between(F.lit(settings.first_measurement_year), F.col("_last")))
        .select("measurement_year")
    )
    unit = F.when(F.col("measure_id") == "ed_visits_per_1000_patients", F.lit("per_1000")).otherwise(
        F.lit("proportion")
    )
    # One row per calendar year at most, so the broadcast side is bounded.
    return (
        totals.join(F.broadcast(years), "measurement_year", "left_semi")
        .withColumn("rate_unit", unit)
        .withColumn("rate", M.rate(F.col("numerator"), F.col("denominator"), F.col("rate_unit")))
        .select(*M.MEASURE_COLUMNS)
    )


def _patient_key(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("patient_id"))


def affected_patients(
    batch: Mapping[str, DataFrame],
    combined_encounters: DataFrame,
    old_end: DataFrame,
    new_end: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Patients (NULL included) whose contributions a batch of new raw rows can change.

    Besides every patient with a new row in any table (and the patients of
    encounters that new procedure rows point at), a later data end makes
    stays whose follow-up window closes between the old and the new end
    eligible, so their patients are affected too.
    """
    keys = [
        _patient_key(batch["encounters"], "patient"),
        _patient_key(batch["conditions"], "patient"),
        _patient_key(batch["observations"], "patient"),
        _patient_key(batch["medications"], "patient"),
        _patient_key(batch["patients"], "id"),
    ]
    for table in ("procedures", "legacy_procedures"):
        procs = batch[table]
        keys.append(_patient_key(procs, "patient"))
        keys.append(
            combined_encounters.join(procs.select(F.col("encounter").alias("id")), "id", "left_semi").select(
                F.col("patient").alias("patient_id")
            )
        )
    window = F.expr(f"INTERVAL {int(settings.readmission_window_days)} DAYS")
    ends = old_end.select(F.col("data_end_at").alias("_old")).crossJoin(
        new_end.select(F.col("data_end_at").alias("_new"))
    )
    follow_up_end = F.col("ended_at") + window
    waiting = (
        type_encounters(combined_encounters)
        .where(F.col("encounter_class") == "inpatient")
        .crossJoin(F.broadcast(ends))
        .where((follow_up_end > F.col("_old")) & (follow_up_end <= F.col("_new")))
    )
    keys.append(waiting.select("patient_id"))
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


def restrict_to_patients(raw: Mapping[str, DataFrame], patients: DataFrame) -> dict[str, DataFrame]:
    """Raw tables cut down to the rows of the given patients (NULL ids match NULL)."""
    key = patients.select(F.col("patient_id").alias("_pid"))

    def keep(df: DataFrame, column: str) -> DataFrame:
        return df.join(key, F.col(column).eqNullSafe(F.col("_pid")), "left_semi")

    encounters = keep(raw["encounters"], "patient")
    out = {
        "patients": keep(raw["patients"], "id"),
        "encounters": encounters,
        "conditions": keep(raw["conditions"], "patient"),
        "observations": keep(raw["observations"], "patient"),
        "medications": keep(raw["medications"], "patient"),
    }
    ids = encounters.select(F.col("id").alias("_eid"))
    for table in ("procedures", "legacy_procedures"):
        out[table] = raw[table].join(ids, F.col("encounter") == F.col("_eid"), "left_semi")
    return out


def refresh_contributions(
    current: DataFrame,
    raw_all: Mapping[str, DataFrame],
    affected: DataFrame,
    data_end: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Contribution table with the affected patients' rows recomputed from all their data."""
    restricted = restrict_to_patients(raw_all, affected)
    ends = data_end.select(F.col("data_end_at").alias("ended_at"))
    rel = Relations(restricted, settings, overrides={"encounter_ends": ends})
    fresh = measure_contributions(rel)
    kept = current.join(
        affected.select(F.col("patient_id").alias("_pid")), F.col("patient_id").eqNullSafe(F.col("_pid")), "left_anti"
    )
    return kept.unionByName(fresh.select(*CONTRIBUTION_COLUMNS))


def data_end_of(raw_encounters: DataFrame) -> DataFrame:
    return type_encounters(raw_encounters).agg(F.max("ended_at").alias("data_end_at"))


class StoredMeasures:
    """The yearly measures with what they are made of, kept up to date in a warehouse."""

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULT):
        self.warehouse, self.settings = warehouse, settings
        self.contributions = PartitionedTable(warehouse, "intermediate", "measure_contributions", by_patient(settings.patient_parts))
        self.mart = PartitionedTable(warehouse, "marts", "measures_by_year", lambda: F.col("measurement_year"))

    def build(self, raw: Mapping[str, DataFrame]) -> None:
        """Store the measures of a first load."""
        self.contributions.replace(measure_contributions(Relations(raw, self.settings)))
        self._publish(data_end_of(raw["encounters"]))

    def refresh(self, earlier: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> tuple[set[int], set[int]]:
        """Add a batch of new raw rows; returns the patient partitions and the years replaced."""
        combined = {t: earlier[t].unionByName(batch[t]) for t in earlier}
        old_end = self.warehouse.snapshot(data_end_of(earlier["encounters"]), "data_end")
        new_end = self.warehouse.snapshot(data_end_of(combined["encounters"]), "data_end")
        affected = self.warehouse.snapshot(
            affected_patients(batch, combined["encounters"], old_end, new_end, self.settings), "affected_patients"
        )
        parts = self.contributions.parts_of(affected)
        if parts:
            current = self.contributions.read(parts)
            if current is None:
                current = self.contributions.read().limit(0)
            self.contributions.replace(refresh_contributions(current, combined, affected, new_end, self.settings), parts)
        return parts, self._publish(new_end)

    def _publish(self, data_end: DataFrame) -> set[int]:
        """Replace the years whose measures differ from the stored ones."""
        measures = self.warehouse.snapshot(measures_from_contributions(self.contributions.read(), data_end, self.settings), "measures")
        stored = self.mart.read()
        if stored is None:
            changed = self.mart.parts_of(measures)
        else:
            changed = self.mart.parts_of(measures.exceptAll(stored).unionByName(stored.exceptAll(measures)))
        if changed:
            self.mart.replace(measures.where(F.col("measurement_year").isin(changed)), changed)
        return changed
