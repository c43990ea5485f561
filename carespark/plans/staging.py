"""Typed staging relations over the all-text raw tables.

Each relation is declared once as SQL select expressions over its raw table.
:func:`stage` applies them to a DataFrame with ``selectExpr`` and
:func:`staging_view_sql` turns them into the text of a catalog view, so the
DataFrame jobs and the warehouse views cannot drift apart.  All casts are
strict (malformed non-empty text fails the job) except the observation value,
which becomes NULL when it is not a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carespark.functions.parsing import (
    blank_to_null_sql,
    lenient_double_sql,
    strict_date_sql,
    strict_double_sql,
    strict_int_sql,
    strict_timestamp_sql,
)


@dataclass(frozen=True)
class StagingSpec:
    relation: str
    source: str
    columns: tuple[tuple[str, str], ...]
    where: str | None = None

    def select_list(self) -> list[str]:
        return [f"{expr} AS {name}" for name, expr in self.columns]


PATIENTS = StagingSpec(
    "stg_patients",
    "patients",
    (
        ("patient_id", "id"),
        ("birth_date", strict_date_sql("birthdate")),
        ("death_date", strict_date_sql("deathdate")),
        ("gender", "gender"),
        ("race", "race"),
        ("ethnicity", "ethnicity"),
        ("state", "state"),
        ("county", "county"),
    ),
)

ENCOUNTERS = StagingSpec(
    "stg_encounters",
    "encounters",
    (
        ("encounter_id", "id"),
        ("patient_id", "patient"),
        ("organization_id", "organization"),
        ("provider_id", "provider"),
        ("payer_id", "payer"),
        ("encounter_class", "encounterclass"),
        ("started_at", strict_timestamp_sql("start")),
        ("ended_at", strict_timestamp_sql("stop")),
        ("encounter_code", "code"),
        ("encounter_description", "description"),
        ("total_claim_cost", strict_double_sql("total_claim_cost")),
        ("payer_coverage", strict_double_sql("payer_coverage")),
        ("reason_code", blank_to_null_sql("reasoncode")),
        ("reason_description", blank_to_null_sql("reasondescription")),
    ),
)

CONDITIONS = StagingSpec(
    "stg_conditions",
    "conditions",
    (
        ("patient_id", "patient"),
        ("encounter_id", "encounter"),
        ("snomed_code", "code"),
        ("condition_description", "description"),
        ("onset_date", strict_date_sql("start")),
        ("resolved_date", strict_date_sql("stop")),
    ),
)

OBSERVATIONS = StagingSpec(
    "stg_observations",
    "observations",
    (
        ("patient_id", "patient"),
        ("encounter_id", blank_to_null_sql("encounter")),
        ("observed_at", strict_timestamp_sql("date")),
        ("loinc_code", "code"),
        ("observation_description", "description"),
        ("value_numeric", lenient_double_sql("value")),
        ("units", "units"),
    ),
    where="`type` = 'numeric'",
)

MEDICATIONS = StagingSpec(
    "stg_medications",
    "medications",
    (
        ("patient_id", "patient"),
        ("encounter_id", "encounter"),
        ("rxnorm_code", "code"),
        ("medication_description", "description"),
        ("started_at", strict_timestamp_sql("start")),
        ("stopped_at", strict_timestamp_sql("stop")),
        ("dispenses", strict_int_sql("dispenses")),
        ("total_cost", strict_double_sql("totalcost")),
    ),
)


def procedures_spec(columns: list[str], source: str = "procedures") -> StagingSpec:
    """Procedures in either export layout.

    The current layout has ``start``/``stop``; the older one a single
    ``date``.  The performed time comes from ``start`` when the table has that
    column (compared without case), otherwise from ``date``.
    """
    lower = {c.lower() for c in columns}
    time_column = "start" if "start" in lower else "date"
    return StagingSpec(
        "stg_procedures",
        source,
        (
            ("patient_id", "patient"),
            ("encounter_id", "encounter"),
            ("performed_at", strict_timestamp_sql(time_column)),
            ("snomed_code", "code"),
            ("procedure_description", "description"),
        ),
    )


SPECS = {s.relation: s for s in (PATIENTS, ENCOUNTERS, CONDITIONS, OBSERVATIONS, MEDICATIONS)}


def stage(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Apply a staging spec to a raw table."""
    df = raw.where(spec.where) if spec.where else raw
    return df.selectExpr(*spec.select_list())


def staging_view_sql(spec: StagingSpec, raw_schema: str = "raw") -> str:
    sql = f"SELECT {', '.join(spec.select_list())} FROM {raw_schema}.{spec.source}"
    return f"{sql} WHERE {spec.where}" if spec.where else sql


def stg_patients(patients: DataFrame) -> DataFrame:
    return stage(patients, PATIENTS)


def stg_encounters(encounters: DataFrame) -> DataFrame:
    return stage(encounters, ENCOUNTERS)


def stg_conditions(conditions: DataFrame) -> DataFrame:
    return stage(conditions, CONDITIONS)


def stg_observations(observations: DataFrame) -> DataFrame:
    return stage(observations, OBSERVATIONS)


def stg_medications(medications: DataFrame) -> DataFrame:
    return stage(medications, MEDICATIONS)


def stg_procedures(*exports: DataFrame) -> DataFrame:
    """Typed procedures of one or more exports, each in its own layout, stacked."""
    typed = [stage(df, procedures_spec(df.columns)) for df in exports]
    out = typed[0]
    for df in typed[1:]:
        out = out.unionByName(df)
    return out


def procedures_view_sql(sources: dict[str, list[str]], raw_schema: str = "raw") -> str:
    """View text stacking the typed rows of several procedure exports."""
    parts = [staging_view_sql(procedures_spec(cols, name), raw_schema) for name, cols in sources.items()]
    return " UNION ALL ".join(parts)
