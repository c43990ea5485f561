"""Versioned clinical code lists used by the stay and measure rules.

Each list is kept here as plain text, in the order it is published, and
exposed both as Python constants (for literal filters that Spark pushes down
to the scan) and as small DataFrames (for storing in the warehouse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Chronic condition SNOMED codes with their condition group.
CHRONIC_CONDITION_CODES: tuple[tuple[str, str], ...] = (
    ("44054006", "diabetes"),
    ("59621000", "hypertension"),
    ("88805009", "heart_failure"),
    ("53741008", "coronary_heart_disease"),
    ("431855005", "chronic_kidney_disease"),
    ("431856006", "chronic_kidney_disease"),
    ("433144002", "chronic_kidney_disease"),
    ("431857002", "chronic_kidney_disease"),
    ("46177005", "chronic_kidney_disease"),
    ("87433001", "copd"),
    ("185086009", "copd"),
)

# Condition groups, in the column order of the comorbidity flags.
CONDITION_GROUPS: tuple[str, ...] = (
    "diabetes",
    "hypertension",
    "heart_failure",
    "coronary_heart_disease",
    "chronic_kidney_disease",
    "copd",
)

# Inpatient encounter descriptions that are scheduled treatment programmes,
# with the reason they count as planned.
PLANNED_ADMISSION_TYPES: tuple[tuple[str, str], ...] = (
    ("Drug rehabilitation and detoxification", "scheduled treatment program"),
    ("Screening surveillance (regime/therapy)", "scheduled screening"),
)

# Always-planned procedures (cancer treatment and dialysis): any stay that
# contains one is planned.
PLANNED_PROCEDURE_CODES: tuple[tuple[str, str, str], ...] = (
    ("367336001", "Chemotherapy (procedure)", "cancer_treatment"),
    ("703423002", "Combined chemotherapy and radiation therapy (procedure)", "cancer_treatment"),
    ("108290001", "Radiation oncology AND/OR radiotherapy (procedure)", "cancer_treatment"),
    ("385798007", "Radiation therapy care (regime/therapy)", "cancer_treatment"),
    ("265764009", "Renal dialysis (procedure)", "dialysis"),
    ("33195004", "Teleradiotherapy procedure (procedure)", "cancer_treatment"),
    ("447759004", "Brachytherapy of breast (procedure)", "cancer_treatment"),
    ("384692006", "Intracavitary brachytherapy (procedure)", "cancer_treatment"),
    ("302497006", "Hemodialysis (procedure)", "dialysis"),
)


def planned_type_descriptions() -> list[str]:
    return [d for d, _ in PLANNED_ADMISSION_TYPES]


def planned_procedure_code_values() -> list[str]:
    return [c for c, _, _ in PLANNED_PROCEDURE_CODES]


def chronic_codes_by_group() -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for code, group in CHRONIC_CONDITION_CODES:
        out.setdefault(group, []).append(code)
    return out


def chronic_condition_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(CHRONIC_CONDITION_CODES), "snomed_code string, condition_group string"
    )


def planned_admission_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(PLANNED_ADMISSION_TYPES), "encounter_description string, reason string"
    )


def planned_procedure_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(PLANNED_PROCEDURE_CODES),
        "snomed_code string, procedure_description string, planned_category string",
    )


CODE_LISTS = {
    "chronic_condition_codes": chronic_condition_codes,
    "planned_admission_types": planned_admission_types,
    "planned_procedure_codes": planned_procedure_codes,
}
