"""Tunable constants of the clinical rules, with their published defaults."""

from __future__ import annotations

from dataclasses import dataclass

DAY_MICROS = 86_400_000_000


@dataclass(frozen=True)
class Settings:
    """Every rule parameter of the measures, stays and risk model."""

    # Readmission follows discharge by at most this many days.
    readmission_window_days: int = 30
    # Stays longer than this are long-term residency, not acute care.
    max_acute_stay_days: int = 30
    # Look-back windows of the point-in-time features.
    inpatient_lookback_days: int = 365
    emergency_lookback_days: int = 180
    # First year that gets quality measures.
    first_measurement_year: int = 2015
    # Inclusive age bands of the disease cohorts.
    diabetes_min_age: int = 18
    diabetes_max_age: int = 75
    hypertension_min_age: int = 18
    hypertension_max_age: int = 85
    # LOINC codes and thresholds of the lab and vital-sign measures.
    hba1c_code: str = "4548-4"
    hba1c_poor_above: float = 9.0
    hba1c_controlled_below: float = 8.0
    systolic_code: str = "8480-6"
    diastolic_code: str = "8462-4"
    systolic_below: float = 140.0
    diastolic_below: float = 90.0
    # Width of the time buckets that split one patient's history across
    # tasks in the temporal operators.  Wider buckets mean fewer, larger
    # window partitions.
    time_bucket_days: int = 30
    # Partitions of the tables that are kept up to date by patient.
    patient_parts: int = 16
    # Cross-validation of the risk models.
    folds: int = 5
    seed: int = 42
    top_fraction_denominator: int = 10


DEFAULT = Settings()
