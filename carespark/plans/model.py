"""The full chain of relations over one export, as lazy DataFrames.

:class:`Relations` wires staging, intermediate and mart relations together
from raw tables.  Nothing runs until an action; each attribute is built once
per instance, so the plans of later relations share the same upstream
DataFrames.  Passing stored tables instead of raw ones (see
:mod:`carespark.sources.warehouse`) reuses persisted layers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from carespark.config import DEFAULT, Settings
from carespark.plans import measures as M
from carespark.plans import readmissions as R
from carespark.plans import staging as S
from carespark.plans import stays as T
from carespark.sources.export import present


class Relations:
    """Lazy relations of the warehouse over a mapping of raw tables.

    ``raw`` maps a table name (``patients``, ``encounters``, ...) to its
    all-text DataFrame, or is a callable returning one.  ``overrides`` may
    supply already-built relations by name (for example stored intermediate
    tables), which then replace the computed ones.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame] | Callable[[str], DataFrame],
        settings: Settings = DEFAULT,
        overrides: Mapping[str, DataFrame] | None = None,
        store: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        """``store``, when given, writes each intermediate table once and
        returns it read back, so every later relation starts from stored rows
        rather than from the full lineage."""
        self._raw = raw
        self.settings = settings
        self._overrides = dict(overrides or {})
        self._store = store
        self.stored: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return self._raw(name) if callable(self._raw) else self._raw[name]

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        self.stored[name] = self._store(build(), name) if self._store else build()
        return self.stored[name]

    # staging
    @cached_property
    def stg_patients(self) -> DataFrame:
        return self._get("stg_patients", lambda: S.stg_patients(self.raw("patients")))

    @cached_property
    def stg_encounters(self) -> DataFrame:
        return self._get("stg_encounters", lambda: S.stg_encounters(self.raw("encounters")))

    @cached_property
    def stg_conditions(self) -> DataFrame:
        return self._get("stg_conditions", lambda: S.stg_conditions(self.raw("conditions")))

    @cached_property
    def stg_observations(self) -> DataFrame:
        return self._get("stg_observations", lambda: S.stg_observations(self.raw("observations")))

    @cached_property
    def stg_medications(self) -> DataFrame:
        return self._get("stg_medications", lambda: S.stg_medications(self.raw("medications")))

    @cached_property
    def stg_procedures(self) -> DataFrame:
        return self._get(
            "stg_procedures",
            lambda: S.stg_procedures(*present(self.raw, "procedures", "legacy_procedures").values()),
        )

    # intermediate
    @cached_property
    def planned_procedure_encounters(self) -> DataFrame:
        return T.planned_procedure_encounters(self.stg_procedures)

    @cached_property
    def inpatient_stays(self) -> DataFrame:
        return T.inpatient_stays(self.stg_encounters, self.stg_procedures, self.settings)

    @cached_property
    def int_inpatient_stays(self) -> DataFrame:
        """Stays with their next unplanned admission (the stored intermediate)."""
        return self._stored(
            "int_inpatient_stays", lambda: T.next_unplanned_admission(self.inpatient_stays, self.settings)
        )

    @cached_property
    def int_patient_chronic_conditions(self) -> DataFrame:
        return self._stored(
            "int_patient_chronic_conditions", lambda: T.chronic_condition_onset(self.stg_conditions)
        )

    # readmission mart
    @cached_property
    def encounter_ends(self) -> DataFrame:
        """Encounter ends that define the data end (all encounters unless overridden)."""
        return self._get("encounter_ends", lambda: self.stg_encounters.select("ended_at"))

    @cached_property
    def index_stays(self) -> DataFrame:
        return R.index_stays(self.int_inpatient_stays, self.stg_patients, self.encounter_ends, self.settings)

    def history_args(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return (self.index_stays, self.int_inpatient_stays, self.stg_encounters, self.stg_medications)

    @cached_property
    def mart_readmissions(self) -> DataFrame:
        return self._get(
            "mart_readmissions",
            lambda: R.mart_readmissions(
                *self.history_args(), self.int_patient_chronic_conditions, self.settings
            ),
        )

    # quality measures
    @cached_property
    def measurement_years(self) -> DataFrame:
        return M.measurement_years(self.stg_encounters, self.settings, self.encounter_ends)

    @cached_property
    def active_patients(self) -> DataFrame:
        return M.active_patients(self.stg_encounters)

    @cached_property
    def patient_year_age(self) -> DataFrame:
        return M.patient_year_age(self.active_patients, self.stg_patients)

    @cached_property
    def diabetes_cohort(self) -> DataFrame:
        return M.diabetes_cohort(self.patient_year_age, self.int_patient_chronic_conditions, self.settings)

    @cached_property
    def hypertension_cohort(self) -> DataFrame:
        return M.hypertension_cohort(
            self.patient_year_age, self.int_patient_chronic_conditions, self.settings
        )

    @cached_property
    def latest_hba1c(self) -> DataFrame:
        return M.latest_hba1c(self.stg_observations, self.settings)

    @cached_property
    def bp_readings(self) -> DataFrame:
        return M.bp_readings(self.stg_observations, self.settings)

    @cached_property
    def latest_bp(self) -> DataFrame:
        return M.latest_bp(self.bp_readings)

    @cached_property
    def readmission_30d_unplanned(self) -> DataFrame:
        return M.readmission_30d_unplanned(self.mart_readmissions)

    @cached_property
    def ed_visits_per_1000_patients(self) -> DataFrame:
        return M.ed_visits_per_1000_patients(self.stg_encounters, self.measurement_years)

    @cached_property
    def hba1c_counts(self) -> DataFrame:
        return M.hba1c_counts(self.diabetes_cohort, self.latest_hba1c, self.settings)

    @cached_property
    def bp_control_lt140_90(self) -> DataFrame:
        return M.bp_control_lt140_90(self.hypertension_cohort, self.latest_bp, self.settings)

    @cached_property
    def mart_quality_measures(self) -> DataFrame:
        return self._get(
            "mart_quality_measures",
            lambda: M.publish_measures(
                self.measurement_years,
                self.readmission_30d_unplanned,
                self.ed_visits_per_1000_patients,
                self.hba1c_counts,
                self.bp_control_lt140_90,
            ),
        )
