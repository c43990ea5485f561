"""Ready-to-run jobs over an export directory.

Each function takes a Spark session and the path of an export directory
(``<table>.parquet`` files, all text) and returns the DataFrame of one
relation or report.  They are thin compositions of the library's plans and
are what the command line and schedulers call.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carespark.config import DEFAULT, Settings
from carespark.plans import approx as AP
from carespark.plans import backtest as BT
from carespark.plans import breakdowns as BD
from carespark.plans import build as B
from carespark.plans import care_gaps as CG
from carespark.plans import chains as CH
from carespark.plans import episodes as EP
from carespark.plans import quality as Q
from carespark.plans import readmissions as R
from carespark.plans import metrics as MT
from carespark.plans import reconcile as C
from carespark.plans import report as RP
from carespark.plans import risk as RK
from carespark import pipeline as PL
from carespark.sources import reports as RE
from carespark.plans.model import Relations
from carespark.plans.staging import MEDICATIONS, stage
from carespark.sources.export import Export
from carespark.sources.warehouse import Warehouse, new_build_id


def relations(
    spark: SparkSession, export_dir: str, settings: Settings = DEFAULT, stored: bool = False
) -> Relations:
    """Lazy relations over the raw tables of an export directory.

    With ``stored`` the intermediate tables and the readmission mart are
    written to the warehouse's work area as they are first needed and read
    back, which keeps the plans of later relations short.
    """
    store = Warehouse(spark).snapshot if stored else None
    return Relations(Export(spark, export_dir).table, settings, store=store)


# Typed staging ------------------------------------------------------------


def stg_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_patients


def stg_encounters(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_encounters


def stg_conditions(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_conditions


def stg_observations(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_observations


def stg_medications(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_medications


def stg_procedures(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).stg_procedures


# Stays and readmissions -----------------------------------------------------


def planned_procedure_encounters(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).planned_procedure_encounters


def inpatient_stays(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).inpatient_stays


def next_unplanned_admission(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).int_inpatient_stays


def chronic_condition_onset(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).int_patient_chronic_conditions


def index_stays(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).index_stays


def readmission_flag(spark: SparkSession, export_dir: str) -> DataFrame:
    return R.readmission_flag(relations(spark, export_dir).index_stays)


def age_at_admit(spark: SparkSession, export_dir: str) -> DataFrame:
    return R.age_at_admit(relations(spark, export_dir).index_stays)


def prior_inpatient_365d(spark: SparkSession, export_dir: str) -> DataFrame:
    return R.prior_inpatient_365d(*relations(spark, export_dir).history_args())


def ed_visits_180d(spark: SparkSession, export_dir: str) -> DataFrame:
    return R.ed_visits_180d(*relations(spark, export_dir).history_args())


def active_medications_at_admit(spark: SparkSession, export_dir: str) -> DataFrame:
    return R.active_medications_at_admit(*relations(spark, export_dir).history_args())


def comorbidity_flags(spark: SparkSession, export_dir: str) -> DataFrame:
    r = relations(spark, export_dir)
    return R.comorbidity_flags(r.index_stays, r.int_patient_chronic_conditions)


def mart_readmissions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the readmission mart and replace its published table; returns the stored rows."""
    mart = relations(spark, export_dir, stored=True).mart_readmissions
    path = Warehouse(spark).replace_table("marts", "mart_readmissions", mart)
    return spark.read.parquet(path)


# Quality measures -----------------------------------------------------------


def measurement_years(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).measurement_years


def active_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).active_patients


def patient_year_age(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).patient_year_age


def diabetes_cohort(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).diabetes_cohort


def hypertension_cohort(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).hypertension_cohort


def latest_hba1c(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).latest_hba1c


def bp_readings(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).bp_readings


def latest_bp(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).latest_bp


def readmission_30d_unplanned(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir, stored=True).readmission_30d_unplanned


def ed_visits_per_1000_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).ed_visits_per_1000_patients


def hba1c_poor_control_gt9(spark: SparkSession, export_dir: str) -> DataFrame:
    r = relations(spark, export_dir)
    return r.hba1c_counts.selectExpr("measurement_year", "poor AS numerator", "denominator")


def hba1c_control_lt8(spark: SparkSession, export_dir: str) -> DataFrame:
    r = relations(spark, export_dir)
    return r.hba1c_counts.selectExpr("measurement_year", "controlled AS numerator", "denominator")


def bp_control_lt140_90(spark: SparkSession, export_dir: str) -> DataFrame:
    return relations(spark, export_dir).bp_control_lt140_90


def mart_quality_measures(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the measures mart and replace its published table; returns the stored rows."""
    measures = relations(spark, export_dir, stored=True).mart_quality_measures
    path = Warehouse(spark).replace_table("marts", "mart_quality_measures", measures)
    return spark.read.parquet(path)


# Data tests and reconciliation ----------------------------------------------


def _checked(spark: SparkSession, export_dir: str, tests: tuple[tuple, ...]) -> dict[str, DataFrame]:
    """The relations that some declared tests read; no others are built."""
    r = relations(spark, export_dir, stored=True)
    return {name: getattr(r, name) for name in {"stg_patients", *(test[0] for test in tests)}}


def check_unique(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_unique(_checked(spark, export_dir, Q.UNIQUE))


def check_not_null(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_not_null(_checked(spark, export_dir, Q.NOT_NULL))


def check_relationships(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_relationships(_checked(spark, export_dir, Q.RELATIONSHIPS))


def check_accepted_values(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_accepted_values(_checked(spark, export_dir, Q.ACCEPTED_VALUES))


def check_measure_grain(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_measure_grain(relations(spark, export_dir, stored=True).mart_quality_measures)


def check_numerator_bound(spark: SparkSession, export_dir: str) -> DataFrame:
    return Q.check_numerator_bound(relations(spark, export_dir, stored=True).mart_quality_measures)


def check_readmission_window(spark: SparkSession, export_dir: str) -> DataFrame:
    r = relations(spark, export_dir, stored=True)
    return Q.check_readmission_window(r.mart_readmissions, r.int_inpatient_stays)


def _loaded(spark: SparkSession, export_dir: str, warehouse: Warehouse | None = None) -> tuple[Warehouse, Export, Relations]:
    """Ingest the export into the warehouse's raw layer; relations read the stored raw tables."""
    warehouse = warehouse or Warehouse(spark)
    export = Export(spark, export_dir)
    B.ingest_raw(warehouse, export).collect()
    return warehouse, export, Relations(warehouse.raw)


def _reconciliation(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame]:
    warehouse, export, r = _loaded(spark, export_dir)
    staging = {n: getattr(r, n) for n in B.STAGING}
    counts = C.reconcile_row_counts(export.table, warehouse.raw, staging)
    cost = C.reconcile_claim_cost(export.table("encounters"), r.stg_encounters)
    return counts, cost


def reconcile_row_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    return _reconciliation(spark, export_dir)[0]


def reconcile_claim_cost(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exact source total of claim costs against the typed total."""
    export = Export(spark, export_dir)
    return C.reconcile_claim_cost(export.table("encounters"), relations(spark, export_dir).stg_encounters)


def reconciliation_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the export and compare the warehouse with it; the report is also written as one document."""
    warehouse, export, _ = _loaded(spark, export_dir)
    return PL.reconcile_stage(warehouse, export, PL.reports_dir(warehouse, new_build_id()))


def quality_gate(spark: SparkSession, export_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Summary of every declared test and reconciliation, with the overall verdict.

    The export is loaded and every relation built and stored once; the tests
    then run over the stored relations.  The summary is stored
    (``checks.quality_gate``) before it is returned;
    :func:`carespark.pipeline.run_quality_gate` additionally fails the run
    when the verdict is false.
    """
    warehouse, export, r = _loaded(spark, export_dir, warehouse)
    built = B.build_warehouse(warehouse, run_tests=False, publish=False, count_rows=False)
    staging = {n: warehouse.table("staging", n) for n in B.STAGING}
    stored = dict(staging)
    stored.update({n: spark.read.parquet(path) for n, (_, path) in built.staged.items()})
    counts = C.reconcile_row_counts(export.table, warehouse.raw, staging)
    cost = C.reconcile_claim_cost(export.table("encounters"), staging["stg_encounters"])
    summary = Q.gate_summary(Q.test_summaries(stored), C.gate_rows(counts, cost))
    path = warehouse.replace_table("checks", "quality_gate", summary)
    return spark.read.parquet(path)


# Warehouse layers -------------------------------------------------------------


def raw_csv_ingest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store every export table as an all-text raw table; rows loaded per table."""
    rows = B.ingest_raw(Warehouse(spark), Export(spark, export_dir)).collect()
    return spark.createDataFrame(rows, "table string, raw_rows bigint")


def raw_row_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the export, then count each published raw table by name."""
    warehouse, _, _ = _loaded(spark, export_dir)
    return B.raw_row_counts(warehouse)


def warehouse_build(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build every layer with its tests; one outcome row per relation."""
    warehouse, _, _ = _loaded(spark, export_dir)
    return B.build_warehouse(warehouse).summary(spark)


def materialize_layers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store every relation under its layer's schema and count it back by name."""
    warehouse, _, _ = _loaded(spark, export_dir)
    return B.materialize_layers(warehouse)


# Readmission risk models ------------------------------------------------------


def _stored_mart(spark: SparkSession, export_dir: str) -> DataFrame:
    return mart_readmissions(spark, export_dir)


def risk_features(spark: SparkSession, export_dir: str) -> DataFrame:
    return RK.risk_features(relations(spark, export_dir, stored=True).mart_readmissions)


def risk_cohort_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    return RK.risk_cohort_summary(RK.risk_features(relations(spark, export_dir, stored=True).mart_readmissions))


def stratified_group_folds(spark: SparkSession, export_dir: str) -> DataFrame:
    return RK.stratified_group_folds(RK.risk_features(_stored_mart(spark, export_dir)))


def _models(spark: SparkSession, export_dir: str) -> RK.RiskModels:
    warehouse = Warehouse(spark)
    features = RK.risk_features(_stored_mart(spark, export_dir))
    return RK.RiskModels(features, store=warehouse.snapshot)


def standardize_features(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).stats.drop("position")


def balanced_class_weights(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).weights


def logistic_risk_model(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).probabilities("logistic_regression")


def boosted_risk_model(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).probabilities("gradient_boosting")


def _scores(spark: SparkSession, export_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Out-of-fold scores, reused from the warehouse when the modelling table is unchanged."""
    warehouse = Warehouse(spark)
    features = warehouse.snapshot(RK.risk_features(_stored_mart(spark, export_dir)), "risk_features")
    name = "oof_" + RK.content_fingerprint(features, settings, RK.BoostingParams())
    if warehouse.exists("models", name):
        return warehouse.table("models", name)
    scores = RK.RiskModels(features, settings, store=warehouse.snapshot).out_of_fold_scores()
    return spark.read.parquet(warehouse.replace_table("models", name, scores))


def out_of_fold_scores(spark: SparkSession, export_dir: str) -> DataFrame:
    return _scores(spark, export_dir)


def roc_auc(spark: SparkSession, export_dir: str) -> DataFrame:
    return MT.roc_auc(_scores(spark, export_dir))


def fold_auc_range(spark: SparkSession, export_dir: str) -> DataFrame:
    return MT.fold_auc_range(_scores(spark, export_dir))


def average_precision(spark: SparkSession, export_dir: str) -> DataFrame:
    return MT.average_precision(_scores(spark, export_dir))


def top_decile_capture(spark: SparkSession, export_dir: str) -> DataFrame:
    return MT.top_decile_capture(_scores(spark, export_dir))


def logistic_coefficients(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).logistic_coefficients()


# Estimates ------------------------------------------------------------------------


def approx_active_patients_by_year(spark: SparkSession, export_dir: str) -> DataFrame:
    return AP.approx_active_patients_by_year(relations(spark, export_dir).stg_encounters)


def approx_hba1c_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    return AP.approx_hba1c_quantiles(relations(spark, export_dir).stg_observations)


def approx_length_of_stay_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    return AP.approx_length_of_stay_quantiles(relations(spark, export_dir).inpatient_stays)


# Reports and runs -------------------------------------------------------------


def _model_report(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark)
    features = warehouse.snapshot(RK.risk_features(_stored_mart(spark, export_dir)), "risk_features")
    models = RK.RiskModels(features, store=warehouse.snapshot)
    scores = _scores(spark, export_dir)
    report = RP.risk_model_report(models, features, scores)
    report = spark.createDataFrame(report.collect(), report.schema)
    return report, models.logistic_coefficients()


def risk_model_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cross-validate both models; store the report document and return one row per model."""
    report, coefficients = _model_report(spark, export_dir)
    out = f"{Warehouse(spark).root}/reports/{new_build_id()}/readmission_model"
    RE.write_json_document(RP.report_document(report, coefficients), out)
    return report


def measures_csv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the measures as one sorted CSV file; returns the rows read back from it."""
    measures = mart_quality_measures(spark, export_dir)
    out = f"{Warehouse(spark).root}/reports/{new_build_id()}/quality_measures"
    RE.write_measures_csv(measures, out)
    schema = "measure_id string, measurement_year int, numerator bigint, denominator bigint, rate double, rate_unit string"
    return spark.read.option("header", True).schema(schema).csv(out)


def report_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the reconciliation report, the model report and the measures CSV; list the files."""
    out = f"{Warehouse(spark).root}/reports/{new_build_id()}"
    recon = reconciliation_report(spark, export_dir)
    recon = spark.createDataFrame(recon.collect(), recon.schema)
    RE.write_json_document(RE.reconciliation_document(recon), f"{out}/reconciliation")
    report, coefficients = _model_report(spark, export_dir)
    RE.write_json_document(RP.report_document(report, coefficients), f"{out}/readmission_model")
    measures = mart_quality_measures(spark, export_dir)
    RE.write_measures_csv(measures, f"{out}/quality_measures")
    rows = [
        ("reconciliation", "json", f"{out}/reconciliation", recon.count()),
        ("readmission_model", "json", f"{out}/readmission_model", report.count()),
        ("quality_measures", "csv", f"{out}/quality_measures", measures.count()),
    ]
    return spark.createDataFrame(rows, "artifact string, format string, path string, rows bigint")


def end_to_end_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load, build, reconcile and model; one row per stage with its outcome."""
    return PL.run_pipeline(spark, export_dir).frame(spark)


def readmission_chains(spark: SparkSession, export_dir: str) -> DataFrame:
    """Chains of unplanned acute stays linked by 30-day readmissions."""
    warehouse = Warehouse(spark)
    stays = relations(spark, export_dir, stored=True).int_inpatient_stays
    return CH.readmission_chains(stays, warehouse.snapshot)


# Episodes, outreach and the model over time ------------------------------------


def hospital_episodes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Overlapping or adjoining inpatient stays of a patient as one episode."""
    return EP.hospital_episodes(relations(spark, export_dir).inpatient_stays)


def care_gap_worklist(spark: SparkSession, export_dir: str) -> DataFrame:
    """Patients who missed a target in the last measurement year, and since when."""
    r = relations(spark, export_dir, stored=True)
    gaps = CG.yearly_gaps(r.diabetes_cohort, r.latest_hba1c, r.hypertension_cohort, r.latest_bp, r.settings)
    return CG.care_gap_worklist(gaps, r.measurement_years, r.stg_encounters)


def risk_model_backtest(spark: SparkSession, export_dir: str) -> DataFrame:
    """How well a model fitted before each year ranks that year's stays, from the stored mart."""
    mart_readmissions(spark, export_dir)
    return BT.risk_model_backtest(Warehouse(spark).table("marts", "mart_readmissions"))


# Breakdowns -------------------------------------------------------------------


def readmission_rate_by_organization(spark: SparkSession, export_dir: str) -> DataFrame:
    """Unplanned 30-day readmission rate per admitting organization and year."""
    r = relations(spark, export_dir, stored=True)
    return BD.readmission_rate_by_organization(r.index_stays, r.stg_encounters, r.raw("organizations"), r.measurement_years)


def condition_prevalence_by_year(spark: SparkSession, export_dir: str) -> DataFrame:
    """Share of active patients with each chronic condition, per year."""
    r = relations(spark, export_dir)
    return BD.condition_prevalence_by_year(r.active_patients, r.int_patient_chronic_conditions, r.measurement_years)


def stay_cost_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Claim cost of index stays and of their readmissions, per discharge year."""
    r = relations(spark, export_dir, stored=True)
    return BD.stay_cost_summary(r.index_stays, r.int_inpatient_stays)


def measure_trend_by_payer(spark: SparkSession, export_dir: str) -> DataFrame:
    """The yearly quality measures for each payer's patients."""
    mart = mart_readmissions(spark, export_dir)
    r = relations(spark, export_dir, stored=True)
    cohorts = (r.diabetes_cohort, r.latest_hba1c, r.hypertension_cohort, r.latest_bp)
    return BD.measure_trend_by_payer(mart, r.stg_encounters, *cohorts, r.measurement_years, r.raw("payers"))


def risk_adjusted_readmissions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each organization's readmissions beside the number expected for its patients."""
    mart = mart_readmissions(spark, export_dir)
    r = relations(spark, export_dir)
    return BD.risk_adjusted_readmissions(mart, r.stg_encounters, r.raw("organizations"))


def medication_adherence(spark: SparkSession, export_dir: str) -> DataFrame:
    """Share of days covered by medication for a chronic condition, per patient and year."""
    r = relations(spark, export_dir)
    with_reason = replace(MEDICATIONS, columns=(*MEDICATIONS.columns, ("reason_code", "reasoncode")))
    return BD.medication_adherence(stage(r.raw("medications"), with_reason), r.patient_year_age, r.measurement_years)


def readmission_free_curve(spark: SparkSession, export_dir: str) -> DataFrame:
    """Share of stays without an unplanned readmission by each day after discharge."""
    r = relations(spark, export_dir, stored=True)
    end = R.data_end(r.stg_encounters)
    return BD.readmission_free_curve(r.int_inpatient_stays, r.stg_patients, r.int_patient_chronic_conditions, end)
