"""The end-to-end refresh: load, build, reconcile, model.

Each stage runs only when the previous one passed; a failing stage stops the
run after its report is written.  Every run starts again from the load, and
because every stored relation is replaced whole, a rerun after any stop ends
in the same state as an uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.plans import build as B
from carespark.plans import quality as Q
from carespark.plans import reconcile as C
from carespark.plans.model import Relations
from carespark.plans.quarantine import check_rows, kept_rows, quarantined_rows
from carespark.plans.report import report_document, risk_model_report
from carespark.plans.risk import RiskModels, risk_features
from carespark.sources.export import Export
from carespark.sources.reports import reconciliation_document, write_json_document, write_measures_csv
from carespark.sources.warehouse import Warehouse, new_build_id

STAGES = ("load", "build", "reconcile", "model")


@dataclass
class RunReport:
    run_id: str
    stages: list[tuple[str, str, str]] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        done = {s for s, _, _ in self.stages}
        rows = self.stages + [(s, "not run", "") for s in STAGES if s not in done]
        return spark.createDataFrame(rows, "stage string, status string, detail string")

    @property
    def passed(self) -> bool:
        return len(self.stages) == len(STAGES) and all(st == "passed" for _, st, _ in self.stages)


def reports_dir(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.root}/reports/{run_id}"


def load_stage(warehouse: Warehouse, export: Export) -> DataFrame:
    return B.ingest_raw(warehouse, export)


def kept_measures_stage(warehouse: Warehouse, settings: Settings = DEFAULT) -> DataFrame:
    """Yearly measures from the loaded tables, without the rows that break the declared data tests.

    Those rows are stored with a reason (``checks.quarantined_rows``).  The
    tests then run on everything built from the others; their outcome is
    stored (``checks.kept_rows``) before a failure ends the stage.  The
    returned measures are those of ``marts.kept_quality_measures``.
    """
    check_rows(warehouse)
    warehouse.replace_table("checks", "quarantined_rows", quarantined_rows(warehouse))
    relations = Relations(kept_rows(warehouse), settings, store=warehouse.snapshot)
    mart = warehouse.snapshot(relations.mart_readmissions, "mart_readmissions")
    measures = Relations(kept_rows(warehouse), settings, {**relations.stored, "mart_readmissions": mart}).mart_quality_measures
    build_id = new_build_id()
    path = warehouse.stage("marts", "kept_quality_measures", measures, build_id)
    built = {name: getattr(relations, name) for name in (*B.STAGING, "int_inpatient_stays")}
    built |= {"mart_readmissions": mart, "mart_quality_measures": warehouse.spark.read.parquet(path)}
    tests = warehouse.spark.read.parquet(warehouse.replace_table("checks", "kept_rows", Q.test_summaries(built, settings)))
    failed = [r["check"] for r in tests.where("failures > 0").collect()]
    if failed:
        raise Q.QualityGateFailed("tests fail on the kept rows: " + ", ".join(failed))
    warehouse.publish({("marts", "kept_quality_measures"): path})
    return warehouse.spark.read.parquet(path)


def reconcile_stage(warehouse: Warehouse, export: Export, out_dir: str) -> DataFrame:
    """Compare the loaded tables, as they are, with the export; the report is also written as one JSON document."""
    B.define_staging_views(warehouse)  # a new session's catalog may not have them
    staging = {n: warehouse.table("staging", n) for n in B.STAGING}
    counts = C.reconcile_row_counts(export.table, warehouse.raw, staging)
    cost = C.reconcile_claim_cost(export.table("encounters"), staging["stg_encounters"])
    report = C.reconciliation_report(counts, cost)
    report = warehouse.spark.createDataFrame(report.collect(), report.schema)
    write_json_document(reconciliation_document(report), f"{out_dir}/reconciliation")
    return report


def model_stage(warehouse: Warehouse, settings: Settings, out_dir: str) -> DataFrame:
    features = risk_features(warehouse.table("marts", "mart_readmissions"))
    models = RiskModels(features, settings, store=warehouse.snapshot)
    scores = warehouse.snapshot(models.out_of_fold_scores(), "out_of_fold_scores")
    report = risk_model_report(models, features, scores)
    coefficients = models.logistic_coefficients()
    write_json_document(report_document(report, coefficients), f"{out_dir}/readmission_model")
    return report


def run_pipeline(
    spark: SparkSession,
    export_dir: str,
    warehouse: Warehouse | None = None,
    settings: Settings = DEFAULT,
) -> RunReport:
    """Load, build, reconcile and model, stopping at the first failing stage."""
    warehouse = warehouse or Warehouse(spark)
    export = Export(spark, export_dir)
    run = RunReport(new_build_id())
    out_dir = reports_dir(warehouse, run.run_id)

    loaded = load_stage(warehouse, export).collect()
    run.stages.append(("load", "passed", f"{len(loaded)} raw tables"))

    built = B.build_warehouse(warehouse, settings)
    built.summary(spark).coalesce(1).write.mode("overwrite").json(f"{out_dir}/build")
    if not built.passed:
        failed = [r["relation"] for r in built.rows if r["tests_failed"]]
        run.stages.append(("build", "failed", "tests failed on " + ", ".join(failed)))
        return run
    run.stages.append(("build", "passed", f"{len(built.rows)} relations"))
    write_measures_csv(warehouse.table("marts", "mart_quality_measures"), f"{out_dir}/quality_measures")

    recon = reconcile_stage(warehouse, export, out_dir)
    if not recon.agg(F.bool_and("passed")).first()[0]:
        run.stages.append(("reconcile", "failed", "source and warehouse disagree"))
        return run
    run.stages.append(("reconcile", "passed", "all checks passed"))

    model_stage(warehouse, settings, out_dir)
    run.stages.append(("model", "passed", out_dir))
    return run


def rebuild(spark: SparkSession, export_dir: str, warehouse: Warehouse | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Reload and rebuild every layer from scratch, publishing all relations together.

    Data tests do not gate this build; it restores a complete warehouse
    after an interrupted run.  Returns the published measures mart.
    """
    warehouse = warehouse or Warehouse(spark)
    B.ingest_raw(warehouse, Export(spark, export_dir)).collect()
    B.build_warehouse(warehouse, settings, run_tests=False, publish=True)
    return warehouse.table("marts", "mart_quality_measures")


def run_quality_gate(summary: DataFrame) -> DataFrame:
    """Raise :class:`~carespark.plans.quality.QualityGateFailed` when the verdict is false.

    Call with a summary that has already been stored.
    """
    verdict = summary.agg(F.bool_and("verdict")).first()[0]
    if verdict is False:
        failed = [r["check"] for r in summary.where(~F.col("passed")).select("check").collect()]
        raise Q.QualityGateFailed("quality gate failed: " + ", ".join(failed))
    return summary
