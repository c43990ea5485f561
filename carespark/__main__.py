"""Command line: run the warehouse jobs, all at once or stage by stage.

    python -m carespark pipeline <export_dir>    load, build, reconcile, model
    python -m carespark load <export_dir>        replace the loaded tables by an export (CSV or Parquet)
    python -m carespark build                    build all layers from the loaded tables, with data tests
    python -m carespark measures                 yearly measures from the loaded rows that break no data test
    python -m carespark model                    cross-validate the risk models on the stored mart
    python -m carespark reconcile <export_dir>   compare counts and costs of the warehouse with an export
    python -m carespark audit <export_dir>       compare the loaded tables with an export, record by record
    python -m carespark gate <export_dir>        load, build and run every declared check

Stages read what earlier ones stored under ``--warehouse``; only ``load``,
``pipeline`` and ``gate`` load anything.  Each command writes its report first
and exits with status 1 when a check fails, so schedulers stop downstream work.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark import jobs, pipeline
from carespark.config import DEFAULT
from carespark.plans import build as B
from carespark.plans import quality as Q
from carespark.plans.audit import audit_load
from carespark.sources.export import Export
from carespark.sources.warehouse import Warehouse, new_build_id

FROM_WAREHOUSE = ("build", "measures", "model")
COMMANDS = ("pipeline", "load", *FROM_WAREHOUSE, "reconcile", "audit", "gate")


def run(command: str, export: Export | None, warehouse: Warehouse) -> tuple[DataFrame, bool]:
    """The report of one command, and whether everything in it passed."""
    spark = warehouse.spark
    reports = pipeline.reports_dir(warehouse, new_build_id())
    if command == "pipeline":
        done = pipeline.run_pipeline(spark, export.path, warehouse)
        return done.frame(spark), done.passed
    if command == "load":
        return pipeline.load_stage(warehouse, export), True
    if command == "build":
        built = B.build_warehouse(warehouse)
        return built.summary(spark), built.passed
    if command == "measures":
        return pipeline.kept_measures_stage(warehouse), True
    if command == "model":
        return pipeline.model_stage(warehouse, DEFAULT, reports), True
    if command == "gate":
        summary = jobs.quality_gate(spark, export.path, warehouse)
        return summary, summary.agg(F.bool_and("passed")).first()[0]
    report = pipeline.reconcile_stage(warehouse, export, reports) if command == "reconcile" else audit_load(warehouse, export.table)
    return report, report.agg(F.bool_and("passed")).first()[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carespark")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("export_dir", nargs="?")
    parser.add_argument("--warehouse", default=None, help="warehouse root (default: the session's warehouse dir)")
    args = parser.parse_args(argv)
    if (args.export_dir is None) != (args.command in FROM_WAREHOUSE):
        parser.error(f"{args.command} takes {'no' if args.export_dir else 'an'} export_dir")

    spark = SparkSession.builder.appName(f"carespark-{args.command}").getOrCreate()
    warehouse = Warehouse(spark, args.warehouse).sync()
    export = Export(spark, args.export_dir) if args.export_dir else None
    try:
        report, passed = run(args.command, export, warehouse)
    except Q.QualityGateFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    report.show(1000, truncate=False)
    return 0 if passed else 1


if __name__ == "__main__":
    sys.exit(main())
