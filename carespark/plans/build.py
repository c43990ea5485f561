"""Loading, building and storing the warehouse layers.

* :func:`ingest_raw` stores every export table as an all-text raw table and
  replaces the previous load as a whole.
* :func:`build_warehouse` defines staging views over the raw tables, then
  builds the intermediate tables and both marts in dependency order, running
  each relation's declared tests right after it is built and skipping
  relations downstream of a failed test.  New table versions are written to
  fresh folders and all published together at the end, so an interrupted
  build never leaves a mix of old and new tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.operators.checks import union_all
from carespark.plans.model import Relations
from carespark.plans.quality import declared_tests
from carespark.plans.staging import SPECS, procedures_view_sql, staging_view_sql
from carespark.sources.code_lists import CODE_LISTS
from carespark.sources.export import EXPORT_TABLES, Export, present
from carespark.sources.warehouse import Warehouse, new_build_id

STAGING = (
    "stg_patients",
    "stg_encounters",
    "stg_conditions",
    "stg_observations",
    "stg_medications",
    "stg_procedures",
)
# Relations built after staging, with their layer and direct dependencies.
BUILT: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("int_inpatient_stays", "intermediate", ("stg_encounters", "stg_procedures")),
    ("int_patient_chronic_conditions", "intermediate", ("stg_conditions",)),
    (
        "mart_readmissions",
        "marts",
        ("int_inpatient_stays", "int_patient_chronic_conditions", "stg_patients", "stg_encounters", "stg_medications"),
    ),
    (
        "mart_quality_measures",
        "marts",
        ("mart_readmissions", "int_patient_chronic_conditions", "stg_patients", "stg_encounters", "stg_observations"),
    ),
)
LAYER_OF = {**{s: "staging" for s in STAGING}, **{n: layer for n, layer, _ in BUILT}}
DEPENDS = {**{s: () for s in STAGING}, **{n: deps for n, _, deps in BUILT}}


def _upstream(name: str) -> set[str]:
    out: set[str] = set()
    for d in DEPENDS[name]:
        out |= {d} | _upstream(d)
    return out


def ingest_raw(
    warehouse: Warehouse, export: Export, tables: Sequence[str] = EXPORT_TABLES, build_id: str | None = None
) -> DataFrame:
    """Store each export table as an all-text raw table; report (table, raw_rows).

    Every table is written before any is published: if one table fails to
    read (for example a CSV record with the wrong number of fields), the
    earlier raw tables stay as they were.  An optional table that the export
    doesn't have is gone afterwards, like all of the previous load.
    """
    build_id = build_id or new_build_id()
    staged = {t: warehouse.stage("raw", t, df, build_id) for t, df in present(export.table, *tables).items()}
    warehouse.publish({("raw", t): staged.get(t) for t in tables})
    spark = warehouse.spark
    return union_all(
        [
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("raw_rows")).select(
                F.lit(t).alias("table"), F.col("raw_rows").cast("long")
            )
            for t, path in staged.items()
        ]
    )


def raw_row_counts(warehouse: Warehouse, tables: Sequence[str] = EXPORT_TABLES) -> DataFrame:
    """(table, raw_rows) of the published raw tables, read back by name."""
    return union_all(
        [
            warehouse.table("raw", t).agg(F.count(F.lit(1)).alias("raw_rows")).select(
                F.lit(t).alias("table"), F.col("raw_rows").cast("long")
            )
            for t in tables
            if warehouse.exists("raw", t)
        ]
    )


def define_staging_views(warehouse: Warehouse) -> None:
    raw = f"`{warehouse.database('raw')}`"
    for name, spec in SPECS.items():
        warehouse.define_view("staging", name, staging_view_sql(spec, raw))
    layouts = {
        t: warehouse.table("raw", t).columns for t in ("procedures", "legacy_procedures") if warehouse.exists("raw", t)
    }
    warehouse.define_view("staging", "stg_procedures", procedures_view_sql(layouts, raw))


def store_code_lists(warehouse: Warehouse, build_id: str) -> dict[str, str]:
    return {
        name: warehouse.stage("reference", name, make(warehouse.spark), build_id)
        for name, make in CODE_LISTS.items()
    }


@dataclass
class BuildResult:
    """Outcome of one warehouse build."""

    build_id: str
    rows: list[Row] = field(default_factory=list)
    staged: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return all(r["status"] == "built" and (r["tests_failed"] or 0) == 0 for r in self.rows)

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows, "relation string, layer string, status string, rows bigint, tests_failed bigint"
        )


def build_warehouse(
    warehouse: Warehouse,
    settings: Settings = DEFAULT,
    run_tests: bool = True,
    publish: bool = True,
    build_id: str | None = None,
    count_rows: bool = True,
) -> BuildResult:
    """Build staging views, intermediate tables and marts from the stored raw tables.

    With ``run_tests`` each relation's declared tests run right after it is
    built and every relation downstream of a failing test is skipped.  With
    ``publish`` the new table versions replace the published ones together
    at the end, unless a test failed; otherwise they stay staged (unpublished) in the result.
    ``count_rows`` adds each relation's row count to the outcome rows.
    """
    spark = warehouse.spark
    result = BuildResult(build_id or new_build_id())
    define_staging_views(warehouse)
    rel: dict[str, DataFrame] = {s: warehouse.table("staging", s) for s in STAGING}
    failing: set[str] = set()

    def run_relation_tests(name: str) -> int:
        tests = [build for _, owner, build in declared_tests(rel, settings) if owner == name]
        if not run_tests or not tests:
            return 0
        outcome = union_all([t() for t in tests]).collect()
        return sum(1 for r in outcome if r["failures"] > 0)

    def record(name: str, status: str, rows, failed) -> None:
        result.rows.append(Row(relation=name, layer=LAYER_OF[name], status=status, rows=rows, tests_failed=failed))
        if failed:
            failing.add(name)

    for name in STAGING:
        rows = rel[name].count() if count_rows else None
        record(name, "built", rows, run_relation_tests(name))

    for name, layer, _ in BUILT:
        if _upstream(name) & failing or any(
            r["relation"] in _upstream(name) and r["status"] == "skipped" for r in result.rows
        ):
            record(name, "skipped", None, None)
            continue
        model = Relations(warehouse.raw, settings, overrides=rel)
        path = warehouse.stage(layer, name, getattr(model, name), result.build_id)
        result.staged[name] = (layer, path)
        rel[name] = spark.read.parquet(path)
        record(name, "built", rel[name].count() if count_rows else None, run_relation_tests(name))

    for name, path in store_code_lists(warehouse, result.build_id).items():
        result.staged[name] = ("reference", path)
    if publish and result.passed:
        publish_staged(warehouse, result)
    return result


def publish_staged(warehouse: Warehouse, result: BuildResult) -> None:
    warehouse.publish({(layer, name): path for name, (layer, path) in result.staged.items()})


def materialize_layers(warehouse: Warehouse, settings: Settings = DEFAULT) -> DataFrame:
    """Store every relation of every layer and read each back by name.

    Returns (relation, schema_name, kind, rows).  Storing again replaces each
    relation whole, so the counts do not change on a second run.
    """
    build_warehouse(warehouse, settings, run_tests=False, publish=True)
    spark = warehouse.spark
    entries = [(s, "staging") for s in STAGING]
    entries += [(n, layer) for n, layer, _ in BUILT]
    entries += [(n, "reference") for n in CODE_LISTS]
    parts = [
        warehouse.table(schema, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(name).alias("relation"),
            F.lit(schema).alias("schema_name"),
            F.lit(warehouse.kind(schema, name)).alias("kind"),
            F.col("rows").cast("long"),
        )
        for name, schema in entries
    ]
    return spark.createDataFrame(union_all(parts).collect(), "relation string, schema_name string, kind string, rows bigint")
