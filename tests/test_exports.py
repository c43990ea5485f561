"""Loading CSV exports, setting rows aside, auditing a load, and publishing tables together."""

from __future__ import annotations

import csv
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carespark import pipeline
from carespark.__main__ import run
from carespark.plans.audit import FILTERED_LOOKUP, StaleLoad, _look_up, _records, _settings, audit_load, require_current
from carespark.plans.build import ingest_raw
from carespark.plans.model import Relations
from carespark.sources.export import EXPORT_TABLES, Export
from carespark.sources.warehouse import Warehouse
from tests.conftest import as_sorted_rows, data_dir
from tests.fixtures import boundary_export, condition, encounter, patient

NINE = [t for t in EXPORT_TABLES if t != "legacy_procedures"]


def write_csv(folder: str, tables: dict, files: int = 1) -> None:
    """CSV as exports have it: upper-case headers, NULL as an empty field and '' as a quoted one."""
    for name, (columns, rows) in tables.items():
        os.makedirs(f"{folder}/{name}.csv")
        for part in range(files):
            with open(f"{folder}/{name}.csv/{part}.csv", "w", encoding="utf-8", newline="") as file:
                writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL)
                writer.writerow(map(str.upper, columns))
                writer.writerows(rows[part::files])


def made_up_export(spark):
    """A small export in which some rows break each data test; ids and values are invented."""
    tables = {n: (df.columns, [tuple(r) for r in df.collect()]) for n, df in boundary_export(spark).items() if n in NINE}

    def add(name, *rows):
        columns, known = tables[name]
        known += [tuple(r.get(c) for c in columns) for r in rows]

    add("patients", patient("T", "1950-01-01", "F"), patient("T", "1950-01-01", "M"), patient("N", None, "F"), patient("E", "", "F"))
    add("patients", patient("D", "1944-01-01", "M"), patient("Q", "1960-01-01", 'F, "so called"\nsecond line'))
    visit = ("wellness", "2019-05-01T00:00:00Z", "2019-05-01T01:00:00Z")
    add("encounters", *(encounter(f"x{p}", p, *visit) for p in ("T", "N", "E", "Q", None, "nobody")))
    add("encounters", encounter("home", "A", "home", *visit[1:]), *[encounter("xQ", "Q", *visit)] * 2)
    add("conditions", condition("A", "59621000", "2020-02-01", "2020-02-05"), condition("T", "44054006", "2010-01-01"), condition("nobody", "1", "2010-01-01"))
    for name in ("providers", "organizations", "payers"):
        tables[name] = (["id", "name"], [("1", 'one, "1"'), ("2", None), ("3", "")])
    return tables


def test_audit_shuffles_only_records_that_may_differ(spark, scratch_dir):
    spark.range(1000).selectExpr("cast(id AS string) AS id").write.parquet(f"{scratch_dir}/all")
    records = _records(*[lambda name: spark.read.parquet(f"{scratch_dir}/{name}")] * 2, "all")
    records.where("record LIKE '%77%'").select("digest", "record", F.lit(1).alias("n")).write.parquet(f"{scratch_dir}/unequal")
    copies = spark.read.parquet(f"{scratch_dir}/unequal").where("n > 0").select("digest", F.col("n").alias("copies"))
    with _settings(spark, FILTERED_LOOKUP | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = _look_up(records, copies)
        assert "might_contain" in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.count() == 19


def test_stored_tables_are_compressed_well(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    random_ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("id"))  # made up, as random as real ones
    path = warehouse.stage("raw", "ids", random_ids.coalesce(1), "build")
    assert sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path)) < 20000 * 32 * 0.7


def test_csv_export_gives_measures_of_the_rows_that_break_no_test(spark, scratch_dir):
    tables = made_up_export(spark)
    results = []
    for files in (1, 3):
        folder = f"{scratch_dir}/{files}"
        for _, rows in tables.values():
            random.Random(files).shuffle(rows)
        write_csv(folder, tables, files)
        warehouse = Warehouse(spark, f"{folder}/wh", f"t_csv{files}_")
        run("load", Export(spark, folder), warehouse)
        for name, (columns, rows) in tables.items():
            stored = warehouse.raw(name).select(*columns).collect()
            assert Counter(map(tuple, stored)) == Counter(rows), name
        results.append(as_sorted_rows(run("measures", None, warehouse)[0].collect()))
        aside = Counter((r.table, r.reason) for r in warehouse.table("checks", "quarantined_rows").collect())
        assert aside == {
            ("patients", "patient_id is not unique"): 2,
            ("patients", "birth_date is missing"): 2,
            ("encounters", "patient_id is missing"): 1,
            ("encounters", "encounter_class is not an accepted value"): 1,
            ("encounters", "patient_id matches no kept patient"): 4,
            ("conditions", "patient_id matches no kept patient"): 2,
        }
    bad_patients, bad_encounters = {"T", "N", "E", None, "nobody"}, {"home"}
    kept = {
        n: spark.createDataFrame(
            sorted({r for r in rows if r[c.index("id")] not in bad_patients}, key=str)
            if n == "patients"
            else sorted({r for r in rows if r[c.index("patient")] not in bad_patients and r[0] not in bad_encounters}, key=str)
            if n == "encounters"
            else [r for r in rows if n != "conditions" or r[c.index("patient")] not in bad_patients],
            ", ".join(f"{x} string" for x in c),
        )
        for n, (c, rows) in tables.items()
    }
    assert results[0] == results[1] == as_sorted_rows(Relations(kept).mart_quality_measures.collect())
    assert results[0]


def test_audit_counts_copies_and_leaves_the_load_alone(spark, scratch_dir):
    schema = "id string, name string"
    stored = [("1", "a")] * 3 + [("2", None), ("3", "x")] + [("4", "b")]
    source = [("1", "a")] + [("2", ""), ("3", "x")] + [("5", "c")] * 2
    for folder, rows in (("old", stored), ("new", source)):
        for table in ("payers", "providers"):
            data = rows if table == "payers" else stored[::-1]
            spark.createDataFrame(data, schema).write.parquet(f"{scratch_dir}/{folder}/{table}.parquet")
    warehouse = Warehouse(spark, f"{scratch_dir}/wh", "t_audit_")
    ingest_raw(warehouse, Export(spark, f"{scratch_dir}/old"), ["payers", "providers"]).collect()
    before = warehouse.version().paths
    report = audit_load(warehouse, Export(spark, f"{scratch_dir}/new").table, tables=["payers", "providers"])
    assert {tuple(r) for r in report.collect()} == {("payers", 5, 6, 3, 4, False), ("providers", 6, 6, 0, 0, True)}
    found = {(r.difference, r.record): r.copies for r in warehouse.table("checks", "load_differences").collect()}
    assert found == {
        ("missing", '{"id":"2","name":""}'): 1,
        ("missing", '{"id":"5","name":"c"}'): 2,
        ("extra", '{"id":"1","name":"a"}'): 2,
        ("extra", '{"id":"2","name":null}'): 1,
        ("extra", '{"id":"4","name":"b"}'): 1,
    }
    assert {k: v for k, v in warehouse.version().paths.items() if k[0] == "raw"} == before
    with pytest.raises(StaleLoad, match="payers"):
        require_current(report)
    assert require_current(report.where("passed")).count() == 1


def test_stages_run_alone_and_a_lost_row_fails_the_reconciliation(spark, scratch_dir):
    export = Export(spark, data_dir("sf0.001"))
    warehouse = Warehouse(spark, f"{scratch_dir}/wh", "t_stages_")
    assert run("load", export, warehouse)[1]
    built, passed = run("build", None, warehouse)
    assert built.count() == 10 and not passed  # the test data has repeated ids
    assert ("marts", "mart_readmissions") not in warehouse.version().paths
    assert run("reconcile", export, warehouse)[1]
    warehouse.replace_table("raw", "conditions", warehouse.raw("conditions").limit(10))
    report, passed = run("reconcile", export, warehouse)
    assert not passed and [r.check for r in report.where("NOT passed").collect()] == ["conditions"]


class Stopped(Exception):
    """Stands for a machine that stops while publishing."""


def test_tables_are_published_together_also_after_a_stop(spark, scratch_dir, monkeypatch):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh", "t_publish_")
    names = [("marts", "a"), ("marts", "b"), ("raw", "c")]

    def publish(build: int) -> None:
        warehouse.publish({(s, n): warehouse.stage(s, n, spark.range(build), f"build{build}") for s, n in names})

    def sizes(tables) -> list[int]:
        return [tables.table(*name).count() for name in names]

    publish(1)
    reader = warehouse.version()
    point = Warehouse._point

    def stop_at_second(self, schema, relation, path):
        if relation == "b":
            raise Stopped
        point(self, schema, relation, path)

    with monkeypatch.context() as stopping:
        stopping.setattr(Warehouse, "_point", stop_at_second)
        with pytest.raises(Stopped):
            publish(2)
    assert sizes(reader) == [1, 1, 1]
    assert sizes(warehouse.version()) == [2, 2, 2]
    assert sizes(Warehouse(spark, f"{scratch_dir}/wh", "t_publish_").sync()) == [2, 2, 2]
    # Another catalog, as a new session has it, learns of the tables too.
    assert sizes(Warehouse(spark, f"{scratch_dir}/wh", "t_publish_other_").sync()) == [2, 2, 2]
    warehouse.publish({("raw", "c"): None})
    assert set(warehouse.version().paths) == set(names[:2]) and not warehouse.exists("raw", "c")


def test_pipeline_stops_at_the_first_failing_stage(spark, scratch_dir):
    done = pipeline.run_pipeline(spark, data_dir("sf0.001"), Warehouse(spark, f"{scratch_dir}/wh", "t_pipeline_"))
    assert [(r.stage, r.status) for r in done.frame(spark).collect()] == [("load", "passed"), ("build", "failed"), ("reconcile", "not run"), ("model", "not run")]
