"""Raw CSV loads, whole-table replacement and staging views."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from carespark.plans.build import ingest_raw
from carespark.sources.export import Export, read_csv_table
from carespark.sources.warehouse import Warehouse


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_fields_with_quotes_commas_and_newlines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "patients.csv")
    # Invented rows: a quoted comma, a doubled quote, a quoted newline, a quoted empty field.
    _write(path, 'ID,Address,Note\n1,"12 Main St, Apt 4","said ""hi"""\n2,"line one\nline two",""\n3,,plain\n')
    rows = read_csv_table(spark, path).orderBy("id").collect()
    assert [r.id for r in rows] == ["1", "2", "3"]
    assert rows[0].address == "12 Main St, Apt 4" and rows[0].note == 'said "hi"'
    assert rows[1].address == "line one\nline two" and rows[1].note == ""
    assert rows[2].address is None


def test_ragged_record_fails_the_load_and_keeps_earlier_raw_tables(spark, scratch_dir):
    good, bad = os.path.join(scratch_dir, "good"), os.path.join(scratch_dir, "bad")
    os.makedirs(good)
    os.makedirs(bad)
    _write(os.path.join(good, "payers.csv"), "id,name\n1,a\n2,b\n")
    _write(os.path.join(bad, "payers.csv"), "id,name\n1,a\n2,b,extra\n")
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), database_prefix="t_ragged_")
    ingest_raw(warehouse, Export(spark, good, "csv"), ["payers"]).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_raw(warehouse, Export(spark, bad, "csv"), ["payers"]).collect()
    assert warehouse.table("raw", "payers").count() == 2


def test_replace_table_swaps_whole_versions(spark, scratch_dir):
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), database_prefix="t_replace_")
    warehouse.replace_table("marts", "m", spark.range(3))
    first = warehouse.table("marts", "m")
    assert first.count() == 3
    warehouse.replace_table("marts", "m", spark.range(5))
    assert warehouse.table("marts", "m").count() == 5
    warehouse.define_view("staging", "v", f"SELECT id * 2 AS x FROM {warehouse.name('marts', 'm')}")
    assert warehouse.kind("staging", "v") == "view" and warehouse.kind("marts", "m") == "table"
    assert sorted(r.x for r in warehouse.table("staging", "v").collect()) == [0, 2, 4, 6, 8]


def test_jobs_may_publish_at_the_same_time(spark, scratch_dir):
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), database_prefix="t_together_")
    names = [f"m{i}" for i in range(24)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: warehouse.replace_table("marts", name, spark.range(2)), names))
    assert {relation for _, relation in warehouse.version().paths} == set(names)


def test_materialize_twice_gives_the_same_rows(spark, scratch_dir):
    from carespark.plans.build import materialize_layers
    from tests.conftest import data_dir

    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), database_prefix="t_layers_")
    export = Export(spark, data_dir("sf0.001"))
    ingest_raw(warehouse, export).collect()
    first = {r.relation: (r.schema_name, r.kind, r.rows) for r in materialize_layers(warehouse).collect()}
    second = {r.relation: (r.schema_name, r.kind, r.rows) for r in materialize_layers(warehouse).collect()}
    assert first == second
    assert first["stg_patients"][:2] == ("staging", "view")
    assert first["chronic_condition_codes"] == ("reference", "table", 11)
    assert first["planned_admission_types"][2] == 2 and first["planned_procedure_codes"][2] == 9
