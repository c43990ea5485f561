"""Incremental stays and measures equal full rebuilds, however rows are split."""

from __future__ import annotations

from pyspark.sql import functions as F

from carespark.plans import incremental as I
from carespark.plans.model import Relations
from carespark.plans.staging import stg_encounters, stg_procedures
from carespark.plans.stays import inpatient_stays, next_unplanned_admission
from carespark.sources.warehouse import Warehouse
from tests.conftest import as_sorted_rows
from tests.fixtures import boundary_export


def test_stays_merge_is_independent_of_the_split(spark):
    export = boundary_export(spark)
    procedures = stg_procedures(export["procedures"], export["legacy_procedures"])
    typed = stg_encounters(export["encounters"])
    full = as_sorted_rows(next_unplanned_admission(inpatient_stays(typed, procedures)).collect())
    for split in (["e1", "e2", "e6"], ["e4", "e10"], []):
        first = typed.where(F.col("encounter_id").isin(split))
        second = typed.where(~F.col("encounter_id").isin(split))
        # The second batch re-sends every row of the first.
        stays = I.merge_stays(None, first, procedures)
        stays = I.merge_stays(stays, typed, procedures)
        assert as_sorted_rows(stays.collect()) == full


def test_an_upsert_rewrites_only_the_partitions_it_touches(spark, scratch_dir):
    export = boundary_export(spark)
    procedures = stg_procedures(export["procedures"], export["legacy_procedures"])
    typed = stg_encounters(export["encounters"])
    table = I.stays_table(Warehouse(spark, f"{scratch_dir}/wh", "t_upsert_"))
    I.upsert_stays(table, typed, procedures)
    before = table.folders()
    assert as_sorted_rows(table.read().collect()) == as_sorted_rows(next_unplanned_admission(inpatient_stays(typed, procedures)).collect())
    # One stay turns out to be another patient's, and one to be no stay.
    changed = typed.where("encounter_id IN ('e7', 'e10')").withColumns(
        {"patient_id": F.lit("C"), "encounter_class": F.when(F.col("encounter_id") == "e7", "inpatient").otherwise("wellness")}
    )
    parts = I.upsert_stays(table, changed, procedures)
    after = table.folders()
    assert parts == table.parts_of(spark.createDataFrame([("B",), ("C",), ("D",)], "patient_id string"))
    assert {p for p in before.keys() | after.keys() if before.get(p) != after.get(p)} <= parts < before.keys() | parts
    expected = typed.join(changed, "encounter_id", "left_anti").unionByName(changed)
    assert as_sorted_rows(table.read().collect()) == as_sorted_rows(next_unplanned_admission(inpatient_stays(expected, procedures)).collect())


def test_stored_measures_change_only_where_new_rows_matter(spark, scratch_dir):
    export = boundary_export(spark)
    late = {"observations": F.col("date") > "2020-08-01"}
    earlier = {t: df.where(~late[t]) if t in late else df for t, df in export.items()}
    batch = {t: df.where(late[t]) if t in late else df.limit(0) for t, df in export.items()}
    measures = I.StoredMeasures(Warehouse(spark, f"{scratch_dir}/wh", "t_refresh_"))
    measures.build(earlier)
    parts, years = measures.refresh(earlier, batch)
    assert parts == measures.contributions.parts_of(spark.createDataFrame([("A",)], "patient_id string")) and years == {2020}
    assert as_sorted_rows(measures.mart.read().collect()) == as_sorted_rows(Relations(export).mart_quality_measures.collect())
    assert measures.refresh(export, {t: df.limit(0) for t, df in export.items()}) == (set(), set())


def test_measure_refresh_matches_full_build(spark):
    export = boundary_export(spark)
    early = {
        "encounters": F.col("start") < "2020-02-15",
        "conditions": F.col("start") < "2020-02-01",
        "observations": F.col("date") < "2020-06-01",
        "medications": F.col("start") < "2020-01-01",
        "procedures": F.col("start") < "2020-01-01",
        "legacy_procedures": F.lit(True),
    }
    earlier = {t: (df.where(early[t]) if t in early else df) for t, df in export.items()}
    later = {t: (df.where(~early[t]) if t in early else df.limit(0)) for t, df in export.items()}
    old_end = I.data_end_of(earlier["encounters"])
    new_end = I.data_end_of(export["encounters"])
    initial = I.measure_contributions(Relations(earlier))
    affected = I.affected_patients(later, export["encounters"], old_end, new_end)
    refreshed = I.refresh_contributions(initial, export, affected, new_end)
    got = as_sorted_rows(I.measures_from_contributions(refreshed, new_end).collect())
    assert got == as_sorted_rows(Relations(export).mart_quality_measures.collect())
