"""Readmission chains against hand-derived and union-find answers."""

from __future__ import annotations

from datetime import timedelta

from carespark import jobs
from carespark.operators.graph import connected_components
from carespark.plans.chains import readmission_chains
from carespark.plans.model import Relations
from carespark.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.fixtures import boundary_export


def test_boundary_chains(spark, scratch_dir):
    store = Warehouse(spark, root=scratch_dir).snapshot
    stays = Relations(boundary_export(spark)).int_inpatient_stays
    got = {r.encounter_id: (r.chain_id, r.chain_size, r.position) for r in readmission_chains(stays, store).collect()}
    assert got == {
        "e2": ("e2", 2, 1),
        "e4": ("e2", 2, 2),
        "e7": ("e7", 1, 1),
        "e10": ("e10", 1, 1),
    }


def test_chains_match_union_find(spark, scratch_dir):
    store = Warehouse(spark, root=scratch_dir).snapshot
    stays_df = store(jobs.next_unplanned_admission(spark, data_dir("sf0.001")), "stays")
    got = {r.encounter_id: r for r in readmission_chains(stays_df, store).collect()}
    stays = {}
    for r in stays_df.collect():
        if r.is_planned is False and r.is_acute is True:
            stays.setdefault(r.encounter_id, r)
    parent = {e: e for e in stays}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    at = {}
    for e, r in stays.items():
        at.setdefault((r.patient_id, r.admitted_at), []).append(e)
    for e, r in stays.items():
        nxt = r.next_unplanned_admitted_at
        if r.patient_id is not None and nxt is not None and nxt <= r.discharged_at + timedelta(days=30):
            for t in at.get((r.patient_id, nxt), []):
                parent[find(e)] = find(t)
    groups = {}
    for e in stays:
        groups.setdefault(find(e), []).append(e)
    assert set(got) == set(stays)
    for members in groups.values():
        head = min(members, key=lambda e: (stays[e].admitted_at, e))
        for e in members:
            position = 1 + sum(stays[o].admitted_at < stays[e].admitted_at for o in members)
            assert (got[e].chain_id, got[e].chain_size, got[e].position) == (head, len(members), position)


def test_long_chain_is_one_component(spark, scratch_dir):
    """5,000 links in a row, plus a separate pair, a repeated edge, a loop and a NULL end."""
    store = Warehouse(spark, root=scratch_dir).snapshot
    chain = spark.range(5000).selectExpr("id AS src", "id + 1 AS dst")
    extra = spark.createDataFrame([(9001, 9002), (9001, 9002), (9005, 9005), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain.union(extra), store).collect()}
    assert got == {**{i: 0 for i in range(5001)}, 9001: 9001, 9002: 9001}
