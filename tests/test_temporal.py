"""The bucketed temporal operators against brute-force answers.

Random event histories with ties, NULL keys and NULL times; tiny bucket
widths force windows to cross many bucket boundaries.
"""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from carespark.operators.temporal import attach_next_event, attach_window_sums

BASE = datetime(2020, 1, 1)
HOUR = 3_600_000_000


def _history(seed: int):
    rnd = random.Random(seed)
    events, probes = [], []
    for _ in range(300):
        key = rnd.choice(["a", "b", "c", None])
        t = BASE + timedelta(hours=rnd.randint(0, 200)) if rnd.random() > 0.05 else None
        events.append((key, t, rnd.choice([1, 1, -1]), rnd.randint(0, 3)))
    for i in range(80):
        key = rnd.choice(["a", "b", "c", None])
        t = BASE + timedelta(hours=rnd.randint(-5, 205)) if rnd.random() > 0.05 else None
        probes.append((f"p{i}", key, t))
    return events, probes


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("bucket_hours", [1, 7, 1000])
def test_window_sums_match_brute_force(spark, seed, bucket_hours):
    events, probes = _history(seed)
    ev = spark.createDataFrame(events, "k string, t timestamp_ntz, w_run int, w_look int")
    pr = spark.createDataFrame(probes, "pid string, k string, at timestamp_ntz")
    width = bucket_hours * HOUR
    look = 5 * HOUR
    out = attach_window_sums(
        pr, ev, ["k"], "at", "t", width, lookbacks={"back": ("w_look", look)}, running={"run": "w_run"}
    )
    got = {r.pid: (r.back, r.run) for r in out.collect()}
    assert len(got) == len(probes)
    for pid, key, at in probes:
        if key is None or at is None:
            assert got[pid] == (0, 0)
            continue
        mine = [e for e in events if e[0] == key and e[1] is not None]
        back = sum(e[3] for e in mine if at - timedelta(microseconds=look) <= e[1] < at)
        run = sum(e[2] for e in mine if e[1] <= at)
        assert got[pid] == (back, run), pid


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("bucket_hours", [1, 13, 1000])
def test_next_event_matches_brute_force(spark, seed, bucket_hours):
    events, probes = _history(seed)
    ev = spark.createDataFrame([(k, t) for k, t, _, _ in events], "k string, t timestamp_ntz")
    pr = spark.createDataFrame(probes + probes[:5], "pid string, k string, at timestamp_ntz")
    out = attach_next_event(pr, ev, ["k"], "at", "t", "nxt", bucket_hours * HOUR)
    rows = out.collect()
    assert len(rows) == len(probes) + 5
    for r in rows:
        later = [t for k, t, _, _ in events if r.k is not None and k == r.k and t is not None and r.at is not None and t > r.at]
        assert r.nxt == (min(later) if later else None), r.pid


def test_very_many_events_of_one_key_in_one_bucket(spark):
    """Work must not grow with the number of events in a window: 200,000 events, each second one."""
    n = 200_000
    at = F.timestamp_add("SECOND", F.col("id"), F.lit(BASE).cast("timestamp_ntz"))
    events = spark.range(n).select(F.lit("a").alias("k"), at.alias("t"), F.lit(1).alias("w"), F.lit(1).alias("r"))
    started = time.monotonic()
    sums = attach_window_sums(events.select("k", "t"), events, ["k"], "t", "t", 24 * 31 * HOUR, {"back": ("w", 24 * HOUR)}, {"run": "r"})
    following = attach_next_event(sums, events.select("k", F.col("t").alias("e")), ["k"], "t", "e", "next", 24 * 31 * HOUR)
    row = following.agg(F.sum("back"), F.sum("run"), F.count("next")).first()
    day = 86_400
    assert tuple(row) == (day * (day - 1) // 2 + (n - day) * day, n * (n + 1) // 2, n - 1)
    assert time.monotonic() - started < 60


def test_plan_has_no_nested_loop_join_over_facts(spark):
    events, probes = _history(5)
    ev = spark.createDataFrame(events, "k string, t timestamp_ntz, w_run int, w_look int")
    pr = spark.createDataFrame(probes, "pid string, k string, at timestamp_ntz")
    out = attach_window_sums(pr, ev, ["k"], "at", "t", 10 * HOUR, lookbacks={"b": ("w_look", HOUR)}, running={"r": "w_run"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert out.where(F.col("b") < 0).count() == 0
