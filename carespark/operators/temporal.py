"""Per-key temporal joins expressed as bucketed window functions.

The operators attach to each *probe* row (a stay, say) an aggregate over the
*events* of the same key (patient) positioned in time relative to the
probe: the next event after it (forward as-of join), sums over look-back
windows before it, and running totals up to it.  Probe rows travel through
the window with all their columns, so no result has to be joined back and
repeated probe rows are handled like any other row.

Rather than one window partition per key, which would put a patient holding a
large share of all rows into one task, time is cut into buckets and windows
run per ``(key, bucket)``.  What crosses a bucket boundary comes from a second
window over one summary row per key and bucket.  That table has at most (time
span / bucket width) rows per key, however many rows the key has.  All window
frames only grow from row to row, so the work is linear in the rows.

Times are compared as microseconds since 1970 (see
:func:`carespark.functions.epoch_micros`).  Probe rows with a NULL key or
time get NULL (next event) or 0 (sums); events with a NULL key or time are
ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.calendar import epoch_micros

_B = "_bucket"
_T = "_t"
_PROBE = "_is_probe"


def time_bucket(t: Column, width: int) -> Column:
    """Floor division of a long time by ``width``, exact for negative times."""
    w = F.lit(int(width)).cast("long")
    return ((t - F.pmod(t, w)) / w).cast("long")


def _valid(keys: Sequence[str], time_col: str) -> Column:
    cond = F.col(time_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _union_with_probes(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Probe rows (all columns) stacked with event rows (key, time, weights)."""
    return probes.unionByName(events, allowMissingColumns=True)


def attach_window_sums(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    bucket_width: int,
    lookbacks: Mapping[str, tuple[str, int]] | None = None,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add look-back sums and running totals to every probe row.

    * ``lookbacks`` maps an output column to ``(event weight column, length)``:
      the sum of that weight over events with time in ``[t - length, t)``.
    * ``running`` maps an output column to an event weight column: the sum
      over events with time at or before ``t``.  With +1 at interval starts
      and -1 at their ends it counts the intervals open at ``t``.

    Both are one sweep over time: for a look-back, an event adds its weight
    right after its time and takes it back when it leaves the window.  So every
    output is a running total, however many events a window holds.  One
    shuffle on ``(key, bucket)`` carries probes and events together; a per-key
    window over bucket totals adds the buckets before.
    """
    keys = list(keys)
    lookbacks = dict(lookbacks or {})
    running = dict(running or {})
    outputs = [*lookbacks, *running]

    ok = _valid(keys, probe_time)
    t = epoch_micros(probe_time)
    pr = probes.where(ok).select(
        "*", t.alias(_T), time_bucket(t, bucket_width).alias(_B), F.lit(True).alias(_PROBE)
    )

    te = epoch_micros(event_time)
    # When an event changes each output, and by how much.
    changes = [(o, te, F.col(w)) for o, w in running.items()]
    for o, (w, length) in lookbacks.items():
        changes += [(o, te + 1, F.col(w)), (o, te + int(length) + 1, -F.col(w))]
    steps = F.array(
        *[
            F.struct(at.alias(_T), *[(by if o == out else F.lit(0)).cast("long").alias(f"_w_{o}") for o in outputs])
            for out, at, by in changes
        ]
    )
    nonzero = " OR ".join(f"`_w_{o}` != 0" for o in outputs)
    own = (
        events.where(_valid(keys, event_time))
        .select(*keys, F.inline(steps))
        .where(nonzero)
        .withColumns({_B: time_bucket(F.col(_T), bucket_width), _PROBE: F.lit(False)})
    )
    u = _union_with_probes(pr, own)

    upto = Window.partitionBy(*keys, _B).orderBy(_T).rangeBetween(Window.unboundedPreceding, 0)
    result = u.withColumns({f"_in_{o}": F.sum(f"_w_{o}").over(upto) for o in outputs}).where(F.col(_PROBE))
    # Totals of earlier buckets: one row per key and bucket, taken from the
    # events in their own bucket plus the buckets that hold probes.
    totals = own.groupBy(*keys, _B).agg(*[F.sum(f"_w_{o}").alias(f"_tot_{o}") for o in outputs])
    probe_buckets = pr.select(*keys, _B).distinct().select(*keys, _B, *[F.lit(0).cast("long").alias(f"_tot_{o}") for o in outputs])
    per_bucket = totals.unionByName(probe_buckets).groupBy(*keys, _B).agg(*[F.sum(f"_tot_{o}").alias(f"_tot_{o}") for o in outputs])
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, _B, *[F.sum(f"_tot_{o}").over(earlier).alias(f"_pre_{o}") for o in outputs])
    result = result.join(before, [*keys, _B], "left").select(
        *probes.columns,
        *[(F.coalesce(f"_in_{o}", F.lit(0)) + F.coalesce(f"_pre_{o}", F.lit(0))).cast("long").alias(o) for o in outputs],
    )

    missing = probes.where(~ok).withColumns({o: F.lit(0).cast("long") for o in outputs})
    return result.unionByName(missing)


def attach_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    output: str,
    bucket_width: int,
) -> DataFrame:
    """Add the earliest event time strictly after each probe's time (forward as-of).

    Unlike ``lead()``, this looks at events only, so probes that are not
    themselves events still find the next qualifying one, and an event at the
    probe's own instant does not qualify.  NULL when no later event exists.
    The result keeps the event time's type.
    """
    keys = list(keys)
    ok = _valid(keys, probe_time)
    t = epoch_micros(probe_time)
    pr = probes.where(ok).select(
        "*", t.alias(_T), time_bucket(t, bucket_width).alias(_B), F.lit(True).alias(_PROBE)
    )
    te = epoch_micros(event_time)
    ev = events.where(_valid(keys, event_time)).select(
        *keys,
        te.alias(_T),
        time_bucket(te, bucket_width).alias(_B),
        F.lit(False).alias(_PROBE),
        te.alias("_e"),
    )
    u = _union_with_probes(pr, ev)

    # Latest first, so that the frame only grows from row to row.
    after = Window.partitionBy(*keys, _B).orderBy(F.col(_T).desc()).rangeBetween(Window.unboundedPreceding, -1)
    within = u.withColumn("_within", F.min("_e").over(after))
    # Earliest event of every later bucket: one row per key and bucket, taken
    # from the events plus the buckets that hold probes.
    per_bucket = (
        ev.groupBy(*keys, _B)
        .agg(F.min(_T).alias("_bmin"))
        .unionByName(pr.select(*keys, _B).distinct().withColumn("_bmin", F.lit(None).cast("long")))
        .groupBy(*keys, _B)
        .agg(F.min("_bmin").alias("_bmin"))
    )
    later = per_bucket.select(
        *keys,
        _B,
        F.min("_bmin")
        .over(Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_later"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    result = (
        within.where(F.col(_PROBE))
        .join(later, [*keys, _B], "left")
        .withColumn(output, F.timestamp_add("MICROSECOND", F.coalesce("_within", "_later"), epoch))
        .select(*probes.columns, output)
    )
    missing = probes.where(~ok).withColumn(output, F.lit(None).cast("timestamp_ntz"))
    return result.unionByName(missing)
