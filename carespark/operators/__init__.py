"""Reusable relational operators that Spark has no single built-in for.

* :mod:`carespark.operators.temporal` - per-key time-series joins (forward
  as-of, look-back counts, running totals) as time-bucketed windows, so a
  patient with a huge history is split over many tasks.
* :mod:`carespark.operators.ranking` - global row numbers and running sums
  without a single-partition window.
* :mod:`carespark.operators.checks` - generic data tests (unique, not null,
  relationships, accepted values).
"""
