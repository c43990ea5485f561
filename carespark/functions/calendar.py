"""Calendar arithmetic on zone-free timestamps.

Differences count calendar boundaries crossed, as clinical SQL dialects do:
10:59 to 11:01 crosses one hour boundary, and 31 December to 1 January
crosses one year boundary.  None of the helpers depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_micros(micros: Column | str) -> Column:
    """Inverse of :func:`epoch_micros`."""
    m = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_add("MICROSECOND", m, _epoch())


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    24 x calendar days between the dates plus the difference of the hours of
    day; negative when ``end`` precedes ``start`` and NULL when either is NULL.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 24 + F.hour(e) - F.hour(s)


def year_difference(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed: year(end) - year(start), as a long."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.year(e) - F.year(s)).cast("long")
