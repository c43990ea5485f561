"""Rounding of published rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Scale the double by 10^digits, round half away from zero, scale back.

    Scaling first rounds the binary value the way the published rates are
    rounded: 57/800 gives 0.0712, where decimal rounding of 0.07125 would give
    0.0713.
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
