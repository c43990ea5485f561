"""Column-level helpers: strict text typing, calendar arithmetic, rounding."""

from carespark.functions.calendar import (
    epoch_micros,
    from_epoch_micros,
    hour_boundaries,
    year_difference,
)
from carespark.functions.parsing import (
    NUMBER_PATTERN,
    blank_to_null_sql,
    lenient_double_sql,
    strict_date_sql,
    strict_double_sql,
    strict_int_sql,
    strict_timestamp_sql,
)
from carespark.functions.rounding import round_half_away

__all__ = [
    "NUMBER_PATTERN",
    "blank_to_null_sql",
    "epoch_micros",
    "from_epoch_micros",
    "hour_boundaries",
    "lenient_double_sql",
    "round_half_away",
    "strict_date_sql",
    "strict_double_sql",
    "strict_int_sql",
    "strict_timestamp_sql",
    "year_difference",
]
