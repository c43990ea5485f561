"""Typing of export text as Spark SQL expressions.

The staging relations are defined once as SQL expressions so that the same
text serves both the DataFrame jobs (``selectExpr``) and the catalog views of
the warehouse.  Strict forms fail the job on malformed non-empty text; the
lenient form turns it into NULL.  Empty strings are treated as missing.
"""

from __future__ import annotations

# A whole text that is one plain decimal number, optionally signed, with an
# optional exponent; surrounding blanks are allowed.  Java-style suffixes
# ("1d"), "NaN", "Infinity" and grouping commas are not numbers here.
NUMBER_PATTERN = r"^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"
INTEGER_PATTERN = r"^\\s*[+-]?[0-9]+\\s*$"
# Casts also take a year or a month alone, or a date with other text behind it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def _q(column: str) -> str:
    return f"`{column}`"


def blank_to_null_sql(column: str) -> str:
    """The column with the empty string read as NULL."""
    return f"NULLIF({_q(column)}, '')"


def _strict_cast(column: str, target: str, pattern: str) -> str:
    c = _q(column)
    return (
        f"CASE WHEN NULLIF({c}, '') IS NULL THEN CAST(NULL AS {target}) "
        f"WHEN {c} RLIKE '{pattern}' AND try_cast({c} AS {target}) IS NOT NULL THEN try_cast({c} AS {target}) "
        f"ELSE raise_error(concat('malformed {target.lower()} in column {column}: ', {c})) END"
    )


def strict_timestamp_sql(column: str) -> str:
    """Wall-clock timestamp without zone; a trailing zone designator is ignored.

    Malformed non-empty text fails the job, whether or not ANSI mode is on.
    """
    return _strict_cast(column, "TIMESTAMP_NTZ", TIMESTAMP_PATTERN)


def strict_date_sql(column: str) -> str:
    """Calendar date; malformed non-empty text fails the job."""
    return _strict_cast(column, "DATE", DATE_PATTERN)


def _strict_number(column: str, pattern: str, target: str) -> str:
    c = _q(column)
    return (
        f"CASE WHEN NULLIF({c}, '') IS NULL THEN CAST(NULL AS {target}) "
        f"WHEN {c} RLIKE '{pattern}' THEN CAST(TRIM({c}) AS {target}) "
        f"ELSE raise_error(concat('malformed number in column {column}: ', {c})) END"
    )


def strict_double_sql(column: str) -> str:
    """Double from a plain decimal text; any other non-empty text fails."""
    return _strict_number(column, NUMBER_PATTERN, "DOUBLE")


def strict_int_sql(column: str) -> str:
    """Integer from a decimal text; a fraction rounds half away from zero."""
    c = _q(column)
    return (
        f"CASE WHEN NULLIF({c}, '') IS NULL THEN CAST(NULL AS INT) "
        f"WHEN {c} RLIKE '{INTEGER_PATTERN}' THEN CAST(TRIM({c}) AS INT) "
        f"WHEN {c} RLIKE '{NUMBER_PATTERN}' THEN CAST(ROUND(CAST(TRIM({c}) AS DOUBLE)) AS INT) "
        f"ELSE raise_error(concat('malformed integer in column {column}: ', {c})) END"
    )


def lenient_double_sql(column: str) -> str:
    """Double when the whole text is one decimal number, otherwise NULL."""
    c = _q(column)
    return f"CASE WHEN {c} RLIKE '{NUMBER_PATTERN}' THEN CAST(TRIM({c}) AS DOUBLE) END"


def parses_as_timestamp_sql(column: str) -> str:
    """True when the text is missing or types as a timestamp."""
    c = _q(column)
    return f"(NULLIF({c}, '') IS NULL OR ({c} RLIKE '{TIMESTAMP_PATTERN}' AND try_cast({c} AS TIMESTAMP_NTZ) IS NOT NULL))"


def parses_as_double_sql(column: str) -> str:
    """True when the text is missing or is a plain decimal number."""
    c = _q(column)
    return f"(NULLIF({c}, '') IS NULL OR {c} RLIKE '{NUMBER_PATTERN}')"
