"""Reading an EHR export: one table per file, every column as text.

An export directory holds ``<table>.parquet`` or ``<table>.csv`` (with a
header) per table, each a file or a folder of part files.  Column names are lower-cased, so headers in any case
resolve the same way, and every column is read as a string: typing is the
staging layer's job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Tables of the export, in load order.
EXPORT_TABLES: tuple[str, ...] = (
    "patients",
    "encounters",
    "conditions",
    "observations",
    "medications",
    "procedures",
    "legacy_procedures",
    "providers",
    "organizations",
    "payers",
)

# Older exports keep part of the procedures in a table of their own; current ones don't have it.
OPTIONAL_TABLES: tuple[str, ...] = ("legacy_procedures",)

# Clinical tables that the jobs model; the other three are loaded and counted.
CLINICAL_TABLES: tuple[str, ...] = EXPORT_TABLES[:7]


def _all_text(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    if all(isinstance(f.dataType, StringType) and f.name == f.name.lower() for f in fields):
        return df
    return df.select(*[F.col(f"`{f.name}`").cast("string").alias(f.name.lower()) for f in fields])


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, all columns as text.

    Quoted fields may hold commas, doubled quotes and newlines; an unquoted
    empty field is NULL and a quoted one is the empty string.  A record with
    the wrong number of fields fails the read.  ``multiLine`` parsing keeps a
    file in one task, so large exports should be split into part files.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
    return _all_text(df)


class MissingTable(LookupError):
    """A table that an export or a warehouse doesn't have."""


class Export:
    """Lazy access to the tables of one export directory.

    Without ``fmt`` every table is read in the format it is found in.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str | None = None):
        if fmt not in (None, "parquet", "csv"):
            raise ValueError(f"unsupported export format: {fmt}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.formats = (fmt,) if fmt else ("parquet", "csv")

    def table(self, name: str) -> DataFrame:
        for fmt in self.formats:
            location = f"{self.path}/{name}.{fmt}"
            try:
                return _all_text(self.spark.read.parquet(location)) if fmt == "parquet" else read_csv_table(self.spark, location)
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise MissingTable(f"{self.path} has no table {name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def present(tables: Callable[[str], DataFrame], *names: str) -> dict[str, DataFrame]:
    """The tables of ``names`` that exist; only optional ones may be missing."""
    found = {}
    for name in names:
        try:
            found[name] = tables(name)
        except LookupError:
            if name not in OPTIONAL_TABLES:
                raise
    return found
