"""Comparing a stored load with the current export, record by record.

Tables are compared as multisets of whole records: a record that the export
holds three times and the store once is missing twice.  Only digests of
records are shuffled; the records behind a difference are looked up after,
where a Bloom filter of the differing digests keeps the others from being
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.operators.checks import union_all
from carespark.sources.export import EXPORT_TABLES, MissingTable
from carespark.sources.warehouse import Warehouse

MISSING, EXTRA = "missing", "extra"

_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
#: Few records differ, so filtering them pays for tables of any size.
FILTERED_LOOKUP = {
    f"{_BLOOM}.enabled": "true",
    f"{_BLOOM}.applicationSideScanSizeThreshold": "0",
    f"{_BLOOM}.creationSideThreshold": "1g",
    f"{_BLOOM}.expectedNumItems": "4000000",
}


class StaleLoad(RuntimeError):
    """Raised after the audit is written, when a stored table differs from the export."""


def _records(tables: Callable[[str], DataFrame], other: Callable[[str], DataFrame], name: str) -> DataFrame:
    """(record, digest) of a table; a table that only the other side has counts as empty here."""

    def found(side: Callable[[str], DataFrame]) -> DataFrame | None:
        try:
            return side(name)
        except MissingTable:
            return None

    own, counterpart = found(tables), found(other)
    if own is None and counterpart is None:
        raise MissingTable(f"neither side has a table {name}")
    columns = sorted({c for df in (own, counterpart) if df is not None for c in df.columns})
    rows = counterpart.limit(0) if own is None else own
    # A column that one side lacks is NULL there.
    values = [F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns]
    record = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return rows.select(record.alias("record")).withColumn("digest", F.unhex(F.md5("record")))


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _look_up(records: DataFrame, copies: DataFrame) -> DataFrame:
    """(digest, copies, record) for the digests in ``copies``."""
    return records.join(copies, "digest").groupBy("digest", "copies").agg(F.min("record").alias("record"))


def audit_load(
    warehouse: Warehouse,
    source: Callable[[str], DataFrame],
    stored: Callable[[str], DataFrame] | None = None,
    tables: Sequence[str] = EXPORT_TABLES,
) -> DataFrame:
    """(table, source_rows, stored_rows, missing_rows, extra_rows, passed), one row per table.

    The stored tables are read as they are.  The report is written to
    ``checks.load_audit``, and every missing or extra record, with how many
    copies of it, to ``checks.load_differences``.
    """
    stored = stored or warehouse.raw
    counts, differences = [], []
    for name in tables:
        try:
            sides = {MISSING: _records(source, stored, name), EXTRA: _records(stored, source, name)}
        except MissingTable:
            continue
        named = F.lit(name).alias("table")
        both = sides[MISSING].select("digest", F.lit(1).alias("n")).unionByName(sides[EXTRA].select("digest", F.lit(-1).alias("n")))
        unequal = both.groupBy("digest").agg(F.sum("n").alias("n")).where("n != 0")
        unequal = warehouse.snapshot(unequal, f"unequal_{name}")
        for kind, records in sides.items():
            copies = unequal.where("n > 0" if kind == MISSING else "n < 0").select("digest", F.abs("n").alias("copies"))
            if copies.isEmpty():
                records = records.limit(0)
            found = _look_up(records, copies)
            differences.append(found.select(named, F.lit(kind).alias("difference"), "copies", "record"))
        counts.append(
            sides[MISSING].agg(F.count(F.lit(1)).alias("source_rows"))
            .crossJoin(sides[EXTRA].agg(F.count(F.lit(1)).alias("stored_rows")))  # one row each
            .select(named, "source_rows", "stored_rows")
        )
    with _settings(warehouse.spark, FILTERED_LOOKUP):
        stored_differences = warehouse.replace_table("checks", "load_differences", union_all(differences))
    by_table = warehouse.spark.read.parquet(stored_differences).groupBy("table").agg(
        *[F.sum(F.when(F.col("difference") == kind, F.col("copies")).otherwise(0)).alias(f"{kind}_rows") for kind in (MISSING, EXTRA)]
    )
    report = union_all(counts).join(by_table, "table", "left").fillna(0, ["missing_rows", "extra_rows"])
    report = report.withColumn("passed", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
    return warehouse.spark.read.parquet(warehouse.replace_table("checks", "load_audit", report))


def require_current(report: DataFrame) -> DataFrame:
    """Raise :class:`StaleLoad` when a table of a written audit differs."""
    failed = [r["table"] for r in report.where("NOT passed").collect()]
    if failed:
        raise StaleLoad("stored tables differ from the export: " + ", ".join(failed))
    return report
