"""Publishing reports as files: JSON documents and a sorted measures CSV.

Reports are small (a few rows per check or model), so each is written as a
single file by a one-partition write of an already aggregated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.plans.measures import MEASURE_COLUMNS


def write_json_document(document: DataFrame, path: str) -> str:
    """Write a one-row DataFrame of nested columns as one JSON document."""
    document.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_measures_csv(measures: DataFrame, path: str) -> str:
    """One CSV file with a header, sorted by measure then year; NULL rates are empty fields.

    The mart holds one row per measure and year (a few hundred rows at
    most), so sorting into a single output partition is bounded.
    """
    rate = F.when(F.col("rate").isNull(), F.lit("")).otherwise(F.col("rate").cast("string"))
    (
        measures.select(*[rate.alias("rate") if c == "rate" else F.col(c) for c in MEASURE_COLUMNS])
        .repartition(1)
        .sortWithinPartitions("measure_id", "measurement_year")
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    return path


def reconciliation_document(report: DataFrame) -> DataFrame:
    """One row: overall ``passed`` and the list of checks, as the published document."""
    checks = F.collect_list(
        F.struct(
            F.col("check"),
            "csv_rows",
            "raw_rows",
            "staging_rows",
            F.col("csv_total").cast("double").alias("csv"),
            F.col("warehouse_total").alias("warehouse"),
            "abs_diff",
            "passed",
        )
    )
    # Six checks at most, so collecting them into one document is bounded.
    return report.agg(F.bool_and("passed").alias("passed"), checks.alias("checks"))
