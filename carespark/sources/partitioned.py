"""Tables of which only some partitions are replaced, all at the same moment."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.sources.warehouse import COMPRESSION, Version, Warehouse, new_build_id

PART = "part"


def by_patient(parts: int) -> Callable[[], Column]:
    """Partitions of about equally many patients; rows without a patient share one."""
    return lambda: F.pmod(F.xxhash64("patient_id"), F.lit(parts)).cast("int")


class PartitionedTable:
    """A warehouse table whose partitions lie in folders of their own.

    A replacement writes new folders for the partitions it touches and
    publishes them together, so readers see none or all of it, and a stop
    half way changes nothing.  ``part`` gives a row's partition, a number.
    """

    def __init__(self, warehouse: Warehouse, schema: str, relation: str, part: Callable[[], Column]):
        self.warehouse, self.schema, self.relation, self.part = warehouse, schema, relation, part

    def folders(self, version: Version | None = None) -> dict[int, str]:
        """The folder of each partition that has rows."""
        paths = (version or self.warehouse.version()).paths
        prefix = f"{self.relation}/"
        return {int(r[len(prefix) :]): path for (s, r), path in paths.items() if s == self.schema and r.startswith(prefix)}

    def read(self, parts: Collection[int] | None = None, version: Version | None = None) -> DataFrame | None:
        """All rows, or those of some partitions; ``None`` where there are none."""
        folders = [path for part, path in self.folders(version).items() if parts is None or part in parts]
        return self.warehouse.spark.read.parquet(*folders) if folders else None

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The partitions that rows belong to; at most as many as the table has."""
        return {r[0] for r in rows.select(self.part().alias(PART)).distinct().collect()}

    def replace(self, rows: DataFrame, parts: Collection[int] | None = None) -> None:
        """Replace the given partitions by ``rows``, all of which must belong to them; without ``parts``, the whole table."""
        folder = f"{self.warehouse.root}/{self.schema}/{self.relation}/{new_build_id()}"
        rows.withColumn(PART, self.part()).repartition(PART).write.partitionBy(PART).parquet(folder, compression=COMPRESSION)
        written = {r[0] for r in self.warehouse.spark.read.schema(f"{PART} int").parquet(folder).distinct().collect()}
        replaced = set(self.folders() if parts is None else parts) | written
        if parts is not None and not written <= set(parts):
            raise ValueError(f"rows of partitions {sorted(written - set(parts))} were not to be replaced")
        self.warehouse.publish(
            {(self.schema, f"{self.relation}/{p}"): f"{folder}/{PART}={p}" if p in written else None for p in sorted(replaced)}
        )
