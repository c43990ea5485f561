"""A catalog-backed warehouse whose tables are replaced whole.

Every write goes to a fresh folder ``<root>/<schema>/<relation>/<build id>``.
Tables that belong together are published together, by one file in
``<root>/published`` that names all their folders.  A file appears whole or not
at all, so :meth:`Warehouse.version` never mixes tables of two builds, also
after a stop while publishing.  Each has a folder of its own, so jobs may publish
at the same time.  Then the catalog entries are pointed at the
same folders, for use by name in SQL; :meth:`Warehouse.sync` does that again
after a stop, and in a new session whose catalog doesn't know the tables yet.
Views are catalog views over stored tables.

The root defaults to ``<spark.sql.warehouse.dir>/carespark``, which on a
cluster is the shared warehouse location.  Superseded build folders are kept;
retention is left to the storage's lifecycle rules, since this code only
removes what it wrote in the same run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.sources.export import MissingTable

PUBLISHED = "published string, schema string, relation string, path string"

COMPRESSION = "zstd"  # random ids in hexadecimal take about half the space that they take with snappy

LAYERS = ("raw", "staging", "reference", "intermediate", "marts", "checks", "reports")


def new_build_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class Version:
    """The tables published at one time; later publishing doesn't change what it reads."""

    def __init__(self, spark: SparkSession, paths: Mapping[tuple[str, str], str]):
        self.spark = spark
        self.paths = dict(paths)

    def table(self, schema: str, relation: str) -> DataFrame:
        if (schema, relation) not in self.paths:
            raise MissingTable(f"no table {schema}.{relation} is published")
        return self.spark.read.parquet(self.paths[schema, relation])

    def raw(self, name: str) -> DataFrame:
        return self.table("raw", name)


class Warehouse:
    """Named schemas of tables and views with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str | None = None, database_prefix: str = ""):
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/") if root else f"{base.rstrip('/')}/carespark"
        self.prefix = database_prefix

    # naming
    def database(self, schema: str) -> str:
        return f"{self.prefix}{schema}"

    def name(self, schema: str, relation: str) -> str:
        return f"`{self.database(schema)}`.`{relation}`"

    def ensure_schema(self, schema: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(schema)}`")

    def exists(self, schema: str, relation: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(schema)}.{relation}")

    # writes
    def stage(self, schema: str, relation: str, df: DataFrame, build_id: str) -> str:
        """Write a relation's new version to its own folder; nothing is published yet."""
        path = f"{self.root}/{schema}/{relation}/{build_id}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def publish(self, tables: Mapping[tuple[str, str], str | None]) -> None:
        """Replace all of ``tables`` at once: (schema, relation) to its written folder, or ``None`` to withdraw it."""
        at = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = [(at, schema, relation, path) for (schema, relation), path in tables.items()]
        log = self.spark.createDataFrame(rows, PUBLISHED)
        log.coalesce(1).write.parquet(f"{self.root}/published/{at}")
        for (schema, relation), path in tables.items():
            self._point(schema, relation, path)

    def version(self) -> Version:
        """What is published now."""
        try:
            log = self.spark.read.schema(PUBLISHED).option("recursiveFileLookup", True).parquet(f"{self.root}/published")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version(self.spark, {})
        latest = log.groupBy("schema", "relation").agg(F.max(F.struct("published", "path")).alias("latest"))
        rows = latest.where("latest.path IS NOT NULL").select("schema", "relation", "latest.path").collect()
        return Version(self.spark, {(schema, relation): path for schema, relation, path in rows})

    def sync(self) -> Warehouse:
        """Point the catalog's tables at what is published."""
        for (schema, relation), path in self.version().paths.items():
            self._point(schema, relation, path)
        return self

    def _point(self, schema: str, relation: str, path: str | None) -> None:
        """Point the catalog table at a completely written folder, or drop the entry; files stay.

        ``CREATE TABLE IF NOT EXISTS`` followed by ``ALTER TABLE ... SET
        LOCATION`` is safe when several jobs publish the same relation at
        once: the last pointer set wins and no reader sees a missing table.
        """
        if "/" in relation:  # one partition of a table has no catalog entry
            return
        self.ensure_schema(schema)
        name = self.name(schema, relation)
        if path is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            return
        if self.exists(schema, relation):
            if self.kind(schema, relation) == "view":
                self.spark.sql(f"DROP VIEW IF EXISTS {name}")
            elif self.spark.table(name).schema != self.spark.read.parquet(path).schema:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.database(schema)}.{relation}")

    def replace_table(self, schema: str, relation: str, df: DataFrame, build_id: str | None = None) -> str:
        """Write and publish in one step; returns the folder of the new version."""
        path = self.stage(schema, relation, df, build_id or new_build_id())
        self.publish({(schema, relation): path})
        return path

    def define_view(self, schema: str, relation: str, select_sql: str) -> None:
        self.ensure_schema(schema)
        name = self.name(schema, relation)
        if self.exists(schema, relation) and self.kind(schema, relation) != "view":
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")

    def snapshot(self, df: DataFrame, name: str, build_id: str | None = None) -> DataFrame:
        """Write ``df`` to a fresh work folder and read it back, cutting its lineage.

        Used where a DataFrame feeds many later jobs (cross-validation
        fits), so they read stored rows instead of recomputing the plan.
        """
        path = f"{self.root}/work/{name}/{build_id or new_build_id()}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    # reads
    def table(self, schema: str, relation: str) -> DataFrame:
        return self.spark.table(self.name(schema, relation))

    def raw(self, name: str) -> DataFrame:
        """A loaded table as it was exported."""
        if not self.exists("raw", name):
            raise MissingTable(f"no table {name} is loaded")
        return self.table("raw", name)

    def kind(self, schema: str, relation: str) -> str:
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(schema, relation)}")
            .where("col_name = 'Type'")
            .collect()
        )
        return "view" if rows and rows[0]["data_type"].upper() == "VIEW" else "table"
