"""Intermediate tables in the folder that a cluster's machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Where neither is set, a local session gets a temporary folder; on a
    cluster that would lose data, so it is an error there.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="carespark-"))
    return context.getCheckpointDir().rstrip("/")


class Scratch:
    """Stores DataFrames as Parquet, so that later steps read rows instead of recomputing them.

    Every table gets a new folder.  A lost executor then costs the tasks it
    was running and no earlier step.  Once a table is written, the shuffle
    files of its query are removed, so that those of many steps don't add up.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
        self._made: dict[int, str] = {}
        self._count = 0

    def folder(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = self.folder(name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def discard(self, *stored: DataFrame) -> None:
        """Remove tables that this object wrote and that nothing will read again."""
        for df in stored:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(df)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
