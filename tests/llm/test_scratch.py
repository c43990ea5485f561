from __future__ import annotations

import os
import time

from carespark.llm.scratch import SHUFFLE_CLEANUP, Scratch


def _shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    stored = Scratch(spark).store(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert stored.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
