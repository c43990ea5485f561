"""Small made-up documents with the odd rows that every corpus job must bear."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "nrst"]


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture()
def documents(spark):
    """Builds (doc_id, text) with columns whose names the jobs also use."""

    def build(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return table.selectExpr("*", "'x' AS node", "1 AS row", "CAST(NULL AS string) AS lang", "2 AS bucket", "3 AS part")

    return build
