"""Licence notices in documents: MinHash bands find them, shingle containment confirms them.

A notice and every window of a text are sets of five-word shingles.  In each
of 16 bands both keep the shingle of smallest hash, so a window that holds
four fifths of a notice meets it in some band except with a probability of
0.2 ** 16.  A window can only meet a notice where it holds the notice's own
smallest shingle of that band.  Therefore only windows around those few
shingles are cut out of a text, and no other window is ever built.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.licence_notices import NOTICES

SHINGLE_WORDS = 5
BANDS = 16
CONTAINMENT = 0.8


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _places(words: Column) -> Column:
    """Where shingles begin: 0 to the last; none in texts of fewer words than a shingle."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def licence_notices(
    documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, licence, containment, places) for each licence that a document states.

    ``containment`` is the largest share of a notice's shingles found in one
    window, and ``places`` counts the windows' different positions.  Notices
    have five words at least; shorter texts, null ones among them, state
    nothing.  Case and punctuation don't count.  Rows with equal doc_id count
    as one document, also those without; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(name).alias("licence"), F.lit(text).alias("text")) for i, (name, text) in enumerate(notices)]
    known = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words("text"))
    shingled = known.select(
        "notice", "licence", F.transform(_places(F.col("words")), lambda at: _shingle(F.col("words"), at)).alias("shingles")
    )
    bands = F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band")
    smallest = (
        shingled.select("notice", F.posexplode("shingles").alias("at", "shingle"))
        .select("*", bands)
        .groupBy("notice", "band")
        .agg(F.min_by(F.struct("shingle", "at"), F.xxhash64("shingle", "band")).alias("least"))
        .select("notice", "least.*")
        .distinct()
    )
    # As many rows as notices times bands at most.
    anchors = smallest.join(shingled, "notice")
    found = sorted({row["shingle"] for row in smallest.select("shingle").collect()})
    reach = max((row["n"] for row in shingled.select(F.size("shingles").alias("n")).collect()), default=0)
    margin = reach + SHINGLE_WORDS

    # The words are bound once for each text; a plain column would be split again for each place.
    def windows(words: Column) -> Column:
        hits = F.filter(_places(words), lambda at: _shingle(words, at).isin(found))
        return F.transform(
            hits,
            lambda at: F.struct(
                at.alias("place"),
                _shingle(words, at).alias("shingle"),
                F.least(at, F.lit(margin)).alias("before"),
                F.slice(words, F.greatest(at - margin, F.lit(0)) + 1, F.least(at, F.lit(margin)) + margin + SHINGLE_WORDS).alias("words"),
            ),
        )

    cut = documents.select("doc_id", F.explode(F.get(F.transform(F.array(_words("text")), windows), F.lit(0))).alias("hit"))
    met = cut.select("doc_id", "hit.*").join(F.broadcast(anchors), "shingle")
    # The window begins where the notice would, with a fifth of its length to spare on both sides.
    spare = F.ceil(F.size("shingles") * (1 - containment)).cast("int")
    first = F.greatest(F.col("before") - F.col("at") - spare, F.lit(0))
    last = F.least(F.col("before") - F.col("at") + F.size("shingles") - 1 + spare, F.size("words") - SHINGLE_WORDS)
    window = F.transform(F.sequence(first, last), lambda at: _shingle(F.col("words"), at))
    share = F.size(F.array_intersect(window, "shingles")) / F.size(F.array_distinct("shingles"))
    return (
        met.select("doc_id", "licence", (F.col("place") - F.col("at")).alias("begin"), share.alias("share"))
        .where(F.col("share") >= containment)
        .groupBy("doc_id", "licence")
        .agg(F.max("share").alias("containment"), F.count_distinct("begin").alias("places"))
    )
