"""Benchmark questions that leaked into documents, also with other numbers and names.

Both sides are reduced to templates: numbers, names and units become typed
slots, all other words stay.  Runs of eight template words are joined by
hash.  A run's hash also says which of its slots hold the same value, so a
question asked with new values matches only where every value was replaced
consistently.

Names are told by their capitals, so copies in other capitals give other
templates.  Runs of four words, in small letters and without slots, find those,
and also copies in which a word was changed.  A document leaks an item if runs
of either kind cover most of the item's words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch
from carespark.llm.words import GOLDEN, find_words, mix, slices, text_bytes

WINDOW = 8
MIN_PLAIN = 4  # fewer plain words don't identify a question
PLAIN_WINDOW = 4
COVERAGE = 0.8

# Units that may follow a number.
UNITS = (
    "mm cm m km inch inches feet foot yards yard mile miles mg g kg pounds pound ounces ounce ml l litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees mph"
).split()
_UNIT_HASHES = np.sort(find_words(pa.array(UNITS)).hashes)
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))


def _since_last(values: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many words ago the same slot value occurred in the same text; 0 if never."""
    order = np.lexsort((at, values, owner))
    v, o, a = values[order], owner[order], at[order]
    again = np.zeros(len(at), np.int64)
    if len(at):
        same = (v[1:] == v[:-1]) & (o[1:] == o[:-1])
        again[order[1:]] = np.where(same, a[1:] - a[:-1], 0)
    return again


class Templates(NamedTuple):
    """Template words of all texts; text i has counts[i] of them."""

    values: np.ndarray  # hash of the word, or the type of the slot
    slot: np.ndarray
    again: np.ndarray  # for a slot: words since its value last occurred
    counts: np.ndarray


def templates(texts: pa.Array) -> Templates:
    data, _ = text_bytes(texts)
    data = np.append(data, np.zeros(2, np.uint8))
    words = find_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    a, b, c = (data[np.minimum(words.starts + k, len(data) - 1)] for k in range(3))
    number = (a >= 48) & (a <= 57)
    small = (b >= 97) & (b <= 122) | (b >= 128)
    name = (a >= 65) & (a <= 90) & small & (words.ends - words.starts > 1)
    name |= (a == 0xC3) & (b <= 0x9E) & (c >= 97)  # accented capitals of Latin-1
    after_number = np.zeros(len(a), bool)
    after_number[1:] = number[:-1] & (owner[1:] == owner[:-1])
    unit = after_number & np.isin(words.hashes, _UNIT_HASHES)
    mark = data[np.maximum(words.starts - 1, 0)]
    close = np.zeros(len(a), bool)
    close[1:] = words.starts[1:] == words.ends[:-1] + 1
    keep = ~(after_number & number & close & ((mark == 44) | (mark == 46)))  # 1,200.50 is one number

    values = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], words.hashes)[keep]
    slot, owner = (number | name | unit)[keep], owner[keep]
    again = np.zeros(len(values), np.int64)
    at = np.flatnonzero(slot)
    again[at] = _since_last(words.hashes[keep][at], owner[at], at)
    return Templates(values, slot, again, np.bincount(owner, minlength=len(texts)))


def plain_words(texts: pa.Array) -> Templates:
    """All words without slots, told apart from those of :func:`templates`."""
    words = find_words(texts)
    n = len(words.hashes)
    return Templates(mix(~words.hashes), np.zeros(n, bool), np.zeros(n, np.int64), np.diff(words.first))


def runs(words: Templates, size: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, first) of the runs of ``size`` words with enough plain ones, in the chosen texts."""
    per_text = np.where(chosen, np.maximum(words.counts - size + 1, 0), 0)
    first = np.concatenate(([0], np.cumsum(per_text)))
    begin = np.concatenate(([0], np.cumsum(words.counts)))[:-1]
    at = np.repeat(begin - first[:-1], per_text) + np.arange(first[-1])
    hashes, plain = np.full(len(at), size, np.uint64), np.zeros(len(at), np.int64)
    for k in range(size):
        repeat = np.where(words.again[at + k] <= k, words.again[at + k], 0).astype(np.uint64)
        hashes = mix(hashes * GOLDEN + words.values[at + k] + repeat)
        plain += ~words.slot[at + k]
    keep = plain >= MIN_PLAIN
    place = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
    return hashes[keep], place[keep], np.concatenate(([0], np.cumsum(keep)))[first]


def _runs_of(table: DataFrame, key: str, sizes: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """(key, plain, size, place, run) for the runs of each row; ``sizes`` says which texts have template runs of which size."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                rows = batch.slice(low, high - low)
                words, plain = templates(rows["text"]), plain_words(rows["small"])
                kinds = [(False, words, size, chosen) for size, chosen in sizes(words.counts)]
                for is_plain, own, size, chosen in [*kinds, (True, plain, PLAIN_WINDOW, np.ones(len(rows), bool))]:
                    hashes, place, first = runs(own, size, chosen)
                    found = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64))], ["place", "run"])
                    lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), found)
                    columns = [rows[key], pa.array(np.full(len(rows), is_plain)), pa.array(np.full(len(rows), size, np.int32)), lists]
                    yield pa.RecordBatch.from_arrays(columns, [key, "plain", "size", "runs"])

    small = F.replace(F.lower("text"), F.lit("ß"), F.lit("ss"))  # the capital form of ß is SS
    kept = table.where(F.col(key).isNotNull()).select(key, "text", small.alias("small"))
    found = kept.mapInArrow(find, f"{key} {dict(table.dtypes)[key]}, plain boolean, size int, runs array<struct<place: int, run: long>>")
    return found.select(key, "plain", "size", F.inline("runs"))


def _covered(places: str) -> Column:
    """How many words the runs of ``size`` words at these places cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + F.col("size") - 1)))))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for each benchmark item that a document holds.

    ``coverage`` is the share of the item's words that lie in runs found in the
    document.  One changed word can take as many words out of all runs as a run
    has; an item of which no more are missing, and twice as many found, counts
    too.  An item of fewer than eight words has one template run, of its
    length; one with fewer than four plain words can't be told from others
    by its template, and one of fewer than four words never matches.  Null
    texts hold nothing and rows without id are left out; rows with equal id
    count as one text.  Other columns are ignored.
    """

    def own_size(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        own = np.minimum(counts, WINDOW)
        return ((size, own == size) for size in range(MIN_PLAIN, WINDOW + 1))

    item_runs = Scratch(documents.sparkSession).store(_runs_of(benchmark, "item_id", own_size).distinct(), "item-runs")
    templated = item_runs.where("NOT plain").select("size").distinct()
    used = sorted(row["size"] for row in templated.collect())  # at most five
    document_runs = _runs_of(documents, "doc_id", lambda counts: ((size, counts >= size) for size in used))
    kind = ["item_id", "plain", "size"]
    totals = item_runs.groupBy(*kind).agg(F.collect_set("place").alias("places")).select(*kind, _covered("places").alias("total"))
    found = (
        document_runs.select("doc_id", "run")
        .join(item_runs, "run")
        .groupBy("doc_id", *kind)
        .agg(F.collect_set("place").alias("places"))
        .select("doc_id", *kind, _covered("places").alias("found"))
        .join(totals, kind)
    )
    one_changed = (F.col("total") - F.col("found") <= F.col("size")) & (F.col("found") >= 2 * F.col("size"))
    return (
        found.where((F.col("found") >= coverage * F.col("total")) | one_changed)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found") / F.col("total")).alias("coverage"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    return documents.join(benchmark_leaks(documents, benchmark).select("doc_id"), "doc_id", "left_anti")
