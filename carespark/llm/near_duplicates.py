"""Near-duplicate documents by weighted MinHash over bags of word shingles.

A document is the bag (multiset) of its five-word shingles.  Its signature
follows BagMinHash: every shingle owns a Poisson process of points (time,
register, level), split into level ranges 1, 2, 3-4, 5-8 and so on, and a
shingle that occurs w times uses the points of levels up to w.  A register
keeps the earliest time that reaches it, so two documents agree in a register
with a probability of exactly their weighted Jaccard similarity.  Points
later than all registers need are never drawn.

Documents with equal bags collapse into one.  Bands of registers give
candidates among the others.  Those that agree in too few registers overall are
dropped, the others are checked with the exact bag overlap and joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.grouping import group_similar
from carespark.llm.scratch import Scratch
from carespark.llm.words import GOLDEN, find_words, long_lists, mix, range_sums, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4  # a pair of similarity 0.8 shares at least one of 16 bands of 4 with probability 0.9998


def _unit(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, count, first): each text's distinct shingles, sorted, and where the text's begin."""
    found, first = shingles(find_words(texts), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(found)))
    return found[at], counts, np.searchsorted(owner[at], np.arange(len(texts) + 1))


def bag_signatures(elements: np.ndarray, counts: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` registers for each bag; those of an empty bag are infinite."""
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    weight = np.bincount(owner, counts, texts)
    out = np.full(texts * size, np.inf)
    horizon = size * (np.log(size) + 5) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        low, high = 0, 1
        active = np.flatnonzero(open_[owner])
        while len(active := active[counts[active] > low]):
            now, time, draw = active, np.zeros(len(active)), 0
            while len(now):
                point = mix(elements[now] + np.uint64(((high << 24) + draw) * int(GOLDEN) % 2**64))
                time = time - np.log(_unit(point)) / (high - low)
                early = time < horizon[owner[now]]
                now, time, point = now[early], time[early], mix(~point[early])
                level = low + 1 + (point >> np.uint64(32)).astype(np.int64) % (high - low)
                register = (point & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
                reached = level <= counts[now]
                np.minimum.at(out, owner[now[reached]] * size + register[reached], time[reached])
                draw += 1
            low, high = high, 2 * high
        open_ &= ~np.isfinite(out.reshape(texts, size)).all(axis=1)
        horizon = np.where(open_, horizon * 2, horizon)
    return out.reshape(texts, size)


def outlines(registers: np.ndarray) -> np.ndarray:
    """Four bits of each register, sixteen registers to a number."""
    bits = (mix(registers) & np.uint64(15)).reshape(len(registers), -1, 16)
    return np.bitwise_or.reduce(bits << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)


def plausible_pair(a: Column, b: Column, similarity: float) -> Column:
    """Whether two outlines differ in no more registers than documents of this similarity do.

    Registers differ independently, so their number is binomial; 2.5 standard
    deviations above its mean lose less than one in a hundred pairs right at
    the threshold, and fewer above it.
    """
    size = BANDS * ROWS
    differ = (1 - similarity) * 15 / 16  # one in sixteen different registers has the same four bits
    count = F.lit(0)
    for i in range(size // 16):
        x = a[i].bitwiseXOR(b[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        count += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return count <= size * differ + 2.5 * (size * differ * (1 - differ)) ** 0.5


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            elements, counts, first = bags(part["text"])
            registers = bag_signatures(elements, counts, first, BANDS * ROWS).view(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64) * GOLDEN
            for row in range(ROWS):
                keys = mix(keys + registers[:, row::ROWS])
            tagged = mix(elements + counts.astype(np.uint64) * GOLDEN)
            prints = [range_sums(x, first).view(np.int64) for x in (tagged, mix(~tagged))]
            sketched = pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(prints[0]), pa.array(prints[1]), long_lists(keys), long_lists(outlines(registers))],
                ["doc_id", "print_a", "print_b", "bands", "outline"],
            )
            yield sketched.filter(pa.array(np.diff(first) > 0))


def _bag_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bag as sorted hashes of (shingle, 1st), (shingle, 2nd) and so on, 8 bytes each."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            found, first = shingles(find_words(part["text"]), SHINGLE_WORDS)
            members = []
            for a, b in zip(first[:-1], first[1:]):
                bag = np.sort(found[a:b])
                copy = np.arange(len(bag)) - np.searchsorted(bag, bag)
                members.append(np.sort(mix(bag + copy.astype(np.uint64) * GOLDEN)).tobytes())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(members, pa.binary())], ["node", "detail"])


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags from :func:`_bag_members`."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = np.sort(np.concatenate((x, y)))
    common = int((both[1:] == both[:-1]).sum())
    return common / max(1, len(both) - common)


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every document; a group's id is its smallest doc_id.

    Documents of at least ``similarity`` share a group, as do documents that
    others link.  Case and punctuation don't count.  A document without words
    (a null, empty or blank text) is a group of its own.  Rows with equal
    doc_id count as one document, found by any of its texts; it is returned
    once.  Rows without doc_id can't be told apart and are left out.  Other
    columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.lower("text").alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    sketches = scratch.store(
        texts.mapInArrow(_sketch, f"doc_id {id_type}, print_a long, print_b long, bands array<long>, outline array<long>"), "sketches"
    )
    same = ["print_a", "print_b"]
    first = scratch.store(sketches.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first-of-equal")
    equal = sketches.select("doc_id", *same).join(first, same).select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    equal = scratch.store(equal.where("src != dst"), "equal")
    distinct = sketches.join(first.select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same])

    buckets = distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).distinct()

    def bags_of(nodes: DataFrame) -> DataFrame:
        wanted = texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
        return wanted.mapInArrow(_bag_members, f"node {id_type}, detail binary")

    groups = group_similar(
        buckets,
        distinct.select(F.col("doc_id").alias("node"), "outline"),
        lambda a, b: plausible_pair(a, b, similarity),
        bags_of,
        lambda a, b: bag_similarity(a, b) >= similarity,
        scratch,
        equal,
        keep_details=True,
    )
    return (
        texts.select("doc_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))
    )


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one of smallest doc_id.

    Of several rows with that doc_id one stays.  Rows without doc_id stay.
    """
    groups = near_duplicate_groups(documents, similarity)
    kept = documents.join(groups.where("doc_id = group_id").select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id IS NULL"))
