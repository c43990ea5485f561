"""Lines that documents repeat, exactly or nearly: all but the first occurrence go.

Lines are normalised to their words in small letters.  Equal ones collapse by
hash.  Others are candidates if they share one of their rarest word pairs: an
edit changes two pairs of neighbouring words at most, so of two lines that are
similar enough, the rarest 2 * (1 - similarity) of each line's pairs and one more
have a pair in common.  Any fixed order of the pairs would do; with the rarest
first, few strangers meet.  Candidates whose words can't be alike by a parity
bitmap are dropped, the others are compared by edit distance in words, and each
connected group keeps one occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.grouping import group_similar
from carespark.llm.scratch import Scratch
from carespark.llm.words import GOLDEN, Words, find_words, mix, range_sums, slices, text_bytes

SIMILARITY = 0.8
MIN_WORDS = 3  # shorter lines, such as a closing bracket, recur without being copies
WORD_SHARE = 1 << 17  # words rarer than one in so many count as equally rare
ROUNDING = 1e-9

_WORD = re.compile("[a-z0-9\x80-\U0010ffff]+")


def line_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """All words; where each line's words begin; and where each text's lines begin."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    words = find_words(texts)
    first_line = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return words, np.append(np.searchsorted(words.starts, starts), len(words.starts)), first_line


def line_hashes(words: Words, first: np.ndarray) -> np.ndarray:
    """A hash of each line's words in their order."""
    place = np.arange(len(words.hashes)) - np.repeat(first[:-1], np.diff(first))
    return mix(range_sums(mix(words.hashes + place.astype(np.uint64) * GOLDEN), first)).view(np.int64)


def line_parities(words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each line: whether an odd number of its words have that bit.

    Lines differ in no more bits than words.
    """
    bit = words.hashes >> np.uint64(57)
    halves = []
    for half in range(2):
        own = np.where(bit >> np.uint64(6) == half, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0))
        odd = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(own)))
        halves.append((odd[first[1:]] ^ odd[first[:-1]]).view(np.int64))
    return halves[0], halves[1]


def rarest_pairs(
    words: Words, first: np.ndarray, lines: np.ndarray, frequent: np.ndarray, counts: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """(pair, owner): the pairs of neighbouring words by which each chosen line meets similar ones.

    ``frequent`` has the sorted hashes of frequent words, ``counts`` how often
    each occurs.  A pair that a line repeats counts anew each time.
    """
    size = np.diff(first)[lines]
    n_pairs = np.maximum(size - 1, 0)
    owner = np.repeat(np.arange(len(lines)), n_pairs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n_pairs) - n_pairs, n_pairs) + first[lines][owner]
    place = np.searchsorted(frequent, words.hashes).clip(max=max(len(frequent) - 1, 0))
    often = np.zeros(len(words.hashes))
    if len(frequent):
        often = np.log(np.where(frequent[place] == words.hashes, counts[place], counts.min()))
    pairs = mix(words.hashes[at] * GOLDEN + words.hashes[at + 1])
    expected = (often[at] + often[at + 1]).astype(np.float32)

    order = np.lexsort((pairs, owner))
    pairs, expected = pairs[order], expected[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
    index = np.arange(len(pairs))
    copy = index - np.maximum.accumulate(np.where(new, index, 0))
    pairs = mix(pairs + copy.astype(np.uint64) * GOLDEN)

    order = np.lexsort((pairs, expected, owner))
    rank = index - np.repeat(np.cumsum(n_pairs) - n_pairs, n_pairs)
    chosen = rank <= np.floor(2 * (1 - similarity) * size + ROUNDING)[owner]
    return pairs[order][chosen].view(np.int64), owner[chosen]


def _lines(with_words: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                rows = batch.slice(low, high - low)
                words, first, first_line = line_words(rows["text"])
                kept = np.flatnonzero(np.diff(first) >= MIN_WORDS)
                owner = np.searchsorted(first_line, kept, "right") - 1
                columns = {
                    "doc_id": rows["doc_id"].take(pa.array(owner)),
                    "version": rows["version"].take(pa.array(owner)),
                    "line": pa.array((kept - first_line[owner]).astype(np.int32)),
                    "content": pa.array(line_hashes(words, first)[kept]),
                }
                if with_words:
                    columns["words"] = pa.array(np.diff(first)[kept])
                    columns["odd_a"], columns["odd_b"] = (pa.array(half[kept]) for half in line_parities(words, first))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return find


def _frequent_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent words and about how often each occurs; WORD_SHARE words at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                hashes = find_words(batch["text"].slice(low, high - low)).hashes
                found, n = np.unique(hashes, return_counts=True)
                often = n * WORD_SHARE >= len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "word").limit(WORD_SHARE).toPandas()
    hashes, counts = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    counts = np.maximum(counts, counts.sum() // WORD_SHARE + 1)
    return hashes[order], counts[order]


def _candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """(bucket, node): lines, by the hash of their words, that share a rare word pair with another one."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_words(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words, first, _ = line_words(batch["text"].slice(low, high - low))
                content, lines = np.unique(line_hashes(words, first), return_index=True)
                kept = np.diff(first)[lines] >= MIN_WORDS
                pairs, owner = rarest_pairs(words, first, lines[kept], *shared.value, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(content[kept][owner])], ["bucket", "node"])

    bucket = Window.partitionBy("bucket")
    found = texts.select("text").mapInArrow(find, "bucket long, node long")
    ends = found.select("*", F.min("node").over(bucket).alias("a"), F.max("node").over(bucket).alias("b"))
    return ends.where("a != b").select("bucket", "node").distinct()


def word_edit_similarity(a: str, b: str) -> float:
    """1 - Levenshtein distance in words / words of the longer line (bit-parallel)."""
    x, y = _WORD.findall(a), _WORD.findall(b)
    if not x or not y:
        return float(x == y)
    longer = max(len(x), len(y))
    where: dict[str, int] = {}
    for i, word in enumerate(x):
        where[word] = where.get(word, 0) | 1 << i
    every, last = (1 << len(x)) - 1, 1 << len(x) - 1
    up, down, distance = every, 0, len(x)
    for word in y:
        match = where.get(word, 0)
        same = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(same | up) & every, up & same
        distance += bool(right & last) - bool(left & last)
        right = right << 1 | 1
        up, down = (left << 1 | ~(same | right)) & every, right & same & every
    return 1 - distance / longer


def similar_lines(a: str, b: str, similarity: float) -> bool:
    """Whether two lines are so similar; their common words alone rule out most that aren't."""
    x, y = _WORD.findall(a), _WORD.findall(b)
    common = min(sum(map(set(x).__contains__, y)), sum(map(set(y).__contains__, x)))
    return common >= similarity * max(len(x), len(y)) and word_edit_similarity(a, b) >= similarity


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, version, removed): the numbers of the lines that each document repeats, from 0.

    Of all similar lines, the one in the document of smallest doc_id stays,
    and its first there.  Lines of fewer than three words are never removed.
    ``version`` is a hash of the text: rows that share a doc_id but not the
    text are different documents, and fully equal rows are one.  Documents
    that repeat nothing, as null and empty texts, are not returned, nor rows
    without doc_id.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), F.lower("text").alias("text"))
    line = f"doc_id {dict(texts.dtypes)['doc_id']}, version long, line int, content long"
    place = F.struct("doc_id", "line", "version")
    # One row for each distinct line; equal lines have equal words.
    outline = ["words", "odd_a", "odd_b"]
    distinct = scratch.store(
        texts.mapInArrow(_lines(with_words=True), f"{line}, words long, odd_a long, odd_b long")
        .select("content", place.alias("place"), *outline)
        .groupBy("content")
        .agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in outline]),
        "lines",
    )
    outlines = distinct.select(F.col("content").alias("node"), F.struct(*outline).alias("outline"))

    def plausible(a: Column, b: Column) -> Column:
        odd = F.bit_count(a["odd_a"].bitwiseXOR(b["odd_a"])) + F.bit_count(a["odd_b"].bitwiseXOR(b["odd_b"]))
        most = 2 * (1 - similarity) * F.greatest(a["words"], b["words"]) + ROUNDING
        return F.greatest(odd, F.abs(a["words"] - b["words"]) * 2) <= most

    def wording(nodes: DataFrame) -> DataFrame:
        places = distinct.join(nodes.withColumnRenamed("node", "content"), "content", "left_semi").select("content", "place.*")
        by_text = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "content")).alias("lines"))
        split = texts.join(by_text, ["doc_id", "version"])
        wanted = F.transform(
            "lines", lambda at: F.struct(at["content"].alias("node"), F.get(F.col("all"), at["line"]).alias("detail"))
        )
        return split.withColumn("all", F.split("text", "\n")).select(F.inline(wanted))

    nothing = distinct.limit(0).select(F.col("content").alias("src"), F.col("content").alias("dst"))
    groups = group_similar(
        _candidates(texts, similarity),
        outlines,
        plausible,
        wording,
        lambda a, b: similar_lines(a, b, similarity),
        scratch,
        nothing,
    )
    grouped = distinct.join(groups.withColumnRenamed("node", "content"), "content", "left").where("n > 1 OR component IS NOT NULL")
    grouped = scratch.store(grouped.select("content", "place", F.coalesce("component", "content").alias("component")), "repeated")
    kept = scratch.store(grouped.groupBy("component").agg(F.min("place").alias("kept")), "kept")
    repeated = scratch.store(grouped.join(kept, "component").select("content", "kept"), "repeated")
    return (
        texts.mapInArrow(_lines(with_words=False), line)
        .join(repeated, "content")
        .where(place != F.col("kept"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("line")).alias("removed"))
    )


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, less the lines that they repeat.

    A document of which nothing but blanks is left goes, since all it said
    stands elsewhere; one that had no text before stays.
    """
    found = repeated_lines(documents, similarity).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "removed")
    columns = documents.columns
    joined = documents.withColumn("_text_version", F.xxhash64("text")).join(
        found.withColumnRenamed("removed", "_removed"), (F.col("doc_id") == F.col("_id")) & (F.col("_text_version") == F.col("_version")), "left"
    )
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i)), "\n")
    cut = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left))
    return cut.where(F.col("_removed").isNull() | F.col("text").rlike(r"\S")).select(*columns)
