"""Groups of spelling variants: words one edit apart, gathered around the most frequent spelling.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Then they share the first half of the shorter word or its second
half.  So every word goes to one partition per half; there, the other halves
form a minimal acceptor (a finite automaton in which equal endings share
their states), which is composed with a one-edit transducer and itself.  The
accepted pairs are the near words of the partition.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch

MIN_LETTERS = 5
KEPT_WORDS = 250_000  # distinct words that a task counts before it hands on its counts
KEPT_ENTRIES = 200_000  # states and remembered strings of an acceptor, before a task begins a new one
_RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) for runs of at least five letters, A-Z taken as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(_RUN.findall(text.as_buffer().to_pybytes().translate(_SMALL).decode()))
                if len(counts) > KEPT_WORDS:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acceptors of finite sets of strings; states that accept the same endings are one."""

    def __init__(self) -> None:
        self._ids: dict[tuple, int] = {}
        self._states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
        self._common: dict[tuple[int, int], list[str]] = {}
        self._near: dict[int, list[tuple[str, str]]] = {}
        self._remembered = 0

    def __len__(self) -> int:
        """States and remembered results, which take about as much memory each."""
        return len(self._states) + self._remembered

    def add(self, words: list[str], at: int = 0) -> int:
        """The state that accepts the rests of the sorted distinct ``words`` from position ``at``."""
        final = len(words[0]) == at
        arcs: dict[str, list[str]] = {}
        for word in words[final:]:
            arcs.setdefault(word[at], []).append(word)
        state = (final, tuple((letter, self.add(rest, at + 1)) for letter, rest in arcs.items()))
        if state not in self._ids:
            self._ids[state] = len(self._states)
            self._states.append(state)
        return self._ids[state]

    def common(self, a: int, b: int) -> list[str]:
        """Strings that both states accept."""
        key = (a, b) if a < b else (b, a)
        if key not in self._common:
            (final_a, arcs_a), (final_b, arcs_b) = self._states[a], self._states[b]
            found = [""] if final_a and final_b else []
            to = dict(arcs_b)
            for letter, c in arcs_a:
                if letter in to:
                    found += [letter + rest for rest in self.common(c, to[letter])]
            self._common[key] = found
            self._remembered += 1 + len(found)
        return self._common[key]

    def near(self, state: int) -> list[tuple[str, str]]:
        """All pairs of accepted strings that are one edit apart, each pair once."""
        if state not in self._near:
            _, arcs = self._states[state]
            found = [(letter + x, letter + y) for letter, to in arcs for x, y in self.near(to)]
            for (a, to_a), (b, to_b) in combinations(arcs, 2):
                found += [(a + rest, b + rest) for rest in self.common(to_a, to_b)]
            for letter, to in arcs:
                # Of equal letters in a row the last one counts as inserted, so no pair comes twice.
                found += [(letter + rest, rest) for rest in self.common(to, state) if not rest.startswith(letter)]
            self._near[state] = found
            self._remembered += 1 + len(found)
        return self._near[state]


def _shared_start(first: str, last: str) -> int:
    """How many letters all strings from ``first`` to ``last`` in sorted order begin with."""
    n = 0
    while n < min(len(first), len(last)) and first[n] == last[n]:
        n += 1
    return n


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for words with near ones; ``best`` is (-n, form) of the most frequent.

    Takes distinct (word, n).
    """
    length = F.length("word")
    halves = [
        F.struct(F.lit(side.__name__).alias("side"), size.alias("size"), side("word", size).alias("half"))
        for side, sizes in ((F.left, (length / 2, (length - 1) / 2)), (F.right, ((length + 1) / 2, length / 2)))
        for size in (s.cast("int") for s in sizes)
    ]
    partitions = (
        words.select(F.explode(F.array_distinct(F.array(*halves))).alias("part"), "word", "n")
        .groupBy("part")
        .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
        .where(F.size("words") > 1)
        .select("part.side", "part.size", "words", "counts")
    )

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(1_000_000)  # an acceptor is as deep as its longest word
        acceptor = Acceptor()
        for batch in batches:
            rows = []
            for side, size, words, counts in zip(*(batch[c].to_pylist() for c in ("side", "size", "words", "counts"))):
                if len(acceptor) > KEPT_ENTRIES:
                    acceptor = Acceptor()
                left = side == "left"
                rests = {(w[size:] if left else w[:-size]): (w, n) for w, n in zip(words, counts)}
                ordered = sorted(rests)
                start = _shared_start(ordered[0], ordered[-1])
                found: dict[str, list] = defaultdict(lambda: [0, (0, "")])
                for x, y in acceptor.near(acceptor.add([r[start:] for r in ordered])):
                    (v, n_v), (w, n_w) = rests[ordered[0][:start] + x], rests[ordered[0][:start] + y]
                    shorter = min(len(v), len(w))
                    half = shorter // 2
                    # Pairs that share both halves, or halves of two sizes, count in one partition only.
                    if (half != size) if left else (shorter - half != size or v[:half] == w[:half]):
                        continue
                    for word, other, n in ((v, w, n_w), (w, v, n_v)):
                        entry = found[word]
                        entry[0] += 1
                        entry[1] = min(entry[1], (-n, other))
                rows += [(word, n, *best) for word, (n, best) in found.items()]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "rank", "other"])

    found = partitions.mapInArrow(compose, "word string, n_near long, rank long, other string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "other")).alias("best"))


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.

    ``forms`` has distinct (word, form) without cycles.  Every round doubles
    the steps taken, and the stored result of a round is the next one's input.
    """
    roots = scratch.store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        )
        longer = scratch.store(longer, "roots")
        scratch.discard(roots)
        roots = longer
    return roots.drop("moved")


def spelling_variants(documents: DataFrame, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the documents.

    Words have at least five letters (a-z and U+00C0 to U+00FF, A-Z taken as
    a-z) and ``min_count`` occurrences.  A word's ``form`` is its most
    frequent near word (ties: the first in code-point order) if that is at
    least ``ratio`` times as frequent; ``root`` is the last form reached from
    the word.  Null and empty texts have no words, and repeated rows count
    again.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    words = scratch.store(count_words(documents).where(F.col("n") >= min_count), "words")
    best_n = -F.col("best.rank")
    accepted = best_n >= ratio * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(accepted, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, best_n).alias("form_n"),
    )
    joined = scratch.store(joined, "forms")
    roots = last_forms(joined.where("form IS NOT NULL"), scratch)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
