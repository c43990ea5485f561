"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton of sample text finds, at any place of a
text, the longest run that the sample also holds.  A text is parsed greedily
into such runs; the language that needs the fewest runs, normalised by the
length of its sample, wins.  The automata are small dense tables, and each
task steps many stretches of text through them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carespark.llm.words import slices, text_bytes

# The training sample: for each language one excerpt of the texts in each of
# 64 hash buckets, 16,384 characters at most.
EXCERPTS = 64
EXCERPT_CHARS = 256
STRETCH = 512  # texts are parsed in stretches of so many letters
UNDETERMINED = "und"

_SPACE = 32
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


class Language(NamedTuple):
    name: str
    symbols: np.ndarray  # byte -> column of ``steps``; 0 for bytes that the sample lacks
    steps: np.ndarray  # [state, symbol] -> 2 * next state + 1 if a new run begins
    bits: float  # log2 of the sample's length


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters, with one space for whatever lies between them, and each text's offsets."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    keep = np.ones(len(data) + 1, bool)
    keep[1:-1] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    return data[keep[:-1]], np.concatenate(([0], np.cumsum(keep[:-1])))[offsets]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols``."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = twin
                    at = link[at]
        last = new
    return steps


def learn_language(name: str, excerpts: list[str]) -> Language:
    data, _ = letters(pa.array([" ".join(excerpts).lower()]))
    known = np.unique(data)
    symbols = np.zeros(256, np.int64)
    symbols[known] = np.arange(1, len(known) + 1)
    automaton = suffix_automaton(symbols[data].tolist())
    start = len(automaton)  # the state before a text and after an unknown byte
    restart = np.full(len(known) + 1, 2 * start + 1, np.int32)
    for symbol, state in automaton[0].items():
        restart[symbol] = 2 * state + 1
    steps = np.tile(restart, (start + 1, 1))
    for state, moves in enumerate(automaton):
        for symbol, target in moves.items():
            steps[state, symbol] = 2 * target
    return Language(name, symbols, steps, float(np.log2(len(data) + 2)))


def count_runs(language: Language, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many runs of the language's sample each text's letters take."""
    symbols, width = language.symbols[data], language.steps.shape[1]
    steps = language.steps.reshape(-1)
    stretches = -(-np.diff(offsets) // STRETCH)
    owner = np.repeat(np.arange(len(stretches)), stretches)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = offsets[owner] + within * STRETCH
    length = np.minimum(offsets[owner + 1] - begin, STRETCH)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    going = np.searchsorted(-length, -np.arange(STRETCH), "left")  # stretches longer than 0, 1, 2 ...
    state, runs = np.full(len(owner), len(language.steps) - 1, np.int64), np.zeros(len(owner), np.int64)
    for k, n in enumerate(going):
        if not n:
            break
        moved = steps[state[:n] * width + symbols[begin[:n] + k]]
        runs[:n] += moved & 1
        state[:n] = moved >> 1
    return np.bincount(owner[order], runs, len(stretches))


def learn_languages(labelled: DataFrame) -> list[Language]:
    """One model for each non-null ``lang``, from a bounded sample of the rows' texts."""
    # Texts often begin and end with lines that others share, in any language.
    middle = F.expr(f"substring(text, greatest(1, length(text) div 2 - {EXCERPT_CHARS // 2}), {EXCERPT_CHARS})")
    sample = (
        labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
        .groupBy("lang", F.pmod(F.xxhash64("text"), F.lit(EXCERPTS)).alias("bucket"))
        .agg(F.min_by(middle, F.xxhash64("text")).alias("excerpt"))
        .orderBy("lang", "bucket")
        .collect()
    )
    excerpts: dict[str, list[str]] = {}
    for row in sample:
        excerpts.setdefault(row["lang"], []).append(row["excerpt"])
    return [learn_language(name, found) for name, found in excerpts.items()]


def identify_languages(documents: DataFrame, languages: list[Language]) -> DataFrame:
    """(doc_id, lang_pred, score) for each row, from its whole text alone.

    ``score`` is the winner's share of all languages' weights, 0 to 1.  A
    null text or one without letters is ``und`` with score 0, as is every
    text if no language was learned.  The first name wins ties.  Equal rows
    give equal rows; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([language.name for language in known] + [UNDETERMINED], object)
        for batch in batches:
            for low, high in slices(batch["text"]):
                rows = batch.slice(low, high - low)
                data, offsets = letters(rows["text"])
                plain = np.concatenate(([0], np.cumsum((data != _SPACE) & (data < 128))))[offsets]
                found = np.diff(plain) > 0
                for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
                    found[i] = any(map(str.isalpha, rows["text"][i].as_py() or ""))
                best, score = np.full(len(rows), len(known)), np.zeros(len(rows))
                if known and len(rows):
                    needed = np.stack([count_runs(x, data, offsets) * x.bits for x in known])
                    weight = (needed.min(axis=0).clip(1e-9) / needed.clip(1e-9)) ** 8
                    best = np.where(found, needed.argmin(axis=0), best)
                    score = np.where(found, 1 / weight.sum(axis=0), score)
                columns = [rows["doc_id"], pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = documents.select("doc_id", F.lower("text").alias("text"))
    found = T.StructType([documents.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(identify, found)
