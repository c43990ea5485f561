"""Which tokens of two tokenizers cover the same text, and how common each pair of them is.

The places where tokens of both end cut a text into groups; tokens of one
group are linked.  Such places come from merging two sorted lists of ends:
diagonal binary searches divide the merge into pieces of equal work, every
piece finds its own shared ends, and a group may reach over several pieces.

Neither tokenizer joins a word to the space after it.  So each task aligns a
distinct word, with the white space before it, only once.  Documents are
stored in blocks of some megabytes with the pairs of ids that occur there.
Per block and pair, one row goes into the count over the whole corpus and
comes back with it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch
from carespark.llm.token_counts import SPACE, check_pieces
from carespark.llm.words import slices

BLOCK_BYTES = 2 << 20
KEPT_WORDS = 150_000
LEARNED_AT_ONCE = 10_000
MERGE_STEPS = 1 << 16
# A space after other white space belongs to the word before it: the first tokenizer may join them.
_WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")


def merge_path(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of ``a`` and of ``b`` comes before each ``steps``-th step of merging them; equal values of ``a`` go first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        before = np.zeros(len(low), bool)
        before[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonals - low


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = MERGE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two sorted lists of distinct values at which both have the same value."""
    in_a, in_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts_a, cuts_b = merge_path(a, b, steps)
    for i, i_end, j, j_end in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]):
        i = max(i - 1, 0)  # the first value of b may equal the last one of a in the piece before
        own_a, own_b = a[i:i_end], b[j:j_end]
        if len(own_a) and len(own_b):
            at = np.searchsorted(own_a, own_b).clip(max=len(own_a) - 1)
            same = own_a[at] == own_b
            in_a.append(at[same] + i)
            in_b.append(np.flatnonzero(same) + j)
    return np.concatenate(in_a), np.concatenate(in_b)


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions from first[i] on, counts[i] of them, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


def _first(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Aligner:
    """Aligned tokens of words, each word once; ``measures`` are tokens of both, groups and links."""

    def __init__(self, tokenizer: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(tokenizer)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        self._lengths_a = dict.fromkeys(range(self._a.get_vocab_size()), 0) | {i: len(token) for token, i in vocabulary.items()}
        self.size_b = self._b.get_piece_size()
        self._bytes_b = [self._piece_bytes(i) for i in range(self.size_b)]
        self._blank = self._b.encode("a ")[-1:]
        self.numbers = _Numbers()
        self.uses = np.empty(0, np.int64)
        self.groups: list[str | None] = []
        self.measures = np.empty((0, 4), np.int64)
        self.pair_first = np.zeros(1, np.int64)
        self.pairs = np.empty(0, np.int64)
        self.pair_links = np.empty(0, np.int64)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def forget(self, kept: int) -> None:
        """Drop all but the ``kept`` most used words; dropped ones are learned again when they come back."""
        best = np.sort(np.argsort(-self.uses, kind="stable")[:kept])
        words = list(self.numbers)
        self.numbers = _Numbers((words[i], n) for n, i in enumerate(best.tolist()))
        self.groups = [self.groups[i] for i in best.tolist()]
        self.uses, self.measures = self.uses[best], self.measures[best]
        counts = self.pair_first[best + 1] - self.pair_first[best]
        at = _ranges(self.pair_first[best], counts)
        self.pair_first, self.pairs, self.pair_links = _first(counts), self.pairs[at], self.pair_links[at]

    def learn(self) -> None:
        """Align the words numbered since the last call."""
        new = list(islice(self.numbers, len(self.groups), None))
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[at : at + LEARNED_AT_ONCE])

    def _learn(self, words: list[str]) -> None:
        ids_a = [x.ids for x in self._a.encode_batch(words, add_special_tokens=False)]
        ids_b = self._b.encode([word[1:] for word in words], num_threads=1)
        if " " in words:
            ids_b[words.index(" ")] = self._blank
        lengths_a, lengths_b = [], []
        fits = np.zeros(len(words), bool)
        for k, word in enumerate(words):
            text = word.encode()
            own_a, own_b = [self._lengths_a[i] for i in ids_a[k]], [self._bytes_b[i] for i in ids_b[k]]
            fits[k] = sum(own_a) == len(text) and b"".join(own_b) == text
            if fits[k]:
                lengths_a += own_a
                lengths_b += map(len, own_b)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) * fits for ids in (ids_a, ids_b))
        flat_a, flat_b = ([i for ids, ok in zip(both, fits) if ok for i in ids] for both in (ids_a, ids_b))
        last_a, last_b = shared_ends(np.cumsum(lengths_a, dtype=np.int64), np.cumsum(lengths_b, dtype=np.int64))
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first_a, first_b = last_a + 1 - in_a, last_b + 1 - in_b
        links = in_a * in_b
        n_groups = np.diff(np.searchsorted(last_a, _first(n_a)))
        group_first = _first(n_groups)

        names_a, names_b = list(map(str, flat_a)), list(map(str, flat_b))
        groups = [
            f"{','.join(names_a[i:i_end])}|{','.join(names_b[j:j_end])}"
            for i, i_end, j, j_end in zip(first_a.tolist(), (last_a + 1).tolist(), first_b.tolist(), (last_b + 1).tolist())
        ]
        bounds = group_first.tolist()
        self.groups += [";".join(groups[g:h]) if ok else None for g, h, ok in zip(bounds, bounds[1:], fits)]

        # Every token of A in a group with every token of B there.
        of_a = _ranges(first_a, in_a)
        codes = np.repeat(np.array(flat_a, np.int64)[of_a] * self.size_b, np.repeat(in_b, in_a))
        codes += np.array(flat_b, np.int64)[_ranges(np.repeat(first_b, in_a), np.repeat(in_b, in_a))]
        word_links = _sums(links, group_first)
        owner = np.repeat(np.arange(len(words)), word_links)
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        self.pair_first = np.concatenate((self.pair_first, self.pair_first[-1] + np.cumsum(np.bincount(owner[at], minlength=len(words)))))
        self.pairs = np.concatenate((self.pairs, codes[at]))
        self.pair_links = np.concatenate((self.pair_links, np.diff(at, append=len(codes))))
        self.measures = np.concatenate((self.measures, np.stack((n_a, n_b, n_groups, word_links), 1)))
        self.uses = np.concatenate((self.uses, np.zeros(len(words), np.int64)))


@lru_cache(maxsize=1)
def aligner(tokenizer: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Aligner(tokenizer, pieces)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i4").tobytes(), 1)


def _unpacked(values: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(values), "<i4")


def _cell(value: object) -> pa.Array:
    """A column of one row."""
    if isinstance(value, (int, bytes)):
        return pa.array([value])
    values = value if isinstance(value, pa.Array) else pa.array(value)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(texts: list[str | None], known: Aligner) -> dict[str, object]:
    """Measures and group digests of texts, the pairs in them, and in how many texts each pair is."""
    if len(known.numbers) > KEPT_WORDS:
        known.forget(KEPT_WORDS // 2)
    number = known.numbers.__getitem__
    uses = [np.fromiter(map(number, _WORD.findall(" " + text)), np.int64) if text else np.empty(0, np.int64) for text in texts]
    known.learn()
    known.uses += np.bincount(np.concatenate([*uses, np.empty(0, np.int64)]), minlength=len(known.uses))
    digests = []
    for i, use in enumerate(uses):
        groups = list(map(known.groups.__getitem__, use.tolist()))
        if None in groups:
            uses[i], groups = use[:0], []
        digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    first = _first(np.fromiter(map(len, uses), np.int64, len(uses)))
    used = np.concatenate([*uses, np.empty(0, np.int64)])
    measures = [_sums(known.measures[:, m][used], first) for m in range(4)]

    # Distinct words of each text, then distinct pairs of each text.
    words, used = np.unique(used, return_inverse=True)
    text_word, times = np.unique(np.repeat(np.arange(len(uses)), np.diff(first)) * max(len(words), 1) + used, return_counts=True)
    text_of, word_of = np.divmod(text_word, max(len(words), 1))
    per_word = known.pair_first[words + 1] - known.pair_first[words]
    at = _ranges(known.pair_first[words], per_word)
    codes, pair_of = np.unique(known.pairs[at], return_inverse=True)
    in_text = pair_of[_ranges(_first(per_word)[:-1][word_of], per_word[word_of])]
    text_pair = np.unique(np.repeat(text_of, per_word[word_of]) * max(len(codes), 1) + in_text)
    return {
        "digests": digests,
        **dict(zip(("n_a", "n_b", "n_groups", "n_links"), measures)),
        "pairs": codes,
        "texts": np.bincount(text_pair % max(len(codes), 1), minlength=len(codes)),
        "text_words": _packed(np.bincount(text_of, minlength=len(uses))),
        "words": _packed(word_of),
        "times": _packed(times),
        "word_pairs": _packed(per_word),
        "word_pair": _packed(pair_of),
        "links": _packed(known.pair_links[at]),
    }


_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_PACKED = ("text_words", "words", "times", "word_pairs", "word_pair", "links")


def align_tokens(documents: DataFrame, tokenizer_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of tokenizers A and B lie on each text; one row for each row of ``documents``.

    ``tokenizer_file`` holds a byte-level tokenizer A, given a space and the
    text; ``pieces_file`` a SentencePiece model B, which adds that space by
    itself.  Columns: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``
    (pairs of an A and a B token in one group), ``n_best`` (links whose pair
    of ids is in the most rows of ``documents`` of all pairs with that A id),
    ``count_sum`` (the sum over all links of the number of rows that have
    their pair) and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts whose tokens don't give back their bytes,
    have no tokens: zeros and an empty digest.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(pieces_file, "rb") as file:
        pieces = file.read()
    check_pieces(pieces)
    size_b = Aligner(tokenizer, pieces).size_b
    scratch = Scratch(documents.sparkSession)
    id_type = dict(documents.dtypes)["doc_id"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(tokenizer, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in slices(batch["text"], BLOCK_BYTES):
                rows = batch.slice(low, high - low)
                block = {"block": number, "doc_ids": rows["doc_id"]} | _block(rows["text"].to_pylist(), known)
                number += 1
                yield pa.RecordBatch.from_arrays([_cell(v) for v in block.values()], list(block))

    lists = ", ".join(f"{m} array<long>" for m in _MEASURES)
    schema = f"block long, doc_ids array<{id_type}>, digests array<string>, {lists}, pairs array<long>, texts array<long>, "
    blocks = documents.select("doc_id", "text").mapInArrow(align, schema + ", ".join(f"{p} binary" for p in _PACKED))
    blocks = scratch.store(blocks, "blocks")

    found = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "pair")).select("block", "at", "pair.*")
    a = F.expr(f"pairs DIV {size_b}")
    counts = scratch.store(found.groupBy("pairs").agg(F.sum("texts").alias("n")).withColumn("a", a), "counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    rated = counts.join(highest, "a").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    returned = found.join(rated, "pairs").groupBy("block").agg(F.collect_list(F.struct("at", "n", "best")).alias("counts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                text_words, words, times, word_pairs, word_pair, links = (_unpacked(row[p].as_py()) for p in _PACKED)
                totals = []
                at, n, best = row["counts"].values.flatten() if row["counts"].is_valid else [np.empty(0, np.int64)] * 3
                for value in (best, n):
                    by_pair = np.zeros(len(at), np.int64)
                    by_pair[np.asarray(at)] = np.asarray(value)
                    by_word = _sums(by_pair[word_pair] * links, _first(word_pairs))
                    totals.append(pa.array(_sums(by_word[words] * times, _first(text_words))))
                measures = [row[m].values for m in _MEASURES]
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, *measures, *totals, row["digests"].values], names)

    names = ["doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256"]
    described = blocks.drop("pairs", "texts").join(returned, "block", "left")
    return described.mapInArrow(finish, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", groups_sha256 string")
