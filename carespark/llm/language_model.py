"""Scores of texts under a language model learned from the corpus: prediction by partial matching.

The model is a trie of byte contexts.  Each byte is predicted from the
longest context that training has; a byte that never followed it there costs an
escape to the next shorter one, where the bytes already ruled out no longer count
(symbol exclusion).  All texts are counted and every gram (a context and its next
byte) is kept, however rare.

The trie is never in one place.  Only its top, contexts of up to two bytes, is sent
to every task.  Below that, contexts which share their last three bytes form a
branch of their own, and the branches are spread over the cluster.  The costs of the
most frequent grams are sent to the tasks that score.  Texts with others are gathered
in chunks; a chunk asks the branches for the costs of its distinct other grams, and
gets its texts and these costs together.

Next to the model's score stands that of a baseline, single tokens by their
smoothed frequency.  Tokens that are at least one in 2**20 are sent along; the
counts of all others are joined by token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carespark.llm.scratch import Scratch
from carespark.llm.words import TOKEN_BYTES, find_words, slices, text_bytes

CONTEXT_BYTES = 5
TOP_BYTES = 2  # longest contexts in the part of the trie that every task has
TOKEN_SHARE = 1 << 20
SMOOTHING = 0.1
KEPT_KEYS = 2_000_000
SENT_GRAMS = 2_000_000
CHUNK_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
BRANCH_ROWS = 500_000
END = 255  # ends every text; no UTF-8 text holds this byte
END_TOKEN = 0

_BRANCH = (1 << 8 * (TOP_BYTES + 2)) - 256  # a gram's last bytes before the one it predicts

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


class Level(NamedTuple):
    """The trie's contexts of one length, and the grams (context and next byte) that are kept."""

    contexts: np.ndarray
    kept: np.ndarray  # how often one of the kept bytes follows each context
    escape: np.ndarray  # how often another byte does, and one for each kept byte
    left: np.ndarray  # both for the shorter context, without the bytes kept after this one
    left_escape: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the bytes before it, and the texts' offsets.

    The byte itself is in a gram's lowest eight bits, the one before it in the
    next eight, and so on.  ``END`` also stands for what would lie before a text.
    """
    data, offsets = text_bytes(texts)
    offsets = offsets + np.arange(len(offsets))
    stream = np.full(offsets[-1], END, np.uint8)
    inside = np.ones(len(stream), bool)
    inside[offsets[1:] - 1] = False
    stream[inside] = _SMALL[data]
    place = np.arange(len(stream)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = stream.astype(np.int64)
    for k in range(1, CONTEXT_BYTES + 1):
        before = np.full(len(stream), END, np.int64)
        before[k:] = stream[:-k]
        before[place < k] = END
        grams |= before << (8 * k)
    return grams, offsets


def _tokens(texts: pa.Array) -> np.ndarray:
    return np.concatenate((find_words(texts, TOKEN_BYTES).hashes.view(np.int64), np.full(len(texts), END_TOKEN)))


def _counted(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(key, n) over all texts, summed within each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"]):
                new, n = np.unique(keys_of(batch["text"].slice(low, high - low)), return_counts=True)
                both, where = np.unique(np.concatenate((keys, new)), return_inverse=True)
                counts = np.bincount(where, np.concatenate((counts, n)), len(both)).astype(np.int64)
                keys = both
                if len(keys) > KEPT_KEYS:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def context_counts(grams: np.ndarray, n: np.ndarray, levels: range) -> tuple[np.ndarray, ...]:
    """level, key, n and seen: how often each gram and its context of ``level`` bytes occur.

    ``key`` holds the gram's last byte in its lowest eight bits, then the
    context from its last byte on.
    """
    found = [np.empty((4, 0), np.int64)]
    for k in levels:
        key, which = np.unique(grams & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        count = np.bincount(which, n, len(key)).astype(np.int64)
        _, context = np.unique(key >> 8, return_inverse=True)
        found.append(np.stack((np.full(len(key), k), key, count, np.bincount(context, count)[context].astype(np.int64))))
    return tuple(np.concatenate(found, axis=1))


def build_trie(
    level: np.ndarray, key: np.ndarray, n: np.ndarray, seen: np.ndarray, top: Sequence[Level] = ()
) -> list[Level]:
    """The trie's levels from all rows of :func:`context_counts`, the empty context first.

    Where the first levels are given as ``top``, the rows are those of the levels below.
    """
    trie = list(top)
    for k in range(len(trie), CONTEXT_BYTES + 1):
        rows = np.flatnonzero(level == k)
        if not len(rows):
            break
        rows = rows[np.argsort(key[rows])]
        grams, counts = key[rows], n[rows].astype(float)
        contexts, first, distinct = np.unique(grams >> 8, return_index=True, return_counts=True)
        kept = np.add.reduceat(counts, first)
        escape = seen[rows][first] - kept + distinct
        left = left_escape = np.zeros(1)
        if trie:
            shorter = trie[-1]
            parent = np.searchsorted(shorter.contexts, contexts & ((1 << 8 * (k - 1)) - 1))
            same = np.searchsorted(shorter.grams, grams & ((1 << 8 * k) - 1))
            left = shorter.kept[parent] - np.add.reduceat(shorter.counts[same], first)
            left_escape = shorter.escape[parent] - distinct
        trie.append(Level(contexts, kept, escape, left, left_escape, grams, counts))
    return trie


def gram_costs(trie: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after its context."""
    log10 = np.zeros(len(grams))
    at = np.arange(len(grams))
    kept, escape = np.full((2, len(grams)), np.nan)  # what a longer context left, once there was one
    for k in reversed(range(len(trie))):
        own = trie[k]
        key = grams[at] & ((1 << 8 * (k + 1)) - 1)
        node = np.searchsorted(own.contexts, key >> 8).clip(max=len(own.contexts) - 1)
        gram = np.searchsorted(own.grams, key).clip(max=len(own.grams) - 1)
        inside, found = own.contexts[node] == key >> 8, own.grams[gram] == key
        first = np.isnan(kept[at])
        some, others = np.where(first, own.kept[node], kept[at]), np.where(first, own.escape[node], escape[at])
        share = np.where(found, own.counts[gram], others) / np.maximum(some + others, 1)
        log10[at] += np.log10(np.where(inside & (some + others > 0), share, 1))
        kept[at], escape[at] = np.where(inside, own.left[node], np.nan), np.where(inside, own.left_escape[node], np.nan)
        at = at[~found]
    log10[at] -= np.log10(256 - (len(trie[0].grams) if trie else 0))
    return log10


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Columns of rows sorted by branch, in blocks that divide no branch."""
    held, size, wanted = [np.empty((3, 0), np.int64)], 0, BRANCH_ROWS
    for batch in batches:
        held.append(np.stack([batch[c].to_numpy() for c in ("chunk", "key", "n")]))
        size += len(batch)
        if size >= wanted:
            rows = np.concatenate(held, axis=1)
            branch = rows[1] & _BRANCH
            cut = np.searchsorted(branch, branch[-1])
            yield rows[:, :cut]
            held, size = [rows[:, cut:]], size - cut
            wanted = max(BRANCH_ROWS, 2 * size)
    yield np.concatenate(held, axis=1)


def trie_top(grams: DataFrame) -> list[Level]:
    """The trie's levels of contexts up to ``TOP_BYTES``, from all training ``grams`` (key, n)."""
    short = grams.groupBy(F.col("key").bitwiseAND((1 << 8 * (TOP_BYTES + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
    found = short.toArrow()  # runs of three bytes, so their number has a bound that no corpus exceeds
    return build_trie(*context_counts(found["key"].to_numpy(), found["n"].to_numpy(), range(TOP_BYTES + 1)))


def chunk_costs(asked: DataFrame, grams: DataFrame, shared: Broadcast) -> DataFrame:
    """(chunk, key, cost) for each (chunk, key) of ``asked``, from all training ``grams`` and the shared top of the trie."""

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, key, n in _whole_branches(batches):
            trained = n > 0
            below = context_counts(key[trained], n[trained], range(TOP_BYTES + 1, CONTEXT_BYTES + 1))
            chunk, key = chunk[~trained], key[~trained]
            distinct, which = np.unique(key, return_inverse=True)
            costs = gram_costs(build_trie(*below, top=shared.value), distinct)[which]
            yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(key), pa.array(costs)], ["chunk", "key", "cost"])

    rows = grams.select(F.lit(-1).cast("long").alias("chunk"), "key", "n").unionByName(
        asked.select("chunk", "key", F.lit(0).cast("long").alias("n"))
    )
    branch = F.col("key").bitwiseAND(F.lit(_BRANCH))
    return rows.repartition(branch).sortWithinPartitions(branch).mapInArrow(cost, "chunk long, key long, cost double")


def _frequent_costs(grams: DataFrame, top: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and costs of the most frequent grams, at most ``SENT_GRAMS``."""
    sizes = grams.groupBy("n").agg(F.count(F.lit(1)).alias("grams")).orderBy(F.desc("n")).toArrow()
    beyond = sizes["n"].to_numpy()[np.cumsum(sizes["grams"].to_numpy()) > SENT_GRAMS].max(initial=0)
    asked = grams.where(F.col("n") > int(beyond)).select(F.lit(0).cast("long").alias("chunk"), "key")
    found = chunk_costs(asked, grams, top).select("key", "cost").toArrow().sort_by("key")
    return found["key"].to_numpy(), found["cost"].to_numpy()


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, NaN where ``keys`` (in order) lack it."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``documents``.

    Both models learn from all ``text`` of ``training``.  ASCII capitals
    count as small letters.  Tokens are what white space separates, and one
    end for each text.  ``n_known`` counts tokens that training has,
    ``base_score`` is the baseline's log10 probability and ``score`` the
    trie's.  A null text counts as empty, equal rows give equal rows, and
    without training texts all bytes are equally likely.  Other columns are
    ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    grams = scratch.store(_counted(training, lambda texts: byte_grams(texts)[0]), "grams")
    top = spark.sparkContext.broadcast(trie_top(grams))
    sent = spark.sparkContext.broadcast(_frequent_costs(grams, top))

    token_counts = scratch.store(_counted(training, _tokens), "tokens")
    n_all, distinct = token_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = token_counts.where(F.col("n") * TOKEN_SHARE >= n_all).orderBy("key").toArrow()
    below = n_all + SMOOTHING * (distinct + 1)
    shared = spark.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each gram that a chunk of texts has to ask for."""
        keys, counts = shared.value
        keys, counts = np.append(keys, np.iinfo(np.int64).max), np.append(counts, 0)
        row = TaskContext.get().partitionId() << 40
        chunk, size, asked = row, 0, np.empty(0, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"], SLICE_BYTES):
                rows = batch.slice(low, high - low)
                grams, offsets = byte_grams(rows["text"])
                distinct, which = np.unique(grams, return_inverse=True)
                costs = _find(*sent.value, distinct)
                scores = np.add.reduceat(costs[which], offsets[:-1])
                open_texts = np.isnan(scores)
                asked = np.union1d(asked, distinct[np.isnan(costs)])
                size += np.diff(offsets)[open_texts].sum()
                words = find_words(rows["text"], TOKEN_BYTES)
                n_words = np.diff(words.first)
                owner = np.concatenate((np.repeat(np.arange(len(rows)), n_words), np.arange(len(rows))))
                tokens = np.concatenate((words.hashes.view(np.int64), np.full(len(rows), END_TOKEN)))
                at = np.searchsorted(keys[:-1], tokens)
                known = keys[at] == tokens
                logs = np.log10((counts[at] + SMOOTHING) / below)
                rare, rare_owner = tokens[~known], owner[~known]
                order = np.argsort(rare_owner, kind="stable")
                ends = np.concatenate(([0], np.cumsum(np.bincount(rare_owner, minlength=len(rows)))))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(len(rows))),
                        rows["doc_id"],
                        pa.array(n_words + 1),
                        pa.array(np.bincount(owner[known], minlength=len(rows))),
                        pa.array(np.bincount(owner[known], logs[known], len(rows)), pa.float64()),
                        pa.array(scores, mask=open_texts),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare[order])),
                        pa.array(np.full(len(rows), chunk)),
                        rows["text"].fill_null("").take(pa.array(np.arange(len(rows)), mask=~open_texts)),
                        pa.nulls(len(rows), pa.int64()),
                    ],
                    schema.names,
                )
                row += len(rows)
                if size >= CHUNK_BYTES or len(asked) >= KEPT_KEYS:
                    yield ask(chunk, asked)
                    chunk, size, asked = row, 0, asked[:0]
        if len(asked):
            yield ask(chunk, asked)

    def ask(chunk: int, asked: np.ndarray) -> pa.RecordBatch:
        given = {"chunk": pa.array(np.full(len(asked), chunk)), "key": pa.array(asked)}
        return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(len(asked), f.type)) for f in schema], schema.names)

    def score_open(texts: pa.Table, costs: pa.Table) -> pa.Table:
        costs = costs.sort_by("key")
        asked = costs["key"].to_numpy(), costs["cost"].to_numpy()
        done = []
        for batch in texts.to_batches():
            for low, high in slices(batch["text"], SLICE_BYTES):
                grams, offsets = byte_grams(batch["text"].slice(low, high - low))
                distinct, which = np.unique(grams, return_inverse=True)
                known = _find(*sent.value, distinct)
                cost = np.where(np.isnan(known), _find(*asked, distinct), known)
                done.append(np.add.reduceat(cost[which], offsets[:-1]))
        return pa.table({"row": texts["row"], "open_score": np.concatenate(done)})

    own = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    columns = (
        f"row long, doc_id {dict(documents.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double, "
        "rare array<long>, chunk long, text string, key long"
    )
    schema = to_arrow_schema(StructType.fromDDL(columns))
    found = scratch.store(documents.select("doc_id", "text").mapInArrow(score, columns), "scored")
    scored = found.where("key IS NULL")
    costs = chunk_costs(found.where("key IS NOT NULL").select("chunk", "key"), grams, top)
    open_texts = found.where("text IS NOT NULL").select("chunk", "row", "text")
    open_scores = open_texts.groupBy("chunk").cogroup(costs.groupBy("chunk")).applyInArrow(score_open, "row long, open_score double")
    # One row for each rare token; the first of a text also carries what is known of the text.
    rare = scored.select("row", F.struct(*own).alias("known"), F.posexplode_outer("rare").alias("place", "token")).select(
        "row",
        F.when(F.coalesce("place", F.lit(0)) == 0, F.col("known")).alias("known"),
        F.col("token").isNotNull().alias("is_token"),
        F.coalesce("token", "row").alias("key"),
    )
    count = F.coalesce("n", F.lit(0))
    summed = (
        rare.join(token_counts, "key", "left")
        .groupBy("row")
        .agg(
            F.max("known").alias("known"),
            F.count_if(F.col("is_token") & (count > 0)).alias("rare_known"),
            F.sum(F.when(F.col("is_token"), F.log10((count + SMOOTHING) / below)).otherwise(0.0)).alias("rare_score"),
        )
    )
    return summed.join(open_scores, "row", "left").select(
        "known.doc_id",
        "known.n_tokens",
        (F.col("known.n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("known.base_score") + F.col("rare_score")).alias("base_score"),
        F.coalesce("known.score", "open_score").alias("score"),
    )
