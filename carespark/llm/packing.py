"""Packing documents into fixed-length training sequences: concatenate and cut.

All documents' tokens form one stream, cut every ``length`` tokens, so only
the last sequence is short.  The stream's order is that of the stored token
table.  A first pass tokenizes and notes each document's position in its
partition; sums over the partitions' totals then give every partition's
place in the stream, and with it the sequence and offset of each piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch
from carespark.llm.words import slices

SEQUENCE_TOKENS = 4096
STORED_TOKENS = 1 << 18
KEPT_WORDS = 500_000
MARKS = ".,;:!?()[]{}<>*#$%&+-=/\\|_~^@\""  # these never join with letters before them into one token


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space, once per distinct word.

    Words of Latin letters, with or without marks after them, go straight to
    the tokenizer's model, after which its rules for splitting and normalising
    have nothing left to do; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model
        self._ids: dict[str, bytes] = {}
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._accented = {code: as_bytes(chr(code))[0][0] for code in range(0x80, 0x100)}

    def whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in encoded]

    def _plain(self, word: str) -> bytes:
        letters = word.lower()
        if not letters.isascii():
            letters = letters.translate(self._accented)
        return b"".join([self._bytes[t.id] for t in self._model.tokenize(letters)])

    def _learn(self, words: set[str]) -> None:
        if len(self._ids) > KEPT_WORDS:  # those in use now are likely to come again
            self._ids = {word: self._ids[word] for word in words if word in self._ids}
        known = self._ids
        rest = []
        for word in words:
            if word not in known:
                stem = word.rstrip(MARKS)
                if stem.isalpha() and (stem.isascii() or max(stem) <= "\xff"):
                    if stem not in known:
                        known[stem] = self._plain(stem)
                    if stem != word:
                        tail = word[len(stem) :]
                        if tail not in known:
                            known[tail] = self.whole([tail])[0]
                        known[word] = known[stem] + known[tail]
                else:
                    rest.append(word)
        known.update(zip(rest, self.whole(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _kept_encoder(tokenizer: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task, with the words it has learned."""
    return WordEncoder(tokenizer)


def check_tokenizer(tokenizer: str) -> None:
    """Fail for a tokenizer for which encoding word by word would be wrong."""
    words = WordEncoder(tokenizer)
    probe = "An  example, of\nWords that\n\n make. up a text., \xc9t\xe9\xdf\xff (\xb5\xaa)!? \xd1$$#"
    if words.encode([probe]) != words.whole([probe]):
        raise ValueError("this tokenizer's tokens depend on white space or capitals; packing needs one that drops both")


def _tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_encoder(tokenizer)
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high in slices(batch["text"]):
                rows = batch.slice(low, high - low)
                owner, starts, positions, totals, blocks = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(rows["text"].fill_null("").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * STORED_TOKENS):
                        blocks.append(ids[at : at + 4 * STORED_TOKENS])
                        owner.append(i)
                        starts.append(at // 4)
                        positions.append(position + at // 4)
                        totals.append(len(ids) // 4)
                    position += len(ids) // 4
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(owner, pa.int64())),
                        pa.array([part] * len(owner), pa.int32()),
                        pa.array(positions, pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(blocks, pa.binary()),
                    ],
                    ["doc_id", "part", "position", "block_start", "doc_tokens", "ids"],
                )

    id_type = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, part int, position long, block_start long, doc_tokens long, ids binary"
    )


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all sequences: (sequence_id, offset, length, doc_id, start, doc_tokens, ids).

    Piece ``ids`` (little-endian unsigned 32-bit) are the document's ids from
    ``start`` on and fill its sequence from ``offset`` on.  Every document
    ends with ``end_id``, so a null or empty text is that one token.  Every
    row is packed, repeated ones too; other columns are ignored.  Without
    documents there are no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    check_tokenizer(tokenizer)
    scratch = Scratch(documents.sparkSession)
    stored = scratch.store(_tokenized(documents, tokenizer, end_id), "tokens")
    block_tokens = (F.octet_length("ids") / 4).cast("long")
    totals = stored.groupBy("part").agg(F.max(F.col("position") + block_tokens).alias("tokens"))
    # One row for each task that wrote tokens.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    placed = stored.join(F.broadcast(offsets), "part").select(
        "doc_id",
        "block_start",
        "doc_tokens",
        "ids",
        (F.col("part_start") + F.col("position")).alias("low"),
        (F.col("part_start") + F.col("position") + block_tokens).alias("high"),
    )
    cut = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(low div {length}, (high - 1) div {length})")))
    begin = F.greatest("low", F.col("sequence_id") * length)
    end = F.least("high", (F.col("sequence_id") + 1) * length)
    return cut.select(
        "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
        (end - begin).alias("length"),
        "doc_id",
        (F.col("block_start") + begin - F.col("low")).alias("start"),
        "doc_tokens",
        F.substring("ids", ((begin - F.col("low")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
    )
