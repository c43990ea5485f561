"""Token counts of whole documents without building their token ids.

Pieces never cross from a word into the space after it, so a text's count is
the sum over its pre-tokens (the spaces before a word and the word).  Each
task counts the pieces of every distinct pre-token once, keeps those counts
in a table, and joins the pre-tokens of its documents to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.words import slices, text_bytes

SPACE = "▁"  # how pieces write a space
KEPT_PRETOKENS = 1_000_000
_PRETOKEN = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts pieces of texts with a SentencePiece model, once per distinct pre-token.

    The table of counts starts anew beyond ``KEPT_PRETOKENS`` entries, which
    bounds its memory and changes no count.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._counts: dict[str, int] = {}
        self._blank = len(self._encode("a ")) - len(self._encode("a"))

    def _learn(self, pretokens: set[str]) -> None:
        if len(self._counts) > KEPT_PRETOKENS:
            self._counts.clear()
        new = [p for p in pretokens if p not in self._counts]
        # The model puts a space before a text by itself.
        self._counts.update(zip(new, map(len, self._encode([p[1:] for p in new], num_threads=1))))
        self._counts[" "] = self._blank

    def count(self, texts: list[str]) -> list[int]:
        parts = [_PRETOKEN.findall(" " + text) if text else [] for text in texts]
        self._learn(set().union(*parts))
        return [sum(map(self._counts.__getitem__, part)) for part in parts]


def check_pieces(model: bytes) -> None:
    """Fail for a model with a piece that runs past a space, for which sums over words would be wrong."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(pieces.id_to_piece, range(pieces.get_piece_size())) if SPACE in p.lstrip(SPACE)]
    if crossing:
        raise ValueError(f"pieces of this model cross spaces, {crossing[0]!r} for one")


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``documents``.

    ``model_file`` is a SentencePiece model with byte fallback that leaves
    texts as they are.  A null text counts as empty: no bytes and no tokens.
    Begin and end tokens aren't counted.  Equal rows give equal rows; other
    columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    check_pieces(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            n_tokens: list[int] = []
            for low, high in slices(batch["text"]):
                n_tokens += counter.count(batch["text"].slice(low, high - low).fill_null("").to_pylist())
            n_bytes = np.diff(text_bytes(batch["text"])[1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    id_type = dict(documents.dtypes)["doc_id"]
    counted = documents.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
