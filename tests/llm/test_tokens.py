from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from carespark.llm.packing import pack
from carespark.llm.token_counts import token_counts
from tests.llm.conftest import prose

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a  b\n\n c ", "tab\tand\x1cfile\xa0mark", "Don't. <|endoftext|> <s>", "ÉTÉ été İ ΣΑΣ é", "漢字 🙂", "▁a ▁", prose(1, 9000)]


def test_counts_equal_the_library(documents):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    found = token_counts(documents(list(enumerate(ODD))), f"{FOLDER}/piece_bpe_32k.model").collect()
    texts = [text or "" for text in ODD]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == [
        (i, len(text.encode()), len(library.encode(text))) for i, text in enumerate(texts)
    ]
    assert {r.doc_id for r in found if r.over_limit} == {len(ODD) - 1}


def test_sequences_hold_every_token_once(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    table = documents(list(enumerate(ODD)) + [(0, None)]).repartition(3)
    pieces = pack(table, f"{FOLDER}/word_bpe_49k.json", length=256).collect()
    sequences = defaultdict(list)
    for r in pieces:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.doc_tokens == len(ids)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length]
        sequences[r.sequence_id].append((r.offset, r.length))
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or number == max(sequences)
    assert sum(r.length for r in pieces) == 1 + sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    assert pack(table.limit(0), f"{FOLDER}/word_bpe_49k.json").collect() == []
