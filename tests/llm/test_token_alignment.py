from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from carespark.llm.token_alignment import Aligner, _block, align_tokens, shared_ends
from tests.llm.conftest import prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "  ", "a ", "a  b\n \n c ", "tab\tand\x1cfile\xa0mark \r\n", "Don't. <|endoftext|> <s> </s><unk>", "ÉTÉ été İ ΣΑΣ é"]
ODD += ["漢字かな交じり文 🙂👩‍👩‍👧", "a ▁ b", "ﬁ ½ Å", "\x00  x", "=" * 3000 + " " * 70 + "x", "ü" * 5000, prose(1, 9000), prose(2), prose(2)]


def byte_of_char():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def expected(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    char = byte_of_char()
    groups_of = []
    for _, text in rows:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            bytes_a = [bytes(char[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends = set(np.cumsum([len(x) for x in bytes_a])) & set(np.cumsum([len(x) for x in bytes_b]))
                parts = defaultdict(lambda: ([], []))
                for side, (ids, pieces) in enumerate(((ids_a, bytes_a), (ids_b, bytes_b))):
                    for i, end in zip(ids, np.cumsum([len(x) for x in pieces])):
                        parts[min(e for e in ends if e >= end) if len(ends) < 300 else next_end(ends, end)][side].append(i)
                groups = [parts[e] for e in sorted(parts)]
        groups_of.append(groups)
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for groups in groups_of]
    count = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for (doc_id, _), groups, own in zip(rows, groups_of, links):
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        yield (doc_id, *sizes, len(groups), len(own), sum(count[p] == highest[p[0]] for p in own), sum(count[p] for p in own), digest)


def next_end(ends, end):
    while end not in ends:
        end += 1
    return end


def test_equals_aligning_whole_texts(documents):
    rows = [*enumerate(ODD), (3, ODD[-1]), (None, "x y")]
    found = align_tokens(documents(rows).repartition(4), *FILES).collect()
    def key(row):
        return row[0] is None, row[0] or 0, row

    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)
    assert align_tokens(documents([]), *FILES).collect() == []


def test_forgotten_words_are_learned_again():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        known = Aligner(a.read(), b.read())
    texts = [text for text in ODD if text] * 2
    expected = _block(texts, known)
    for kept in (0, 1, 40, 10**6):
        known.forget(kept)
        assert len(known.numbers) == len(known.groups) == len(known.uses) <= kept
        found = _block(texts, known)
        assert all(np.array_equal(found[m], expected[m]) for m in ("digests", "n_a", "n_b", "n_groups", "n_links", "pairs", "texts"))


def test_shared_ends_don_t_depend_on_the_pieces():
    pick = random.Random(4)
    for steps in (1, 2, 3, 7, 1000):
        for _ in range(60):
            a, b = (np.array(sorted(pick.sample(range(60), pick.randint(0, 40))), np.int64) for _ in range(2))
            in_a, in_b = shared_ends(a, b, steps)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
