from __future__ import annotations

import random
import re
from collections import Counter

from carespark.llm.spelling_variants import Acceptor, spelling_variants


def brute_force(rows, min_count, ratio):
    counts = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= min_count}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        found[w] = (best if best and words[best] >= ratio * n else None, n, len(others))
    out = set()
    for w, (form, n, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        out.add((w, form, root, n, n_near, words.get(form)))
    return out


def test_equals_comparing_all_words(documents):
    pick = random.Random(5)
    letters = "abÉ×"
    rows = [(i, " ".join("".join(pick.choice(letters) for _ in range(pick.choice((4, 5, 5, 6, 6, 7, 8)))) for _ in range(200))) for i in range(40)]
    rows += [(50, None), (51, ""), (None, "aaaaa aaaaa,AAAAA"), (52, "1234 56 !"), (0, rows[0][1])]
    rows += [(60, " ".join(["kollabor", "kolabor", "kolabor's", "kollaborr"] * 5))]
    found = spelling_variants(documents(rows).repartition(5)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 3, 2)
    assert len(found) > 300


def test_very_long_words_and_no_rows(documents):
    long = "ab" * 6000
    rows = [(1, f"{long}x " * 6 + f"{long} " * 3)]
    found = {r.word: r.form for r in spelling_variants(documents(rows)).collect()}
    assert found == {long: long + "x", long + "x": None}
    assert spelling_variants(documents([])).collect() == []


def test_acceptor_counts_what_it_remembers():
    acceptor = Acceptor()
    state = acceptor.add(sorted(a + b for a in "abcdefgh" for b in "abcdefgh"))
    states = len(acceptor)
    assert len(acceptor.near(state)) == 64 * 14 // 2
    assert len(acceptor) >= states + 64 * 14 // 2
