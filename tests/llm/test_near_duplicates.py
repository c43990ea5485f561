from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from carespark.llm.near_duplicates import bag_signatures, bags, near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import prose


def test_registers_agree_as_often_as_bags_overlap():
    """Weighted shingles: half the text is said three times, in one text with another ending."""
    a = " ".join([prose(1, 40)] * 3 + [prose(2, 80)])
    b = " ".join([prose(1, 40)] * 2 + [prose(2, 80), prose(3, 30)])
    found, counts, first = bags(pa.array([a, b, ""]))
    x, y = (Counter(dict(zip(found[i:j].tolist(), counts[i:j].tolist()))) for i, j in zip(first[:2], first[1:3]))
    expected = (x & y).total() / (x | y).total()
    registers = bag_signatures(found, counts, first, 4096)
    assert abs(np.mean(registers[0] == registers[1]) - expected) < 0.04
    assert np.isinf(registers[2]).all()


def test_groups_of_edited_copies_equal_brute_force(documents):
    """Made-up families: copies of one text with none to eight changed words, so many pairs lie near the threshold."""
    pick = random.Random(7)
    rows = []
    for family in range(4):
        base = prose(50 + family, 140).split()
        for copy in range(40):
            words = list(base)
            for at in pick.sample(range(140), copy % 9):
                words[at] = f"changed{pick.randrange(10**6)}"
            rows.append((1000 * family + copy, " ".join(words)))
    bags_of = {i: Counter(zip(*[text.split()[k:] for k in range(5)])) for i, text in rows}
    group = {i: i for i in bags_of}
    for i, a in bags_of.items():
        for j, b in bags_of.items():
            if i < j and group[i] != group[j] and (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) > 20  # the most edited copies stay alone
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(documents(rows)).collect()} == group


def test_groups_and_odd_rows(documents):
    base = prose(5, 200)
    near = base.replace(base.split()[100], "other", 1)
    rows = [(1, base), (2, near), (3, base.upper() + "!"), (4, prose(6, 200)), (5, None), (6, ""), (7, "..."), (8, "one two"), (9, "One, two")]
    table = documents(rows + [(1, base), (None, base)])
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(table).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "7", "8", "None"]
    assert near_duplicate_groups(table.limit(0)).collect() == []
