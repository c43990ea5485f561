from __future__ import annotations

import random

import pytest

from carespark.llm.repeated_lines import repeated_lines, without_repeated_lines, word_edit_similarity
from tests.llm.conftest import prose


def _distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_edit_similarity_matches_the_definition():
    pick = random.Random(1)
    for _ in range(500):
        x, y = ([pick.choice("abc") for _ in range(pick.randint(1, 9))] for _ in range(2))
        assert word_edit_similarity(" ".join(x), " ".join(y)) == pytest.approx(1 - _distance(x, y) / max(len(x), len(y)))


def test_first_occurrence_stays(documents):
    long = prose(3, 600)
    near = long + " more"
    rows = [(1, f"A common line here.\n}}\n{long}"), (2, f"own words of two\na COMMON line, here\n}}\n{near}"), (3, "A common line here"), (4, None), (5, "")]
    table = documents([*rows, (3, "A common line here"), (None, "A common line here")])
    assert {r.doc_id: r.removed for r in repeated_lines(table).collect()} == {2: [1, 3], 3: [0]}
    left = without_repeated_lines(table)
    assert left.columns == table.columns
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == [
        ("1", rows[0][1]), ("2", "own words of two\n}"), ("4", None), ("5", ""), ("None", "A common line here")
    ]
    assert repeated_lines(table.limit(0)).collect() == []


def test_lines_with_one_other_word_are_found(documents):
    """Each line has a copy in which one word is another; the place of the word varies."""
    rows = []
    for i, size in enumerate([10, 12, 15, 20, 30, 50, 80, 110, 150] * 6):
        words = prose(1000 + i, size).split()
        rows.append((i, " ".join(words)))
        words[i * 7 % size] = "changed"
        rows.append((1000 + i, " ".join(words)))
    assert {r.doc_id: r.removed for r in repeated_lines(documents(rows)).collect()} == {i: [0] for i, _ in rows if i >= 1000}


def test_lines_at_the_threshold_are_found(documents):
    """A fifth of the words changed, evenly spread, so that the fewest word pairs survive."""
    rows = []
    for i, size in enumerate([10, 15, 20, 35, 60, 100] * 4):
        words = prose(2000 + i, size).split()
        rows.append((i, " ".join(words)))
        rows.append((1000 + i, " ".join(f"new{k}" if k % 5 == 2 else word for k, word in enumerate(words))))
    assert {r.doc_id for r in repeated_lines(documents(rows)).collect()} == {i for i, _ in rows if i >= 1000}


def test_short_lines_have_the_same_threshold(documents):
    """One other word in a line of five to nine leaves it similar; in a line of four it doesn't."""
    rows = [(1, "one small cat sleeps here"), (2, "one small dog sleeps here"), (3, "nine of ten birds sing in the old garden"), (4, "nine of ten birds sing in the new garden")]
    rows += [(5, "four words stand alone"), (6, "four words stand together")]
    assert {r.doc_id: r.removed for r in repeated_lines(documents(rows)).collect()} == {2: [0], 4: [0]}
