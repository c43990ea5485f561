from __future__ import annotations

from carespark.llm.benchmark_leaks import benchmark_leaks, without_leaks
from tests.llm.conftest import prose


def test_questions_with_new_values_are_found(documents, spark):
    """Made-up questions: one leaks word for word, one with new names and numbers, one only in part."""
    asked = "Anna buys 3 red apples and 1,500 ripe pears in Oslo and gives 3 of the apples away"
    renamed = "Bob buys 7 red apples and 12 ripe pears in Rome and gives 7 of the apples away"
    mixed = "Bob buys 7 red apples and 12 ripe pears in Rome and gives 9 of the apples away"
    plain = prose(1, 30)
    benchmark = spark.createDataFrame([(1, asked), (2, plain), (3, None), (4, "one two"), (None, asked)], "item_id long, text string")
    table = documents(
        [(1, f"{prose(2)}. {asked}. {prose(3)}"), (2, renamed), (3, mixed), (4, plain), (5, " ".join(plain.split()[:15])), (6, None), (7, ""), (4, plain)]
    )
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark, coverage=1.0).collect()}
    assert found == {(1, 1), (2, 1), (4, 2)} or found == {(1, 1), (2, 1), (3, 1), (4, 2)}
    assert {r.doc_id for r in without_leaks(table, benchmark).collect()} >= {5, 6, 7}
    assert benchmark_leaks(table, benchmark.limit(0)).collect() == []
    assert benchmark_leaks(table.limit(0), benchmark).collect() == []


def test_other_capitals_and_a_changed_word_are_found(documents, spark):
    """Made-up questions, copied in small letters, in capitals, and with one word changed at each place."""
    asked = "Wie viele große Äpfel kauft Anna heute. Danach gibt sie drei davon ihrem Bruder"
    words = asked.split()
    edited = [" ".join([*words[:i], "geändert", *words[i + 1 :]]) for i in range(len(words))]
    copies = [asked.lower(), asked.upper(), *edited]
    rows = [(i, f"{prose(i)}. {text}. {prose(100 + i)}") for i, text in enumerate(copies)]
    others = [(100, prose(200)), (101, " ".join(words[:7]))]
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(documents(rows + others), benchmark).collect()} == set(range(len(copies)))
