from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carespark.llm import language_id, language_model
from tests.conftest import data_dir
from tests.llm.conftest import prose


def test_runs_match_a_greedy_parse():
    sample, text = prose(1, 200), prose(2, 150) + " zzz " + prose(1, 200)[40:300]
    model = language_id.learn_language("x", [sample])
    data, offsets = language_id.letters(pa.array([text]))
    expected = 0
    for at in range(0, len(data), language_id.STRETCH):
        rest = bytes(data[at : at + language_id.STRETCH]).decode()
        while rest:
            n = 1
            while n < len(rest) and rest[: n + 1] in sample:
                n += 1
            expected, rest = expected + 1, rest[n:]
    assert language_id.count_runs(model, data, offsets).tolist() == [expected]


def test_held_out_languages(spark, documents):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    models = language_id.learn_languages(table.where("doc_id % 3 != 1"))
    found = language_id.identify_languages(table.where("doc_id % 3 = 1"), models).join(table, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = documents([(1, None), (2, ""), (3, "12 !"), (4, "漢字"), (4, "漢字")])
    rows = [(r.doc_id, r.lang_pred == "und") for r in language_id.identify_languages(odd, models).collect()]
    assert sorted(rows) == [(1, True), (2, True), (3, True), (4, False), (4, False)]
    assert {r.lang_pred for r in language_id.identify_languages(odd, []).collect()} == {"und"}


def test_probabilities_follow_escapes_and_sum_to_one():
    found, _ = language_model.byte_grams(pa.array([prose(i) for i in range(5)] + ["", None]))
    counts, contexts = Counter(), Counter()
    for gram in found.tolist():
        for k in range(language_model.CONTEXT_BYTES + 1):
            key = gram & (1 << 8 * (k + 1)) - 1
            counts[k, key] += 1
            contexts[k, key >> 8] += 1
    for least in (1, 3):  # a whole trie, and one without rare grams
        kept = {at: n for at, n in counts.items() if n >= least}
        level, key = np.array(list(kept)).T
        seen = np.array([contexts[k, gram >> 8] for k, gram in kept])
        trie = language_model.build_trie(level, key, np.array(list(kept.values())), seen)

        def probability(k: int, gram: int, ruled_out: set[int]) -> float:
            if k < 0:
                return 1 / (256 - len(ruled_out))
            context = (gram & (1 << 8 * (k + 1)) - 1) >> 8
            after = {b: kept[k, context << 8 | b] for b in range(256) if (k, context << 8 | b) in kept}
            if not after:
                return probability(k - 1, gram, ruled_out)
            escape = contexts[k, context] - sum(after.values()) + len(after.keys() - ruled_out)
            rest = {b: n for b, n in after.items() if b not in ruled_out}
            below = sum(rest.values()) + escape
            if gram & 255 in rest:
                return rest[gram & 255] / below
            return (escape / below if below else 1) * probability(k - 1, gram, ruled_out | after.keys())

        for gram in found[::40].tolist():
            grams = (gram & ~255) + np.arange(256)
            costs = 10 ** language_model.gram_costs(trie, grams)
            assert costs.sum() == pytest.approx(1)
            sampled = grams[::16].tolist() + [gram]
            expected = [probability(language_model.CONTEXT_BYTES, g, set()) for g in sampled]
            assert [*costs[::16], costs[gram & 255]] == pytest.approx(expected)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    held_out = table.where("doc_id % 10 = 0")
    found = language_model.score_texts(held_out, table.where("doc_id % 10 != 0"))
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_scores_and_baseline(documents):
    rows = [(i, prose(i)) for i in range(1, 30)] + [(30, None), (31, ""), (33, "Unseen  WORDS\tbanana"), (33, "Unseen  WORDS\tbanana")]
    table = documents(rows)
    training = table.where("doc_id % 2 = 0")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None] for _, text in rows]
    seen = Counter(t for (i, _), own in zip(rows, tokens) if i % 2 == 0 for t in own)
    below = seen.total() + 0.1 * (len(seen) + 1)
    expected = sorted((i, len(own), sum(seen[t] > 0 for t in own), round(sum(math.log10((seen[t] + 0.1) / below) for t in own), 6)) for (i, _), own in zip(rows, tokens))
    found = language_model.score_texts(table, training).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == seen.total() for r in found)
    alike, strange = (next(r for r in found if r.doc_id == i) for i in (1, 33))
    assert alike.score / len(rows[0][1]) > strange.score / len(rows[-1][1])
    untrained = language_model.score_texts(table.where("doc_id = 33"), table.where("false")).collect()
    assert [r.score for r in untrained] == pytest.approx([-21 * math.log10(256)] * 2)
    assert language_model.score_texts(table.where("false"), table).count() == 0


def test_rare_contexts_count_like_frequent_ones(documents, monkeypatch):
    # Made-up texts: one rare sentence among so many bytes that its contexts are under one in 2**20.
    rare = "qwxz jvkq zzyx"
    table = documents([(1, "ab " * 600_000), (2, rare), (3, rare), (4, "ba ab" + prose(4))])
    training = table.where("doc_id != 3")
    grams, offsets = language_model.byte_grams(pa.array([r.text for r in training.orderBy("doc_id").collect()]))
    rows = language_model.context_counts(grams, np.ones(len(grams)), range(language_model.CONTEXT_BYTES + 1))
    whole = language_model.build_trie(*rows)
    expected = language_model.gram_costs(whole, grams)
    expected = dict(zip((1, 2, 4), np.add.reduceat(expected, offsets[:-1])))
    expected[3] = expected[2]
    for name, size in (("SENT_GRAMS", 2_000_000), ("SENT_GRAMS", 3), ("CHUNK_BYTES", 10), ("BRANCH_ROWS", 3)):
        monkeypatch.setattr(language_model, name, size)
        found = {r.doc_id: r.score for r in language_model.score_texts(table, training).collect()}
        assert found == pytest.approx(expected)
    assert expected[3] > -12  # every byte after the first follows its context each time
