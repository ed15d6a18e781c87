"""Nearest labelled examples: exact search, held-out quality and odd rows. All words are made up."""

import random

import numpy as np

from eventide.llm import toxicity as t


def test_search_finds_the_nearest_vectors():
    pick = np.random.default_rng(7)
    dense = pick.random((700, 30)) * (pick.random((700, 30)) < 0.15)
    dense = dense[dense.any(axis=1)]
    dense /= np.sqrt((dense**2).sum(axis=1, keepdims=True))
    index = t.BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 30)
    for query in dense[:100] + 0.1 * (pick.random((100, 30)) < 0.1):
        found, scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        exact = dense @ query
        assert np.allclose(scores, np.sort(exact)[::-1][:7]) and np.allclose(exact[found], scores)
    assert len(index.search(np.zeros(0, int), np.zeros(0), 7)[0]) == 0


def made_up(pick, toxic):
    words = ["".join(pick.choices(["ba", "lo", "mi", "tar", "en"], k=3)) for _ in range(pick.randrange(5, 80))]
    for _ in range(3 * toxic):
        words.insert(pick.randrange(len(words)), pick.choice(["grumpf", "snarl"]) + pick.choice(["", "en", "ish"]))
    return " ".join(words)


def test_held_out_documents_and_odd_rows(spark):
    pick = random.Random(9)
    rows = [(i, made_up(pick, i % 6 == 0), "x") for i in range(900)]
    odd = [(1000, None, None), (1001, "", None), (1002, "12 !", None), (None, "GRUMPFISH snarlen grumpf!", None), (1003, "ba " * 50_000 + "grumpf snarl grumpfen", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)] + [(3, None), (None, 1), (5, 0), (5000, 1)], "doc_id long, toxic int")
    model = t.train(docs, labels)
    got = {r.doc_id: r for r in t.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].predicted == (i % 6 == 0) for i in range(600, 900))
    assert all(got[i].score == model.share and got[i].evidence == [] for i in (1000, 1001, 1002))
    assert got[None].predicted == got[1003].predicted == 1 and got[None].evidence
    assert t.score_toxicity(docs.limit(0), model).count() == 0


def test_a_large_toxic_vocabulary(spark):
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}grumpf" for i in range(150)]
    rows = [(i, f"ba lo mi {words[i % 150]} {words[(i + 50) % 150]} en" if i < 450 else "ba lo mi tar en") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = t.train(docs, spark.createDataFrame([(i, int(i < 450)) for i, _ in rows], "doc_id long, toxic int"))
    assert all(model.score(f"lo {w} mi")[0] >= 0.5 for w in words)
    assert model.score("lo mi")[0] < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in t.score_toxicity(docs, t.train(docs, labels)).collect()] == [(0.0, 0)]
    assert t.drop_toxic(docs, labels).count() == 1


def test_text_ids(spark):
    rows = [(f"id{i}", f"ba lo grumpf {i}" if i % 3 == 0 else f"ba lo mi {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    labels = spark.createDataFrame([(i, int("grumpf" in x)) for i, x in rows], "doc_id string, toxic int")
    assert t.drop_toxic(docs, labels).count() == 200


def test_real_documents(spark, data_root):
    found = t.document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right >= 0.95 * len(found) > 0
