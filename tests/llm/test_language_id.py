"""Language identification: n-gram buckets, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from eventide.llm import language_id

#: Syllables of two made-up languages that share some letters.
SYLLABLES = {"aa": ["ba", "lo", "mi", "tar", "en"], "zz": ["zu", "ko", "mi", "rr", "en"]}


def sentence(pick, lang, words=12):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_buckets_do_not_depend_on_the_other_texts_of_a_batch():
    texts = ["One", "", "été 12", "x" * 50, "a"]
    together = list(language_id._ngram_buckets(texts, (1, 3), 997))
    for i, text in enumerate(texts):
        for (found, starts), (alone, _) in zip(together, language_id._ngram_buckets([text], (1, 3), 997)):
            assert np.array_equal(found[starts[i]:starts[i] + len(text) + 2], alone)
            assert len(alone) == len(text) + 2


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(1)
    rows = [(i, sentence(pick, lang := pick.choice(["aa", "zz"])), lang, 0.5) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.train(df.where("doc_id < 200"), max_documents=60)
    odd = [(900, None, None, None), (901, "", "aa", 1.0), (902, " 123 !?\n", "aa", 1.0), (903, rows[0][1] * 3000, "x", 1.0), (None, rows[1][1], None, None)]
    got = {r.doc_id: r for r in language_id.identify(df.where("doc_id >= 200").unionByName(spark.createDataFrame(odd, df.schema)), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 99
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].lang_pred == rows[0][2] and got[None].lang_pred == rows[1][2]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, "abc", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = language_id.train(df)
    assert [r.lang_pred for r in language_id.identify(df, model).collect()] == ["und", "und"]
    assert language_id.identify(df.limit(0), model).collect() == []


def test_unlabelled_documents_stay(spark):
    rows = [(i, f"text {i}", None) for i in range(20)] + [(20, None, None), (21, "", None), (22, "12 !", None), (None, "é", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.drop_undetermined(df)
    assert kept.columns == df.columns
    assert {tuple(r) for r in kept.collect()} == {*rows[:20], rows[23]}


def test_real_prose(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    tested = found.where("held_out").join(docs, "doc_id")
    assert found.count() == docs.count()
    assert tested.where("lang_pred = lang").count() >= 0.97 * tested.count() > 0


def test_numerals_are_no_letters():
    assert [language_id.has_letter(x) for x in ("²", "½ ① Ⅷ 7_", None, "", "7 ½é")] == [False, False, False, False, True]
