"""Counts of the quality rules against a plain computation."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.quality_rules import Rule, document_quality, quality


def plain(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(inside), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or ""))}


TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 9, "été\nété\n\nÉté # <b>\x0b|", "a b c d e f a b c d e z b c d e f q",
         "a b c", "𝒳 𝒳", "\nl\nl\nl", "the " * 3000]


def check(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, n_words string")
    for r in df.select("i", quality().alias("q")).collect():
        expected = plain(texts[r.i]) if len(texts[r.i] or "") < 9000 else {"n_words": 3000, "n_repeat_words": 3000}
        assert {k: r.q[k] for k in expected} == expected, texts[r.i]


def test_counts(spark):
    check(spark, TEXTS)


def test_counts_of_random_texts(spark):
    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.text(alphabet="ab #\n\t", max_size=60), min_size=30, max_size=30))
    def run(texts):
        check(spark, texts)
    run()


def test_rules(spark):
    df = spark.createDataFrame([("a b c",), (None,)], "text string")
    got = [r.q for r in df.select(quality("text", [Rule("n_words", least=4), Rule("mean_word_length", most=1)]).alias("q")).collect()]
    assert [(q.kept, q.broken) for q in got] == [(False, ["n_words"]), (False, ["n_words"])]
    assert df.select(quality("text", []).alias("q")).where("q.kept").count() == 2


def test_plan_has_no_python_and_no_shuffle(spark, data_root):
    plan = document_quality(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
