"""Collocations equal a count by text and exact arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from eventide.llm import phrases
from eventide.llm.fingerprint_set import empty_set
from eventide.llm.phrases import SEPARATORS, _named, collocations, document_collocations, frequent_phrases
from eventide.llm.words import find_words, text_groups, word_fingerprints, word_numbers


def expected(rows, least, top=2000):
    """``{(lang, rank): (phrase, a, l, r, n, score)}`` from ``(text, lang)`` rows."""
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= found[p[0], *p[i:j]]}
    ranked = defaultdict(list)
    for p, a in frequent.items():
        if p not in covered:
            lang, words = p[0], p[1:]
            cuts = [(found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, i): (phrase.decode(), -a, left, right, total[lang], -score) for lang, best in ranked.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)}


def as_dict(df):
    assert df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return {tuple(r[:2]): tuple(r[2:]) for r in df.collect()}


def test_equals_a_count_by_text(spark):
    rng = random.Random(5)
    words = ["a", "B", "b", "New", "york", "ΑΣ", "été", "x y", "w" * 70, "w" * 69 + "v"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", ";", "\x0b"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), rows[0], rows[0], ("new york " * 3000, "xx")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(5)
    for least, top in ((5, 2000), (40, 7)):
        got = as_dict(collocations(frequent_phrases(df, least), top))
        assert got == expected(rows, least, top) and len(got) > 10


def test_short_phrases_and_empty_tables(spark):
    df = spark.createDataFrame([("a b c", "en")] * 3, "text string, lang string")
    assert {r.phrase for r in frequent_phrases(df, 3, longest=2).collect()} == {"", "a", "b", "c", "a b", "b c"}
    assert collocations(frequent_phrases(df.limit(0))).count() == 0


def test_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("text", "lang").collect()]
    assert as_dict(document_collocations(spark, base)) == expected(rows, 100)


def test_words_with_one_fingerprint_are_told_apart():
    texts = pa.array(["ab cd ab ef", None, "", "cd ab " + "z" * 100 + "1 " + "z" * 100 + "2"])
    (_, data, offsets), = text_groups(texts)
    words = find_words(data, offsets, SEPARATORS)
    every = ["ab", "cd", "ab", "ef", "cd", "ab", "z" * 100 + "1", "z" * 100 + "2"]
    for fingerprints in (word_fingerprints(words), np.zeros(8, np.uint64)):
        numbers = word_numbers(words, fingerprints).tolist()
        assert len(set(zip(every, numbers))) == len(set(every)) == len(set(numbers))


def test_a_task_hands_each_phrase_over_once(spark):
    """However many groups of texts it reads. The texts are made up for the test."""
    docs = spark.range(50).selectExpr("'one two\tthree  four. one two' AS text", "IF(id % 2 = 0, 'en', 'und') AS lang").coalesce(1)
    everything = spark.sparkContext.broadcast(~empty_set())
    at_once = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        rows = [tuple(r) for r in _named(docs, everything, 3).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)
    counts = {"": 6, "one": 2, "two": 2, "three": 1, "four": 1, "one two": 2, "two three": 1, "three four": 1, "one two three": 1, "two three four": 1}
    assert sorted(rows) == sorted((lang, phrase, len(phrase.split()), 25 * n) for lang in ("en", "und") for phrase, n in counts.items())


def test_phrases_handed_over_do_not_grow_with_the_pieces_of_the_input(spark, monkeypatch):
    """The texts are made up for the test."""
    cores, handed_over = spark.sparkContext.defaultParallelism, []
    monkeypatch.setattr(phrases, "_named", lambda *given: handed_over.append(_named(*given)) or handed_over[0])
    docs = spark.range(0, 40 * cores, 1, 4 * cores).selectExpr("'one two' AS text", "'en' AS lang")
    found = {r.phrase: r.n for r in frequent_phrases(docs, 40).collect()}
    assert found == {"": 80 * cores, "one": 40 * cores, "two": 40 * cores, "one two": 40 * cores}
    assert handed_over[0].count() <= len(found) * cores
