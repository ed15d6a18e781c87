"""Repeated passages equal a search of every window in plain Python."""

import hashlib
import random

import pytest

from eventide.llm.repeats import documents_without_repeats, keep_first


def expected(rows, window):
    """``{(id, text): (kept text, words, removed, spans)}`` of ``(id, text)`` rows with distinct ids."""
    seen, result = set(), {}
    for id_, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if (key := tuple(words[i:i + window])) in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        edges = [i for i in range(len(words) + 1) if (i < len(words) and gone[i]) != (i > 0 and gone[i - 1])]
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        result[id_] = kept, len(words), sum(gone), list(zip(edges[::2], edges[1::2]))
    return result


def made_up_texts():
    """Passages shared by many texts, edited copies, loops, and texts around the length of a window."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["é", "The", "the", "ß ß"]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    passages = [fresh(n) for n in (25, 20, 19, 60)]
    long = fresh(400)
    rows = [(None, " ".join(passages[0])), (-5, None), (-4, ""), (-3, " \n\t "), (-2, "a " * 90), (-1, "a b c " * 40), (0, "b c a " * 9)]
    for i in range(1, 120):
        text = fresh(rng.randrange(50))
        for _ in range(rng.randrange(4)):
            text += rng.choice(passages) + fresh(rng.randrange(12))
        if i % 6 == 0:
            copy = list(long)
            for _ in range(i % 5):
                copy[rng.randrange(400)] = rng.choice(words)
            text = copy
        rows.append((i, rng.choice([" ", "\n", " \x0b"]).join(text)))
    return rows


@pytest.mark.parametrize("window", [20, 5, 1])
def test_equals_a_search_of_every_window(spark, window):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, start string, n_words long").repartition(6)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed, [tuple(s) for s in r.spans]) for r in keep_first(df, window).collect()}
    assert got == expected(rows, window)


def test_equal_rows_and_shared_ids(spark):
    one, two = " ".join(map(str, range(30))), " ".join(map(str, range(10, 50)))
    rows = [("a", one), ("a", one), ("a", two), ("b", one)]
    got = sorted(tuple(r)[:4] for r in keep_first(spark.createDataFrame(rows, "doc_id string, text string")).collect())
    assert got[-1] == ("b", "", 30, 30)
    assert sorted(r[3] for r in got[:3]) in ([0, 0, 20], [0, 20, 20])  # the first in order of hashes stays whole
    assert keep_first(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, base).collect()}
    assert got == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (kept, n, gone, _) in expected(rows, 20).items()}
    assert sum(gone for _, gone, _ in got.values()) > 0
