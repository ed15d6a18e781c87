"""Alignment against a plain table, and planted copies of made-up benchmark items."""

import random

import numpy as np

from eventide.llm import decontamination as d


def plain_score(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            h[i + 1, j + 1] = max(0, h[i, j] + (d.MATCH if a[i] == b[j] else d.MISMATCH), h[i, j + 1] + d.GAP, h[i + 1, j] + d.GAP)
    return h.max()


def test_alignment():
    pick = np.random.default_rng(4)
    for _ in range(200):
        a, b = pick.integers(0, 5, pick.integers(1, 12)), pick.integers(0, 5, pick.integers(1, 20))
        assert d.align(a, b)[0] == plain_score(a, b)


def test_every_copy_has_its_own_place():
    item = [f"w{i}" for i in range(20)]
    items = d.index_items([7], [" ".join(item)])
    changed = [*item[:9], "other", *item[10:]]
    for between in (0, 1, 15, 60):
        text, starts = [], []
        for copy in (item, changed, item, item, changed, item[:-1], item):
            text += ["so"] * between
            starts.append((len(text), len(text) + len(copy)))
            text += copy
        found = d.find_items(items.read(" ".join(text)), items)
        assert sorted((a, b) for _, _, a, b in found) == starts
        assert sum(score == 1 for _, score, _, _ in found) == 4


def test_scripts_without_spaces_and_short_items(spark):
    # texts made up for the test
    items = [(1, "水星は太陽に最も近い惑星である。"), (2, "ดาวพุธอยู่ใกล้ดวงอาทิตย์"), (3, "北京"), (4, "Mount Grumpf"), (5, "的")]
    rows = [(0, "問い:水星は太陽に、最も近い惑星である。答え"), (1, "ก่อน ดาวพุธอยู่ใกล้ดวงอาทิตย์ หลัง"), (2, "我在北京。"), (3, "On mount GRUMPF, a grumpf."), (4, "北 京, the mountain and a mount")]
    rows += [(i, f"好的 {i} 个") for i in range(10, 60)]
    found = d.contaminated_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = dict(rows)
    assert {(r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end]) for r in found} == {
        (0, 1, "水星は太陽に、最も近い惑星である"), (1, 2, items[1][1]), (2, 3, "北京"), (3, 4, "mount GRUMPF"), (4, 3, "北 京")}
    assert all(r.score == 1 for r in found)


def test_words_and_their_spans_agree():
    for text in ["", "One, two_three\x00x", "中文abc、def ไทย 1", "“É” — ａｂｃ！ｄ\u3000x\x7fy[z]`q{", "カﾀｶﾅ々〇 한국어 말"]:
        assert [text.lower()[a:b].encode() for a, b in d._spans(text)] == d._words(text)


def words(pick, n):
    return ["the" if pick.random() < 0.3 else f"w{pick.randrange(5000)}" for _ in range(n)]


def edited(pick, item):
    out = []
    for w in item:
        x = pick.random()
        out += [] if x < 0.05 else [w, "extra"] if x < 0.1 else ["changed"] if x < 0.2 else [w]
    return out


def test_planted_copies_are_found_and_clean_documents_are_not(spark, monkeypatch):
    monkeypatch.setattr(d, "ITEMS_PER_BLOCK", 12)
    pick = random.Random(6)
    items = [(i, words(pick, pick.randrange(15, 60))) for i in range(30)]
    rows, planted = [], {}
    for i in range(400):
        text = words(pick, pick.randrange(0, 300))
        if i % 4 == 0:
            item, content = items[0] if i % 8 else items[pick.randrange(30)]  # item 0 is in an eighth of all documents
            copy = edited(pick, content) if i % 3 else [w.upper() + "," for w in content]
            at = pick.randrange(len(text) + 1)
            text, planted[i] = text[:at] + copy + text[at:], item
        rows.append((i, " ".join(text), 0))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "the the", 0), (None, " ".join(items[3][1]), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, "the"), (None, "")], "item_id long, text string")
    found = d.contaminated_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*planted.items(), (None, 3)}
    exact = next(r for r in found if r.doc_id is None)
    assert exact.score == 1 and (exact.start, exact.end) == (0, len(rows[-1][1]))
    kept = {r.doc_id for r in d.drop_contaminated(docs, benchmark).collect()}
    assert kept == {r[0] for r in rows} - {*planted, None}
    assert d.contaminated_passages(docs.limit(0), benchmark).count() == d.contaminated_passages(docs, benchmark.limit(0)).count() == 0
