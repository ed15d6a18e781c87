"""Fingerprints and near-duplicate groups against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash


def plain_fingerprint(text, width=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(rows, max_bits=3):
    """Smallest id reachable from each row, by repeated comparison of every pair."""
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for x in range(len(rows)):
            for y in range(len(rows)):
                if (rows[x][1] ^ rows[y][1]).bit_count() <= max_bits and least[y] < least[x]:
                    least[x], changed = least[y], True
    return {rows[x][0]: least[x] for x in range(len(rows))}


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a  B\nc", "a b c a b c a b c", "Été x ÉTÉ  y\x0bz   w", "x\x1cy z q", "w " * 70_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("code, radius", [(0, 3), (1, 1), (2, 1)])
def test_every_word_has_one_codeword_within_the_radius(code, radius):
    steps = simhash._codes()[code].to_home
    assert len(np.unique(steps)) == len(steps) == sum(math.comb(simhash._codes()[code].length, w) for w in range(radius + 1))
    assert np.bitwise_count(steps).max() == radius


def near_values(seed, n):
    """Random fingerprints, each with variants of 1 to 5 flipped bits and chains of them."""
    pick, out = random.Random(seed), {0, (1 << 64) - 1, 7}
    for _ in range(n):
        x = pick.getrandbits(64)
        out.add(x)
        for _ in range(pick.randrange(4)):
            y = x
            for b in pick.sample(range(64), pick.randrange(1, 6)):
                y ^= 1 << b
            out.add(y)
            x = pick.choice([x, y])
    return sorted(out)


@pytest.mark.parametrize("crowded", [1 << 17, 3])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    values = near_values(5, 150)
    df = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(df).collect()]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {v: find(v) for v in values} == groups_by_all_pairs([(v, v) for v in values])


def test_near_duplicates_of_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    base = " ".join(words)
    rows = [(9, base), (4, base.upper()), (12, base + " tail"), (3, None), (2, ""), (7, " \n"), (8, "short"), (8, "short"), (None, "short"), (None, "alone here now")]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, fingerprint string, component_id string")
    got = {(r.doc_id, r.fingerprint % 2**64): r.component_id for r in simhash.near_duplicates(df).collect()}
    expected = groups_by_all_pairs([(i if i is not None else 1000 + len(t), plain_fingerprint(t)) for i, t in rows])
    assert {k: v for k, v in got.items() if k[0]} == {(i, plain_fingerprint(t)): expected[i] for i, t in rows if i}
    assert got[(None, plain_fingerprint("short"))] == 8
    assert got[(None, plain_fingerprint("alone here now"))] is None
    kept = simhash.drop_near_duplicates(df).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id) == [2, 4, 8, 8]
    assert {r.text for r in kept if r.doc_id is None} == {"short", "alone here now"}
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = 0x0123456789ABCDEF
    values = [base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)]
    df = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    assert simhash.connected_components(simhash.fingerprint_links(df)).select("component").distinct().count() == 1
