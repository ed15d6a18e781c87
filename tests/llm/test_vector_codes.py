"""Vector codes equal a comparison with every entry in plain Python."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.vector_codes import embedding_codes, encode, nearest


def expected(rows, rounds=2):
    """Codes and errors by id, and the codebooks, from ``(id, vector)`` rows."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(16)]
    books = [part[:64] for part in parts]

    def closest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(parts, books):
            of = [closest(x, book)[1] for x in part]
            for k in set(of):
                mine = [x for x, at in zip(part, of) if at == k]
                book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[closest(x, book) for x in part] for part, book in zip(parts, books)]
    return {i: ("".join(f"{found[p][n][1]:02x}" for p in range(16)), sum(found[p][n][0] for p in range(16))) for n, (i, _) in enumerate(kept)}, books


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 9), st.integers(1, 3), st.integers(1, 6))
def test_balls_give_the_nearest_entry(seed, entries, size, spread):
    rng = np.random.default_rng(seed)
    points, book = rng.integers(-spread, spread + 1, (40, size)), rng.integers(-spread, spread + 1, (entries, size))
    distances = ((points[:, None] - book) ** 2).sum(axis=2)
    found, distance = nearest(points, book, rng.integers(0, entries, 40))
    assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.mark.parametrize("count", [300, 20])
def test_equals_a_comparison_with_every_entry(spark, count):
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 50 == 3 else [float(x) for x in rng.normal(0, 1 + i % 3, 32).round(i % 3)], i % 4 or None) for i in range(-7, count)]
    rows += [(count, [float("nan")] * 32, 1), (count + 1, [None] * 32, 1), (count + 2, [float("-inf")] * 32, 1), (count + 3, rows[0][1], None), (count + 4, [1.0] * 16, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumnRenamed("label", "error").repartition(5)
    codes, books = encode(df, label_col="error")
    want, want_books = expected([r[:2] for r in rows[:-1]])
    assert {r[0]: (bytes(r[2]).hex(), r[3]) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, None, 1)], [(1, [], 1)]):
        codes, books = encode(spark.createDataFrame(rows, schema))
        assert books.size == 0 and codes.count() == (rows == [(1, [], 1)])
    for bad in ([1.0] * 17, [3e38] * 16):
        with pytest.raises(ValueError):
            encode(spark.createDataFrame([(1, bad, 1)], schema))


def test_embeddings(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    want, books = expected([(r.vec_id, r.embedding) for r in rows])
    labels = {r.vec_id: r.label for r in rows}
    totals = {}
    for i, (_, error) in want.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, base).collect()}
    assert got == {i: (code, error, totals[labels[i]], checksum) for i, (code, error) in want.items()}
