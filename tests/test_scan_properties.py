"""Ordered scans equal a row-by-row computation on random inputs (nulls, hot keys, repeated values)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.ordering import (across_boundaries, ordered_scan, running_count, running_last, running_max, running_min,
                                         running_sum)

ROWS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60)


def brute(rows):
    state, out = {}, []
    for seq, (k, v) in enumerate(rows):
        seen = state.setdefault(k, [])
        before = list(seen)
        if v is not None:
            seen.append(v)
        out.append((seq, max(seen) if seen else None, max(before) if before else None,
                    min(seen) if seen else None, sum(seen), len(before), before[-1] if before else None))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 7))
def test_scan_matches_row_by_row(spark, rows, buckets):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k string, seq long, v long")
    scans = [running_max("mx", "v"), running_max("mxe", "v", inclusive=False), running_min("mn", "v"),
             running_sum("sm", "v"), running_count("ce", "v", inclusive=False), running_last("le", "v", inclusive=False)]
    got = ordered_scan(df, scans, by=["k"], order=["seq"], buckets=buckets, materialize=False)
    got = sorted((r.seq, r.mx, r.mxe, r.mn, r.sm, r.ce, r.le) for r in got.collect())
    assert got == brute(rows)


def test_only_keys_at_a_boundary_are_carried_over(spark):
    """Rows of all other keys lie in one bucket, so there is nothing to summarize for the next."""
    df = spark.createDataFrame([(key, i) for i, key in enumerate("abcde" * 3)] + [(None, 15)], "key string, n long")
    found = across_boundaries(df, ["key"], [("b", 6), ("d", 3), ("d", 8)], [df.schema["key"].dataType, df.schema["n"].dataType])
    assert {r.key for r in found.collect()} == {None, "b", "d"} and found.count() == 7
    assert across_boundaries(df, [], [(0, 6)], []).count() == 16
