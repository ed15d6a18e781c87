"""Functions that follow a key row by row. All readings are made up for the test."""

import datetime as dt

from pyspark.sql import types as T

from eventide.operators.sequential import Fold, Reduce, follow, sessions_under_watermark

START = dt.datetime(2026, 1, 1)


def test_own_functions_see_every_row_of_a_key_in_order(spark):
    rows = [(START + dt.timedelta(seconds=i), i % 3, i, "ab"[i % 5 == 0], chr(97 + i % 26)) for i in range(25_000)]
    df = spark.createDataFrame(rows[::-1], "arrival_ts timestamp, shard int, msg_offset long, key string, letter string").repartition(7)
    tail = Fold("tail", T.StringType(), lambda last, row: (last + row.letter)[-3:], seed="--")
    longest = Reduce("n", T.LongType(), lambda last, row: last + 1, start=lambda row: 100)
    expected, state = [], {}
    for _, _, offset, key, letter in rows:
        text, n = state.get(key, ("--", 99))
        state[key] = (text + letter)[-3:], n + 1
        expected.append((offset, *state[key]))
    assert sorted((r.msg_offset, r.tail, r.n) for r in follow(df, ["key"], [tail, longest]).collect()) == expected


def test_sessions_close_under_the_watermark(spark):
    second = 1_000_000
    # (time, watermark before) in seconds, with a gap of 3; another key has moved the watermark
    readings = [("k", 10, None, 1),  # opens 10..13
                ("k", 16, 10, 2),    # opens 16..19
                ("k", 13, 12, 4),    # touches both: 10..19
                ("k", 17, 20, 8),    # its session has closed, and so would its own have at 20: open 17..20
                ("k", 5, 20, 16),    # dropped
                ("k", 18, 20, 32),   # span 18..21 is still open, joins nothing that is closed
                ("j", 20, 30, 64)]   # dropped
    rows = [(START, 0, i, key, value, ts * second, wm and wm * second) for i, (key, ts, wm, value) in enumerate(readings)]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, shard int, msg_offset long, key string, value int, ts_us long, watermark_us long")
    got = sorted((r.key, r.start_us / second, r.end_us / second, r.value_sum, r.row_count) for r in sessions_under_watermark(df, ["key"], 3 * second).collect())
    # 20 s less a millisecond is behind a watermark of 20 s, so the reading at 17 is dropped as well
    assert got == [("k", 10, 19, 7, 3), ("k", 18, 21, 32, 1)]
    assert sessions_under_watermark(df.limit(0), ["key"], 3 * second).count() == 0
