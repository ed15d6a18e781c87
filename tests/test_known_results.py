"""Small hand-built inputs with known results: evictors, triggers, late data, rolling state.

Rows arrive in list order: each gets shard 0, ``msg_offset`` = its position and
an arrival time one second after the previous row.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import event_time as et
from eventide.operators import panes, running, transforms, windows
from eventide.operators.event_time import SECOND
from eventide.operators.ordering import ordered_scan, running_count, running_max

T0 = dt.datetime(2026, 1, 1)


def arrivals(spark, rows, schema):
    data = [(0, i, T0 + dt.timedelta(seconds=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"shard int, msg_offset bigint, arrival_ts timestamp, {schema}")


def readings(spark, pairs, key="k"):
    df = arrivals(spark, [(ts, key, v) for ts, v in pairs], "ts_ms bigint, key string, value int")
    return df.withColumn("ts", F.timestamp_millis("ts_ms"))


def kept(df, size_us, delay_us=0):
    out = et.with_prior_max(df).withColumn("watermark", et.bounded_watermark("prior_max", delay_us))
    out = et.with_tumbling_window(out, size_us)
    return out.filter(~et.is_late("window_end", "watermark"))


def window_sums(df, by=("key", "window_start")):
    rows = df.groupBy(*by).agg(F.sum("value").alias("s")).orderBy(*by).collect()
    return [r.s for r in rows]


def test_count_evictor(spark):
    # the second window gets its rows out of order: the last two to arrive stay
    df = kept(readings(spark, [(100, 7), (1200, 1), (4800, 20), (5000, 3), (9000, 4), (7000, 50)]), 5 * SECOND)
    survivors = panes.evict_keep_last(df, ["key", "window_start"], 2)
    assert window_sums(survivors) == [21, 54]
    assert survivors.columns == df.columns


def test_time_evictor(spark):
    # 3500 is exactly a second before the latest row and goes
    df = kept(readings(spark, [(200, 1), (3500, 2), (4100, 4), (4500, 8), (6000, 16)]), 5 * SECOND)
    survivors = panes.evict_older_than(df, ["key", "window_start"], SECOND)
    assert window_sums(survivors) == [12, 16]


def test_predicate_evictor_empties_window(spark):
    df = kept(readings(spark, [(100, 3), (200, 8), (300, 5), (5100, 2), (5200, 6), (10100, 9)]), 5 * SECOND)
    survivors = panes.evict_where(df, F.pmod("value", F.lit(2)) == 0)
    assert window_sums(survivors) == [8, 9]


def _periodic(spark):
    """Windows of 6 s that fire every 2 s; 3000 arrives when the timer at 4000 has passed."""
    df = kept(readings(spark, [(500, 1), (2500, 2), (4100, 4), (3000, 8), (6500, 16), (9000, 32)]), 6 * SECOND)
    return panes.periodic_fire_times(df, ["key", "window_start"], 2 * SECOND)


def test_purging_periodic_trigger(spark):
    fired = _periodic(spark)
    rows = (fired.groupBy("window_start", "fire_time").agg(F.sum("value").alias("s"))
            .orderBy("fire_time").collect())
    assert [r.s for r in rows] == [3, 4, 8, 48]
    assert [int(r.fire_time.timestamp() * 1000) % 100000 for r in rows] == [2000, 4000, 5999, 8000]


def test_cumulative_periodic_trigger(spark):
    fired = _periodic(spark)
    by = ["key", "window_start"]
    firings = panes.window_firings(fired, by, 2 * SECOND)
    deltas = fired.groupBy(*by, "fire_time").agg(F.sum(F.col("value").cast("long")).alias("value_sum"))
    rows = panes.cumulative_over_firings(firings, deltas, by).orderBy("fire_time").collect()
    assert [r.value_sum for r in rows] == [3, 7, 15, 48, 48, 48]


def test_count_trigger_per_key_and_window(spark):
    df = kept(readings(spark, [(100, 1), (200, 2), (300, 4), (5100, 8), (5200, 16), (5300, 32), (5400, 64)]), 5 * SECOND)
    p = panes.count_panes(df, ["key", "window_start"], 2)
    rows = p.groupBy("window_start", "pane_index").agg(F.sum("value").alias("s")).orderBy(
        "window_start", "pane_index").collect()
    assert [r.s for r in rows] == [3, 4, 24, 96]


def _visits(spark, entries):
    rows = [(u, dt.datetime(2026, 1, 1, 9, int(t[:2]), int(t[3:]))) for u, t in entries]
    return arrivals(spark, rows, "user string, ts timestamp")


def _distinct_per_minute(df):
    out = et.with_prior_max(df).withColumn("watermark", et.strategy_watermark("prior_max", 60 * SECOND))
    out = et.with_tumbling_window(out, 60 * SECOND).filter(~et.is_late("window_end", "watermark"))
    rows = out.groupBy("window_start").agg(F.count_distinct("user").alias("u")).orderBy("window_start").collect()
    return {r.window_start.minute: r.u for r in rows}


def test_late_visits(spark):
    # dee and the second visit of cy come exactly when their windows have closed
    visits = [("ann", "10:05"), ("bo", "10:50"), ("ann", "10:59"), ("cy", "12:00"), ("dee", "10:30"), ("ann", "11:10"), ("bo", "14:00"),
              ("cy", "12:59"), ("ann", "13:20"), ("ann", "13:40")]
    assert _distinct_per_minute(_visits(spark, visits)) == {10: 2, 11: 1, 12: 1, 13: 1, 14: 1}


def test_a_jump_of_event_time_closes_earlier_windows(spark):
    visits = [("ann", "05:00"), ("bo", "30:00"), ("cy", "05:30"), ("dee", "29:10"), ("eve", "28:59")]
    assert _distinct_per_minute(_visits(spark, visits)) == {5: 1, 29: 1, 30: 1}


def test_unkeyed_windows_and_watermark_rules(spark):
    in_order = readings(spark, [(t, 1) for t in (100, 2500, 3100, 2999, 5900, 6100)])
    assert window_sums(kept(in_order, 3 * SECOND), by=("window_start",)) == [2, 2, 1]
    # a watermark at the window's last instant closes it; the strategy rule is one millisecond lower
    df = readings(spark, [(100, 1), (2999, 1), (2000, 1)])
    assert window_sums(kept(df, 3 * SECOND), by=("window_start",)) == [2]
    strat = et.with_prior_max(df).withColumn("watermark", et.strategy_watermark("prior_max", 0))
    strat = et.with_tumbling_window(strat, 3 * SECOND).filter(~et.is_late("window_end", "watermark"))
    assert window_sums(strat, by=("window_start",)) == [3]
    wm = et.with_prior_max(readings(spark, [(t, 1) for t in (101_000, 106_000, 112_000)])).withColumn("watermark", et.bounded_watermark("prior_max", 0))
    pairs = et.with_sliding_windows(wm, 10 * SECOND, 5 * SECOND).filter(~et.is_late("window_end", "watermark"))
    assert window_sums(pairs, by=("window_start",)) == [1, 2, 2, 1]


def test_distinct_items_in_first_seen_order(spark):
    rows = [("mia", "kettle"), ("mia", "lamp"), ("tom", "lamp"), ("mia", "kettle"), ("tom", "rope"), ("mia", "rope"), ("tom", "lamp")]
    df = arrivals(spark, rows, "user string, item string")
    out = running.running_distinct_list(df, ["user"], "item").orderBy("msg_offset").collect()
    assert [" ".join(r["items"]) for r in out] == ["kettle", "kettle lamp", "lamp", "kettle lamp", "lamp rope", "kettle lamp rope", "lamp rope"]


def test_distinct_items_prefixes_stay_distinct(spark):
    # made-up item names: one is a prefix of the other, one has a trailing space
    df = arrivals(spark, [("u", "dorzimar"), ("u", "dorzi"), ("u", "dorzi "), ("u", "dorzi")],
                  "user string, item string")
    out = running.running_distinct_list(df, ["user"], "item").orderBy("msg_offset").collect()
    assert out[-1]["items"] == ["dorzimar", "dorzi", "dorzi "]


def test_daily_distinct_users(spark):
    rows = [(dt.date(2026, 1, d), u) for d, u in ((3, "a"), (3, "b"), (4, "a"), (3, "a"), (3, "c"), (4, "a"), (4, "d"))]
    df = arrivals(spark, rows, "day date, user string")
    out = running.running_distinct_count(df, ["day"], "user").orderBy("msg_offset").collect()
    assert [(r.users, r.visits) for r in out] == [(1, 1), (2, 1), (1, 1), (2, 2), (3, 1), (1, 2), (2, 1)]


def test_daily_running_total_widens(spark):
    rows = [(dt.date(2026, 1, d), a) for d, a in ((1, 5), (1, 2_000_000_000), (2, 7), (1, 1_000_000_000))]
    df = arrivals(spark, rows, "day date, amount int")
    out = running.running_total(df, ["day"], "amount").orderBy("msg_offset").collect()
    assert [r.total for r in out] == [5, 2_000_000_005, 7, 3_000_000_005]


def test_literal_inputs(spark):
    a = spark.createDataFrame([(i,) for i in range(1, 6)], "value int")
    b = spark.createDataFrame([(i,) for i in (70, 80, 70)], "value int")
    assert transforms.union_all([a, b]).count() == 8
    ints = spark.createDataFrame([(i,) for i in range(1, 6)], "value int")
    words = spark.createDataFrame([("north",), ("east",)], "value string")
    merged = transforms.connect_co_map(
        ints, words, lambda d: d.select(F.concat(F.lit("hhhh1"), F.col("value").cast("string")).alias("out")),
        lambda d: d.select(F.concat(F.lit("11111"), "value").alias("out")))
    assert sorted(r.out for r in merged.collect()) == sorted(
        [f"hhhh1{i}" for i in range(1, 6)] + ["11111north", "11111east"])
    nums = spark.createDataFrame([(i,) for i in range(1, 10)], "value int")
    tagged = transforms.split_by_tags(nums, F.array(transforms.parity_tag("value")))
    assert sorted(r.value for r in transforms.select_tag(tagged, "ODD").collect()) == [1, 3, 5, 7, 9]


def test_word_count_and_split_rules(spark):
    df = arrivals(spark, [("a b a",), ("",), ("   ",), ("x  y ",)], "line string")
    toks = transforms.flat_map_tokens(df, upper=False)
    out = ordered_scan(toks, [running_count("count")], by=["word"],
                       order=["arrival_ts", "shard", "msg_offset", "pos"]).orderBy("msg_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in out] == [("a", 1), ("b", 1), ("a", 2), ("", 1), ("x", 1), ("", 2),
                                                   ("y", 1)]


def test_composite_key_does_not_merge(spark):
    df = arrivals(spark, [("ab", "c", 1), ("a", "bc", 2)], "k1 string, k2 string, amount int")
    assert [r.total for r in running.running_total(df, ["k1", "k2"], "amount").orderBy("msg_offset").collect()] \
        == [1, 2]
    joined = df.withColumn("k", F.concat("k1", "k2"))
    assert [r.total for r in running.running_total(joined, ["k"], "amount").orderBy("msg_offset").collect()] \
        == [1, 3]


def test_min_and_min_by(spark):
    df = arrivals(spark, [("a", 3), ("a", 1), ("a", 2)], "key string, value int")
    out = running.running_minimum(df, ["key"], "value").orderBy("msg_offset").collect()
    assert [r.min_value for r in out] == [3, 1, 1]
    assert [r.total for r in running.running_total(df, ["key"], "value").orderBy("msg_offset").collect()] == [3, 4, 6]
    df2 = arrivals(spark, [("a", "x", 2), ("a", "y", 1), ("a", "z", 1)], "key string, label string, value int")
    best = running.running_min_by(df2, ["key"], "value", ["label"]).orderBy("msg_offset").collect()
    assert [r.best_label for r in best] == ["x", "y", "y"]


@pytest.mark.parametrize("value,result", [(1000, 0), (1, 0), (0, -1), (-2, -3)])
def test_feedback_loop(spark, value, result):
    df = spark.createDataFrame([(value,)], "value long")
    closed, rounds = transforms.iterate_until_nonpositive("value")
    assert df.select(closed.alias("r")).first().r == result
    general = transforms.iterate(df, lambda n: n - 1, lambda n: n > 0).first()
    assert (general.result, general.rounds) == (result, max(value, 1))


def test_count_window_all(spark):
    df = arrivals(spark, [(i,) for i in range(1, 13)], "value int")
    g = windows.count_windows(df, 5)
    out = windows.complete_count_windows(g, 5, [], [F.sum("value").alias("s")]).orderBy("window_index").collect()
    assert [r.s for r in out] == [15, 40]


def test_truncated_mean(spark):
    df = readings(spark, [(0, 1), (1, 2)], key="a").unionByName(readings(spark, [(0, -3), (1, -4)], key="b"))
    out = (df.groupBy("key").agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
           .select("key", windows.truncated_mean(F.col("s"), F.col("n")).alias("m")).orderBy("key").collect())
    assert [r.m for r in out] == [1.0, -3.0]


def test_sessions_merge_at_exact_gap(spark):
    df = readings(spark, [(0, 1), (3000, 1), (6001, 1)], key="a")
    out = windows.session_aggregate(df, ["key"], "ts", 3 * SECOND, [F.sum("value").alias("s")]).orderBy(
        "session_start").collect()
    assert [(r.s, int(r.session_end.timestamp() * 1000) % 100000) for r in out] == [(2, 6000), (1, 9001)]


def test_prior_max_is_global_and_exclusive(spark):
    df = readings(spark, [(5000, 1), (1000, 1), (9000, 1), (2000, 1)])
    out = ordered_scan(df, [running_max("pm", "ts", inclusive=False)]).orderBy("msg_offset").collect()
    assert [None if r.pm is None else int(r.pm.timestamp() * 1000) % 100000 for r in out] == [None, 5000, 5000, 9000]


def test_shard_counter_and_resources(spark):
    from eventide.sources.generated import shard_counter
    rows = shard_counter(spark, 3, 4).collect()
    assert sorted((r.shard, r["count"]) for r in rows) == [(s, c) for s in range(3) for c in range(4)]
    closed = []
    df = spark.createDataFrame([("ab",), ("c",)], "line string")
    out = transforms.map_with_resources(
        df, lambda: {"prefix": "x:"}, lambda res, b: b.assign(line=res["prefix"] + b["line"]), "line string",
        lambda res: closed.append(True))
    assert sorted(r.line for r in out.collect()) == ["x:ab", "x:c"]


def test_shard_counter_stream_resumes(spark, tmp_path):
    from eventide.sources.generated import shard_counter_stream
    for _ in range(2):
        q = (shard_counter_stream(spark, 2, 4).writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
        q.awaitTermination(120)
    seen = [(r.shard, r["count"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    # the second run continues from the saved offsets: no count is emitted twice
    assert len(seen) >= 8 and len(seen) == len(set(seen))
