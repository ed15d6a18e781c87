"""The caller's own associative reduces and accumulators, and jobs on them, against plain Python. Small inputs are made up for the test."""

import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import types as T

from eventide.operators.associative import Accumulator, Associative, accumulate, running
from eventide.operators.sequential import Fold, follow
from eventide.plans import sensors
from eventide.plans.common import valid_readings


@pytest.fixture(scope="module")
def by_key(spark, data_root):
    """Each sensor's readings in order of event time."""
    found = defaultdict(list)
    for r in valid_readings(spark, f"{data_root}/sf0.001").orderBy("ts", "arrival_ts", "shard", "msg_offset").collect():
        found[r.key].append(r)
    return found


def test_a_hot_key_is_split_and_order_matters(spark):
    rows = [(i * 7919 % 20_011, "hot" if i % 3 else f"k{i % 50}", chr(97 + i % 26)) for i in range(20_011)] + [(-1, None, "z"), (-2, None, "y")]
    df = spark.createDataFrame(rows, "at long, key string, letter string").repartition(5)
    ends = Associative("text", T.StringType(), lift=lambda row: row.letter, join=lambda a, b: (a + b)[-5:])
    fold = Fold("text", T.StringType(), lambda last, row: (last + row.letter)[-5:], seed="")
    got = running(df, ["key"], ends, order=["at"])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, follow(df, ["key"], [fold], order=["at"]).collect()))
    assert got.where("key = 'hot'").selectExpr("spark_partition_id() AS task").distinct().count() > 3
    assert running(df.limit(0), ["key"], ends, order=["at"]).count() == 0


def test_accumulators_meet_once_for_each_task(spark):
    df = spark.range(10_000).selectExpr("id % 3 AS key", "id").repartition(6)
    longest = Accumulator("n long, digits string", lambda: [0, set()], lambda a, row: [a[0] + 1, a[1] | {str(row.id)[-1]}],
                          lambda a, b: [a[0] + b[0], a[1] | b[1]], lambda a: (a[0], "".join(sorted(a[1]))))
    assert sorted(tuple(r) for r in accumulate(df, ["key"], longest).collect()) == [(0, 3334, "0123456789"), (1, 3333, "0123456789"), (2, 3333, "0123456789")]
    assert accumulate(df.limit(0), ["key"], longest).count() == 0


def test_alarm_episodes(spark, data_root, by_key):
    expected = []
    for key, rows in by_key.items():
        open_ = None
        for r in rows:
            if open_ is None and r.value >= 200:
                open_ = [r.shard, r.msg_offset, key, r.ts, None, 0, r.value]
            elif open_ and r.value <= 100:
                expected.append((*open_[:4], r.ts, *open_[5:]))
                open_ = None
            if open_:
                open_[5:] = open_[5] + 1, max(open_[6], r.value)
        expected += [tuple(open_)] if open_ else []
    got = [tuple(r) for r in sensors.sensor_alarm_episodes(spark, f"{data_root}/sf0.001").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_unusual_readings(spark, data_root, by_key):
    expected = {}
    for rows in by_key.values():
        values = [r.value for r in rows]
        mean = Fraction(sum(values), len(values))
        variance = sum((v - mean) ** 2 for v in values) / len(values)
        for r in rows:
            if (r.value - mean) ** 2 > 9 * variance:
                expected[r.shard, r.msg_offset] = pytest.approx((float(mean), statistics.pstdev(values)))
    got = {(r.shard, r.msg_offset): (r.mean, r.stddev) for r in sensors.unusual_readings(spark, f"{data_root}/sf0.001").collect()}
    assert got == expected and got


def test_exactly_three_deviations_are_usual():
    assert sensors._usual([10, 10, 100], 3) == (1.0, 3.0, -8, 10)  # nine zeros and a ten


def test_rising_spells(spark, data_root, by_key):
    expected = []
    for key, rows in by_key.items():
        at = 0
        while at < len(rows):
            end = at + 1
            while end < len(rows) and rows[end].value > rows[end - 1].value:
                end += 1
            if end - at >= 3:
                a, b = rows[at], rows[end - 1]
                expected.append((a.shard, a.msg_offset, key, a.ts, b.ts, end - at, a.value, b.value))
            at = end
    assert sorted(tuple(r) for r in sensors.rising_reading_spells(spark, f"{data_root}/sf0.001").collect()) == sorted(expected)


@pytest.mark.parametrize("minutes", [1440, 7])
def test_peak_day(spark, data_root, by_key, minutes):
    got = {r.key: tuple(r)[1:] for r in sensors.sensor_peak_day(spark, f"{data_root}/sf0.001", minutes).collect()}
    assert got.keys() == by_key.keys()
    for key, rows in list(by_key.items())[:40]:
        sums = {}
        for r in rows:
            minute = r.ts.replace(second=0, microsecond=0)
            for back in range(minutes):
                total, n = sums.get(start := minute - timedelta(minutes=back), (0, 0))
                sums[start] = total + r.value, n + 1
        start = min(sums, key=lambda s: (-sums[s][0], s))
        assert got[key] == (start, start + timedelta(minutes=minutes), *sums[start])
