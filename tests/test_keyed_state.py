"""Keyed state, timers and sessions on live streams equal their table forms, however the input is cut. Small inputs are made up for the test."""

import datetime as dt
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans import keyed, readings, sensors
from eventide.plans.common import valid_logins, valid_readings
from eventide.operators.parsing import parse_device, parse_reading, typed
from eventide.sources.landing import LANDING_SCHEMA, read_landing
from eventide.streaming.clock import ClockedReadings, EarlyTotals, LiveSessions, SilentSensors, silence_alerts
from eventide.streaming.keyed import EPOCHS, DailyVisitors, KeyedSteps, NewDevices, RunningMedian, _by_key, _values, keyed_results, start_keyed
from eventide.streaming.messages import MessageLog, start_on_new_messages
from eventide.streaming.state import VersionedTable
from tests.conftest import rows_of

START = dt.datetime(2026, 3, 2)


class CountedHandovers(KeyedSteps):
    """By key: its messages, and in how many rows Spark handed them over."""

    RESULT = "key string, messages bigint, handed_over bigint"

    def handleInputRows(self, key, rows, timerValues):
        rows = list(rows)
        self.rows = len(rows)
        yield from super().handleInputRows(key, iter(rows), timerValues)

    def follow(self, key, rows):
        yield *key, len(list(rows)), self.rows


def landed(spark, folder):
    return spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def parts(df, count):
    """Landed messages in parts by arrival; every part but the first replays some of the first."""
    cuts = df.select(F.percentile_approx(F.unix_micros("arrival_ts"), [i / count for i in range(1, count)]).alias("cuts")).first().cuts or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        us = F.unix_micros("arrival_ts")
        part = df.where((us >= low if low else F.lit(True)) & (us < high if high else F.lit(True)))
        yield part if low is None else part.unionByName(df.where(us < cuts[0]).limit(20))


def run_parts(spark, df, tmp_path, start, count=3):
    for i, part in enumerate(parts(df, count)):
        part.repartition(3).write.parquet(f"{tmp_path}/in/{i}")
        start(landed(spark, f"{tmp_path}/in")).awaitTermination()


def run_clocked(spark, df, tmp_path, steps, count=3, end=True):
    """Results of the timed jobs ``steps`` after ``count`` parts, and how many of the first job's there were after each."""
    clocked, found = ClockedReadings(f"{tmp_path}/clocked"), []

    def follow():
        for i, step in enumerate(steps):
            start_keyed(clocked.stream(spark), ["key"], step, f"{tmp_path}/out{i}", f"{tmp_path}/ck{i}", timers=True).awaitTermination()
        found.append(keyed_results(spark, steps[0], f"{tmp_path}/out0").count())

    for i, part in enumerate(parts(df, count)):
        part.repartition(2).write.parquet(f"{tmp_path}/in/{i}")
        start_on_new_messages(landed(spark, f"{tmp_path}/in"), clocked, MessageLog(f"{tmp_path}/log"), f"{tmp_path}/ck").awaitTermination()
        follow()
    if end:
        clocked.end(spark)
        follow()
    return [keyed_results(spark, step, f"{tmp_path}/out{i}") for i, step in enumerate(steps)], found


def test_logins(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    logins = lambda stream: typed(parse_device(stream), "device_lines")
    jobs = {"day": DailyVisitors(), "user": NewDevices()}

    def start(stream):
        started = [start_keyed(logins(stream), [by], steps, f"{tmp_path}/{by}", f"{tmp_path}/ck-{by}") for by, steps in jobs.items()]
        started[0].awaitTermination()
        return started[1]

    run_parts(spark, read_landing(spark, base, "device_lines"), tmp_path, start)
    assert rows_of(keyed_results(spark, jobs["day"], f"{tmp_path}/day")) == rows_of(keyed.daily_distinct_users(spark, base))
    used, expected = {}, []
    for r in valid_logins(spark, base).orderBy("arrival_ts", "shard", "msg_offset").collect():
        known = used.setdefault(r.user, set())
        if known and r.device not in known:
            expected.append((r.shard, r.msg_offset, r.day, r.user, r.device, len(known)))
        known.add(r.device)
    assert sorted(tuple(r) for r in keyed_results(spark, jobs["user"], f"{tmp_path}/user").collect()) == sorted(expected)


def test_a_new_day_needs_no_lookup_for_each_user():
    class NoUsers(dict):
        exists, update = lambda self: False, lambda self, value: None
        updateValue = dict.__setitem__

        def containsKey(self, user):
            raise AssertionError("nothing is stored for a new day")

    steps = DailyVisitors()
    steps.users, steps.visits = NoUsers(), NoUsers()
    logins = [SimpleNamespace(shard=0, msg_offset=i, user=user) for i, user in enumerate("aba")]
    assert [result[-3:] for result in steps.follow(("day",), logins)] == [("a", 1, 1), ("b", 2, 1), ("a", 2, 2)]
    assert steps.visits == {("a",): (2,), ("b",): (1,)}


def test_running_median(spark, data_root, tmp_path):
    base, steps = f"{data_root}/sf0.001", RunningMedian()
    run_parts(spark, read_landing(spark, base, "reading_lines"), tmp_path,
              lambda s: start_keyed(typed(parse_reading(s), "reading_lines"), ["key"], steps, f"{tmp_path}/out", f"{tmp_path}/ck"))
    last, expected = {}, []
    for r in valid_readings(spark, base).orderBy("arrival_ts", "shard", "msg_offset").collect():
        values = last[r.key] = [*last.get(r.key, []), r.value][-5:]
        expected.append((r.shard, r.msg_offset, r.key, r.value, float(sorted(values)[len(values) // 2] + sorted(values)[(len(values) - 1) // 2]) / 2))
    assert sorted(tuple(r) for r in keyed_results(spark, steps, f"{tmp_path}/out").collect()) == sorted(expected)


def test_messages_of_one_key_reach_its_state_together(spark, tmp_path):
    df = reading_messages(spark, [(i, "ab"[i % 2], i) for i in range(30_000)]).coalesce(1)
    df.write.parquet(f"{tmp_path}/in")
    query = start_keyed(typed(parse_reading(landed(spark, f"{tmp_path}/in")), "reading_lines"), ["key"], CountedHandovers(), f"{tmp_path}/out", f"{tmp_path}/ck")
    query.awaitTermination()
    found = keyed_results(spark, CountedHandovers(), f"{tmp_path}/out").collect()
    assert sorted((r.key, r.messages) for r in found) == [("a", 15_000), ("b", 15_000)]
    assert all(r.handed_over <= 2 for r in found)  # packs of up to 10,000 messages, not single rows


def test_messages_travel_column_by_column_with_times_as_numbers():
    at = [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.timezone.utc), None, dt.datetime(2026, 3, 2, microsecond=7, tzinfo=dt.timezone.utc), None]
    table = pa.table({"day": [2, None, 2, None], "user": ["b", "a", "b", "b"], "at": pa.array(at, pa.timestamp("us", "UTC"))})
    found, begins = _by_key(table, ["day", "user"])
    keys = list(zip(*(_values(found[c]) for c in ("day", "user"))))
    assert sorted(map(str, (set(keys[a:b]) for a, b in zip(begins, begins[1:])))) == sorted(map(str, ({(2, "b")}, {(None, "a")}, {(None, "b")})))
    assert _values(table["at"]) == [-1, None, 1_772_409_600_000_007, None]
    steps = KeyedSteps()
    steps.columns, steps.epochs = table.column_names, {2: EPOCHS[T.TimestampType]}
    assert [message.at for message in steps._messages([_values(column) for column in table.columns], [0, 2, 1])] == [at[0], at[2], None]


def test_only_columns_that_a_job_reads_become_messages():
    """So no time is made for a message unless a job asks for it."""
    for steps, read in ((EarlyTotals(), {"value": 5, "ts_ms": 7, "reached_ms": None}), (SilentSensors(), {"ts_ms": 7, "reached_ms": None})):
        steps.columns, steps.epochs = ["key", "arrival_ts", "shard", "msg_offset", "value", "ts_ms", "reached_ms"], {1: EPOCHS[T.TimestampType]}
        message, = steps._messages([["a"], ["not a time"], [0], [1], [5], [7], [None]], [0])
        assert message._asdict() == read


def test_early_totals_and_sessions_equal_the_table_forms(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    (cumulative, purging, sessions), _ = run_clocked(spark, read_landing(spark, base, "reading_lines"), tmp_path, [EarlyTotals(), EarlyTotals(purge=True), LiveSessions()])
    assert rows_of(cumulative) == rows_of(readings.trigger_periodic_cumulative(spark, base))
    assert rows_of(purging) == rows_of(readings.trigger_purging_periodic(spark, base))
    assert rows_of(sessions) == rows_of(sensors.session_keyed_late(spark, base))


def test_a_sensor_without_open_sessions_costs_one_look_at_its_state():
    class Nothing:
        get = lambda self: None

        def exists(self):
            raise AssertionError("a second look at the state")

        def update(self, value):
            raise AssertionError("nothing has changed")

    steps = LiveSessions(gap_ms=3000)
    steps.items = Nothing()
    late = [SimpleNamespace(ts_ms=1000, value=1, reached_ms=9000)]
    assert list(steps.follow(("a",), late)) == list(steps.wake(("a",), 9000)) == []


def test_lines_are_parsed_once_for_the_clock_and_the_quarantine(spark, tmp_path):
    df = reading_messages(spark, [(5, "a", 1), (3, "b", "x"), (9, "b", 2), (4, "a", 3)])  # the second has no number, made up for the test
    ClockedReadings(f"{tmp_path}/clocked")(df, 0)
    table = lambda name: spark.read.parquet(f"{tmp_path}/clocked/{name}/batch=0").orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.line[-3:]) for r in table("quarantine")] == [(1, "b,x")]
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000
    assert [(r.msg_offset, r.reached_ms and r.reached_ms - first) for r in table("readings")] == [(0, None), (2, 5000), (3, 9000)]
    assert [(r.valid, r.line is None) for r in table("parsed")] == [(True, True), (False, False), (True, True), (True, True)]


def reading_messages(spark, rows):
    """``(seconds, key, value)`` that arrive in this order, a second apart."""
    lines = [(0, i, START + dt.timedelta(seconds=i), f"{int((START.replace(tzinfo=dt.timezone.utc).timestamp() + at) * 1000)},{key},{value}") for i, (at, key, value) in enumerate(rows)]
    return spark.createDataFrame(lines, LANDING_SCHEMA)


def test_a_window_fires_without_new_readings_of_its_sensor(spark, tmp_path):
    df = reading_messages(spark, [(0.5, "a", 5), (0.6, "b", 1), (2, "b", 1), (3, "b", 1), (4, "b", 1), (7, "b", 1)])
    (found,), counts = run_clocked(spark, df, tmp_path, [EarlyTotals()])
    mine = sorted(((r.fire_time - START).total_seconds(), r.value_sum) for r in found.where("key = 'a'").collect())
    assert mine == [(2.0, 5), (3.999, 5)]
    assert 0 == counts[0] < counts[1] < counts[-1]  # the second part brings no readings of it


@pytest.mark.parametrize("count", [1, 4])
def test_silent_sensors(spark, tmp_path, count):
    hour = 3600
    rows = [(0, "a", 1), (10, "b", 1), (hour, "b", 1),          # exactly an hour after a's reading: alert
            (hour - 5, "c", 1), (hour + 20, "a", 1),            # a resumes
            (2 * hour - 6, "b", 1), (2 * hour + 30, "b", 1),    # c and a are silent
            (2 * hour - 100, "c", 1),                           # late, but within the hour: c resumes
            (hour + 25, "a", 1)]                                # newer than a's last, but too late to be news
    found, _ = run_clocked(spark, reading_messages(spark, rows), tmp_path, [SilentSensors()], count, end=False)
    seconds = lambda t: t and (t - START).total_seconds()
    got = {(r.key, seconds(r.silent_since)): seconds(r.resumed_at) for r in silence_alerts(found[0]).collect()}
    assert got == {("a", 0): hour + 20, ("c", hour - 5): 2 * hour - 100, ("a", hour + 20): None}


def test_the_clock_goes_on_without_reading_its_table_again(spark, tmp_path, monkeypatch):
    read, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: read.extend(paths) or parquet(self, *paths, **options))
    job, reached = ClockedReadings(str(tmp_path)), []
    for number, lines in enumerate([[None, "no reading"], ["5000,a,1", "4000,b,2"], ["3000,a,1"], [None]]):
        job(spark.createDataFrame([(0, 10 * number + i, START, line) for i, line in enumerate(lines)], LANDING_SCHEMA), number)
        reached.append(VersionedTable(spark, f"{tmp_path}/reached").latest(job.REACHED).first().reached_ms)
    assert reached == [None, 5000, 5000, 5000]
    assert not [path for path in read if "/readings/" in path]
