"""Live jobs on sensors that act on event time, also when a sensor itself is silent: windows with early results, sessions and silence.

Spark's own watermark moves between micro-batches, so what is late would depend on how the input was cut. Here each
reading carries the event time reached before it arrived, over all sensors, and decides by that. Spark's watermark only wakes
timers; by then no reading can change what they report. So results are the same however the input comes in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.event_time import HOUR, MS, SECOND, with_prior_max
from eventide.operators.parsing import parse_reading, quarantine, typed
from eventide.operators.sequential import join_sessions
from eventide.streaming.keyed import KeyedSteps
from eventide.streaming.state import VersionedTable, write_batch_output

END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class ClockedReadings:
    """Writes each valid reading with the greatest event time before it, ``reached_ms``, as a table that other streams follow."""

    out_dir: str
    SCHEMA = (T.StructType().add("shard", "integer").add("msg_offset", "long").add("arrival_ts", "timestamp").add("key", "string").add("value", "integer")
              .add("ts_ms", "long").add("reached_ms", "long").add("clock", "timestamp"))
    REACHED = T.StructType().add("reached_ms", "long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_reading(batch).withColumn("line", F.when(~F.col("valid"), F.col("line")))
        write_batch_output(parsed, f"{self.out_dir}/parsed", batch_id)  # so that the passes below don't parse lines again
        parsed = spark.read.schema(parsed.schema).parquet(f"{self.out_dir}/parsed/batch={batch_id}")
        write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
        state = VersionedTable(spark, f"{self.out_dir}/reached")
        before = F.lit(state.read_before(batch_id, self.REACHED).agg(F.max("reached_ms")).first()[0]).cast("long")
        readings = with_prior_max(typed(parsed, "reading_lines"), materialize=False).withColumn("reached_ms", F.greatest(F.unix_millis("prior_max"), before))
        clock = F.greatest("reached_ms", "ts_ms", F.lit(1))  # Spark's watermark starts at 0 and drops what isn't past it
        clocked = readings.withColumn("clock", F.timestamp_millis(clock)).select(*self.SCHEMA.fieldNames())
        last = Observation()  # taken while writing, which saves reading the table again
        write_batch_output(clocked.observe(last, F.max(F.greatest("reached_ms", "ts_ms")).alias("reached_ms")), f"{self.out_dir}/readings", batch_id)
        state.write(batch_id, spark.createDataFrame([(last.get["reached_ms"],)], self.REACHED).select(F.greatest("reached_ms", before).alias("reached_ms")))

    def end(self, spark: SparkSession) -> None:
        """Tell the streams that follow that no more readings come, so that they report what is still open."""
        write_batch_output(spark.createDataFrame([(None,) * 7 + (END,)], self.SCHEMA), f"{self.out_dir}/readings", "end")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The readings as a stream with a watermark. It stays a millisecond behind, as Spark drops rows that aren't past it."""
        readings = spark.readStream.schema(self.SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.out_dir}/readings")
        return readings.withWatermark("clock", "1 millisecond")


class _Timed(KeyedSteps):
    """Keeps a key's open items as one list and wakes when the first of them is due."""

    ITEM: str
    READS = "value", "ts_ms", "reached_ms"

    def open(self, handle):
        self.items = handle.getValueState("items", f"items array<struct<{self.ITEM}>>")

    def load(self) -> list[tuple]:
        kept = self.items.get()
        return [tuple(item) for item in kept[0]] if kept else []

    def save(self, items: list[tuple], due_ms: int | None) -> None:
        self.items.update((items,))
        if due_ms is not None:
            self.set_alarm(due_ms)


class EarlyTotals(_Timed):
    """By sensor: totals of tumbling windows every ``every_ms`` of event time, also without new readings, and at the window's end.

    The first result is due at the first multiple of ``every_ms`` after the window's first reading. With ``purge``, every result
    covers only readings since the last one, and there is none without.
    """

    RESULT = "key string, window_start timestamp, fire_time timestamp, value_sum bigint"
    ITEM = "start: bigint, next: bigint, total: bigint, waiting: array<struct<due:bigint,amount:bigint>>"

    def __init__(self, size_ms: int = 4000, every_ms: int = 2000, purge: bool = False):
        self.size_ms, self.every_ms, self.purge = size_ms, every_ms, purge

    def _tick(self, after_ms: int) -> int:
        return after_ms - after_ms % self.every_ms + self.every_ms

    def follow(self, key, rows):
        windows = {start: (first, total, dict(waiting)) for start, first, total, waiting in self.load()}
        for row in rows:
            start = row.ts_ms - row.ts_ms % self.size_ms
            last = start + self.size_ms - 1
            if row.reached_ms is not None and last <= row.reached_ms:
                continue  # its window has closed
            first, _, waiting = windows.setdefault(start, (min(last, self._tick(row.ts_ms)), 0, {}))
            due = first if row.reached_ms is None else min(last, max(first, self._tick(row.reached_ms)))
            waiting[due] = waiting.get(due, 0) + row.value
        self._keep(windows)
        return ()

    def wake(self, key, reached_ms):
        windows, time = {}, lambda ms: dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc).replace(microsecond=ms % 1000 * 1000)
        for start, due, total, waiting in self.load():
            waiting = dict(waiting)
            last = start + self.size_ms - 1
            while due is not None and due <= reached_ms:
                total = waiting.pop(due, None) if self.purge else total + waiting.pop(due, 0)
                if total is not None:
                    yield *key, time(start), time(due), total
                due = None if due == last else min(last, due + self.every_ms)
            if due is not None:
                windows[start] = due, total or 0, waiting
        self._keep(windows)

    def _keep(self, windows: dict) -> None:
        self.save([(start, due, total, list(waiting.items())) for start, (due, total, waiting) in windows.items()], min((due for due, _, _ in windows.values()), default=None))


class LiveSessions(_Timed):
    """By sensor: sessions parted by a gap, each once it has closed; readings that come later are left out."""

    RESULT = "key string, session_start timestamp, session_end timestamp, value_sum bigint, row_count bigint"
    ITEM = "start: bigint, end: bigint, total: bigint, readings: bigint"

    def __init__(self, gap_ms: int = 3000):
        self.gap_ms = gap_ms

    def _closed(self, key: tuple, sessions: list[tuple]):
        time = lambda us: dt.datetime.fromtimestamp(us // SECOND, dt.timezone.utc).replace(microsecond=us % SECOND)
        return [(*key, time(start), time(end), total, n) for start, end, total, n in sessions]

    def _keep(self, sessions: list[tuple]) -> None:
        self.save(sessions, min((end // MS - 1 for _, end, _, _ in sessions), default=None))

    def follow(self, key, rows):
        kept = live = self.load()
        for row in rows:
            reached = None if row.reached_ms is None else row.reached_ms * MS
            closed, live = join_sessions(live, row.ts_ms * MS, row.value, reached, self.gap_ms * MS)
            if closed:
                yield from self._closed(key, closed)
        if live != kept:
            self._keep(live)

    def wake(self, key, reached_ms):
        sessions = self.load()
        if closed := [s for s in sessions if s[1] // MS - 1 <= reached_ms]:  # else the alarm was for a session that has grown since, which has its own
            yield from self._closed(key, closed)
            self._keep([s for s in sessions if s[1] // MS - 1 > reached_ms])


class SilentSensors(KeyedSteps):
    """By sensor: an alert once it has sent nothing new for ``after_ms`` of event time, and a second row when it resumes.

    A reading is news if it is newer than all earlier ones of its sensor and less than ``after_ms`` behind all sensors.
    """

    RESULT = "key string, silent_since timestamp, resumed_at timestamp"
    READS = "ts_ms", "reached_ms"

    def __init__(self, after_ms: int = HOUR // MS):
        self.after_ms = after_ms

    def open(self, handle):
        self.state = handle.getValueState("last", "newest bigint, news bigint, alerted boolean")

    def _alert(self, key, since: int, resumed: int | None = None):
        time = lambda ms: None if ms is None else dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc).replace(microsecond=ms % 1000 * 1000)
        return *key, time(since), time(resumed)

    def follow(self, key, rows):
        newest, news, alerted = self.state.get() if self.state.exists() else (None, None, False)
        for row in rows:
            clock = max(row.ts_ms, row.ts_ms if row.reached_ms is None else row.reached_ms)
            if (newest is None or row.ts_ms > newest) and row.ts_ms > clock - self.after_ms:
                if news is not None and (alerted or clock >= news + self.after_ms):
                    yield self._alert(key, news, row.ts_ms)
                news, alerted = row.ts_ms, False
            newest = row.ts_ms if newest is None else max(newest, row.ts_ms)
        self.state.update((newest, news, alerted))
        if news is not None and not alerted:
            self.set_alarm(news + self.after_ms)

    def wake(self, key, reached_ms):
        newest, news, alerted = self.state.get()
        if news is not None and not alerted and news + self.after_ms <= reached_ms:
            yield self._alert(key, news)
            self.state.update((newest, news, True))


def silence_alerts(events: DataFrame) -> DataFrame:
    """One row for each alert of ``SilentSensors``, with the time when its sensor resumed, if it has."""
    return events.groupBy("key", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
