"""State of each key on a live stream, kept in Spark's own state store.

A job is a ``KeyedSteps``: it declares what it keeps for a key and says what a key's new messages do to it. Spark
loads and saves only the keys that a micro-batch touches, as changes to the version before, and brings state back after a stop.

Every message counts once and in order of arrival. Within a shard, a key's messages have growing offsets, so one number for each
shard tells whether a message has been handled before, however late it is replayed. Micro-batches have to follow the order of arrival.
All messages that one key gets in a micro-batch are handled by one task; the number of files in a micro-batch bounds them.

Spark hands rows to keyed state one value at a time, which costs far more than most jobs do with them. So messages travel
there in packs, many of one key in a row, and results come back in packs as well. A pack holds lists of values, column by column,
with times as numbers, since turning every message into a row of its own and times into objects took most of a job's time.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventide import ARRIVAL_ORDER
from eventide.operators.associative import in_batches, rows_in
from eventide.operators.sequential import ROWS_AT_ONCE

#: A task packs so many messages at a time; the more there are, the more of them share a key.
PACKED_AT_ONCE = 500_000
EPOCHS = {T.TimestampType: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), T.TimestampNTZType: dt.datetime(1970, 1, 1)}
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@cache
def _message(columns: tuple[str, ...]) -> type:
    return namedtuple("Message", columns, rename=True)


class KeyedSteps(StatefulProcessor):
    """What a live job does with the messages of one key. Results have the columns of ``RESULT``."""

    RESULT: str
    READS: Sequence[str] = ()  # columns that ``follow`` needs, so that no others travel with the messages; none for all of them
    columns: Sequence[str]  # of the messages; set when the job starts
    epochs: dict[int, dt.datetime]  # of the columns that hold times, by their place

    def open(self, handle: StatefulProcessorHandle) -> None:
        """Declare the state."""

    def follow(self, key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        """Handle a key's new messages, in order of arrival. Fields are the stream's columns, or those of ``READS``."""
        raise NotImplementedError

    def wake(self, key: tuple, reached_ms: int) -> Iterable[tuple]:
        """Handle an alarm whose time has come; event time may have gone well past it."""
        return ()

    def set_alarm(self, due_ms: int) -> None:
        """Have ``wake`` called once event time reaches ``due_ms``. Streams keep their watermark a millisecond behind it."""
        self.handle.registerTimer(due_ms - 1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.handled = handle.getValueState("handled", "offsets array<struct<shard:int,msg_offset:bigint>>")
        self.open(handle)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        handled = self.handled.get()
        offsets = dict(handled[0]) if handled else {}
        columns = [list(chain.from_iterable(parts)) for parts in zip(*(pickle.loads(row.pack) for row in rows))]
        shards, numbers = (columns[self.columns.index(c)] for c in ("shard", "msg_offset"))
        arrival = list(zip(*(columns[self.columns.index(c)] for c in ARRIVAL_ORDER)))
        new = []
        for i in sorted((i for i, shard in enumerate(shards) if shard is not None), key=arrival.__getitem__):
            if numbers[i] > offsets.get(shards[i], -1):
                offsets[shards[i]] = numbers[i]
                new.append(i)
        if new:
            yield from _packed(self.follow(key, self._messages(columns, new)))
            self.handled.update((list(offsets.items()),))

    def _messages(self, columns: list[list], chosen: list[int]) -> Iterator[tuple]:
        fields, values = tuple(self.READS or self.columns), []
        for place in map(self.columns.index, fields):
            found = map(columns[place].__getitem__, chosen)
            if place in self.epochs:
                found = _times(found, self.epochs[place])
            values.append(found)
        return map(_message(fields)._make, zip(*values))

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        yield from _packed(self.wake(key, timerValues.getCurrentWatermarkInMs() + 1))

    def close(self) -> None:
        pass


def _times(numbers: Iterable[int | None], epoch: dt.datetime) -> Iterator[dt.datetime | None]:
    return (None if us is None else epoch + dt.timedelta(microseconds=us) for us in numbers)


def _packed(results: Iterable[tuple]) -> Iterator[Row]:
    results = iter(results)
    while some := list(islice(results, ROWS_AT_ONCE)):
        yield Row(pack=pickle.dumps(some))


def _values(column: pa.ChunkedArray) -> list:
    """As ``to_pylist``, which makes an object of Arrow's for every value on the way, but with times as microseconds."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64())
    plain = pa.types.is_string(column.type) or pa.types.is_integer(column.type) and not column.null_count
    return column.to_numpy().tolist() if plain else column.to_pylist()


def _by_key(table: pa.Table, by: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows sorted so that those of a key are together, and where each key begins, with the end of the table."""
    number = np.zeros(len(table), np.int64)
    for name in by:
        codes = table[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        number = np.unique(number * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    return table.take(order), np.concatenate(([0], np.flatnonzero(np.diff(number[order])) + 1, [len(table)]))


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches, put together until they have so many rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _packs(stream: DataFrame, by: Sequence[str]) -> DataFrame:
    """The stream's rows as ``(*by, pack)``, where a pack holds rows of one key."""
    schema = T.StructType([*[stream.schema[c] for c in by], T.StructField("pack", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)
        for table in _tables(batches, PACKED_AT_ONCE):
            table, begins = _by_key(table, by)
            starts = np.concatenate([np.arange(a, b, ROWS_AT_ONCE) for a, b in zip(begins, begins[1:])])
            ends = np.append(starts[1:], len(table))
            first = 0
            while first < len(starts):  # some packs at a time, as lists take far more memory than the table
                low = int(starts[first])
                stop = max(first + 1, int(np.searchsorted(ends, low + ROWS_AT_ONCE, "right")))
                columns = [_values(column) for column in table.slice(low, int(ends[stop - 1]) - low).columns]
                packs = [pickle.dumps([column[a:b] for column in columns]) for a, b in zip((starts[first:stop] - low).tolist(), (ends[first:stop] - low).tolist())]
                keys = table.select(list(by)).take(starts[first:stop]).combine_chunks()
                yield pa.RecordBatch.from_arrays([*[keys[c].combine_chunks().cast(kind.field(c).type) for c in by], pa.array(packs, pa.binary())], schema=kind)
                first = stop

    return stream.mapInArrow(run, schema)


def _unpacked(packs: DataFrame, schema: T.StructType) -> DataFrame:
    rows = lambda batches: (row for pack, in rows_in(batches) for row in pickle.loads(pack))
    return packs.mapInArrow(lambda batches: in_batches(rows(batches), to_arrow_schema(schema)), schema)


def start_keyed(stream: DataFrame, by: Sequence[str], steps: KeyedSteps, path: str, checkpoint: str, timers: bool = False, available_now: bool = True):
    """Run ``steps`` on a stream of messages with typed columns and append the results to a Parquet table, each once.

    With ``timers``, the stream needs a watermark of a millisecond. This sets the session's state store to RocksDB, which keyed state needs.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STORE)
    steps = copy(steps)
    if steps.READS:
        stream = stream.select(*dict.fromkeys([*by, *ARRIVAL_ORDER, *steps.READS]))
    steps.columns = stream.columns
    steps.epochs = {i: EPOCHS[type(field.dataType)] for i, field in enumerate(stream.schema) if type(field.dataType) in EPOCHS}
    packs = _packs(stream, by).groupBy(*by).transformWithState(steps, "pack binary", "Append", "EventTime" if timers else "None")
    writer = _unpacked(packs, T.StructType.fromDDL(steps.RESULT)).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def keyed_results(spark: SparkSession, steps: KeyedSteps, path: str) -> DataFrame:
    """All results so far."""
    return spark.read.schema(steps.RESULT).parquet(path)


class DailyVisitors(KeyedSteps):
    """By day: after each login, the day's distinct users so far and this user's logins that day."""

    RESULT = "shard int, msg_offset bigint, day date, user string, users bigint, visits bigint"

    def open(self, handle):
        self.users, self.visits = handle.getValueState("users", "users bigint"), handle.getMapState("visits", "user string", "visits bigint")

    def follow(self, key, rows):
        known = users = self.users.get()[0] if self.users.exists() else 0
        visits = {}
        for row in rows:
            user = (row.user,)
            if user not in visits:
                visits[user] = self.visits.getValue(user)[0] if known and self.visits.containsKey(user) else 0
            users += visits[user] == 0
            visits[user] += 1
            yield row.shard, row.msg_offset, *key, row.user, users, visits[user]
        self.users.update((users,))
        for user, n in visits.items():
            self.visits.updateValue(user, (n,))


class NewDevices(KeyedSteps):
    """By user: each login from a device that the user hasn't used before, but for the very first one."""

    RESULT = "shard int, msg_offset bigint, day date, user string, device string, known_devices bigint"

    def open(self, handle):
        self.count, self.devices = handle.getValueState("count", "devices bigint"), handle.getMapState("devices", "device string", "known boolean")

    def follow(self, key, rows):
        known, seen = self.count.get()[0] if self.count.exists() else 0, set()
        for row in rows:
            device = (row.device,)
            if device in seen:
                continue
            seen.add(device)
            if not self.devices.containsKey(device):
                self.devices.updateValue(device, (True,))
                if known:
                    yield row.shard, row.msg_offset, row.day, *key, row.device, known
                known += 1
        self.count.update((known,))


class RunningMedian(KeyedSteps):
    """By sensor: each reading with the median of the last ``size`` values, itself included. Older ones leave the state."""

    RESULT = "shard int, msg_offset bigint, key string, value int, median double"

    def __init__(self, size: int = 5):
        self.size = size

    def open(self, handle):
        self.last = handle.getListState("last", "value int")

    def follow(self, key, rows):
        last = [value for value, in self.last.get()]
        for row in rows:
            last = [*last, row.value][-self.size:]
            middle = sorted(last)[(len(last) - 1) // 2:len(last) // 2 + 1]
            yield row.shard, row.msg_offset, *key, row.value, sum(middle) / len(middle)
        self.last.put([(value,) for value in last])
