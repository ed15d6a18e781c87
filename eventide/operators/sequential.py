"""Functions of the caller's own that follow each key row by row.

Running sums, minima and the like are ordered scans, which split a key over many tasks. A function
that needs its previous result, and that nothing is known about, has to see a key's rows one after
the other. Rows are sorted by key and order in Spark and then pass through the function as a stream, so
a key of any length takes no more memory than a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide import ARRIVAL_ORDER

ROWS_AT_ONCE = 10_000


def per_key(df: DataFrame, by: Sequence[str], process: Callable[[Iterator[tuple]], Iterable[tuple]], schema: T.StructType,
            order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Call ``process`` once for each key with an iterator over its rows in order; it yields rows of ``schema``."""
    places = [df.columns.index(c) for c in by]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema).types
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = (result for _, group in groupby(rows, lambda row: [row[i] for i in places]) for result in process(group))
        while some := list(islice(results, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(values, type_) for values, type_ in zip(zip(*some), types)], names=names)

    return df.repartition(*by).sortWithinPartitions(*by, *order).mapInArrow(run, schema)


@dataclass(frozen=True)
class Fold:
    """``step(previous, row)`` gives the next result, starting from ``seed``; fields of ``row`` are the columns."""

    name: str
    type: T.DataType
    step: Callable
    seed: object = None

    def after(self, previous, row, first: bool):
        return self.step(self.seed if first else previous, row)


@dataclass(frozen=True)
class Reduce(Fold):
    """As ``Fold``, but a key's first row gives the first result: ``start(row)``."""

    start: Callable = None

    def after(self, previous, row, first: bool):
        return self.start(row) if first else self.step(previous, row)


def follow(df: DataFrame, by: Sequence[str], folds: Sequence[Fold], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Each row with the result of every fold after it."""
    columns = df.columns

    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        results = [None] * len(folds)
        for i, values in enumerate(rows):
            row = SimpleNamespace(**dict(zip(columns, values)))
            results = [fold.after(result, row, i == 0) for fold, result in zip(folds, results)]
            yield (*values, *results)

    return per_key(df, by, process, T.StructType([*df.schema.fields, *[T.StructField(f.name, f.type) for f in folds]]), order)


def join_sessions(live: list[tuple], start: int, amount: int, reached: int | None, gap_us: int) -> tuple[list[tuple], list[tuple]]:
    """What a row does to its key's open sessions ``(start, end, total, rows)``: those that have closed, and those open after it."""
    if len(live) == 1 and (reached is None or live[0][1] - 1000 > reached):
        first, last, total, rows = live[0]
        if first <= start + gap_us and start <= last:  # most rows go on with their key's only open session
            return [], [(min(first, start), max(last, start + gap_us), total + amount, rows + 1)]
    closed = lambda end: reached is not None and end - 1000 <= reached
    done, live, end = [s for s in live if closed(s[1])], [s for s in live if not closed(s[1])], start + gap_us
    joined = [s for s in live if s[0] <= end and start <= s[1]]
    if joined or not closed(end):
        firsts, lasts, sums, counts = zip(*joined, (start, end, amount, 1))
        live = [s for s in live if s not in joined] + [(min(firsts), max(lasts), sum(sums), sum(counts))]
    return done, live


def sessions_under_watermark(df: DataFrame, by: Sequence[str], gap_us: int, ts: str = "ts_us", watermark: str = "watermark_us",
                             value: str = "value", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Sessions of each key, ``(*by, start_us, end_us, value_sum, row_count)``, as they were open when rows arrived.

    Times are epoch microseconds. A session closes once the watermark reaches its last millisecond. A row joins all open
    sessions that its own span, from its time to a gap later, overlaps or touches. If there are none and the
    span itself is behind the watermark, the row is dropped. A key's state is its open sessions.
    """
    places = [df.columns.index(c) for c in (*by, ts, watermark, value)]
    schema = T.StructType([*[df.schema[c] for c in by], *[T.StructField(c, T.LongType()) for c in ("start_us", "end_us", "value_sum", "row_count")]])

    def process(rows: Iterator[tuple]) -> Iterator[tuple]:
        live, key = [], ()
        for row in rows:
            *key, start, reached, amount = (row[i] for i in places)
            closed, live = join_sessions(live, start, amount, reached, gap_us)
            yield from ((*key, *s) for s in closed)
        yield from ((*key, *s) for s in live)

    return per_key(df, by, process, schema, order)
