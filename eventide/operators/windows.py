"""Window assigners and per-window functions on tables.

Time windows are epoch-aligned and computed with column arithmetic, so a
windowed aggregate is a plain ``groupBy`` with partial (map-side)
aggregation. Sessions and count windows depend on order, so they run on
``ordered_scan`` and never gather a key into one task.
"""

from __future__ import annotations

from itertools import chain
from types import SimpleNamespace
from typing import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import ARRIVAL_ORDER
from eventide.operators.event_time import MS, shift
from eventide.operators.ordering import (ordered_scan, ordered_scan_steps, running_count, running_last,
                                         running_max)
from eventide.operators.sequential import per_key


def sum_and_count(value: str = "value") -> list[Column]:
    return [F.sum(F.col(value).cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("row_count")]


def window_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """One row per key and window with at least one row."""
    group = [*keys, start] + ([end] if end else [])
    return df.groupBy(*group).agg(*aggs)


def sessions(df: DataFrame, by: Sequence[str], ts: str, gap_us: int,
             tiebreak: Sequence[str] = ("shard", "msg_offset"), start: str = "session_start",
             end: str = "session_end") -> DataFrame:
    """Assign each row its session: per key, rows at most ``gap`` apart share one.

    A session runs from its first timestamp to its last plus the gap
    (exclusive). Equal timestamps share a session; rows exactly one gap apart
    merge. Returns the rows with ``session_start``; ``session_aggregate``
    closes them into one row each.
    """
    order = [ts, *tiebreak]

    def opens(d):
        return d.withColumn("_opens", F.col("_prev_ts").isNull()
                            | (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts")) > gap_us))

    out = ordered_scan_steps(df, [(None, [running_max("_prev_ts", ts, inclusive=False)]),
                                  (opens, [running_last(start, F.when(F.col("_opens"), F.col(ts)))])],
                             by=by, order=order)
    return out.drop("_prev_ts", "_opens")


def session_aggregate(df: DataFrame, by: Sequence[str], ts: str, gap_us: int, aggs: Sequence[Column],
                      start: str = "session_start", end: str = "session_end") -> DataFrame:
    rows = sessions(df, by, ts, gap_us, start=start, end=end)
    return (rows.groupBy(*by, start).agg(F.max(ts).alias("_last"), *aggs)
            .withColumn(end, shift(F.col("_last"), gap_us)).drop("_last"))


def count_windows(df: DataFrame, n: int, by: Sequence[str] = (), order: Sequence[str] = ARRIVAL_ORDER,
                  index: str = "window_index") -> DataFrame:
    """Number rows 1, 2, 3 per key in arrival order and put each into group ``(rn - 1) div n``."""
    numbered = ordered_scan(df, [running_count("_rn")], by=by, order=order)
    return numbered.withColumn(index, F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long")).drop("_rn")


def complete_count_windows(df: DataFrame, n: int, by: Sequence[str], aggs: Sequence[Column],
                           index: str = "window_index") -> DataFrame:
    """Aggregate each full group of ``n`` rows; a partial last group never fires."""
    grouped = df.groupBy(*by, index).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return grouped.filter(F.col("_n") == n).drop("_n")


def first_by_arrival(value: str, order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """The ``value`` of the earliest row in arrival order (an aggregate)."""
    return F.min_by(F.col(value), F.struct(*[F.col(c) for c in order]))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero, as a double (``-7`` over ``2`` gives ``-3.0``)."""
    return F.call_function("div", total, count).cast("double")


def min_row_last_wins(value: str, fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """The row with the least ``value``, the latest in arrival order winning ties (a struct)."""
    neg_order = [(-F.unix_micros(F.col(c))) if c == "arrival_ts" else -F.col(c) for c in order]
    return F.min_by(F.struct(*[F.col(f) for f in fields]), F.struct(F.col(value), *neg_order))


def report_line(start: Column, end: Column, key: Column, total: Column) -> Column:
    """``Window:TimeWindow{start=S, end=E}Key:K Count:C`` with epoch-millisecond bounds."""
    return F.format_string("Window:TimeWindow{start=%d, end=%d}Key:%s Count:%d",
                           F.unix_millis(start), F.unix_millis(end), key, total)


def window_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, list], Iterable[tuple]],
                 schema: T.StructType, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Call ``fn`` once per key and window with ``(*keys, start, end)`` and all of the window's rows.

    Rows have the other columns as fields, in no given order; ``fn`` returns rows of ``schema``. Windows follow
    one another through a task as plain rows, so a small window costs little more than its rows do.
    This is the general whole-window function; it buffers a window's rows, so prefer a built-in aggregate
    when the function has one.
    """
    by = [*keys, start, end]
    fields = [c for c in df.columns if c not in by]

    def process(rows: Iterator[tuple]) -> Iterable[tuple]:
        first = next(rows)
        return fn(first[:len(by)], [SimpleNamespace(**dict(zip(fields, row[len(by):]))) for row in chain([first], rows)])

    return per_key(df.select(*by, *fields), by, process, schema, order=[])


def last_instant(end) -> Column:
    return shift(end, -MS)
