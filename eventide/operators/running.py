"""Rolling (per-event) aggregates and keyed state, on tables.

A keyed stream aggregate emits, for every input row, the aggregate so far
for the row's key. ``groupBy().agg()`` gives only the last of these; here each
function keeps one output row per input row. All of them run on
``ordered_scan``, so a hot key is split across many tasks rather than
landing in one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import ARRIVAL_ORDER
from eventide.operators.ordering import (ordered_scan, ordered_scan_steps, running_collect, running_count, running_first,
                                         running_last, running_min, running_sum)


def running_total(df: DataFrame, by: Sequence[str], value: str, out: str = "total",
                  order: Sequence[str] = ARRIVAL_ORDER, seed: int = 0) -> DataFrame:
    """Per-key 64-bit running sum of ``value`` (plus an optional seed), emitted per row.

    This is also keyed value state holding a sum, a reducing state with ``+``,
    and a seeded fold whose step adds the value.
    """
    out_df = ordered_scan(df, [running_sum(out, F.col(value).cast("long"))], by=by, order=order)
    if seed:
        out_df = out_df.withColumn(out, F.col(out) + F.lit(seed))
    return out_df


def running_occurrences(df: DataFrame, by: Sequence[str], out: str = "count",
                        order: Sequence[str] = ARRIVAL_ORDER, inclusive: bool = True) -> DataFrame:
    """How many rows of the key came at or before (or, exclusive, strictly before) each row."""
    return ordered_scan(df, [running_count(out, None, inclusive=inclusive)], by=by, order=order)


def running_minimum(df: DataFrame, by: Sequence[str], value: str, keep_first: Sequence[str] = (),
                    out: str = "min_value", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Least ``value`` so far per key; ``keep_first`` fields stay those of the key's first row."""
    scans = [running_min(out, value)]
    scans += [running_first(f"first_{c}", c) for c in keep_first]
    return ordered_scan(df, scans, by=by, order=order)


def running_min_by(df: DataFrame, by: Sequence[str], value: str, fields: Sequence[str],
                   prefix: str = "best_", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The whole record holding the least ``value`` so far per key; the earliest wins ties.

    The best record only changes on a row whose value is strictly below every
    earlier value of its key, so it is the latest such row at or before each row.
    """
    def new_best(d):
        return d.withColumn("_new_best", F.col("_prev_min").isNull() | (F.col(value) < F.col("_prev_min")))

    scans = [running_last(f"{prefix}{f}", F.when(F.col("_new_best"), F.col(f))) for f in fields]
    out = ordered_scan_steps(df, [(None, [running_min("_prev_min", value, inclusive=False)]), (new_best, scans)],
                             by=by, order=order)
    return out.drop("_prev_min", "_new_best")


def running_distinct_list(df: DataFrame, by: Sequence[str], item: str, out: str = "items",
                          order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key, the distinct items seen so far, each once, in first-seen order.

    Items are compared as whole values, so a prefix or substring of another
    item is a different item.
    """
    # A row is its item's first sighting when its position equals the smallest
    # position of that (key, item): a grouped aggregate joined back (partial
    # aggregation; the adaptive skew join splits a hot pair).
    pos = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*by, item).agg(F.min(pos).alias("_first_pos"))
    marked = df.join(firsts, [*by, item]).withColumn("_first", pos == F.col("_first_pos"))
    return ordered_scan(marked, [running_collect(out, F.when(F.col("_first"), F.col(item)))],
                        by=by, order=order).drop("_first_pos", "_first")


def running_distinct_count(df: DataFrame, by: Sequence[str], member: str, out: str = "users",
                           visits: str = "visits", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key, distinct members so far, and the current member's count of rows so far."""
    step = ordered_scan(df, [running_count(visits, None)], by=[*by, member], order=order)
    return ordered_scan(step, [running_sum(out, (F.col(visits) == 1).cast("long"))], by=by, order=order)
