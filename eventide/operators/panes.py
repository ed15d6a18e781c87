"""Triggers (when a window emits) and evictors (what it keeps), on tables.

A trigger decides when a window emits; each emission is a *pane*. A purging
trigger clears the window after firing, so its panes are deltas; otherwise
panes are cumulative. Evictors remove rows from a window before (or after)
the window function runs. Everything here is expressed with aggregates and
ordered scans keyed by ``(key, window)``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide import ARRIVAL_ORDER
from eventide.operators.event_time import MS
from eventide.operators.ordering import ordered_scan, running_count


def _us(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def count_panes(df: DataFrame, by: Sequence[str], n: int, pane: str = "pane_index",
                order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Count trigger that fires and clears every ``n`` rows of a key and window.

    Rows are numbered per ``by`` (key and window) in arrival order; pane
    ``(number - 1) div n``. The last pane may be partial: it fires at window end.
    """
    numbered = ordered_scan(df, [running_count("_rn")], by=by, order=order)
    return numbered.withColumn(pane, F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long")).drop("_rn")


def periodic_fire_times(df: DataFrame, by: Sequence[str], interval_us: int, ts: str = "ts",
                        watermark: str = "watermark", window_end: str = "window_end",
                        out: str = "fire_time", order: Sequence[str] = ARRIVAL_ORDER, first_within: bool = True) -> DataFrame:
    """The event-time firing at which each row is first reported by a periodic trigger.

    Per key and window, ``t0`` is the event time of the first row in arrival
    order and the first timer is ``f = t0 - t0 mod i + i``. A row is reported
    at ``least(end - 1 ms, greatest(f, (floor(wm / i) + 1) * i))``, the next
    timer the watermark has not yet passed (``least(end - 1 ms, f)`` when there is no watermark
    yet); the window's last firing is at ``end - 1 ms``. Without ``first_within``, rows before the first watermark
    are reported at ``f`` even if that lies after the window.
    """
    i = F.lit(int(interval_us))
    # The window's first arrival, as a grouped aggregate joined back on the window
    # (partial aggregation; a hot window is split by the adaptive skew join).
    firsts = df.groupBy(*by).agg(F.min_by(F.col(ts), F.struct(*[F.col(c) for c in order])).alias("_t0"))
    step = df.join(firsts, list(by))
    t0 = _us("_t0")
    f = t0 - F.pmod(t0, i) + i
    wm = _us(watermark)
    next_tick = wm - F.pmod(wm, i) + i
    last = _us(window_end) - F.lit(MS)
    fire = F.when(F.col(watermark).isNull(), F.least(last, f) if first_within else f).otherwise(F.least(last, F.greatest(f, next_tick)))
    return step.withColumn("_f", f).withColumn(out, F.timestamp_micros(fire)).drop("_t0")


def window_firings(df: DataFrame, by: Sequence[str], interval_us: int, window_end: str = "window_end",
                   first_timer: str = "_f", out: str = "fire_time") -> DataFrame:
    """Every firing of a periodic trigger: ``f, f + i, ...`` below ``end - 1 ms``, then ``end - 1 ms``.

    One row per key, window and firing; at most ``size / interval + 1`` per window.
    """
    per_window = df.groupBy(*by).agg(F.min(first_timer).alias("_f"), F.max(window_end).alias("_end"))
    last = _us("_end") - F.lit(MS)
    ticks = F.when(F.col("_f") < last,
                   F.sequence(F.col("_f"), last - F.lit(1), F.lit(int(interval_us)))).otherwise(
        F.array().cast("array<bigint>"))
    fires = F.array_union(ticks, F.array(last))
    return (per_window.select(*by, F.explode(fires).alias("_fire"))
            .select(*by, F.timestamp_micros("_fire").alias(out)))


def cumulative_over_firings(firings: DataFrame, deltas: DataFrame, by: Sequence[str],
                            value: str = "value_sum", fire: str = "fire_time") -> DataFrame:
    """Cumulative results: each firing reports every delta of its window at or before it.

    ``deltas`` holds amounts per (by, fire time); firings with no new rows
    repeat the running total. Groups are one window's firings and deltas, a
    handful of rows each.
    """
    events = (deltas.select(*by, fire, F.col(value).cast("long").alias("_d"))
              .withColumn("_is_firing", F.lit(1)))
    marks = firings.select(*by, fire).withColumn("_d", F.lit(0).cast("long")).withColumn("_is_firing", F.lit(2))
    w = (Window.partitionBy(*by).orderBy(fire, "_is_firing")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = events.unionByName(marks).withColumn(value, F.sum("_d").over(w))
    return both.filter(F.col("_is_firing") == 2).select(*by, fire, value)


def evict_keep_last(df: DataFrame, by: Sequence[str], n: int, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Count evictor: keep each key and window's ``n`` latest rows in arrival order.

    Every task keeps only its own ``n`` latest rows of a group before the shuffle, so a hot key moves no more than others.
    """
    latest = Window.partitionBy(*by).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_place", F.row_number().over(latest)).filter(F.col("_place") <= n).drop("_place")


def evict_older_than(df: DataFrame, by: Sequence[str], keep_us: int, ts: str = "ts") -> DataFrame:
    """Time evictor: keep rows with ``ts > max_ts - keep`` (strict) within each key and window.

    The latest times come from an aggregate joined back, so the rows of a hot key needn't meet in one task.
    """
    latest = df.groupBy(*by).agg(F.max(ts).alias("_max_ts"))
    return (df.join(latest, list(by))
            .filter(_us(ts) > _us("_max_ts") - F.lit(int(keep_us))).select(*df.columns))


def evict_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Predicate evictor: remove matching rows before the window function.

    Apply it after lateness has been decided, so evicted rows still move the
    watermark; a window left empty emits nothing.
    """
    return df.filter(~F.coalesce(predicate, F.lit(False)))
