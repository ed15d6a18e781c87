"""Event time, watermarks and late data on tables.

On a table, the watermark a row sees is the one in force *before* it: it is
derived from ``prior_max``, the greatest event time among rows strictly
earlier in arrival order, over all keys. Two rules are supported:

* bounded out-of-orderness: ``wm = prior_max - delay``;
* the strategy rule: ``wm = prior_max - delay - 1 ms``.

A row is late, and dropped, when its window has already closed: the window's
last instant ``end - 1 ms`` is at or before the watermark. A row behind the
watermark whose window is still open counts.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import ARRIVAL_ORDER
from eventide.operators.ordering import ordered_scan, running_max

MS = 1000  # microseconds per millisecond
SECOND = 1000 * MS
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift(ts, micros: int) -> Column:
    """``ts`` moved by a signed number of microseconds, exactly."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(micros)))


def event_time_from_millis(df: DataFrame, millis_col: str = "ts_ms", out: str = "ts") -> DataFrame:
    """Event time from an epoch-millisecond field (negative values are before 1970)."""
    return df.withColumn(out, F.timestamp_millis(F.col(millis_col)))


def event_time_with_fallback(parsed: Column, fallback: Column) -> Column:
    """The parsed event time, or an explicit fallback column (never the wall clock)."""
    return F.coalesce(parsed, fallback)


def with_prior_max(df: DataFrame, ts_col: str = "ts", order: Sequence[str] = ARRIVAL_ORDER,
                   out: str = "prior_max", buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Add the greatest event time among rows strictly earlier in arrival order (global).

    Input that is cheap to read several times, such as a stored table, needs no ``materialize``.
    """
    return ordered_scan(df, [running_max(out, ts_col, inclusive=False)], order=order,
                        buckets=buckets, materialize=materialize)


def with_shard_watermarks(df: DataFrame, shards: Sequence[int], delay_us: int = 0, reached: Mapping[int, int] | None = None,
                          ts_col: str = "ts", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Add ``shard_watermark`` and ``watermark``, the least one of all ``shards``.

    A shard's watermark is its greatest event time strictly earlier in arrival order, less the delay. The common one
    waits for the slowest shard, and is null until each has a row. ``reached`` gives the greatest event times in
    epoch microseconds from before ``df``, where a stream goes on. There is one running maximum for each shard.
    """
    reached = reached or {}
    scanned = ordered_scan(df, [running_max(f"_reached{i}", F.when(F.col("shard") == s, F.col(ts_col)), inclusive=False)
                                for i, s in enumerate(shards)], order=order) if shards else df
    latest = [F.greatest(F.col(f"_reached{i}"), F.timestamp_micros(F.lit(reached.get(s)).cast("long"))) for i, s in enumerate(shards)]
    own = F.coalesce(*[F.when(F.col("shard") == s, t) for s, t in zip(shards, latest)], F.lit(None).cast("timestamp"))
    least = F.when(F.forall(F.array(*latest), lambda t: t.isNotNull()), F.array_min(F.array(*latest))) if shards else F.lit(None).cast("timestamp")
    return scanned.select(*df.columns, shift(own, -delay_us).alias("shard_watermark"), shift(least, -delay_us).alias("watermark"))


def bounded_watermark(prior_max, delay_us: int) -> Column:
    """Bounded out-of-orderness: ``prior_max - delay``; null before the first row."""
    if delay_us < 0:
        raise ValueError("the out-of-orderness delay must not be negative")
    return shift(prior_max, -delay_us)


def strategy_watermark(prior_max, delay_us: int) -> Column:
    """The strategy rule: ``prior_max - delay - 1 ms``."""
    if delay_us < 0:
        raise ValueError("the out-of-orderness delay must not be negative")
    return shift(prior_max, -delay_us - MS)


def seeded_watermark(prior_max, seed: Column, delay_us: int) -> Column:
    """Bounded watermark whose running maximum starts from ``seed``; never null."""
    if delay_us < 0:
        raise ValueError("the out-of-orderness delay must not be negative")
    return shift(F.greatest(_col(prior_max), seed), -delay_us)


def window_start(ts, size_us: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_us`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(int(size_us))))


def with_tumbling_window(df: DataFrame, size_us: int, ts_col: str = "ts",
                         start: str = "window_start", end: str = "window_end") -> DataFrame:
    return (df.withColumn(start, window_start(ts_col, size_us))
            .withColumn(end, shift(F.col(start), size_us)))


def with_sliding_windows(df: DataFrame, size_us: int, slide_us: int, ts_col: str = "ts",
                         start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window) for epoch-aligned windows of ``size_us`` every ``slide_us``."""
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    n = size_us // slide_us
    last = window_start(ts_col, slide_us)
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    return (df.withColumn("_k_back", F.explode(offsets))
            .withColumn(start, F.timestamp_micros(F.unix_micros(last) - F.col("_k_back") * F.lit(slide_us)))
            .withColumn(end, shift(F.col(start), size_us))
            .drop("_k_back"))


def is_late(window_end, watermark) -> Column:
    """True when the window's last instant (``end - 1 ms``) is at or before the watermark."""
    wm = _col(watermark)
    return F.coalesce(wm.isNotNull() & (shift(window_end, -MS) <= wm), F.lit(False))


def is_behind(ts, watermark) -> Column:
    wm = _col(watermark)
    return F.coalesce(wm.isNotNull() & (_col(ts) <= wm), F.lit(False))


def drop_late(df: DataFrame, window_end: str = "window_end", watermark: str = "watermark") -> DataFrame:
    return df.filter(~is_late(window_end, watermark))
