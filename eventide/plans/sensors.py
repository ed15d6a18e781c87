"""Jobs that follow sensors: own functions, sessions with late readings, and shards that lag."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import ARRIVAL_ORDER
from eventide.operators.associative import Accumulator, Associative, accumulate, running
from eventide.operators.event_time import MINUTE, SECOND, with_prior_max, with_shard_watermarks
from eventide.operators.parsing import parse_reading, typed
from eventide.operators.sequential import Fold, Reduce, follow, per_key, sessions_under_watermark
from eventide.plans.common import ARRIVAL_ORDER_SQL, VALID_READINGS_SQL, messages, valid_readings, window_start_sql

#: A reading weighs a fifth in the smoothed value; drift adds up what exceeds 80.
SMOOTHED = Reduce("smoothed", T.DoubleType(), start=lambda row: float(row.value), step=lambda last, row: 0.8 * last + 0.2 * row.value)
DRIFT = Fold("drift", T.LongType(), seed=0, step=lambda last, row: max(0, last + row.value - 80))


def sensor_drift_monitor(spark: SparkSession, base_dir: str, folds=(SMOOTHED, DRIFT)) -> DataFrame:
    """Each reading with its sensor's smoothed value and drift sum after it, or with the results of other ``folds``."""
    readings = valid_readings(spark, base_dir).select(*ARRIVAL_ORDER, "key", "value")
    return follow(readings, ["key"], folds).select("shard", "msg_offset", "key", *[f.name for f in folds])


def session_keyed_late(spark: SparkSession, base_dir: str, gap_us: int = 3 * SECOND) -> DataFrame:
    """Sessions of each sensor, without readings that came after their session had closed."""
    readings = with_prior_max(valid_readings(spark, base_dir)).select(
        *ARRIVAL_ORDER, "key", "value", F.unix_micros("ts").alias("ts_us"), F.unix_micros("prior_max").alias("watermark_us"))
    return sessions_under_watermark(readings, ["key"], gap_us).select(
        "key", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"), "value_sum", "row_count")


def relayed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings that gateways sent on; they have the format of other readings."""
    return typed(parse_reading(messages(spark, base_dir, "relay_lines")), "reading_lines")


def shards_of(readings: DataFrame) -> list[int]:
    """The source partitions with readings, a number that the topic's layout bounds."""
    return sorted(row.shard for row in readings.select("shard").distinct().collect())


def watermark_per_shard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each relayed reading with its shard's watermark and the common one, which waits for the slowest shard."""
    readings = relayed_readings(spark, base_dir)
    return with_shard_watermarks(readings, shards_of(readings)).select("shard", "msg_offset", "ts", "shard_watermark", "watermark")


EVENT_ORDER = ("ts", *ARRIVAL_ORDER)


def alarm(high: int = 200, low: int = 100) -> Associative:
    """Whether a sensor is in alarm after a reading, and the number of its alarms so far.

    A stretch of readings is summed up by what it does to a sensor that wasn't in alarm before it, and to one that was.
    """
    def lift(row):
        if row.value >= high:
            return (True, 1), (True, 0)
        return ((False, 0), (False, 0)) if row.value <= low else ((False, 0), (True, 0))

    def join(one, other):
        return tuple((other[on][0], alarms + other[on][1]) for on, alarms in one)

    return Associative("alarm", T.StructType().add("on", "boolean").add("number", "long"), lift, join, result=lambda both: both[0])


def sensor_alarm_episodes(spark: SparkSession, base_dir: str, high: int = 200, low: int = 100) -> DataFrame:
    """Each time that a sensor was in alarm: from a reading of at least ``high`` to the next of at most ``low``."""
    readings = valid_readings(spark, base_dir).select(*ARRIVAL_ORDER, "ts", "key", "value")
    on, place = F.col("alarm.on"), F.struct(*EVENT_ORDER)
    episodes = running(readings, ["key"], alarm(high, low), EVENT_ORDER).where("alarm.number > 0").groupBy("key", "alarm.number").agg(
        F.min(F.when(on, place)).alias("start"), F.min(F.when(~on, F.col("ts"))).alias("alarm_end"),
        F.count_if(on).alias("readings"), F.max(F.when(on, F.col("value"))).alias("peak"))
    return episodes.select("start.shard", "start.msg_offset", "key", F.col("start.ts").alias("alarm_start"), "alarm_end", "readings", "peak")


def _usual(sums: list[int], deviations: int) -> tuple[float, float, int, int]:
    """Mean, standard deviation, and the least and greatest whole number that aren't further from the mean, all without rounding before the end."""
    n, total, squares = sums
    spread = n * squares - total * total  # n^2 times the variance
    reach = math.isqrt(deviations**2 * spread)
    return total / n, math.sqrt(spread) / n, -((reach - total) // n), (total + reach) // n


def spread_of(column: str, deviations: int = 3) -> Accumulator:
    """Mean and standard deviation of whole numbers, and the range of those within some ``deviations`` of the mean."""
    def add(sums, row):
        value = getattr(row, column)
        return [sums[0] + 1, sums[1] + value, sums[2] + value * value]

    return Accumulator("mean double, stddev double, low long, high long", create=lambda: [0, 0, 0], add=add,
                       merge=lambda one, other: [a + b for a, b in zip(one, other)], result=lambda sums: _usual(sums, deviations))


def unusual_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean."""
    readings = valid_readings(spark, base_dir).select("shard", "msg_offset", "ts", "key", "value")
    usual = accumulate(readings.select("key", "value"), ["key"], spread_of("value"))
    return readings.join(usual, "key").where("value NOT BETWEEN low AND high").select("shard", "msg_offset", "ts", "key", "value", "mean", "stddev")


def rising_spells(rows, least: int = 3):
    """From a sensor's ``(key, ts, arrival_ts, shard, msg_offset, value)`` in order, its runs of at least ``least`` ever greater values."""
    first = last = None
    n = 0
    spell = lambda: [(first[3], first[4], first[0], first[1], last[1], n, first[5], last[5])] if n >= least else []
    for row in rows:
        if last is None or row[5] <= last[5]:
            yield from spell()
            first, n = row, 0
        last, n = row, n + 1
    yield from spell()


def rising_reading_spells(spark: SparkSession, base_dir: str, spells=rising_spells) -> DataFrame:
    """Spells of steadily rising readings, or what another function makes of each sensor's readings in order."""
    readings = valid_readings(spark, base_dir).select("key", *EVENT_ORDER, "value")
    schema = T.StructType.fromDDL("shard int, msg_offset long, key string, spell_start timestamp, spell_end timestamp, readings long, first_value int, last_value int")
    return per_key(readings, ["key"], spells, schema, EVENT_ORDER)


def sensor_peak_day(spark: SparkSession, base_dir: str, minutes: int = 1440) -> DataFrame:
    """For each sensor, the ``minutes`` with the highest total of readings, starting at any whole minute; the earliest of several.

    Readings are summed by minute first. A window's total changes only where a minute with readings enters or leaves it, so
    only windows that start there are compared: two for each such minute, and no reading is copied into all windows that hold it.
    """
    by_minute = valid_readings(spark, base_dir).groupBy("key", F.floor(F.unix_micros("ts") / F.lit(MINUTE)).alias("minute")).agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count("*").alias("n"))
    starts = F.array(F.struct(F.col("minute").alias("at"), "total", "n", F.lit(False).alias("starts")),
                     *[F.struct((F.col("minute") + shift).alias("at"), F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("starts"))
                       for shift in (1 - minutes, 1)])
    ahead = Window.partitionBy("key").orderBy("at").rangeBetween(0, minutes - 1)
    windows = by_minute.select("key", F.inline(starts)).select("key", "at", "starts", F.sum("total").over(ahead).alias("value_sum"), F.sum("n").over(ahead).alias("row_count"))
    best = windows.where("starts AND row_count > 0").groupBy("key").agg(F.max_by(F.struct("at", "value_sum", "row_count"), F.struct("value_sum", -F.col("at"))).alias("best"))
    start = F.col("best.at") * F.lit(MINUTE)
    return best.select("key", F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + minutes * MINUTE).alias("window_end"), "best.value_sum", "best.row_count")


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SHARD_WATERMARKS_SQL = f"""WITH {VALID_READINGS_SQL.replace('reading_lines', 'relay_lines')},
pairs AS (SELECT r.*, s.shard AS other FROM readings r, (SELECT DISTINCT shard FROM readings) s),
reached AS (
  SELECT *, max(CASE WHEN shard = other THEN ts END) OVER (PARTITION BY other ORDER BY {ARRIVAL_ORDER_SQL} {_EARLIER}) AS latest FROM pairs),
marked AS (
  SELECT shard, msg_offset, any_value(key) AS key, any_value(value) AS value, any_value(ts) AS ts,
         max(CASE WHEN shard = other THEN latest END) AS shard_watermark, CASE WHEN count(latest) = count(*) THEN min(latest) END AS watermark
  FROM reached GROUP BY shard, msg_offset)"""

WATERMARK_PER_SHARD_SQL = _SHARD_WATERMARKS_SQL + """
SELECT shard, msg_offset, ts, shard_watermark, watermark FROM marked"""

RELAY_WINDOW_TOTALS_SQL = _SHARD_WATERMARKS_SQL + f""",
windows AS (SELECT *, {window_start_sql('ts', 3 * SECOND)} AS window_start FROM marked)
SELECT key, window_start, window_start + INTERVAL 3 SECOND AS window_end, CAST(sum(value) AS BIGINT) AS value_sum, CAST(count(*) AS BIGINT) AS row_count
FROM windows WHERE watermark IS NULL OR window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND > watermark
GROUP BY key, window_start"""

LIVE_SENSOR_STATE_SQL = f"""WITH {VALID_READINGS_SQL},
s AS (
  SELECT *, count(*) OVER w AS readings, sum(value) OVER w AS total,
         min({{'v': value, 'a': -epoch_us(arrival_ts), 's': -shard, 'o': -msg_offset, 't': ts}}) OVER w AS low
  FROM readings WINDOW w AS (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING))
SELECT shard, msg_offset, key, CAST(readings AS BIGINT) AS readings, CAST(total AS BIGINT) AS total, low.v AS low_value,
       CAST(-low.s AS INTEGER) AS low_shard, CAST(-low.o AS BIGINT) AS low_msg_offset, low.t AS low_ts
FROM s"""
