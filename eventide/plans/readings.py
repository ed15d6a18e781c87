"""Jobs over the sensor reading stream: ``ts_ms,key,value`` lines.

Event-time windows here use the bounded-out-of-orderness watermark: the
greatest earlier event time (over all keys) minus the delay. A reading is
dropped when its window's last instant is at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.event_time import (SECOND, bounded_watermark, is_late, seeded_watermark, shift,
                                           with_prior_max, with_sliding_windows, with_tumbling_window)
from eventide.operators.ordering import ordered_scan, running_sum
from eventide.operators.panes import (count_panes, cumulative_over_firings, evict_keep_last,
                                      evict_older_than, evict_where, periodic_fire_times, window_firings)
from eventide.operators.running import running_min_by, running_minimum
from eventide.operators.transforms import iterate_until_nonpositive, parity_tag
from eventide.operators.windows import (complete_count_windows, count_windows, first_by_arrival,
                                        min_row_last_wins, report_line, session_aggregate, sum_and_count,
                                        truncated_mean, window_aggregate, window_apply)
from eventide.sinks.tables import new_folder, written
from eventide.plans.common import (ARRIVAL_ORDER_SQL, VALID_READINGS_SQL, distinct_messages_sql, messages,
                                   valid_readings, window_start_sql)

KEY = ["key"]


def watermarked_readings(readings: DataFrame, delay_us: int) -> DataFrame:
    """Readings with the bounded watermark in force before each (global over keys)."""
    return (with_prior_max(readings)
            .withColumn("watermark", bounded_watermark("prior_max", delay_us)))


def kept_readings(spark: SparkSession, base_dir: str, size_us: int, delay_us: int = 0) -> DataFrame:
    """Valid readings in tumbling windows of ``size_us``, with late ones dropped."""
    r = watermarked_readings(valid_readings(spark, base_dir), delay_us)
    r = with_tumbling_window(r, size_us)
    return r.filter(~is_late("window_end", "watermark"))


# -- event time and watermarks ------------------------------------------------

def event_time_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's event time from its epoch-millisecond field."""
    return valid_readings(spark, base_dir).select("shard", "msg_offset", "ts_ms", "ts")


def watermark_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded-out-of-orderness watermark (2 s) before each reading."""
    return watermarked_readings(valid_readings(spark, base_dir), 2 * SECOND).select(
        "shard", "msg_offset", "ts", "prior_max", "watermark")


SEED = "2026-03-05 00:00:00"


def watermark_seeded(spark: SparkSession, base_dir: str, seed: str = SEED) -> DataFrame:
    """Bounded watermark (2 s) whose running maximum starts from a seed time."""
    seed_ts = F.to_timestamp(F.lit(seed + "Z"), "yyyy-MM-dd HH:mm:ssX")
    r = with_prior_max(valid_readings(spark, base_dir))
    return r.select("shard", "msg_offset", "ts",
                    seeded_watermark("prior_max", seed_ts, 2 * SECOND).alias("watermark"))


# -- rolling state --------------------------------------------------------------

def state_value_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed value state holding each key's running 64-bit sum, emitted per reading."""
    out = ordered_scan(valid_readings(spark, base_dir), [running_sum("total", F.col("value").cast("long"))],
                       by=KEY)
    return out.select("shard", "msg_offset", "key", "total")


def running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least value so far per key; the key's first ``ts_ms`` kept unchanged."""
    out = running_minimum(valid_readings(spark, base_dir), KEY, "value", keep_first=["ts_ms"])
    return out.select("shard", "msg_offset", "key", "first_ts_ms", "min_value")


def running_min_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reading holding the least value so far per key; the earliest wins ties."""
    out = running_min_by(valid_readings(spark, base_dir), KEY, "value",
                         ["shard", "msg_offset", "ts_ms", "value"])
    return out.select("shard", "msg_offset", "key", "best_shard", "best_msg_offset", "best_ts_ms",
                      "best_value")


# -- row transforms -----------------------------------------------------------

def project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only ``key`` and ``value`` of each valid reading."""
    return valid_readings(spark, base_dir).select("key", "value")


def split_select_parity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reading tagged ``EVEN`` or ``ODD``, written to a folder for each tag; a filter on ``tag`` reads only its folder."""
    tagged = valid_readings(spark, base_dir).select("shard", "msg_offset", "value", parity_tag("value").alias("tag"))
    return written(tagged, out_dir or new_folder(spark, "parity"), ["tag"])


def iterate_until_nonpositive_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback loop per reading: subtract one while positive; emit the final value."""
    result, rounds = iterate_until_nonpositive("value")
    return valid_readings(spark, base_dir).select("shard", "msg_offset", "value",
                                                  result.alias("result"), rounds.alias("rounds"))


def connect_co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and control words mapped to one string stream, a function per side."""
    readings = valid_readings(spark, base_dir).select(
        F.lit("reading").alias("source"), "shard", "msg_offset",
        F.concat(F.lit("hhhh1"), F.col("value").cast("string")).alias("out"))
    control = messages(spark, base_dir, "control_lines").select(
        F.lit("control").alias("source"), "shard", "msg_offset",
        F.concat(F.lit("11111"), F.col("line")).alias("out"))
    return readings.unionByName(control)


# -- event-time windows ---------------------------------------------------------

def tumbling_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed 3 s tumbling windows summing readings; rows of closed windows dropped."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    return window_aggregate(kept, [], sum_and_count())


def tumbling_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s tumbling windows summing readings; one watermark for all keys."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    return window_aggregate(kept, KEY, sum_and_count()).select(
        "key", "window_start", "window_end", "value_sum", "row_count")


def sliding_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed 10 s windows every 5 s; lateness decided per (reading, window)."""
    r = watermarked_readings(valid_readings(spark, base_dir), 0)
    pairs = with_sliding_windows(r, 10 * SECOND, 5 * SECOND)
    kept = pairs.filter(~is_late("window_end", "watermark"))
    return window_aggregate(kept, [], sum_and_count())


def session_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key event-time sessions ended by a 3 s gap (complete data, no lateness)."""
    return session_aggregate(valid_readings(spark, base_dir), KEY, "ts", 3 * SECOND,
                             sum_and_count()).select("key", "session_start", "session_end",
                                                     "value_sum", "row_count")


# -- processing-time windows ----------------------------------------------------

def _arrival_windows(spark, base_dir, size_us, slide_us=None):
    r = valid_readings(spark, base_dir)
    if slide_us:
        return with_sliding_windows(r, size_us, slide_us, ts_col="arrival_ts")
    return with_tumbling_window(r, size_us, ts_col="arrival_ts")


def proc_tumbling_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed 5 s tumbling windows over arrival time; nothing is late."""
    return window_aggregate(_arrival_windows(spark, base_dir, 5 * SECOND), [], sum_and_count())


def proc_tumbling_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s tumbling windows over arrival time."""
    return window_aggregate(_arrival_windows(spark, base_dir, 3 * SECOND), KEY, sum_and_count()).select(
        "key", "window_start", "window_end", "value_sum", "row_count")


def proc_sliding_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed 10 s windows every 5 s over arrival time."""
    return window_aggregate(_arrival_windows(spark, base_dir, 10 * SECOND, 5 * SECOND), [], sum_and_count())


def proc_sliding_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 10 s windows every 5 s over arrival time."""
    return window_aggregate(_arrival_windows(spark, base_dir, 10 * SECOND, 5 * SECOND), KEY,
                            sum_and_count()).select("key", "window_start", "window_end", "value_sum",
                                                    "row_count")


def proc_session_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key sessions over arrival time, ended by a 3 s gap."""
    return session_aggregate(valid_readings(spark, base_dir), KEY, "arrival_ts", 3 * SECOND,
                             sum_and_count()).select("key", "session_start", "session_end",
                                                     "value_sum", "row_count")


# -- count windows --------------------------------------------------------------

def count_window_all(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """One sum per five arrivals over the whole stream; a partial last group never fires."""
    grouped = count_windows(valid_readings(spark, base_dir), n)
    return complete_count_windows(grouped, n, [], [F.sum(F.col("value").cast("long")).alias("value_sum")])


def count_window_keyed(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """One sum per five arrivals of each key; a key's partial last group never fires."""
    grouped = count_windows(valid_readings(spark, base_dir), n, by=KEY)
    return complete_count_windows(grouped, n, KEY, [F.sum(F.col("value").cast("long")).alias("value_sum")])


# -- per-window functions -------------------------------------------------------

def window_sum_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s window sum; other fields from the window's first reading to arrive."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    return kept.groupBy("key", "window_start").agg(
        first_by_arrival("ts_ms").alias("first_ts_ms"),
        F.sum(F.col("value").cast("long")).alias("value_sum"))


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key incremental reduce (a sum) over 5 s windows with a 2 s delay."""
    kept = kept_readings(spark, base_dir, 5 * SECOND, 2 * SECOND)
    return kept.groupBy("key", "window_start", "window_end").agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"))


def window_fold(spark: SparkSession, base_dir: str, seed_total: int = 0) -> DataFrame:
    """Per-key seeded fold over 5 s windows (2 s delay): seed plus the sum of values."""
    kept = kept_readings(spark, base_dir, 5 * SECOND, 2 * SECOND)
    return kept.groupBy("key", "window_start").agg(
        (F.lit(seed_total).cast("long") + F.sum(F.col("value").cast("long"))).alias("total"))


def window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s window mean from (count, sum), truncated toward zero."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    agg = kept.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("value").cast("long")).alias("value_sum"))
    return agg.withColumn("mean", truncated_mean(F.col("value_sum"), F.col("row_count")))


def window_min_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s window reduced to its least-value reading; the latest arrival wins ties."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    best = kept.groupBy("key", "window_start").agg(
        min_row_last_wins("value", ["value", "shard", "msg_offset"]).alias("_best"))
    return best.select("key", "window_start", "_best.value", "_best.shard", "_best.msg_offset")


def window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s window report line: bounds in epoch ms, key and sum of values."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    agg = kept.groupBy("key", "window_start", "window_end").agg(
        F.sum(F.col("value").cast("long")).alias("_sum"))
    return agg.select("key", "window_start",
                      report_line(F.col("window_start"), F.col("window_end"), F.col("key"),
                                  F.col("_sum")).alias("report"))


WINDOW_APPLY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("row_count", T.LongType()),
    T.StructField("value_sum", T.LongType()),
])


def _sum_window(window: tuple, rows: list) -> list[tuple]:
    """The window function: one output row with the count and 64-bit sum of values."""
    return [(*window, len(rows), sum(row.value for row in rows))]


def window_apply_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """A function over each window's buffered readings (5 s, 2 s delay); here it sums."""
    kept = kept_readings(spark, base_dir, 5 * SECOND, 2 * SECOND).select(
        "key", "window_start", "window_end", "value")
    return window_apply(kept, KEY, _sum_window, WINDOW_APPLY_SCHEMA)


def window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept reading with its 3 s window bounds."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    return kept.select("shard", "msg_offset", "key", "ts", "value", "window_start", "window_end")


# -- triggers -----------------------------------------------------------------

def trigger_on_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s windows that fire once the final watermark passes their last instant."""
    readings = valid_readings(spark, base_dir)
    final_wm = readings.select(F.max("ts")).scalar()
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    fired = kept.filter(shift(F.col("window_end"), -1000) <= final_wm)
    return fired.groupBy("key", "window_start", "window_end").agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"))


def trigger_count_or_time(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Per-key 3 s windows firing and clearing every ``n`` rows, the rest at window end."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    panes = count_panes(kept, ["key", "window_start"], n)
    return panes.groupBy("key", "window_start", "pane_index").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("value").cast("long")).alias("value_sum"))


def _periodic(spark, base_dir):
    kept = kept_readings(spark, base_dir, 4 * SECOND)
    return periodic_fire_times(kept, ["key", "window_start"], 2 * SECOND)


def trigger_purging_periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 4 s windows firing every 2 s of event time, each firing clearing the window."""
    fired = _periodic(spark, base_dir)
    return fired.groupBy("key", "window_start", "fire_time").agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"))


def trigger_periodic_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 4 s windows with cumulative early results every 2 s and a last firing at end."""
    fired = _periodic(spark, base_dir)
    by = ["key", "window_start"]
    firings = window_firings(fired, by, 2 * SECOND)
    deltas = fired.groupBy(*by, "fire_time").agg(F.sum(F.col("value").cast("long")).alias("value_sum"))
    return cumulative_over_firings(firings, deltas, by)


# -- evictors -----------------------------------------------------------------

def evict_count(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Per-key 3 s windows keeping only their ``n`` latest arrivals before summing."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    survivors = evict_keep_last(kept, ["key", "window_start"], n)
    return survivors.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("value").cast("long")).alias("value_sum"))


def evict_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s windows keeping rows within 1 s of the window's latest event time."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    survivors = evict_older_than(kept, ["key", "window_start"], SECOND)
    return survivors.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("value").cast("long")).alias("value_sum"))


def evict_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key 3 s windows with even values evicted before summing; empty windows emit nothing."""
    kept = kept_readings(spark, base_dir, 3 * SECOND)
    survivors = evict_where(kept, F.pmod(F.col("value"), F.lit(2)) == 0)
    return survivors.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("value").cast("long")).alias("value_sum"))


def evict_after_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periodic cumulative windows whose evictor removes even values after each firing.

    A firing sums everything reported at it, plus the odd values reported
    earlier in the window (the even ones were evicted after their firing).
    """
    fired = _periodic(spark, base_dir)
    by = ["key", "window_start"]
    firings = window_firings(fired, by, 2 * SECOND)
    v = F.col("value").cast("long")
    odd = F.pmod(F.col("value"), F.lit(2)) != 0
    per_fire = fired.groupBy(*by, "fire_time").agg(
        F.sum(v).alias("_all"), F.sum(F.when(odd, v).otherwise(F.lit(0))).alias("_odd"))
    earlier_odd = cumulative_over_firings(firings, per_fire.select(*by, "fire_time", F.col("_odd").alias("value_sum")), by)
    return (earlier_odd.join(per_fire, [*by, "fire_time"], "left")
            .select(*by, "fire_time",
                    (F.col("value_sum") - F.coalesce("_odd", F.lit(0)) + F.coalesce("_all", F.lit(0)))
                    .cast("long").alias("value_sum")))


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

def _kept_sql(size_us: int, delay_us: int) -> str:
    return f"""WITH {VALID_READINGS_SQL},
wm AS (
  SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - to_microseconds({delay_us}) AS watermark,
         {window_start_sql('ts', size_us)} AS window_start
  FROM readings),
kept AS (
  SELECT *, window_start + to_microseconds({size_us}) AS window_end FROM wm
  WHERE NOT coalesce(watermark IS NOT NULL
                     AND window_start + to_microseconds({size_us}) - INTERVAL 1 MILLISECOND <= watermark, false))"""


_K3 = _kept_sql(3 * SECOND, 0)
_K5 = _kept_sql(5 * SECOND, 2 * SECOND)
_K4 = _kept_sql(4 * SECOND, 0)

PARSE_READING_LINES_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT shard, msg_offset, arrival_ts, ts_ms, key, value, ts FROM readings"""

EVENT_TIME_EPOCH_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT shard, msg_offset, ts_ms, ts FROM readings"""

WATERMARK_BOUNDED_SQL = f"""WITH {VALID_READINGS_SQL},
p AS (SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM readings)
SELECT shard, msg_offset, ts, prior_max, prior_max - INTERVAL 2 SECOND AS watermark FROM p"""

WATERMARK_SEEDED_SQL = f"""WITH {VALID_READINGS_SQL},
p AS (SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM readings)
SELECT shard, msg_offset, ts,
       greatest(TIMESTAMP '{SEED}', coalesce(prior_max, TIMESTAMP '{SEED}')) - INTERVAL 2 SECOND AS watermark
FROM p"""

STATE_VALUE_SUM_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT shard, msg_offset, key,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM readings"""

RUNNING_MIN_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT shard, msg_offset, key,
       first_value(ts_ms) OVER (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS first_ts_ms,
       min(value) OVER (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS min_value
FROM readings"""

RUNNING_MIN_BY_SQL = f"""WITH {VALID_READINGS_SQL},
b AS (
  SELECT *, arg_min({{'v': value, 'a': arrival_ts, 's': shard, 'o': msg_offset, 't': ts_ms}},
                    {{'v': value, 'a': arrival_ts, 's': shard, 'o': msg_offset}})
              OVER (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS best
  FROM readings)
SELECT shard, msg_offset, key, best.s AS best_shard, best.o AS best_msg_offset, best.t AS best_ts_ms,
       best.v AS best_value
FROM b"""

PROJECT_FIELDS_SQL = f"""WITH {VALID_READINGS_SQL} SELECT key, value FROM readings"""

SPLIT_SELECT_PARITY_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT shard, msg_offset, value, CASE WHEN value % 2 = 0 THEN 'EVEN' ELSE 'ODD' END AS tag FROM readings"""

ITERATE_UNTIL_NONPOSITIVE_SQL = f"""WITH RECURSIVE {VALID_READINGS_SQL},
loop(shard, msg_offset, value, n, rounds) AS (
  SELECT shard, msg_offset, value, CAST(value AS BIGINT) - 1, CAST(1 AS BIGINT) FROM readings
  UNION ALL
  SELECT shard, msg_offset, value, n - 1, rounds + 1 FROM loop WHERE n > 0)
SELECT shard, msg_offset, value, n AS result, rounds FROM loop WHERE n <= 0"""

CONNECT_CO_MAP_SQL = f"""WITH {VALID_READINGS_SQL}, control_msgs AS ({distinct_messages_sql('control_lines')})
SELECT 'reading' AS source, shard, msg_offset, 'hhhh1' || CAST(value AS VARCHAR) AS out FROM readings
UNION ALL
SELECT 'control', shard, msg_offset, '11111' || line FROM control_msgs"""

TUMBLING_ALL_SQL = _K3 + """
SELECT window_start, window_end, CAST(sum(value) AS BIGINT) AS value_sum, CAST(count(*) AS BIGINT) AS row_count
FROM kept GROUP BY window_start, window_end"""

TUMBLING_KEYED_SQL = _K3 + """
SELECT key, window_start, window_end, CAST(sum(value) AS BIGINT) AS value_sum, CAST(count(*) AS BIGINT) AS row_count
FROM kept GROUP BY key, window_start, window_end"""

SLIDING_ALL_SQL = f"""WITH {VALID_READINGS_SQL},
p AS (SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             {window_start_sql('ts', 5 * SECOND)} AS last_start
      FROM readings),
pairs AS (SELECT *, last_start - INTERVAL 5 SECOND * k AS window_start FROM p, (VALUES (0), (1)) AS t(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(sum(value) AS BIGINT) AS value_sum,
       CAST(count(*) AS BIGINT) AS row_count
FROM pairs
WHERE NOT coalesce(wm IS NOT NULL AND window_start + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND <= wm, false)
GROUP BY window_start"""


def _session_sql(ts: str) -> str:
    return f"""WITH {VALID_READINGS_SQL},
g AS (SELECT *, lag({ts}) OVER (PARTITION BY key ORDER BY {ts}, shard, msg_offset) AS prev FROM readings),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR {ts} - prev > INTERVAL 3 SECOND THEN 1 ELSE 0 END)
                  OVER (PARTITION BY key ORDER BY {ts}, shard, msg_offset) AS sid FROM g)
SELECT key, min({ts}) AS session_start, max({ts}) + INTERVAL 3 SECOND AS session_end,
       CAST(sum(value) AS BIGINT) AS value_sum, CAST(count(*) AS BIGINT) AS row_count
FROM s GROUP BY key, sid"""


SESSION_KEYED_SQL = _session_sql("ts")
PROC_SESSION_KEYED_SQL = _session_sql("arrival_ts")


def _proc_sql(size_us: int, slide_us: int | None, keyed: bool) -> str:
    key = "key, " if keyed else ""
    if slide_us:
        src = (f"(SELECT *, {window_start_sql('arrival_ts', slide_us)} - to_microseconds({slide_us}) * k AS window_start "
               f"FROM readings, (VALUES (0), (1)) AS t(k))")
    else:
        src = f"(SELECT *, {window_start_sql('arrival_ts', size_us)} AS window_start FROM readings)"
    return f"""WITH {VALID_READINGS_SQL}
SELECT {key}window_start, window_start + to_microseconds({size_us}) AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum, CAST(count(*) AS BIGINT) AS row_count
FROM {src} GROUP BY ALL"""


PROC_TUMBLING_ALL_SQL = _proc_sql(5 * SECOND, None, False)
PROC_TUMBLING_KEYED_SQL = _proc_sql(3 * SECOND, None, True)
PROC_SLIDING_ALL_SQL = _proc_sql(10 * SECOND, 5 * SECOND, False)
PROC_SLIDING_KEYED_SQL = _proc_sql(10 * SECOND, 5 * SECOND, True)

COUNT_WINDOW_ALL_SQL = f"""WITH {VALID_READINGS_SQL},
n AS (SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER_SQL}) AS rn FROM readings)
SELECT CAST((rn - 1) // 5 AS BIGINT) AS window_index, CAST(sum(value) AS BIGINT) AS value_sum
FROM n GROUP BY 1 HAVING count(*) = 5"""

COUNT_WINDOW_KEYED_SQL = f"""WITH {VALID_READINGS_SQL},
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY {ARRIVAL_ORDER_SQL}) AS rn FROM readings)
SELECT key, CAST((rn - 1) // 5 AS BIGINT) AS window_index, CAST(sum(value) AS BIGINT) AS value_sum
FROM n GROUP BY 1, 2 HAVING count(*) = 5"""

WINDOW_SUM_FIRST_SQL = _K3 + f"""
SELECT key, window_start, arg_min(ts_ms, ({ARRIVAL_ORDER_SQL})) AS first_ts_ms, CAST(sum(value) AS BIGINT) AS value_sum
FROM kept GROUP BY key, window_start"""

WINDOW_REDUCE_SQL = _K5 + """
SELECT key, window_start, window_end, CAST(sum(value) AS BIGINT) AS value_sum FROM kept GROUP BY ALL"""

WINDOW_FOLD_SQL = _K5 + """
SELECT key, window_start, CAST(sum(value) AS BIGINT) AS total FROM kept GROUP BY ALL"""

WINDOW_AVG_SQL = _K3 + """
SELECT key, window_start, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(value) AS BIGINT) AS value_sum,
       CAST(CAST(sum(value) AS BIGINT) // count(*) AS DOUBLE) AS mean
FROM kept GROUP BY ALL"""

WINDOW_MIN_ROW_SQL = _K3 + """
SELECT key, window_start, min(value) AS value,
       arg_max(shard, (-value, arrival_ts, shard, msg_offset)) AS shard,
       arg_max(msg_offset, (-value, arrival_ts, shard, msg_offset)) AS msg_offset
FROM kept GROUP BY ALL"""

WINDOW_REPORT_SQL = _K3 + """
SELECT key, window_start,
       'Window:TimeWindow{start=' || epoch_ms(window_start) || ', end=' || epoch_ms(window_end) || '}Key:' || key
       || ' Count:' || CAST(sum(value) AS BIGINT) AS report
FROM kept GROUP BY key, window_start, window_end"""

WINDOW_APPLY_SQL = _K5 + """
SELECT key, window_start, window_end, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(value) AS BIGINT) AS value_sum
FROM kept GROUP BY ALL"""

WINDOW_ROWS_SQL = _K3 + """
SELECT shard, msg_offset, key, ts, value, window_start, window_end FROM kept"""

TRIGGER_ON_WATERMARK_SQL = _K3 + """
SELECT key, window_start, window_end, CAST(sum(value) AS BIGINT) AS value_sum FROM kept
WHERE window_end - INTERVAL 1 MILLISECOND <= (SELECT max(ts) FROM readings) GROUP BY ALL"""

TRIGGER_COUNT_OR_TIME_SQL = _K3 + f"""
, n AS (SELECT *, row_number() OVER (PARTITION BY key, window_start ORDER BY {ARRIVAL_ORDER_SQL}) AS rn FROM kept)
SELECT key, window_start, CAST((rn - 1) // 2 AS BIGINT) AS pane_index, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(value) AS BIGINT) AS value_sum
FROM n GROUP BY ALL"""

_PERIODIC_SQL = _K4 + f"""
, t AS (SELECT *, epoch_us(first_value(ts) OVER (PARTITION BY key, window_start ORDER BY {ARRIVAL_ORDER_SQL})) AS t0
        FROM kept),
f AS (SELECT *, t0 - (((t0 % 2000000) + 2000000) % 2000000) + 2000000 AS f_us, epoch_us(window_end) - 1000 AS last_us,
             epoch_us(watermark) AS wm_us FROM t),
r AS (SELECT *, CASE WHEN wm_us IS NULL THEN least(last_us, f_us)
                     ELSE least(last_us, greatest(f_us, wm_us - (((wm_us % 2000000) + 2000000) % 2000000) + 2000000))
                END AS fire_us FROM f),
firings AS (
  SELECT DISTINCT key, window_start, unnest(list_concat(
      CASE WHEN f_us < last_us THEN range(f_us, last_us, 2000000) ELSE [] END, [last_us])) AS fire_us
  FROM (SELECT key, window_start, min(f_us) AS f_us, max(last_us) AS last_us FROM f GROUP BY ALL))"""

TRIGGER_PURGING_PERIODIC_SQL = _PERIODIC_SQL + """
SELECT key, window_start, make_timestamp(fire_us) AS fire_time, CAST(sum(value) AS BIGINT) AS value_sum
FROM r GROUP BY ALL"""

TRIGGER_PERIODIC_CUMULATIVE_SQL = _PERIODIC_SQL + """
SELECT x.key, x.window_start, make_timestamp(x.fire_us) AS fire_time,
       CAST(coalesce((SELECT sum(value) FROM r WHERE r.key = x.key AND r.window_start = x.window_start
                      AND r.fire_us <= x.fire_us), 0) AS BIGINT) AS value_sum
FROM firings x"""

EVICT_AFTER_CUMULATIVE_SQL = _PERIODIC_SQL + """
SELECT x.key, x.window_start, make_timestamp(x.fire_us) AS fire_time,
       CAST(coalesce((SELECT sum(value) FROM r WHERE r.key = x.key AND r.window_start = x.window_start
                      AND (r.fire_us = x.fire_us OR (r.fire_us < x.fire_us AND r.value % 2 <> 0))), 0) AS BIGINT)
         AS value_sum
FROM firings x"""

EVICT_COUNT_SQL = _K3 + f"""
, n AS (SELECT *, row_number() OVER (PARTITION BY key, window_start ORDER BY arrival_ts DESC, shard DESC,
                                     msg_offset DESC) AS rn FROM kept)
SELECT key, window_start, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(value) AS BIGINT) AS value_sum
FROM n WHERE rn <= 2 GROUP BY ALL"""

EVICT_TIME_SQL = _K3 + """
, m AS (SELECT *, max(ts) OVER (PARTITION BY key, window_start) AS max_ts FROM kept)
SELECT key, window_start, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(value) AS BIGINT) AS value_sum
FROM m WHERE ts > max_ts - INTERVAL 1 SECOND GROUP BY ALL"""

EVICT_PREDICATE_SQL = _K3 + """
SELECT key, window_start, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(value) AS BIGINT) AS value_sum
FROM kept WHERE value % 2 <> 0 GROUP BY ALL"""
