"""Jobs over the visit stream: event time, watermarks, late data and distinct users.

Visits are ``user&yyyy-MM-dd HH:mm:ss`` lines. The flagship job counts exact
distinct users per event-time minute, with a one-minute watermark delay and
late visits dropped: a visit is late when its minute window had already
closed (under the watermark in force before it) when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import field, split_keep_all
from eventide.operators.enrich import attach_latest_control
from eventide.operators.event_time import (HOUR, MINUTE, is_behind, is_late, shift, strategy_watermark,
                                           with_prior_max, with_tumbling_window)
from eventide.operators.ordering import ordered_scan, running_count, running_max
from eventide.operators.panes import cumulative_over_firings, periodic_fire_times, window_firings
from eventide.operators.parsing import parse_visit
from eventide.operators.sketches import approx_distinct, join_summaries, summarise, trailing
from eventide.operators.windows import session_aggregate
from eventide.sinks.tables import new_folder, written
from eventide.plans.common import (ARRIVAL_ORDER_SQL, VALID_READINGS_SQL, VALID_VISITS_SQL, distinct_messages_sql,
                                   messages, valid_readings, valid_visits, window_start_sql)

WINDOW = MINUTE
DELAY = MINUTE


def audited_visits(visits: DataFrame, window_us: int = WINDOW, delay_us: int = DELAY,
                   ts: str = "ts") -> DataFrame:
    """Each visit with its window, the watermark before it, and its behind/late flags."""
    out = with_prior_max(visits, ts_col=ts)
    out = out.withColumn("watermark", strategy_watermark("prior_max", delay_us))
    out = with_tumbling_window(out, window_us, ts_col=ts)
    return (out.withColumn("behind", is_behind(ts, "watermark"))
            .withColumn("late", is_late("window_end", "watermark")))


def watermark_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark before each visit: greatest earlier event time - 1 minute - 1 ms."""
    out = with_prior_max(valid_visits(spark, base_dir))
    return out.select("shard", "msg_offset", "ts", "prior_max",
                      strategy_watermark("prior_max", DELAY).alias("watermark"))


def lateness_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per visit: window bounds, prior max, watermark, behind the watermark, dropped as late; kept as a table in ``out_dir``."""
    audit = audited_visits(valid_visits(spark, base_dir)).select(
        "shard", "msg_offset", "ts", "window_start", "window_end", "prior_max", "watermark",
        "behind", "late")
    return written(audit, out_dir or new_folder(spark, "lateness_audit"))


def drop_late_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits whose one-minute window was still open when they arrived."""
    return (audited_visits(valid_visits(spark, base_dir)).filter(~F.col("late"))
            .select("shard", "msg_offset", "user", "ts", "window_start"))


def late_visits_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: visits kept, visits dropped as late, and visits behind the watermark."""
    audited = audited_visits(valid_visits(spark, base_dir))
    return audited.groupBy("window_start").agg(
        F.sum((~F.col("late")).cast("long")).alias("kept"),
        F.sum(F.col("late").cast("long")).alias("dropped"),
        F.sum(F.col("behind").cast("long")).alias("behind"))


def distinct_users_per_window(kept: DataFrame, window_us: int = WINDOW) -> DataFrame:
    """Exact distinct users per window among kept visits (users compared exactly)."""
    return (kept.groupBy("window_start")
            .agg(F.count_distinct("user").alias("users"))
            .withColumn("window_end", shift(F.col("window_start"), window_us))
            .select("window_start", "window_end", "users"))


def distinct_users_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: exact distinct users per event-time minute, late visits dropped.

    Table form of the stream job in ``eventide.streaming.visits``: every
    window, including those still open at the end of input, is reported.
    """
    kept = audited_visits(valid_visits(spark, base_dir)).filter(~F.col("late"))
    return distinct_users_per_window(kept)


def approx_distinct_users_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per minute (HyperLogLog++), same windows and late rule."""
    kept = audited_visits(valid_visits(spark, base_dir)).filter(~F.col("late"))
    return (kept.groupBy("window_start").agg(approx_distinct("user").alias("users_estimate"))
            .withColumn("window_end", shift(F.col("window_start"), WINDOW))
            .select("window_start", "window_end", "users_estimate"))


def visits_with_fallback_time(msgs: DataFrame) -> DataFrame:
    """Event time from the line, or the arrival time when the line does not parse.

    ``user`` is the text before the first ``&`` (the whole line when there is
    none). The wall clock is never used.
    """
    checked = parse_visit(msgs.filter(F.col("line").isNotNull()))
    return (checked.withColumn("user", field(split_keep_all("line", "&"), 0))
            .withColumn("fallback", ~F.col("valid"))
            .withColumn("event_ts", F.when(F.col("valid"), F.col("ts")).otherwise(F.col("arrival_ts"))))


def event_time_parsed_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-null visit message with its event time, falling back to arrival time."""
    return visits_with_fallback_time(messages(spark, base_dir, "visit_lines")).select(
        "shard", "msg_offset", "user", "event_ts", "fallback")


def distinct_users_per_minute_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per minute where unreadable times take the arrival time."""
    v = visits_with_fallback_time(messages(spark, base_dir, "visit_lines"))
    v = v.filter(F.col("user") != "").select("shard", "msg_offset", "arrival_ts", "user", "event_ts")
    kept = audited_visits(v, ts="event_ts").filter(~F.col("late"))
    return distinct_users_per_window(kept)


def occurrence_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each visit, how many earlier visits its user made (the first sighting is 0)."""
    out = ordered_scan(valid_visits(spark, base_dir), [running_count("seen_before", None, inclusive=False)],
                       by=["user"])
    return out.select("shard", "msg_offset", "user", "seen_before")


def user_visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, event-time visit sessions separated by gaps over 30 minutes."""
    return session_aggregate(valid_visits(spark, base_dir), ["user"], "ts", 30 * MINUTE,
                             [F.count(F.lit(1)).alias("visits")]).select(
        "user", "session_start", "session_end", "visits")


def hourly_users_early_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per event-time hour, with cumulative early counts every 10 minutes.

    A user is counted from the first firing that reports any of their visits
    in the window, so each firing's count is the number of users whose first
    reported firing is at or before it.
    """
    interval = 10 * MINUTE
    kept = audited_visits(valid_visits(spark, base_dir), window_us=HOUR).filter(~F.col("late"))
    fired = periodic_fire_times(kept, ["window_start"], interval, first_within=False)
    firings = window_firings(fired, ["window_start"], interval)
    firsts = (fired.groupBy("window_start", "user").agg(F.min("fire_time").alias("fire_time"))
              .groupBy("window_start", "fire_time").agg(F.count(F.lit(1)).alias("users")))
    return cumulative_over_firings(firings, firsts, ["window_start"], value="users")


def broadcast_latest_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit message with the latest control word that arrived at or before it."""
    visits = messages(spark, base_dir, "visit_lines")
    control = messages(spark, base_dir, "control_lines")
    return attach_latest_control(visits, control).select("shard", "msg_offset", "line", "control")


def visits_per_control_setting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly visit counts by the control setting in force when each visit arrived."""
    visits = messages(spark, base_dir, "visit_lines")
    control = messages(spark, base_dir, "control_lines")
    tagged = attach_latest_control(visits, control)
    tagged = with_tumbling_window(tagged, HOUR, ts_col="arrival_ts", start="hour_start", end="_hour_end")
    return tagged.groupBy("hour_start", "control").agg(F.count(F.lit(1)).alias("visits"))


def watermark_min_of_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined watermark of two parallel inputs: the lower of their watermarks.

    Visits and readings are merged in arrival order (visits first on equal
    arrival); each row gets the greatest earlier event time of each input, and
    the combined watermark is null until both inputs have an earlier row.
    """
    cols = ["shard", "msg_offset", "arrival_ts", "ts"]
    v = valid_visits(spark, base_dir).select(*cols).withColumn("source", F.lit("visit")).withColumn(
        "_side", F.lit(0))
    r = valid_readings(spark, base_dir).select(*cols).withColumn("source", F.lit("reading")).withColumn(
        "_side", F.lit(1))
    merged = v.unionByName(r)
    scanned = ordered_scan(merged, [
        running_max("_max_v", F.when(F.col("_side") == 0, F.col("ts")), inclusive=False),
        running_max("_max_r", F.when(F.col("_side") == 1, F.col("ts")), inclusive=False),
    ], order=["arrival_ts", "_side", "shard", "msg_offset"])
    both = F.when(F.col("_max_v").isNotNull() & F.col("_max_r").isNotNull(),
                  F.least("_max_v", "_max_r"))
    return scanned.select("source", "shard", "msg_offset", "ts",
                          shift(both, -DELAY).alias("watermark"))


def minute_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a summary of each minute's users to a table; ``at`` counts minutes since 1970."""
    visits = valid_visits(spark, base_dir).select("user", F.floor(F.unix_micros("ts") / MINUTE).alias("minute"))
    return written(summarise(visits, "minute", "user"), new_folder(spark, "minute-summaries"))


def active_users_by_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each hour with visits, about how many users were active in the hour, day and week that end with it."""
    hours = join_summaries(minute_summaries(spark, base_dir), F.floor(F.col("at") / 60))
    days = trailing(hours, 1, 24)
    spans = {"users_hour": hours, "users_day": days, "users_week": trailing(days, 24, 7)}
    counts = [span.select("at", F.hll_sketch_estimate("summary").alias(name)) for name, span in spans.items()]
    joined = counts[0].join(counts[1], "at").join(counts[2], "at")
    return joined.select(F.timestamp_micros(F.col("at") * HOUR).alias("hour_start"), *spans)


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

_AUDIT_SQL = f"""WITH {VALID_VISITS_SQL},
audit AS (
  SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         {window_start_sql('ts', MINUTE)} AS window_start
  FROM visits),
flags AS (
  SELECT *, window_start + INTERVAL 1 MINUTE AS window_end,
         prior_max - INTERVAL 1 MINUTE - INTERVAL 1 MILLISECOND AS watermark,
         coalesce(prior_max IS NOT NULL AND window_start + INTERVAL 2 MINUTE <= prior_max, false) AS late
  FROM audit)"""

PARSE_VISIT_LINES_SQL = f"""WITH {VALID_VISITS_SQL}
SELECT shard, msg_offset, arrival_ts, "user", ts FROM visits"""

WATERMARK_STRATEGY_SQL = _AUDIT_SQL + """
SELECT shard, msg_offset, ts, prior_max, watermark FROM flags"""

LATENESS_AUDIT_SQL = _AUDIT_SQL + """
SELECT shard, msg_offset, ts, window_start, window_end, prior_max, watermark,
       coalesce(watermark IS NOT NULL AND ts <= watermark, false) AS behind, late
FROM flags"""

DROP_LATE_VISITS_SQL = _AUDIT_SQL + """
SELECT shard, msg_offset, "user", ts, window_start FROM flags WHERE NOT late"""

LATE_VISITS_PER_WINDOW_SQL = _AUDIT_SQL + """
SELECT window_start, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE watermark IS NOT NULL AND ts <= watermark) AS BIGINT) AS behind
FROM flags GROUP BY window_start"""

DISTINCT_USERS_PER_MINUTE_SQL = _AUDIT_SQL + """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, CAST(count(DISTINCT "user") AS BIGINT) AS users
FROM flags WHERE NOT late GROUP BY window_start"""

EVENT_TIME_PARSED_FALLBACK_SQL = f"""WITH {VALID_VISITS_SQL}
SELECT m.shard, m.msg_offset, split_part(m.line, '&', 1) AS "user",
       coalesce(v.ts, m.arrival_ts) AS event_ts, v.ts IS NULL AS fallback
FROM visit_msgs m LEFT JOIN visits v USING (shard, msg_offset)
WHERE m.line IS NOT NULL"""

DISTINCT_USERS_PER_MINUTE_FALLBACK_SQL = f"""WITH {VALID_VISITS_SQL},
fb AS (
  SELECT m.shard, m.msg_offset, m.arrival_ts, split_part(m.line, '&', 1) AS "user",
         coalesce(v.ts, m.arrival_ts) AS event_ts
  FROM visit_msgs m LEFT JOIN visits v USING (shard, msg_offset)
  WHERE m.line IS NOT NULL AND split_part(m.line, '&', 1) <> ''),
w AS (
  SELECT *, max(event_ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         {window_start_sql('event_ts', MINUTE)} AS window_start
  FROM fb)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, CAST(count(DISTINCT "user") AS BIGINT) AS users
FROM w WHERE NOT coalesce(prior_max IS NOT NULL AND window_start + INTERVAL 2 MINUTE <= prior_max, false)
GROUP BY window_start"""

OCCURRENCE_INDEX_SQL = f"""WITH {VALID_VISITS_SQL}
SELECT shard, msg_offset, "user",
       CAST(count(*) OVER (PARTITION BY "user" ORDER BY {ARRIVAL_ORDER_SQL}
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS seen_before
FROM visits"""

USER_VISIT_SESSIONS_SQL = f"""WITH {VALID_VISITS_SQL},
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY "user" ORDER BY ts, shard, msg_offset) AS prev_ts FROM visits),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY "user" ORDER BY ts, shard, msg_offset) AS sid
  FROM g)
SELECT "user", min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, CAST(count(*) AS BIGINT) AS visits
FROM s GROUP BY "user", sid"""

_HOURLY_BASE_SQL = f"""WITH {VALID_VISITS_SQL},
a AS (
  SELECT *, max(ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         {window_start_sql('ts', HOUR)} AS window_start
  FROM visits),
k AS (
  SELECT *, window_start + INTERVAL 1 HOUR AS window_end,
         epoch_us(prior_max) - 60000000 - 1000 AS wm_us
  FROM a WHERE NOT coalesce(prior_max IS NOT NULL AND window_start + INTERVAL 61 MINUTE <= prior_max, false)),
t AS (
  SELECT *, epoch_us(first_value(ts) OVER (PARTITION BY window_start ORDER BY {ARRIVAL_ORDER_SQL})) AS t0_us FROM k),
f AS (
  SELECT *, t0_us - (t0_us % 600000000) + 600000000 AS f_us, epoch_us(window_end) - 1000 AS last_us FROM t),
r AS (
  SELECT *, CASE WHEN wm_us IS NULL THEN f_us
                 ELSE least(last_us, greatest(f_us, wm_us - (((wm_us % 600000000) + 600000000) % 600000000) + 600000000)) END
            AS fire_us
  FROM f),
firings AS (
  SELECT DISTINCT window_start, unnest(list_concat(
      CASE WHEN f_us < last_us THEN range(f_us, last_us, 600000000) ELSE [] END, [last_us])) AS fire_us
  FROM (SELECT window_start, min(f_us) AS f_us, max(last_us) AS last_us FROM f GROUP BY window_start)),
firsts AS (SELECT window_start, "user", min(fire_us) AS fire_us FROM r GROUP BY window_start, "user")
SELECT x.window_start, make_timestamp(x.fire_us) AS fire_time,
       CAST((SELECT count(*) FROM firsts y WHERE y.window_start = x.window_start AND y.fire_us <= x.fire_us) AS BIGINT) AS users
FROM firings x"""

HOURLY_USERS_EARLY_RESULTS_SQL = _HOURLY_BASE_SQL

_CONTROL_SQL = f"""WITH visit_msgs AS ({distinct_messages_sql('visit_lines')}),
control_msgs AS ({distinct_messages_sql('control_lines')}),
tagged AS (
  SELECT v.shard, v.msg_offset, v.line, v.arrival_ts,
         (SELECT c.line FROM control_msgs c
          WHERE c.arrival_ts <= v.arrival_ts
          ORDER BY c.arrival_ts DESC, c.shard DESC, c.msg_offset DESC LIMIT 1) AS control
  FROM visit_msgs v)"""

BROADCAST_LATEST_CONTROL_SQL = _CONTROL_SQL + """
SELECT shard, msg_offset, line, control FROM tagged"""

VISITS_PER_CONTROL_SETTING_SQL = _CONTROL_SQL + f"""
SELECT {window_start_sql('arrival_ts', HOUR)} AS hour_start, control, CAST(count(*) AS BIGINT) AS visits
FROM tagged GROUP BY ALL"""

WATERMARK_MIN_OF_INPUTS_SQL = f"""WITH {VALID_VISITS_SQL}, {VALID_READINGS_SQL},
m AS (
  SELECT 'visit' AS source, 0 AS side, shard, msg_offset, arrival_ts, ts FROM visits
  UNION ALL
  SELECT 'reading', 1, shard, msg_offset, arrival_ts, ts FROM readings),
s AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER w AS max_v, max(CASE WHEN side = 1 THEN ts END) OVER w AS max_r
  FROM m WINDOW w AS (ORDER BY arrival_ts, side, shard, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, shard, msg_offset, ts,
       CASE WHEN max_v IS NOT NULL AND max_r IS NOT NULL THEN least(max_v, max_r) - INTERVAL 1 MINUTE END AS watermark
FROM s"""
