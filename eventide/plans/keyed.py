"""Keyed-state jobs over items, logins and amounts (rolling results per record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.event_time import HOUR, MINUTE
from eventide.operators.ordering import ordered_scan, running_count
from eventide.operators.rankings import slide_counts, top_of_windows
from eventide.operators.running import running_distinct_count, running_distinct_list, running_total
from eventide.operators.sketches import approx_distinct
from eventide.operators.takings import step_totals, totals_so_far
from eventide.plans.common import (ARRIVAL_ORDER_SQL, VALID_AMOUNTS_SQL, VALID_ITEMS_SQL, VALID_LOGINS_SQL,
                                   distinct_messages_sql, valid_amounts, valid_items, valid_logins)


def user_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct items so far, in first-seen order, after every item record."""
    out = running_distinct_list(valid_items(spark, base_dir), ["user"], "item")
    return out.select("shard", "msg_offset", "user", "items")


def running_reduce_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each item reduced (added) record by record."""
    out = ordered_scan(valid_items(spark, base_dir), [running_count("count")], by=["item"])
    return out.select("shard", "msg_offset", "item", "count")


def daily_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, distinct users so far and the current user's visits that day, per login."""
    out = running_distinct_count(valid_logins(spark, base_dir), ["day"], "user")
    return out.select("shard", "msg_offset", "day", "user", "users", "visits")


def daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: logins, distinct users and distinct devices (the final upsert table)."""
    return valid_logins(spark, base_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("user").alias("users"),
        F.count_distinct("device").alias("devices"))


def approx_daily_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users and devices per day, with bounded error."""
    return valid_logins(spark, base_dir).groupBy("day").agg(
        approx_distinct("user").alias("users_estimate"),
        approx_distinct("device").alias("devices_estimate"))


def daily_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the 64-bit running total of amounts after every record."""
    out = running_total(valid_amounts(spark, base_dir), ["day"], "amount")
    return out.select("shard", "msg_offset", "day", "amount", "total")


def running_sum_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of amounts per (day, user), the pair compared field by field."""
    out = running_total(valid_amounts(spark, base_dir), ["day", "user"], "amount")
    return out.select("shard", "msg_offset", "day", "user", "amount", "total")


def running_sum_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of ``amount`` per ``user`` across all days."""
    out = running_total(valid_amounts(spark, base_dir), ["user"], "amount")
    return out.select("shard", "msg_offset", "user", "amount", "total")


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: number of valid amount records and their 64-bit total."""
    return valid_amounts(spark, base_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("long")).alias("total"))


def user_item_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: distinct items in first-seen order and their number.

    Each item's first sighting is found with a plain aggregate; then one
    sort per user orders them. A user's list is one row of output, so its
    size is that of the result itself.
    """
    firsts = valid_items(spark, base_dir).groupBy("user", "item").agg(
        F.min(F.struct("arrival_ts", "shard", "msg_offset")).alias("_first"))
    lists = firsts.groupBy("user").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("o"), F.col("item").alias("v"))))
        .alias("_pairs"))
    return lists.select("user", F.transform("_pairs", lambda x: x["v"]).alias("items")).withColumn(
        "item_count", F.size("items"))


def trending_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items of each hour that starts at a multiple of five minutes."""
    return top_of_windows(slide_counts(valid_items(spark, base_dir), "item", 5 * MINUTE), "item", HOUR, 5 * MINUTE, top=3)


def revenue_so_far_today(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's payments so far at every ten-minute mark, beside the total of the day before at the same time."""
    return totals_so_far(step_totals(valid_amounts(spark, base_dir), F.lit(True)))


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

PARSE_ITEM_LINES_SQL = f"""WITH {VALID_ITEMS_SQL} SELECT shard, msg_offset, arrival_ts, "user", item FROM items"""

PARSE_DEVICE_LINES_SQL = f"""WITH {VALID_LOGINS_SQL}
SELECT shard, msg_offset, arrival_ts, day, "user", device FROM logins"""

PARSE_AMOUNT_LINES_SQL = f"""WITH {VALID_AMOUNTS_SQL}
SELECT shard, msg_offset, arrival_ts, day, "user", amount FROM amounts"""

USER_DISTINCT_ITEMS_SQL = f"""WITH {VALID_ITEMS_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY "user", item ORDER BY {ARRIVAL_ORDER_SQL}) = 1 AS is_first FROM items)
SELECT shard, msg_offset, "user",
       list(item ORDER BY arrival_ts, shard, msg_offset) FILTER (WHERE is_first)
         OVER (PARTITION BY "user" ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS items
FROM f"""

RUNNING_REDUCE_SQL = f"""WITH {VALID_ITEMS_SQL}
SELECT shard, msg_offset, item,
       CAST(count(*) OVER (PARTITION BY item ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM items"""

DAILY_DISTINCT_USERS_SQL = f"""WITH {VALID_LOGINS_SQL},
v AS (SELECT *, row_number() OVER (PARTITION BY day, "user" ORDER BY {ARRIVAL_ORDER_SQL}) AS visits FROM logins)
SELECT shard, msg_offset, day, "user",
       CAST(sum(CASE WHEN visits = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY day ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS users,
       CAST(visits AS BIGINT) AS visits
FROM v"""

DAILY_USERS_UPSERT_SQL = f"""WITH {VALID_LOGINS_SQL}
SELECT day, CAST(count(*) AS BIGINT) AS logins, CAST(count(DISTINCT "user") AS BIGINT) AS users,
       CAST(count(DISTINCT device) AS BIGINT) AS devices
FROM logins GROUP BY day"""

DAILY_RUNNING_TOTAL_SQL = f"""WITH {VALID_AMOUNTS_SQL}
SELECT shard, msg_offset, day, amount,
       CAST(sum(amount) OVER (PARTITION BY day ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM amounts"""

RUNNING_SUM_COMPOSITE_KEY_SQL = f"""WITH {VALID_AMOUNTS_SQL}
SELECT shard, msg_offset, day, "user", amount,
       CAST(sum(amount) OVER (PARTITION BY day, "user" ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total
FROM amounts"""

RUNNING_SUM_BY_FIELD_SQL = f"""WITH {VALID_AMOUNTS_SQL}
SELECT shard, msg_offset, "user", amount,
       CAST(sum(amount) OVER (PARTITION BY "user" ORDER BY {ARRIVAL_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total
FROM amounts"""

DAILY_TOTALS_UPSERT_SQL = f"""WITH {VALID_AMOUNTS_SQL}
SELECT day, CAST(count(*) AS BIGINT) AS records, CAST(sum(amount) AS BIGINT) AS total FROM amounts GROUP BY day"""

USER_ITEM_LISTS_UPSERT_SQL = f"""WITH {VALID_ITEMS_SQL},
firsts AS (SELECT "user", item, min((arrival_ts, shard, msg_offset)) AS o FROM items GROUP BY ALL)
SELECT "user", list(item ORDER BY o) AS items, CAST(count(*) AS INTEGER) AS item_count FROM firsts GROUP BY "user"
"""

TRENDING_ITEMS_SQL = f"""WITH {VALID_ITEMS_SQL},
w AS (SELECT time_bucket(INTERVAL 5 MINUTES, arrival_ts) - to_minutes(5 * k) AS window_start, item, count(*) AS views
      FROM items, range(12) r(k) GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item) AS place FROM w)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(place AS INTEGER) AS place, item, CAST(views AS BIGINT) AS views
FROM p WHERE place <= 3"""

REVENUE_SO_FAR_TODAY_SQL = f"""WITH {VALID_AMOUNTS_SQL},
days AS (SELECT DISTINCT CAST(arrival_ts AS DATE) AS day FROM amounts),
marks AS (SELECT day, CAST(day AS TIMESTAMP) + to_minutes(10 * k) AS as_of FROM days, range(1, 145) r(k)),
t AS (SELECT m.day, as_of, count(amount) AS payments, coalesce(sum(amount), 0) AS amount_total
      FROM marks m LEFT JOIN amounts a ON CAST(a.arrival_ts AS DATE) = m.day AND a.arrival_ts < as_of GROUP BY ALL)
SELECT t.day, t.as_of, CAST(t.payments AS BIGINT) AS payments, CAST(t.amount_total AS BIGINT) AS amount_total,
       CAST(b.amount_total AS BIGINT) AS day_before_total
FROM t LEFT JOIN t b ON b.as_of = t.as_of - INTERVAL 24 HOURS"""

AMOUNT_EXPORT_PACKAGES_SQL = f"""WITH {VALID_AMOUNTS_SQL}, m AS ({distinct_messages_sql('amount_lines')})
SELECT shard, date_trunc('hour', m.arrival_ts) AS hour_start, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(amount) AS BIGINT) AS records, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_total
FROM m LEFT JOIN amounts USING (shard, msg_offset) GROUP BY ALL"""
