"""Jobs that bring several feeds together: users' days and control settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import ARRIVAL_ORDER
from eventide.operators.enrich import attach_latest_control
from eventide.operators.ordering import ordered_scan, running_last
from eventide.plans.common import (VALID_AMOUNTS_SQL, VALID_ITEMS_SQL, VALID_LOGINS_SQL, VALID_VISITS_SQL, distinct_messages_sql, messages,
                                   valid_amounts, valid_items, valid_logins, valid_visits)


def _utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each day and user with visits, logins, distinct devices and the total of amounts.

    Each feed is summed up by itself; the sums are then added, so a busy user moves few rows.
    """
    devices = valid_logins(spark, base_dir).groupBy("day", "user", "device").agg(F.count(F.lit(1)).alias("n"))
    feeds = [
        valid_visits(spark, base_dir).groupBy(_utc_day("ts").alias("day"), "user").agg(F.count(F.lit(1)).alias("visits")),
        devices.groupBy("day", "user").agg(F.sum("n").alias("logins"), F.count(F.lit(1)).alias("devices")),
        valid_amounts(spark, base_dir).groupBy("day", "user").agg(F.sum(F.col("amount").cast("long")).alias("amount_total")),
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return both.groupBy("day", "user").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("visits", "logins", "devices", "amount_total")])


def control_setting_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each control message with the time it was in force and the visits that arrived meanwhile."""
    control = messages(spark, base_dir, "control_lines")
    # Backwards in arrival order, the control message before this one is the one that replaced it.
    back = [f"_back_{c}" for c in ARRIVAL_ORDER]
    reversed_ = control.select("*", *[(-(F.unix_micros(c) if c == "arrival_ts" else F.col(c))).alias(b) for c, b in zip(ARRIVAL_ORDER, back)])
    settings = ordered_scan(reversed_, [running_last("valid_to", "arrival_ts", inclusive=False)], order=back)
    served = attach_latest_control(messages(spark, base_dir, "visit_lines").select("arrival_ts", "shard", "msg_offset"),
                                   control.withColumn("setting", F.struct("shard", "msg_offset")), value="setting")
    visits = served.where("control IS NOT NULL").groupBy("control.shard", "control.msg_offset").agg(F.count(F.lit(1)).alias("visits"))
    return settings.join(visits, ["shard", "msg_offset"], "left").select(
        "shard", "msg_offset", F.col("line").alias("control"), F.col("arrival_ts").alias("valid_from"), "valid_to",
        (F.unix_micros("valid_to") - F.unix_micros("arrival_ts")).alias("duration_us"), F.coalesce("visits", F.lit(0)).cast("long").alias("visits"))


def item_revenue_attribution(spark: SparkSession, base_dir: str, within: str = "24 hours") -> DataFrame:
    """Payments and their total for the item that the paying user looked at last, if that was ``within`` this time before.

    Other payments are credited to the null item. Views and payments are merged and scanned once in arrival order, so a user
    with many of both is split over tasks and no pairs are formed.
    """
    seen = valid_items(spark, base_dir).select("arrival_ts", "shard", "msg_offset", "user", F.struct("item", F.col("arrival_ts").alias("at")).alias("view"))
    payments = valid_amounts(spark, base_dir).select("arrival_ts", "shard", "msg_offset", "user", "amount")
    credited = attach_latest_control(payments, seen, value="view", out="view", by=["user"])
    recent = F.col("view.at") >= F.col("arrival_ts") - F.expr(f"INTERVAL {within}")
    return credited.groupBy(F.when(recent, F.col("view.item")).alias("item")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast("long")).alias("amount_total"))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many came back so many days later, and their share.

    Visits are reduced to one row for each user and day before anything is ordered by user.
    """
    days = valid_visits(spark, base_dir).select("user", _utc_day("ts").alias("day")).distinct()
    firsts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    users = firsts.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    # everybody is there on the first day, so it has the most users
    return users.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("first_day")))


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

DAILY_USER_ACTIVITY_SQL = f"""WITH {VALID_VISITS_SQL}, {VALID_LOGINS_SQL}, {VALID_AMOUNTS_SQL},
v AS (SELECT CAST(ts AS DATE) AS day, "user", count(*) AS visits FROM visits GROUP BY ALL),
l AS (SELECT day, "user", count(*) AS logins, count(DISTINCT device) AS devices FROM logins GROUP BY ALL),
a AS (SELECT day, "user", sum(amount) AS amount_total FROM amounts GROUP BY ALL)
SELECT day, "user", CAST(coalesce(visits, 0) AS BIGINT) AS visits, CAST(coalesce(logins, 0) AS BIGINT) AS logins,
       CAST(coalesce(devices, 0) AS BIGINT) AS devices, CAST(coalesce(amount_total, 0) AS BIGINT) AS amount_total
FROM v FULL JOIN l USING (day, "user") FULL JOIN a USING (day, "user")"""

CONTROL_SETTING_DURATIONS_SQL = f"""WITH visit_msgs AS ({distinct_messages_sql('visit_lines')}),
control_msgs AS ({distinct_messages_sql('control_lines')}),
c AS (SELECT *, lead(arrival_ts) OVER (ORDER BY arrival_ts, shard, msg_offset) AS valid_to FROM control_msgs)
SELECT shard, msg_offset, line AS control, arrival_ts AS valid_from, valid_to,
       CAST(epoch_us(valid_to) - epoch_us(arrival_ts) AS BIGINT) AS duration_us,
       CAST((SELECT count(*) FROM visit_msgs v WHERE v.arrival_ts >= c.arrival_ts AND (valid_to IS NULL OR v.arrival_ts < valid_to)) AS BIGINT) AS visits
FROM c"""

ITEM_REVENUE_ATTRIBUTION_SQL = f"""WITH {VALID_ITEMS_SQL}, {VALID_AMOUNTS_SQL},
c AS (SELECT amount, item, row_number() OVER (PARTITION BY a.shard, a.msg_offset ORDER BY i.arrival_ts DESC, i.shard DESC, i.msg_offset DESC) AS n
      FROM amounts a LEFT JOIN items i ON i."user" = a."user" AND i.arrival_ts BETWEEN a.arrival_ts - INTERVAL 24 HOURS AND a.arrival_ts)
SELECT item, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS BIGINT) AS amount_total FROM c WHERE n = 1 GROUP BY item"""

VISITOR_RETENTION_SQL = f"""WITH {VALID_VISITS_SQL},
f AS (SELECT "user", CAST(min(ts) AS DATE) AS first_day FROM visits GROUP BY "user"),
n AS (SELECT first_day, count(*) AS total FROM f GROUP BY first_day)
SELECT first_day, CAST(CAST(ts AS DATE) - first_day AS INTEGER) AS days_later, CAST(count(DISTINCT "user") AS BIGINT) AS users,
       count(DISTINCT "user") / any_value(total) AS share
FROM visits JOIN f USING ("user") JOIN n USING (first_day) GROUP BY ALL"""
