"""Shared inputs of the named jobs: distinct messages and valid typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.parsing import PARSERS, typed
from eventide.sources.landing import distinct_messages, read_landing


def messages(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Distinct messages of a landing table (replays removed)."""
    return distinct_messages(read_landing(spark, base_dir, table))


def parsed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Distinct messages with typed columns and a ``valid`` flag."""
    return PARSERS[table](messages(spark, base_dir, table))


def valid(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Valid typed records: envelope columns plus the table's typed fields."""
    return typed(parsed(spark, base_dir, table), table)


def valid_visits(spark, base_dir):
    return valid(spark, base_dir, "visit_lines")


def valid_readings(spark, base_dir):
    return valid(spark, base_dir, "reading_lines")


def valid_items(spark, base_dir):
    return valid(spark, base_dir, "item_lines")


def valid_logins(spark, base_dir):
    return valid(spark, base_dir, "device_lines")


def valid_amounts(spark, base_dir):
    return valid(spark, base_dir, "amount_lines")


# -- SQL (DuckDB) statements of the same inputs, used to check the jobs ---------
# Each fragment is a list of common table expressions over the landing tables
# registered as views under their own names. Times are naive UTC timestamps.

def distinct_messages_sql(table: str) -> str:
    return (f"SELECT shard, msg_offset, timezone('UTC', max(arrival_ts)) AS arrival_ts, max(line) AS line "
            f"FROM {table} GROUP BY shard, msg_offset")


VALID_VISITS_SQL = f"""
visit_msgs AS ({distinct_messages_sql('visit_lines')}),
visits AS (
  SELECT shard, msg_offset, arrival_ts, split_part(line, '&', 1) AS "user",
         CAST(try_strptime(split_part(line, '&', 2), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM visit_msgs
  WHERE line IS NOT NULL AND len(string_split(line, '&')) >= 2 AND split_part(line, '&', 1) <> ''
    AND regexp_full_match(split_part(line, '&', 2), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(split_part(line, '&', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

VALID_READINGS_SQL = f"""
reading_msgs AS ({distinct_messages_sql('reading_lines')}),
readings AS (
  SELECT shard, msg_offset, arrival_ts, CAST(split_part(line, ',', 1) AS BIGINT) AS ts_ms,
         split_part(line, ',', 2) AS key, CAST(split_part(line, ',', 3) AS INTEGER) AS value,
         epoch_ms(CAST(split_part(line, ',', 1) AS BIGINT)) AS ts
  FROM reading_msgs
  WHERE line IS NOT NULL AND len(string_split(line, ',')) >= 3
    AND regexp_full_match(split_part(line, ',', 1), '-?[0-9]+')
    AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL
    AND split_part(line, ',', 2) <> ''
    AND regexp_full_match(split_part(line, ',', 3), '-?[0-9]+')
    AND TRY_CAST(split_part(line, ',', 3) AS INTEGER) IS NOT NULL)"""

VALID_ITEMS_SQL = f"""
item_msgs AS ({distinct_messages_sql('item_lines')}),
items AS (
  SELECT shard, msg_offset, arrival_ts, split_part(line, '&', 1) AS "user", split_part(line, '&', 2) AS item
  FROM item_msgs
  WHERE len(string_split(line, '&')) >= 2 AND split_part(line, '&', 1) <> '' AND split_part(line, '&', 2) <> '')"""


def _day_user_rest_sql(table: str, name: str, column: str, rest: str, rest_check: str) -> str:
    return f"""
{name}_msgs AS ({distinct_messages_sql(table)}),
{name}_split AS (
  SELECT shard, msg_offset, arrival_ts, split_part(line, '&', 1) AS day_text,
         split_part(split_part(line, '&', 2), '||', 1) AS "user",
         split_part(split_part(line, '&', 2), '||', 2) AS rest_text
  FROM {name}_msgs WHERE line IS NOT NULL),
{name} AS (
  SELECT shard, msg_offset, arrival_ts, CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) AS day, "user",
         {rest} AS {column}
  FROM {name}_split
  WHERE regexp_full_match(day_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(day_text, '%Y-%m-%d') IS NOT NULL AND "user" <> '' AND {rest_check})"""


VALID_LOGINS_SQL = _day_user_rest_sql("device_lines", "logins", "device", "rest_text", "rest_text <> ''")
VALID_AMOUNTS_SQL = _day_user_rest_sql(
    "amount_lines", "amounts", "amount", "CAST(rest_text AS INTEGER)",
    "regexp_full_match(rest_text, '-?[0-9]+') AND TRY_CAST(rest_text AS INTEGER) IS NOT NULL")

ARRIVAL_ORDER_SQL = "arrival_ts, shard, msg_offset"


def window_start_sql(ts: str, size_us: int) -> str:
    """Epoch-aligned window start, flooring for times before 1970."""
    return (f"make_timestamp(epoch_us({ts}) - ((epoch_us({ts}) % {size_us}) + {size_us}) % {size_us})")
