"""Typed records from raw landing lines, with a quarantine for lines that do not parse.

Each ``parse_*`` function takes distinct messages (one row per
``(shard, msg_offset)``) and returns the same rows with typed columns and a
``valid`` flag. ``typed`` picks the valid records and ``quarantine`` the rest, so
both together always equal the input messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parse import (millis_to_timestamp, strict_date, strict_int, strict_long,
                                      strict_utc_datetime)
from eventide.functions.text import field, split_keep_all

ENVELOPE = ["shard", "msg_offset", "arrival_ts"]


def _nonempty(c):
    return c.isNotNull() & (c != "")


def parse_visit(df: DataFrame) -> DataFrame:
    """``user&yyyy-MM-dd HH:mm:ss``: a user handle and the visit's UTC event time.

    The user keeps case, spaces and Unicode; the time must be exact, with
    nothing around it. Fields after the second are ignored.
    """
    parts = split_keep_all("line", "&")
    user = field(parts, 0)
    ts = strict_utc_datetime(field(parts, 1))
    return (df.withColumn("user", user).withColumn("ts", ts)
            .withColumn("valid", F.coalesce(_nonempty(F.col("user")) & F.col("ts").isNotNull(),
                                            F.lit(False))))


def parse_reading(df: DataFrame) -> DataFrame:
    """``ts_ms,key,value``: epoch-millisecond event time, a sensor key, a 32-bit reading."""
    parts = split_keep_all("line", ",")
    return (df.withColumn("ts_ms", strict_long(field(parts, 0)))
            .withColumn("key", field(parts, 1))
            .withColumn("value", strict_int(field(parts, 2)))
            .withColumn("ts", millis_to_timestamp(F.col("ts_ms")))
            .withColumn("valid", F.coalesce(F.col("ts_ms").isNotNull() & _nonempty(F.col("key"))
                                            & F.col("value").isNotNull(), F.lit(False))))


def parse_item(df: DataFrame) -> DataFrame:
    """``user&item``: both non-empty, kept exactly as sent."""
    parts = split_keep_all("line", "&")
    return (df.withColumn("user", field(parts, 0)).withColumn("item", field(parts, 1))
            .withColumn("valid", F.coalesce(_nonempty(F.col("user")) & _nonempty(F.col("item")),
                                            F.lit(False))))


def _day_user_rest(df: DataFrame, rest: str):
    parts = split_keep_all("line", "&")
    inner = split_keep_all(field(parts, 1), "||")
    return (df.withColumn("day", strict_date(field(parts, 0)))
            .withColumn("user", field(inner, 0))
            .withColumn(rest, field(inner, 1)))


def parse_device(df: DataFrame) -> DataFrame:
    """``yyyy-MM-dd&user||device``: a login day, the user and the device."""
    out = _day_user_rest(df, "device")
    return out.withColumn("valid", F.coalesce(
        F.col("day").isNotNull() & _nonempty(F.col("user")) & _nonempty(F.col("device")),
        F.lit(False)))


def parse_amount(df: DataFrame) -> DataFrame:
    """``yyyy-MM-dd&user||amount``: the day, the user and a signed 32-bit amount."""
    out = _day_user_rest(df, "amount_text")
    out = out.withColumn("amount", strict_int(F.col("amount_text"))).drop("amount_text")
    return out.withColumn("valid", F.coalesce(
        F.col("day").isNotNull() & _nonempty(F.col("user")) & F.col("amount").isNotNull(),
        F.lit(False)))


PARSERS = {
    "visit_lines": parse_visit,
    "reading_lines": parse_reading,
    "item_lines": parse_item,
    "device_lines": parse_device,
    "amount_lines": parse_amount,
}

TYPED_COLUMNS = {
    "visit_lines": ["user", "ts"],
    "reading_lines": ["ts_ms", "key", "value", "ts"],
    "item_lines": ["user", "item"],
    "device_lines": ["day", "user", "device"],
    "amount_lines": ["day", "user", "amount"],
}


def typed(parsed: DataFrame, table: str) -> DataFrame:
    """The valid rows of a parsed table, with the envelope and typed columns only."""
    return parsed.filter(F.col("valid")).select(*ENVELOPE, *TYPED_COLUMNS[table])


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rows that failed to parse, with the raw line kept for inspection."""
    return parsed.filter(~F.col("valid")).select(*ENVELOPE, "line")
