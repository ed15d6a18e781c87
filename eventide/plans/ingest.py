"""Ingestion jobs: typed tables, quarantines and a quality summary per landing table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parsing import ENVELOPE, PARSERS, TYPED_COLUMNS, typed
from eventide.plans.common import (VALID_AMOUNTS_SQL, VALID_ITEMS_SQL, VALID_LOGINS_SQL, VALID_READINGS_SQL,
                                   VALID_VISITS_SQL, parsed)
from eventide.sinks.tables import new_folder, written
from eventide.sources.landing import read_landing


def ingest_table(spark: SparkSession, base_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct messages of ``table`` to ``out_dir`` in one pass and return the valid records.

    ``valid=true`` holds typed records and ``valid=false``, the quarantine, the lines that do not parse.
    """
    checked = parsed(spark, base_dir, table)
    columns = [*ENVELOPE, *TYPED_COLUMNS[table], F.when(~F.col("valid"), F.col("line")).alias("line"), "valid"]
    return typed(written(checked.select(*columns), out_dir or new_folder(spark, table), ["valid"]), table)


def parse_visit_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed visits ``(user, ts)``; lines that do not parse go to the quarantine."""
    return ingest_table(spark, base_dir, "visit_lines", out_dir)


def parse_reading_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings ``(ts_ms, key, value, ts)``."""
    return ingest_table(spark, base_dir, "reading_lines", out_dir)


def parse_item_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed item sightings ``(user, item)``."""
    return ingest_table(spark, base_dir, "item_lines", out_dir)


def parse_device_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed logins ``(day, user, device)`` from the nested ``day&user||device`` format."""
    return ingest_table(spark, base_dir, "device_lines", out_dir)


def parse_amount_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed amounts ``(day, user, amount)`` from the nested ``day&user||amount`` format."""
    return ingest_table(spark, base_dir, "amount_lines", out_dir)


def _quality(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One row of counts for one landing table, from a single scan.

    Replays are identical rows, so the per-message pass keeps one of them and
    counts the copies; the parser then runs once per distinct message.
    """
    raw = read_landing(spark, base_dir, table)
    per_message = raw.groupBy("shard", "msg_offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("line").alias("line"),
        F.max("arrival_ts").alias("arrival_ts"))
    checked = PARSERS[table](per_message)
    return checked.agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("line").isNull().cast("long")).alias("null_lines"),
        F.sum(F.col("valid").cast("long")).alias("valid"),
    ).select(F.lit(table).alias("source"), "rows", "messages",
             (F.col("rows") - F.col("messages")).alias("replays"), "null_lines",
             F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
             (F.col("messages") - F.coalesce("valid", F.lit(0))).cast("long").alias("quarantined"))


def ingest_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing table: rows, replays, distinct messages, null lines, valid and quarantined."""
    frames = [_quality(spark, base_dir, t) for t in TYPED_COLUMNS]
    return reduce(DataFrame.unionByName, frames).select(
        "source", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "messages", "replays",
        "null_lines", "valid", "quarantined")


# -- the same job in SQL (DuckDB), used to check it ------------------------------

def _quality_sql(table: str, valid_cte: str, valid_name: str) -> str:
    return f"""SELECT '{table}' AS source, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT shard, msg_offset FROM {table})) AS BIGINT) AS messages,
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT shard, msg_offset FROM {table}))
            AS BIGINT) AS replays,
       CAST((SELECT count(*) FROM (SELECT DISTINCT shard, msg_offset FROM {table} WHERE line IS NULL)) AS BIGINT)
         AS null_lines,
       CAST((WITH {valid_cte} SELECT count(*) FROM {valid_name}) AS BIGINT) AS valid,
       CAST((SELECT count(*) FROM (SELECT DISTINCT shard, msg_offset FROM {table}))
            - (WITH {valid_cte} SELECT count(*) FROM {valid_name}) AS BIGINT) AS quarantined"""


INGEST_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _quality_sql("visit_lines", VALID_VISITS_SQL, "visits"),
    _quality_sql("reading_lines", VALID_READINGS_SQL, "readings"),
    _quality_sql("item_lines", VALID_ITEMS_SQL, "items"),
    _quality_sql("device_lines", VALID_LOGINS_SQL, "logins"),
    _quality_sql("amount_lines", VALID_AMOUNTS_SQL, "amounts"),
])

INGEST_TOPIC_MESSAGES_SQL = """
SELECT shard, msg_offset, timezone('UTC', max(arrival_ts)) AS arrival_ts, max(line) AS value
FROM visit_lines GROUP BY shard, msg_offset"""
