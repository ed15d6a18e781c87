"""Sink jobs: buffered groups per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.common import distinct_messages_sql, messages
from eventide.sinks.buffered import full_groups


def sink_buffered_groups(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Reading messages (null lines included) released per shard in full groups of ``n``."""
    out = full_groups(messages(spark, base_dir, "reading_lines"), n)
    return out.select("shard", "msg_offset", "group_index", "line")


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

SINK_BUFFERED_GROUPS_SQL = f"""WITH m AS ({distinct_messages_sql('reading_lines')}),
r AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY msg_offset) - 1 AS i,
             count(*) OVER (PARTITION BY shard) AS n FROM m)
SELECT shard, msg_offset, CAST(i // 10 AS BIGINT) AS group_index, line FROM r WHERE i // 10 < n // 10"""
