"""Landing tables: raw message lines as they arrive from a topic or a socket.

Every landing table has the same envelope: the source partition (``shard``),
the message's position in it (``msg_offset``), the processing time
(``arrival_ts``) and the raw ``line``. A message may land more than once after
a replay; the copies are identical, so ``(shard, msg_offset)`` names a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LANDING_TABLES = ("visit_lines", "reading_lines", "item_lines", "device_lines",
                  "amount_lines", "text_lines", "control_lines", "relay_lines")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landing table with its declared schema (no inference)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(base_dir, table))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: replays are identical copies, so keep one of them.

    The copies agree in every column, so distinct rows are distinct messages. Unlike a
    maximum of each column this needs no sorting, and partial aggregation drops copies before the shuffle.
    """
    return df.distinct()
