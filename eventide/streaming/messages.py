"""The message log: where a stream's messages land, each exactly once.

Topics replay messages after a restart, at any distance from the first copy. Every micro-batch
therefore writes only messages that no earlier batch brought. The log is partitioned by shard and
block of offsets, so a batch looks for earlier copies only in the blocks that it touches itself.
A batch that runs again overwrites its own part of the log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.state import VersionedTable, list_versions

OFFSETS_PER_BLOCK = 1_000_000
STORED_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("block", T.LongType()), T.StructField("batch", T.LongType())])
LATEST_SCHEMA = T.StructType([T.StructField("arrival_us", T.LongType())])


class OutOfOrder(ValueError):
    """A micro-batch holds messages older than those already processed."""


@dataclass(frozen=True)
class MessageLog:
    folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages so far."""
        return self._stored(spark).select(*LANDING_SCHEMA.fieldNames())

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not list_versions(spark, f"{self.folder}/messages", "batch="):
            return spark.createDataFrame([], STORED_SCHEMA)
        return spark.read.schema(STORED_SCHEMA).parquet(f"{self.folder}/messages")

    def add(self, batch: DataFrame, batch_id: int, in_order: bool = False) -> DataFrame:
        """Store the new messages of a micro-batch and return them.

        With ``in_order``, a batch that holds messages older than an earlier batch's latest raises
        ``OutOfOrder``: jobs that depend on arrival order would give wrong results.
        """
        spark = batch.sparkSession
        block = F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK).cast("long")
        # dealt once, for finding copies both within the batch and in earlier ones
        found = (batch.select(*LANDING_SCHEMA.fieldNames(), block.alias("block"))
                 .repartition("shard", "block", "msg_offset").distinct())
        touched = batch.groupBy("shard").agg(F.min(block).alias("first"), F.max(block).alias("last")).collect()
        if touched:
            in_touched = reduce(lambda a, b: a | b, [(F.col("shard") == r.shard) & F.col("block").between(r.first, r.last) for r in touched])
            earlier = self._stored(spark).where((F.col("batch") < batch_id) & in_touched).select("shard", "block", "msg_offset")
            found = found.join(earlier, ["shard", "block", "msg_offset"], "left_anti")
        path = f"{self.folder}/messages/batch={batch_id}"
        found.write.mode("overwrite").partitionBy("shard", "block").parquet(path)
        new = spark.read.schema(T.StructType(STORED_SCHEMA.fields[:-1])).parquet(path).select(*LANDING_SCHEMA.fieldNames())
        if in_order:
            self._check_order(new, batch_id)
        return new

    def _check_order(self, new: DataFrame, batch_id: int) -> None:
        latest = VersionedTable(new.sparkSession, f"{self.folder}/latest")
        before = latest.read_before(batch_id, LATEST_SCHEMA).agg(F.max("arrival_us")).first()[0]
        first, last = new.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        if before is not None and first is not None and first < before:
            raise OutOfOrder(f"micro-batch {batch_id} holds messages that arrived before those of earlier batches")
        latest.write(batch_id, new.sparkSession.createDataFrame([(max((t for t in (before, last) if t is not None), default=None),)], LATEST_SCHEMA))


def start_on_new_messages(stream: DataFrame, job: Callable[[DataFrame, int], None], log: MessageLog, checkpoint: str,
                          in_order: bool = True, available_now: bool = True):
    """Run ``job`` on every micro-batch of ``stream``, replayed messages left out."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: job(log.add(batch, batch_id, in_order), batch_id))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
