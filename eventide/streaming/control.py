"""The latest control word on live visits, with both arriving as streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.enrich import attach_latest_control
from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.messages import MessageLog
from eventide.streaming.state import VersionedTable, read_outputs, write_batch_output


@dataclass(frozen=True)
class LatestControl:
    """Tags each visit message once with the control word in force when it arrived.

    A visit waits until a later control message has been read, so one that is read late still
    applies to the visits after it. Control messages have to come in order of arrival; visits may come in any.
    """

    out_dir: str
    RESULT = T.StructType().add("shard", "integer").add("msg_offset", "long").add("line", "string").add("control", "string")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._controls.add(batch.where("feed = 'control'"), batch_id, in_order=True)
        visits = MessageLog(f"{self.out_dir}/visits").add(batch.where("feed = 'visit'"), batch_id)
        waiting = VersionedTable(spark, f"{self.out_dir}/waiting")
        known_us = self._controls.read(spark).agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        pending = waiting.read_before(batch_id, LANDING_SCHEMA).unionByName(visits)
        settled = F.coalesce(F.unix_micros("arrival_ts") < F.lit(known_us).cast("long"), F.lit(False))
        write_batch_output(self._tagged(pending.where(settled)), f"{self.out_dir}/results", batch_id)
        waiting.write(batch_id, pending.where(~settled))

    @property
    def _controls(self) -> MessageLog:
        return MessageLog(f"{self.out_dir}/controls")

    def _tagged(self, visits: DataFrame) -> DataFrame:
        tagged = attach_latest_control(visits, self._controls.read(visits.sparkSession).select("*", F.struct("line").alias("setting")), value="setting")
        return tagged.select("shard", "msg_offset", "line", F.col("control.line").alias("control"))

    def results(self, spark: SparkSession) -> DataFrame:
        """Visits whose control word is settled."""
        return read_outputs(spark, f"{self.out_dir}/results", self.RESULT)

    def waiting(self, spark: SparkSession) -> DataFrame:
        """The other visits with the word known by now, which is final once no more control messages can come."""
        return self._tagged(VersionedTable(spark, f"{self.out_dir}/waiting").latest(LANDING_SCHEMA))


def start_latest_control(visits: DataFrame, controls: DataFrame, job: LatestControl, checkpoint: str, available_now: bool = True):
    """Run ``job`` on two landing streams as one query."""
    both = visits.withColumn("feed", F.lit("visit")).unionByName(controls.withColumn("feed", F.lit("control")))
    writer = both.writeStream.foreachBatch(job.__call__).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
