"""Hands a feed on in hourly packages, each published whole or not at all."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.event_time import HOUR
from eventide.operators.parsing import PARSERS, quarantine, typed
from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.state import VersionedTable, read_outputs, write_batch_output

PACKAGE = ["shard", "hour_start"]
MANIFEST = ("shard int, hour_start timestamp, first_offset long, last_offset long, messages long, records long, amount_total long, batch long")
RECORDS = "shard int, msg_offset long, arrival_ts timestamp, day date, user string, amount int, hour_start timestamp, batch long"
#: A package is written in files of so many offsets, so that a busy shard is split over tasks.
BLOCK = 1_000_000
#: Stands for the batch that publishes what is open when the input ends.
END = 1 << 62


def _hour(ts: str):
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(HOUR)))


@dataclass(frozen=True)
class AmountPackages:
    """One package for each shard and hour of arrival, with the valid amounts, and a manifest of all packages.

    An hour of a shard is complete once the shard has sent a message of a later hour; until then its messages wait. The manifest is
    written last, and only packages in it count. A batch that failed in between runs again and replaces all it had written.
    """

    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        waiting = VersionedTable(batch.sparkSession, f"{self.out_dir}/waiting")
        write_batch_output(quarantine(PARSERS["amount_lines"](batch)), f"{self.out_dir}/quarantine", batch_id)
        messages = (waiting.read_before(batch_id, LANDING_SCHEMA).unionByName(batch.select(*LANDING_SCHEMA.fieldNames()))
                    .withColumn("hour_start", _hour("arrival_ts")))
        newest = messages.groupBy("shard").agg(F.max("hour_start").alias("_newest"))
        messages = messages.join(newest, "shard")
        self._publish(messages.where("hour_start < _newest").drop("_newest"), batch_id)
        waiting.write(batch_id, messages.where("hour_start = _newest").select(*LANDING_SCHEMA.fieldNames()))

    def finish(self, spark: SparkSession) -> None:
        """Publish the hours that are still open, once the input has ended. If it goes on after all, their complete packages replace these."""
        waiting = VersionedTable(spark, f"{self.out_dir}/waiting").latest(LANDING_SCHEMA)
        self._publish(waiting.withColumn("hour_start", _hour("arrival_ts")), END)

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        parsed = PARSERS["amount_lines"](messages)
        records = typed(parsed, "amount_lines").withColumn("hour_start", _hour("arrival_ts"))
        write_batch_output(records.repartition("hour_start", "shard", F.floor(F.col("msg_offset") / F.lit(BLOCK))), f"{self.out_dir}/packages", batch_id)
        amount = F.when(F.col("valid"), F.col("amount").cast("long"))
        manifest = parsed.withColumn("hour_start", _hour("arrival_ts")).groupBy(*PACKAGE).agg(
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("valid"), 1)).alias("records"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount_total"))
        write_batch_output(manifest, f"{self.out_dir}/manifest", batch_id)

    def _manifest(self, spark: SparkSession) -> DataFrame:
        rows = read_outputs(spark, f"{self.out_dir}/manifest", T.StructType.fromDDL(MANIFEST))
        return rows.withColumn("_first", F.min("batch").over(Window.partitionBy(*PACKAGE))).where("batch = _first").drop("_first")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row for each published package."""
        return self._manifest(spark).drop("batch")

    def records(self, spark: SparkSession) -> DataFrame:
        """The records of all published packages."""
        written = read_outputs(spark, f"{self.out_dir}/packages", T.StructType.fromDDL(RECORDS))
        return written.join(self._manifest(spark).select("batch", *PACKAGE), ["batch", *PACKAGE], "left_semi").drop("batch", "hour_start")
