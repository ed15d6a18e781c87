"""Stream jobs over sensor readings: state of each sensor, and windows that wait for the slowest shard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import ARRIVAL_ORDER
from eventide.operators.event_time import SECOND, is_late, with_shard_watermarks, with_tumbling_window
from eventide.operators.ordering import ordered_scan, running_count, running_min, running_sum
from eventide.operators.parsing import parse_reading, quarantine, typed
from eventide.operators.windows import sum_and_count, window_aggregate
from eventide.streaming.state import VersionedTable, read_outputs, write_batch_output


def _readings(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The valid readings of a micro-batch; other lines go to the quarantine."""
    parsed = parse_reading(batch)
    write_batch_output(quarantine(parsed), f"{out_dir}/quarantine", batch_id)
    return typed(parsed, "reading_lines")


@dataclass(frozen=True)
class SensorState:
    """After each reading, its sensor's count, total and lowest reading so far; of equally low ones, the latest."""

    out_dir: str
    #: Orders readings by value, then latest first: arrival, shard and offset are negative.
    LOW = T.StructType().add("value", "integer").add("arrival_us", "long").add("shard", "integer").add("msg_offset", "long").add("ts", "timestamp")
    STATE = T.StructType().add("key", "string").add("readings", "long").add("total", "long").add("low", LOW)
    RESULT = T.StructType([*T.StructType().add("shard", "integer").add("msg_offset", "long"), *STATE])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        low = F.struct("value", (-F.unix_micros("arrival_ts")).alias("arrival_us"), (-F.col("shard")).alias("shard"),
                       (-F.col("msg_offset")).alias("msg_offset"), "ts")
        scanned = ordered_scan(_readings(batch, batch_id, self.out_dir), [
            running_count("_readings"), running_sum("_total", F.col("value").cast("long")), running_min("_low", low)], by=["key"])
        state = VersionedTable(spark, f"{self.out_dir}/state")
        before = state.read_before(batch_id, self.STATE)
        rows = scanned.select("shard", "msg_offset", "key", "_readings", "_total", "_low").join(before, "key", "left").select(
            "shard", "msg_offset", "key", (F.col("_readings") + F.coalesce("readings", F.lit(0))).alias("readings"),
            (F.col("_total") + F.coalesce("total", F.lit(0))).alias("total"), F.least("_low", "low").alias("low"))
        write_batch_output(rows, f"{self.out_dir}/results", batch_id)
        written = read_outputs(spark, f"{self.out_dir}/results/batch={batch_id}", self.RESULT)
        # A sensor's count only grows, so the row with the greatest is its state.
        state.write(batch_id, before.unionByName(written.select(*before.columns)).groupBy("key").agg(
            F.max_by(F.struct("readings", "total", "low"), "readings").alias("_last")).select("key", "_last.*"))

    def results(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, f"{self.out_dir}/results", self.RESULT).select(
            "shard", "msg_offset", "key", "readings", "total", F.col("low.value").alias("low_value"), (-F.col("low.shard")).alias("low_shard"),
            (-F.col("low.msg_offset")).alias("low_msg_offset"), F.col("low.ts").alias("low_ts"))


@dataclass(frozen=True)
class RelayWindows:
    """Totals of each sensor's tumbling windows, which stay open until the slowest of ``shards`` has passed them.

    Between micro-batches the job keeps the greatest event time of each shard and the totals of open windows.
    """

    out_dir: str
    shards: tuple[int, ...]
    size_us: int = 3 * SECOND
    delay_us: int = 0
    REACHED = T.StructType().add("shard", "integer").add("ts_us", "long")
    TOTALS = (T.StructType().add("key", "string").add("window_start", "timestamp").add("window_end", "timestamp")
              .add("value_sum", "long").add("row_count", "long"))
    WINDOWS = T.StructType([*TOTALS.fields, T.StructField("closed", T.BooleanType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = _readings(batch, batch_id, self.out_dir)
        progress, windows = VersionedTable(spark, f"{self.out_dir}/reached"), VersionedTable(spark, f"{self.out_dir}/windows")
        before = {r.shard: r.ts_us for r in progress.read_before(batch_id, self.REACHED).collect()}
        now = dict(before)
        for r in readings.groupBy("shard").agg(F.max(F.unix_micros("ts")).alias("ts_us")).collect():
            now[r.shard] = max(r.ts_us, now.get(r.shard, r.ts_us))
        marked = with_tumbling_window(with_shard_watermarks(readings, self.shards, self.delay_us, before), self.size_us)
        added = window_aggregate(marked.filter(~is_late("window_end", "watermark")), ["key"], sum_and_count())
        watermark = min(now[s] for s in self.shards) - self.delay_us if set(self.shards) <= now.keys() else None
        totals = self._open(windows.read_before(batch_id, self.WINDOWS)).unionByName(added).groupBy("key", "window_start", "window_end").agg(
            F.sum("value_sum").alias("value_sum"), F.sum("row_count").alias("row_count"))
        windows.write(batch_id, totals.withColumn("closed", is_late("window_end", F.timestamp_micros(F.lit(watermark).cast("long")))))
        closed = windows.read_before(batch_id + 1, self.WINDOWS).where("closed")
        write_batch_output(closed.drop("closed"), f"{self.out_dir}/results", batch_id)
        progress.write(batch_id, spark.createDataFrame(sorted(now.items()), self.REACHED))

    def _open(self, windows: DataFrame) -> DataFrame:
        return windows.where("NOT closed").drop("closed")

    def results(self, spark: SparkSession) -> DataFrame:
        """Windows that have closed so far."""
        return read_outputs(spark, f"{self.out_dir}/results", self.TOTALS)

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """Windows that can still change; at the end of the input their totals are final too."""
        return self._open(VersionedTable(spark, f"{self.out_dir}/windows").latest(self.WINDOWS))
