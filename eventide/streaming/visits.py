"""Stream job: exact distinct users per event-time minute, results written as windows close.

Spark's built-in watermark advances between micro-batches, so its late-row
decision depends on how the input was batched. This job instead decides
lateness per row, exactly as the table form does: each micro-batch runs the
table operators on its rows, seeded with the greatest event time of all
earlier batches (kept in durable state). Windows that no later row can still
enter are emitted and leave the state; the others keep their distinct
``(window, user)`` pairs in state until they close. ``flush`` emits what is
still open at the end of input.

Input order across micro-batches must follow arrival order (files land in
order); within a batch, rows are ordered by ``(arrival_ts, shard, msg_offset)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.event_time import (MINUTE, is_late, shift, strategy_watermark, with_prior_max,
                                           with_tumbling_window)
from eventide.operators.parsing import parse_visit, quarantine, typed
from eventide.streaming.messages import MessageLog, start_on_new_messages
from eventide.streaming.state import VersionedTable, read_outputs, write_batch_output

RESULT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("users", T.LongType()),
])
PAIRS_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("user", T.StringType())])
META_SCHEMA = T.StructType([T.StructField("max_us", T.LongType())])


@dataclass(frozen=True)
class DistinctUsersPerMinute:
    """The micro-batch function of the flagship stream job and its state layout."""

    out_dir: str
    window_us: int = MINUTE
    delay_us: int = MINUTE

    def _tables(self, spark):
        return (VersionedTable(spark, f"{self.out_dir}/state/meta"),
                VersionedTable(spark, f"{self.out_dir}/state/open_pairs"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it once, parsed, instead of recomputing the source. Only the quarantine needs lines.
        parsed = parse_visit(batch).withColumn("line", F.when(~F.col("valid"), F.col("line"))).persist()
        try:
            self._process(parsed, batch_id)
        finally:
            parsed.unpersist()

    def _process(self, parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        meta, open_pairs = self._tables(spark)
        write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
        visits = typed(parsed, "visit_lines")

        seed = meta.read_before(batch_id, META_SCHEMA).select(F.max("max_us")).first()[0]
        batch_max = visits.select(F.max(F.unix_micros("ts"))).first()[0]
        new_max = max([t for t in (seed, batch_max) if t is not None], default=None)
        if new_max is None:
            closes = F.lit(False)
        else:
            # A window closes once no later row can be kept in it: end + delay <= max so far.
            closes = shift(shift(F.col("window_start"), self.window_us), self.delay_us) <= F.timestamp_micros(F.lit(new_max))

        scanned = with_prior_max(visits, materialize=False)
        if seed is not None:
            scanned = scanned.withColumn("prior_max", F.greatest("prior_max", F.timestamp_micros(F.lit(seed))))
        scanned = scanned.withColumn("watermark", strategy_watermark("prior_max", self.delay_us))
        scanned = with_tumbling_window(scanned, self.window_us)
        kept = scanned.filter(~is_late("window_end", "watermark"))

        earlier = open_pairs.read_before(batch_id, PAIRS_SCHEMA)
        write_batch_output(self._counts(self._pairs(kept, earlier, closes)), f"{self.out_dir}/results", batch_id)
        # No row is late in a window that is still open, so these need no watermarks.
        open_pairs.write(batch_id, self._pairs(with_tumbling_window(visits, self.window_us), earlier, ~closes))
        meta.write(batch_id, spark.createDataFrame([(new_max,)], META_SCHEMA))

    def _pairs(self, visits: DataFrame, earlier: DataFrame, where: Column) -> DataFrame:
        return visits.select("window_start", "user").unionByName(earlier).where(where).distinct()

    def _counts(self, pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("users"))
                .select("window_start", shift(F.col("window_start"), self.window_us).alias("window_end"),
                        "users"))

    def flush(self, spark: SparkSession) -> None:
        """End of input: emit the windows still open."""
        _, open_pairs = self._tables(spark)
        write_batch_output(self._counts(open_pairs.latest(PAIRS_SCHEMA)), f"{self.out_dir}/results", "final")

    def results(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, f"{self.out_dir}/results", RESULT_SCHEMA)


def start_distinct_users_per_minute(stream: DataFrame, out_dir: str, checkpoint: str,
                                    available_now: bool = True):
    """Start the flagship stream over raw visit messages (replays are removed first)."""
    job = DistinctUsersPerMinute(out_dir)
    return start_on_new_messages(stream, job, MessageLog(f"{out_dir}/messages"), checkpoint, available_now=available_now), job
