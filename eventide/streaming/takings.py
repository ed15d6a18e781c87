"""Takings of the current day on a live stream, renewed at every mark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.event_time import DAY
from eventide.operators.parsing import PARSERS
from eventide.operators.takings import step_totals, totals_so_far
from eventide.streaming.state import VersionedTable, newest_outputs, write_batch_output

STEPS = "step_us long, payments long, amount_total long, batch long, d long"
REPORT = "day date, as_of timestamp, payments long, amount_total long, day_before_total long"


@dataclass(frozen=True)
class TakingsToday:
    """Writes the row of every mark that has passed, also of those without payments.

    The clock is the latest arrival of any message, valid or not. A batch stores its totals for each step, in folders by
    day, and reads back only the days since the clock before it and those that it adds to. A repeated batch replaces what it wrote.
    """

    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        steps = step_totals(PARSERS["amount_lines"](batch), F.col("valid"))
        steps.withColumn("d", F.floor(F.col("step_us") / F.lit(DAY)).cast("long")).write.mode("overwrite").partitionBy("d").parquet(f"{self.out_dir}/steps/batch={batch_id}")
        first, last = self._steps(spark).where(F.col("batch") == batch_id).agg(F.min("step_us"), F.max("step_us")).first()
        if first is None:
            return
        clock = VersionedTable(spark, f"{self.out_dir}/clock")
        before = clock.read_before(batch_id, "step_us long").first()
        first, last = (min(first, before.step_us), max(last, before.step_us)) if before else (first, last)
        report = self._report(spark, first // DAY, last // DAY, batch_id).where(F.unix_micros("as_of") <= last)
        write_batch_output(report, f"{self.out_dir}/report", batch_id)
        clock.write(batch_id, spark.createDataFrame([(last,)], "step_us long"))

    def _steps(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STEPS).parquet(f"{self.out_dir}/steps")

    def _report(self, spark: SparkSession, first_day: int, last_day: int, batch_id: int) -> DataFrame:
        near = self._steps(spark).where((F.col("batch") <= batch_id) & F.col("d").between(first_day - 1, last_day))
        return totals_so_far(near).where(F.unix_date("day") >= first_day)

    def table(self, spark: SparkSession) -> DataFrame:
        """The newest row of every mark that has passed."""
        return newest_outputs(spark, f"{self.out_dir}/report", REPORT, key="as_of")

    def marks_ahead(self, spark: SparkSession) -> DataFrame:
        """The marks of the current day that haven't passed yet, as they will be if nothing more is paid."""
        clock = VersionedTable(spark, f"{self.out_dir}/clock").latest("step_us long").first()
        if clock is None:
            return spark.createDataFrame([], REPORT)
        day = clock.step_us // DAY
        return self._report(spark, day, day, 1 << 62).where(F.unix_micros("as_of") > clock.step_us)
