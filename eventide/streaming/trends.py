"""The most viewed items of the last hour on a live stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.event_time import HOUR, MINUTE
from eventide.operators.parsing import PARSERS, typed
from eventide.operators.rankings import slide_counts, top_of_windows
from eventide.streaming.state import newest_outputs, write_batch_output

COUNTS = "slide_us long, item string, views long, batch long, hour long"
RANKING = "window_start timestamp, window_end timestamp, place int, item string, views long"


@dataclass(frozen=True)
class TrendingItems:
    """Ranks the items of every window that a micro-batch adds views to.

    A batch stores its counts for each slide, in folders by hour, and reads back only the hours around its own. A
    window's ranking is that of the last batch that touched it, so rankings are right whatever order the messages come in. A repeated batch replaces what it wrote.
    """

    out_dir: str
    size_us: int = HOUR
    slide_us: int = 5 * MINUTE
    top: int = 3

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = slide_counts(typed(PARSERS["item_lines"](batch), "item_lines"), "item", self.slide_us)
        hour = F.floor(F.col("slide_us") / F.lit(HOUR)).cast("long")
        counts.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{self.out_dir}/counts/batch={batch_id}")
        stored = spark.read.schema(COUNTS).parquet(f"{self.out_dir}/counts")
        first, last = stored.where(F.col("batch") == batch_id).agg(F.min("slide_us"), F.max("slide_us")).first()
        if first is None:
            return
        reach = self.size_us - self.slide_us
        near = stored.where((F.col("batch") <= batch_id) & F.col("hour").between((first - reach) // HOUR, (last + reach) // HOUR)
                            & F.col("slide_us").between(first - reach, last + reach))
        ranking = top_of_windows(near, "item", self.size_us, self.slide_us, self.top)
        # windows outside these bounds hold none of the batch's views, and some of them were read in part only
        touched = F.unix_micros("window_start").between(first - reach, last)
        write_batch_output(ranking.where(touched), f"{self.out_dir}/ranking", batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """The newest ranking of every window."""
        return newest_outputs(spark, f"{self.out_dir}/ranking", RANKING, key="window_start")
