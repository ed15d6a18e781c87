"""Rankings over sliding windows, put together from one partial count for each slide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slide_counts(df: DataFrame, value: str, slide_us: int, ts_col: str = "arrival_ts") -> DataFrame:
    """``(slide_us, value, views)``: how often each value occurs in each slide, which starts at that epoch microsecond."""
    start = F.unix_micros(ts_col) - F.pmod(F.unix_micros(ts_col), F.lit(slide_us))
    return df.groupBy(start.alias("slide_us"), value).agg(F.count(F.lit(1)).alias("views"))


def top_of_windows(counts: DataFrame, value: str, size_us: int, slide_us: int, top: int) -> DataFrame:
    """The ``top`` most frequent values of each window of ``size_us`` that starts at every ``slide_us``.

    ``counts`` come from ``slide_counts`` and may hold several rows for a slide and value. Only these counts are copied into the windows
    they lie in, not the rows behind them. Equal counts are ordered by the value, so places are unique.
    """
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    back = F.explode(F.sequence(F.lit(0), F.lit(size_us - slide_us).cast("long"), F.lit(slide_us).cast("long")))
    whole = counts.groupBy("slide_us", value).agg(F.sum("views").alias("views"))
    windows = (whole.select("slide_us", value, "views", back.alias("_back"))
               .groupBy((F.col("slide_us") - F.col("_back")).alias("_start"), value).agg(F.sum("views").alias("views")))
    place = F.row_number().over(Window.partitionBy("_start").orderBy(F.desc("views"), value))
    return (windows.withColumn("place", place).where(F.col("place") <= top)
            .select(F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
                    "place", value, "views"))
