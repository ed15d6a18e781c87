"""Approximate distinct counts with bounded error (HyperLogLog sketches), counted at once or from stored summaries.

``approx_count_distinct`` keeps a fixed-size sketch per group and merges
partial sketches across tasks, so memory stays constant per group however
many rows or distinct values it has. ``rsd`` is the relative standard
deviation; 0.01 keeps three standard deviations near 3%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col, rsd: float = 0.01) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd=rsd)


#: 2^14 registers have a relative standard deviation of 0.8%.
REGISTERS_LOG2 = 14


def summarise(df: DataFrame, by: str, column: str) -> DataFrame:
    """``(at, summary)``: for each value of ``by``, a summary of the distinct values of ``column`` that can be joined with others."""
    return df.groupBy(F.col(by).alias("at")).agg(F.hll_sketch_agg(column, REGISTERS_LOG2).alias("summary"))


def join_summaries(summaries: DataFrame, at: Column) -> DataFrame:
    """The summaries of all rows with one value of ``at``, joined."""
    return summaries.groupBy(at.alias("at")).agg(F.hll_union_agg("summary").alias("summary"))


def trailing(summaries: DataFrame, step: int, count: int) -> DataFrame:
    """At each time, the summaries of that time and of the ``count - 1`` steps before it, joined; ``at`` is a number.

    Long spans are best built from shorter ones: a week from seven days takes 31 copies of an hour's summary, not 168.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit((count - 1) * step), F.lit(step)))
    moved = summaries.select("at", "summary", ahead.alias("ahead")).select((F.col("at") + F.col("ahead")).alias("at"), "summary")
    return join_summaries(moved, F.col("at"))
