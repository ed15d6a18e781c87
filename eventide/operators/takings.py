"""Totals of a day so far, at regular marks, beside those of the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.event_time import DAY, MINUTE

STEP = 10 * MINUTE


def step_totals(df: DataFrame, counts: Column, step_us: int = STEP) -> DataFrame:
    """``(step_us, payments, amount_total)`` of each step by arrival. Rows for which ``counts`` is false only show that time went on."""
    start = F.unix_micros("arrival_ts") - F.pmod(F.unix_micros("arrival_ts"), F.lit(step_us))
    return df.groupBy(start.alias("step_us")).agg(F.count(F.when(counts, 1)).alias("payments"),
                                                  F.coalesce(F.sum(F.when(counts, F.col("amount").cast("long"))), F.lit(0)).alias("amount_total"))


def totals_so_far(steps: DataFrame, step_us: int = STEP) -> DataFrame:
    """``(day, as_of, payments, amount_total, day_before_total)`` at the end of each step of every UTC day with payments.

    ``steps`` come from ``step_totals`` and may hold several rows for one step. The work is on steps, not on payments.
    """
    day, mark = F.floor(F.col("step_us") / F.lit(DAY)).cast("long"), F.pmod("step_us", F.lit(DAY)) + F.lit(step_us)
    known = steps.groupBy(day.alias("d"), mark.alias("mark")).agg(F.sum("payments").alias("payments"), F.sum("amount_total").alias("amount_total"))
    marks = F.explode(F.sequence(F.lit(step_us).cast("long"), F.lit(DAY).cast("long"), F.lit(step_us).cast("long")))
    days = known.where("payments > 0").select("d").distinct().select("d", marks.alias("mark"))
    so_far, day_before = Window.partitionBy("d").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("mark").orderBy("d").rangeBetween(-1, -1)
    return (days.join(known, ["d", "mark"], "left")
            .select("d", "mark", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("payments", "amount_total")])
            .select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), F.timestamp_micros(F.col("d") * F.lit(DAY) + F.col("mark")).alias("as_of"),
                    "payments", "amount_total", F.max("amount_total").over(day_before).alias("day_before_total")))
