"""Enrichment from a changing control stream (broadcast state on tables)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import ordered_scan, running_last


def attach_latest_control(data: DataFrame, control: DataFrame, value: str = "line",
                          out: str = "control", by: Sequence[str] = ()) -> DataFrame:
    """Attach to each data row the latest control value that arrived at or before it.

    Both inputs carry ``arrival_ts, shard, msg_offset``. A control arriving at
    the same instant as a data row applies to it; among controls with equal
    arrival, the greater ``(shard, msg_offset)`` is later. Before the first
    control the value is null. One setting serves all rows, or, with ``by``, all
    rows that are equal in those columns.

    This is an as-of join. Instead of broadcasting validity ranges
    (a nested-loop range join whose cost grows with both sides), both inputs
    are merged and a single ordered scan carries the last control value
    forward, so the cost is one pass over data and control together.
    """
    d = data.select("*", F.lit(1).alias("_side"), F.lit(None).cast(control.schema[value].dataType).alias("_cv"))
    c = control.select("arrival_ts", "shard", "msg_offset", *by, F.col(value).alias("_cv"))
    for col in data.columns:
        if col not in ("arrival_ts", "shard", "msg_offset", *by):
            c = c.withColumn(col, F.lit(None).cast(data.schema[col].dataType))
    c = c.withColumn("_side", F.lit(0))
    merged = d.unionByName(c)
    scanned = ordered_scan(merged, [running_last(out, "_cv")], by=by,
                           order=["arrival_ts", "_side", "shard", "msg_offset"])
    return scanned.filter(F.col("_side") == 1).drop("_side", "_cv")
