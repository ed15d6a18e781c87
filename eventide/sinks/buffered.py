"""Buffered sink: each shard releases its records in groups of exactly ``n``.

A shard's records are numbered in offset order; record ``i`` belongs to group
``i div n``. Only full groups are released: a shard's last, partial group is
held back (in a stream it waits in durable state for more records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import ordered_scan, running_count


def full_groups(msgs: DataFrame, n: int = 10, shard: str = "shard", offset: str = "msg_offset",
                out: str = "group_index") -> DataFrame:
    """Rows of complete groups of ``n`` per shard, each with its 0-based group index."""
    numbered = ordered_scan(msgs, [running_count("_rank", None, inclusive=False)], by=[shard],
                            order=[offset])
    numbered = numbered.withColumn(out, F.floor(F.col("_rank") / F.lit(n)).cast("long"))
    # One row per shard: how many full groups it has released.
    released = msgs.groupBy(shard).agg(F.floor(F.count(F.lit(1)) / F.lit(n)).cast("long").alias("_full"))
    return (numbered.join(F.broadcast(released), shard)
            .filter(F.col(out) < F.col("_full")).drop("_rank", "_full"))
