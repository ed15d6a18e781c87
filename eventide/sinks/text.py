"""Text sinks: labeled lines partitioned by day, one text file set per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines_by_day(labeled: DataFrame, path: str, line: str = "out_line", day: str = "day",
                       mode: str = "overwrite") -> None:
    """Write ``line`` as plain text into one folder per ``day`` (``day=YYYY-MM-DD``)."""
    labeled.select(day, line).write.mode(mode).partitionBy(day).text(path)


def write_lines_by_shard(msgs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each shard's lines, in ``msg_offset`` order, as its own text folder.

    Rows are range-partitioned on ``(shard, msg_offset)`` and sorted within
    partitions, so every file holds a contiguous, ordered run of one shard
    and a shard's lines are spread over as many tasks as its size needs.
    """
    (msgs.repartitionByRange("shard", "msg_offset").sortWithinPartitions("shard", "msg_offset")
     .select("shard", "line").write.mode(mode).partitionBy("shard").text(path))
