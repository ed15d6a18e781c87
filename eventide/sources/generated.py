"""Generated bounded inputs: literal lists, number ranges and repeating word lists.

All of them are produced inside Spark tasks (``range``, ``explode``), so their
size is not limited by the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import ordered_scan, running_count


def elements(df: DataFrame, value: str, order: Sequence[str], seq: str = "seq") -> DataFrame:
    """A bounded stream of values keeping each one's 0-based list position (``seq``).

    The list order comes from ``order`` columns, never from physical row order.
    """
    numbered = ordered_scan(df, [running_count("_pos")], order=order)
    return numbered.select((F.col("_pos") - 1).alias(seq), F.col(value).alias("value"))


def literal_elements(spark: SparkSession, values: Sequence, type_ddl: str = "string") -> DataFrame:
    """A small literal list as a DataFrame, with list position as ``seq``."""
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"seq bigint, value {type_ddl}")


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Every integer of the closed range ``[first, last]`` exactly once, in parallel."""
    if last < first:
        return spark.range(0, 0).select(F.col("id").alias("value"))
    return spark.range(first, last + 1, numPartitions=num_partitions).select(F.col("id").alias("value"))


def ranked_words(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words with their 0-based position in code-point order (``pos``)."""
    distinct = words.select(F.col(word).alias("word")).distinct()
    ranked = ordered_scan(distinct, [running_count("_rank")], order=["word"])
    return ranked.select((F.col("_rank") - 1).alias("pos"), "word")


def cyclic(words: DataFrame, repeats: int, size: Column) -> DataFrame:
    """Repeat a ranked word list ``repeats`` times: ``id`` runs 0 .. repeats*size - 1.

    The word at ``id`` is the list entry at ``id mod size``; each word's ids
    are generated next to it with ``explode``, so nothing is gathered.
    """
    rounds = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    return (words.select("pos", "word", rounds.alias("_r"))
            .select((F.col("_r").cast("long") * size + F.col("pos")).alias("id"), "word"))


def cyclic_sharded(words: DataFrame, shards: int, rounds: int, prefix: Column) -> DataFrame:
    """Every shard emits the whole list once per round, each word behind ``prefix``."""
    return (words.select("pos", "word",
                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
            .select(F.col("shard").cast("int"), F.col("round").cast("int"), F.col("pos").cast("int"),
                    F.concat(prefix, F.col("word")).alias("text")))


def shard_counter(spark: SparkSession, shards: int, per_shard: int) -> DataFrame:
    """Each shard counts 0, 1, 2, ... : ``per_shard`` values per shard, generated in parallel."""
    ids = spark.range(0, shards * per_shard)
    return ids.select((F.col("id") % shards).cast("int").alias("shard"),
                      F.floor(F.col("id") / shards).cast("long").alias("count"))


def shard_counter_stream(spark: SparkSession, shards: int, rows_per_batch: int) -> DataFrame:
    """The same counters as an unbounded stream that resumes where it stopped.

    The micro-batch rate source numbers rows without gaps and keeps its
    position in the query's checkpoint, so a restarted query continues each
    shard's count from its saved offset instead of starting again at 0.
    """
    rows = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch)).option("numPartitions", str(shards)).load())
    return rows.select((F.col("value") % shards).cast("int").alias("shard"),
                       F.floor(F.col("value") / shards).cast("long").alias("count"))
