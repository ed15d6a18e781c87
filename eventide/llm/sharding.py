"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters records evenly over buckets with seeded hashes; a bucket
is small enough for one task's memory. The second pass loads each bucket, shuffles it
(Fisher-Yates) and writes it. A shard is a fixed set of buckets read one after another.

Which shard gets a record depends on the record's id, the seed and the number of shards
only: every shard draws a hash for the id and the highest wins. A new shard can win records but
never moves any between the others.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_folder

RECORD_OVERHEAD = 16


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 that wins ``key``. Null is a key like any other."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def write_shards(df: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 0, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Write all rows of ``df`` to ``path`` as Parquet, shuffled, and return them as read from there.

    Three columns are added: ``shard``, ``bucket`` within the shard, and ``place`` within the bucket, from 0.
    Buckets hold about ``bucket_bytes`` of text; the order in a bucket depends on its rows and the
    seed, so a task that runs again writes the same file. Rows that share an id land in one shard, spread over its buckets.
    Columns of ``df`` must not have the names of the added ones.
    """
    total = df.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    key = F.col(id_col).cast("string")
    placed = df.select("*", shard_of(key, shards, seed).alias("shard"),
                       F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), key, F.col(text_col)), F.lit(buckets)).cast("int").alias("bucket"))
    at = [placed.columns.index(c) for c in (id_col, text_col, "shard", "bucket")]

    def shuffle(bucket: pa.Table) -> pa.Table:
        ids, texts, shard, number = (bucket.column(i) for i in at)
        # arrival order differs between attempts, so rows are put in order before they are shuffled
        first = pc.sort_indices(pa.table({"id": ids, "text": texts}), sort_keys=[("id", "ascending"), ("text", "ascending")])
        pick = np.random.default_rng([seed, shard[0].as_py(), number[0].as_py()])
        shuffled = bucket.take(first.take(pa.array(pick.permutation(len(first)))))  # numpy permutes by Fisher-Yates
        return shuffled.append_column("place", pa.array(np.arange(len(first), dtype=np.int64)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema) + ", place long"
    placed.groupBy("shard", "bucket").applyInArrow(shuffle, schema).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slots(shards: DataFrame) -> DataFrame:
    """Adds ``slot``, the place of each row in its shard from 0, when a shard's buckets are read in order."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return shards.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Write the documents as shuffled shards, and tell where each went and where it would go with one shard more."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, f"{ensure_checkpoint_folder(spark)}/shards-{uuid.uuid4().hex}", shards)
    digests = written.select("doc_id", record_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "bucket", "place")
    return slots(digests).select(  # digests, as texts needn't be shuffled again
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id").cast("string"), shards + 1).alias("grown_shard"))
