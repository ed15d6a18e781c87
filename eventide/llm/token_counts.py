"""Token statistics of a corpus from its exact length histogram.

Documents are counted by encoded length. Suffix sums over that histogram then answer, for
every context limit, how many documents fit, how many tokens they hold and how many are
left after truncation, without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tokens import tokenizer_file, word_encoder
from eventide.session import ensure_checkpoint_folder

LENGTHS_PER_BLOCK = 4096


def length_histogram(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``(length, n_documents)``; a null or empty text has length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = word_encoder(tokenizer_path), {}
        for batch in batches:
            for ids in encoder.encode(batch.column(0)):
                total[len(ids)] = total.get(len(ids), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["length", "n"])

    return df.select(text_col).mapInArrow(count, "length long, n long").groupBy("length").agg(F.sum("n").alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """A row for every length that occurs, taken as a context limit.

    ``n_longer`` documents exceed the limit; ``share_within`` is the share that doesn't, so the first limit
    with a share of 0.5 or more is the median length. ``truncated_tokens`` are left when every document is cut to the
    limit, out of ``total_tokens``. Between two rows ``truncated_tokens`` grows by the lower row's ``n_longer`` a token.

    Lengths are summed in blocks, then over blocks, so no task gets the whole histogram.
    """
    rows = histogram.withColumn("tokens", F.col("length") * F.col("n_documents")).withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("n"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"), F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("n").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "length", "n_documents", "all_documents", "total_tokens",
        (F.col("n_above") + F.coalesce(F.sum("n_documents").over(longer), F.lit(0))).alias("n_longer"),
        (F.col("t_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("t_longer"))
    return summed.select(
        F.col("length").alias("context_limit"), "n_documents", "n_longer", (1 - F.col("n_longer") / F.col("all_documents")).alias("share_within"),
        (F.col("total_tokens") - F.col("t_longer") + F.col("n_longer") * F.col("length")).alias("truncated_tokens"), "total_tokens")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit.

    The limits look at the histogram twice, so it is kept in the checkpoint folder and texts are encoded once.
    """
    ensure_checkpoint_folder(spark)
    histogram = length_histogram(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return context_limits(histogram.checkpoint())
