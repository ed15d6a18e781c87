"""Durable, versioned state and idempotent outputs for ``foreachBatch`` jobs.

A micro-batch ``b`` reads the state written by the latest batch before it,
writes its outputs under ``batch=<b>`` (overwriting, so a replayed batch
leaves exactly one copy) and writes the new state as version ``b``. A job
stopped at any point and restarted from its checkpoint therefore neither
loses nor repeats rows. All paths live on the cluster's shared file system
and are listed through Hadoop's ``FileSystem``, so any store Spark can write
works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


@dataclass(frozen=True)
class VersionedTable:
    """A table kept as one parquet folder per batch version."""

    spark: SparkSession
    folder: str

    def latest_before(self, batch_id: int) -> int | None:
        versions = [v for v in list_versions(self.spark, self.folder) if v < batch_id]
        return versions[-1] if versions else None

    def read_before(self, batch_id: int, schema) -> DataFrame:
        version = self.latest_before(batch_id)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/v={version}")

    def latest(self, schema) -> DataFrame:
        return self.read_before(1 << 62, schema)

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/v={batch_id}")


def write_batch_output(df: DataFrame, folder: str, batch_id: int | str) -> None:
    """Write one micro-batch's output under ``batch=<id>``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_outputs(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything written by ``write_batch_output`` (without the batch column)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def newest_outputs(spark: SparkSession, folder: str, columns: str, key: str) -> DataFrame:
    """Of everything written by ``write_batch_output``, the rows of the last batch that wrote a ``key``."""
    rows = read_outputs(spark, folder, T.StructType.fromDDL(f"{columns}, batch long"))
    newest = F.max("batch").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("batch", "_newest")
