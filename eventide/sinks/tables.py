"""Parquet tables that a job writes, in a folder of its own for each run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventide.session import ensure_checkpoint_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Where a run keeps its tables if the caller names no place: a new folder beside the session's checkpoints."""
    return f"{ensure_checkpoint_folder(spark)}/tables/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df``, with a folder for each value of ``by``, and return the table as it was written."""
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
