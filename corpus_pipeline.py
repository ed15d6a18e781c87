"""From raw documents to training sequences: five stages, each written as Parquet and read again.

Every stage takes ``(spark, docs, base_dir)``, where ``base_dir`` holds the tables that a stage consults, and works on
all documents that the stage before kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, language_id, packing, simhash, toxicity
from eventide.session import ensure_checkpoint_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that labelled examples mark as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_undetermined(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without a language: those that have no letters."""
    return language_id.drop_undetermined(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_undetermined),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on the documents in ``base_dir``; what they write stays in the session's checkpoint folder."""
    folder = f"{ensure_checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
