"""Stream ingestion: land topic messages once, read landing folders of text files, and topic readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.messages import MessageLog, start_on_new_messages

def read_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landing parquet files as a stream with the declared schema (no inference)."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic(spark: SparkSession, servers: str, topic: str, group_id: str,
                starting_offsets: str = "latest") -> DataFrame:
    """Message values of a topic as strings, with the landing envelope.

    The topic partition becomes ``shard``, the partition offset ``msg_offset``
    and the broker timestamp ``arrival_ts``. Needs the Kafka connector on the
    classpath; offsets are tracked in the query's checkpoint.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("kafka.group.id", group_id)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").alias("shard"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("line"))


def land_raw_messages(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append each distinct message once to the message log in ``table_path``.

    The checkpointed source offsets and the log make a restarted job resume without loss or repeats,
    however late a message is replayed. Nothing is parsed or trimmed.
    """
    return start_on_new_messages(stream, lambda new, batch_id: None, MessageLog(table_path), checkpoint,
                                 in_order=False, available_now=available_now)


def raw_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed messages; ``value`` is the line as sent."""
    return MessageLog(table_path).read(spark).withColumnRenamed("line", "value")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of text files as a bounded set of lines (empty lines are empty strings)."""
    return spark.read.text(folder, lineSep="\n").select(F.col("value").alias("line"))


LINE_FILE_PATTERN = r"shard=(-?[0-9]+)/first=([0-9]+)/"


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files dropped into ``folder`` as an unbounded stream of numbered lines.

    Files sit under ``shard=<s>/first=<offset>/`` and hold consecutive
    messages of one shard, one per line; each file is read whole, so a line's
    offset is the file's first offset plus its position. Leading and trailing
    spaces, tabs and empty lines are kept exactly.

    By default a micro-batch takes one file for each task that can run at the same time:
    with fewer, tasks stand idle while a backlog takes many more micro-batches.
    """
    max_files_per_trigger = max_files_per_trigger or spark.sparkContext.defaultParallelism
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("maxFilesPerTrigger", str(max_files_per_trigger))
             .option("recursiveFileLookup", "true")
             .load(folder)
             .select("value", F.col("_metadata.file_path").alias("path")))
    lines = files.select(
        F.regexp_extract("path", LINE_FILE_PATTERN, 1).cast("int").alias("shard"),
        F.regexp_extract("path", LINE_FILE_PATTERN, 2).cast("long").alias("first"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "line"))
    return lines.select("shard", (F.col("first") + F.col("pos")).alias("msg_offset"), "line")


def land_text_lines(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Store every line of the landing folder once; the file source never re-reads a committed file."""
    writer = (stream.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
