"""Stream jobs that keep a table per key up to date, merged after every micro-batch.

Each job parses the batch, quarantines bad lines, turns the valid rows into
increments per key and merges them into the previous version of the target
table by key. Versions are keyed by batch id, so a replayed batch rewrites its
own version and never counts twice. Distinct counts keep their distinct pairs
as append-only deltas: a batch only adds pairs no earlier batch had.

The merge rewrites the target version; with a table format that supports
``MERGE`` the same increments would be merged in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import ARRIVAL_ORDER
from eventide.operators.ordering import ordered_scan, running_count, running_sum
from eventide.operators.parsing import PARSERS, quarantine, typed
from eventide.streaming.state import VersionedTable, _fs, read_outputs, write_batch_output


def _prior_deltas(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """All delta rows written by batches before ``batch_id``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("v", T.LongType())])
    return (spark.read.schema(full).parquet(folder).filter(F.col("v") < batch_id)
            .select(*schema.fieldNames()))


class _PersistedBatch:
    def __init__(self, batch: DataFrame):
        self.batch = batch

    def __enter__(self):
        self.batch = self.batch.persist()
        return self.batch

    def __exit__(self, *exc):
        self.batch.unpersist()


@dataclass(frozen=True)
class DailyTotals:
    """Per day: number of valid amount records and their 64-bit total."""

    out_dir: str
    SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("records", T.LongType()),
                           T.StructField("total", T.LongType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(batch) as b:
            parsed = PARSERS["amount_lines"](b)
            write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
            inc = typed(parsed, "amount_lines").groupBy("day").agg(
                F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("long")).alias("total"))
            target = VersionedTable(b.sparkSession, f"{self.out_dir}/table")
            merged = (target.read_before(batch_id, self.SCHEMA).unionByName(inc)
                      .groupBy("day").agg(F.sum("records").alias("records"), F.sum("total").alias("total")))
            target.write(batch_id, merged)

    def table(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(spark, f"{self.out_dir}/table").latest(self.SCHEMA)


@dataclass(frozen=True)
class DailyUsers:
    """Per day: logins, distinct users and distinct devices."""

    out_dir: str
    SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("logins", T.LongType()),
                           T.StructField("users", T.LongType()), T.StructField("devices", T.LongType())])
    PAIRS = T.StructType([T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()),
                          T.StructField("member", T.StringType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(batch) as b:
            spark = b.sparkSession
            parsed = PARSERS["device_lines"](b)
            write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
            logins = typed(parsed, "device_lines")
            pairs = (logins.select("day", F.lit("user").alias("kind"), F.col("user").alias("member"))
                     .unionByName(logins.select("day", F.lit("device").alias("kind"),
                                                F.col("device").alias("member")))
                     .distinct())
            new_pairs = pairs.join(_prior_deltas(spark, f"{self.out_dir}/pairs", batch_id, self.PAIRS),
                                   ["day", "kind", "member"], "left_anti")
            new_pairs.write.mode("overwrite").parquet(f"{self.out_dir}/pairs/v={batch_id}")
            added = spark.read.parquet(f"{self.out_dir}/pairs/v={batch_id}")
            inc = (logins.groupBy("day").agg(F.count(F.lit(1)).alias("logins"))
                   .join(added.groupBy("day").agg(
                       F.sum((F.col("kind") == "user").cast("long")).alias("users"),
                       F.sum((F.col("kind") == "device").cast("long")).alias("devices")), "day", "full")
                   .select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("logins", "users", "devices")]))
            target = VersionedTable(spark, f"{self.out_dir}/table")
            merged = (target.read_before(batch_id, self.SCHEMA).unionByName(inc).groupBy("day")
                      .agg(*[F.sum(c).alias(c) for c in ("logins", "users", "devices")]))
            target.write(batch_id, merged)

    def table(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(spark, f"{self.out_dir}/table").latest(self.SCHEMA)


@dataclass(frozen=True)
class UserItemLists:
    """Per user: distinct items in first-seen order, and how many."""

    out_dir: str
    SCHEMA = T.StructType([T.StructField("user", T.StringType()),
                           T.StructField("items", T.ArrayType(T.StringType())),
                           T.StructField("item_count", T.IntegerType())])
    PAIRS = T.StructType([T.StructField("user", T.StringType()), T.StructField("item", T.StringType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(batch) as b:
            spark = b.sparkSession
            parsed = PARSERS["item_lines"](b)
            write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
            firsts = typed(parsed, "item_lines").groupBy("user", "item").agg(
                F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"))
            new = firsts.join(_prior_deltas(spark, f"{self.out_dir}/pairs", batch_id, self.PAIRS),
                              ["user", "item"], "left_anti")
            new.select("user", "item").write.mode("overwrite").parquet(f"{self.out_dir}/pairs/v={batch_id}")
            added = (new.groupBy("user").agg(F.array_sort(F.collect_list(
                F.struct(F.col("_first").alias("o"), F.col("item").alias("v")))).alias("_p"))
                .select("user", F.transform("_p", lambda x: x["v"]).alias("_new")))
            target = VersionedTable(spark, f"{self.out_dir}/table")
            merged = (target.read_before(batch_id, self.SCHEMA).join(added, "user", "full")
                      .select("user", F.concat(F.coalesce("items", F.array().cast("array<string>")),
                                               F.coalesce("_new", F.array().cast("array<string>")))
                              .alias("items"))
                      .withColumn("item_count", F.size("items")))
            target.write(batch_id, merged)

    def table(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(spark, f"{self.out_dir}/table").latest(self.SCHEMA)


@dataclass(frozen=True)
class ResumableRunningTotals:
    """Per-user running totals of amounts that continue across micro-batches and restarts.

    The carry is each user's total after the previous batches; a batch adds
    its own running sums (an ordered scan) to it and appends the rows.
    """

    out_dir: str
    CARRY = T.StructType([T.StructField("user", T.StringType()), T.StructField("carry", T.LongType())])
    RESULT = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                           T.StructField("user", T.StringType()), T.StructField("amount", T.IntegerType()),
                           T.StructField("total", T.LongType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(batch) as b:
            spark = b.sparkSession
            parsed = PARSERS["amount_lines"](b)
            write_batch_output(quarantine(parsed), f"{self.out_dir}/quarantine", batch_id)
            amounts = typed(parsed, "amount_lines")
            scanned = ordered_scan(amounts, [running_sum("_run", F.col("amount").cast("long"))], by=["user"])
            carries = VersionedTable(spark, f"{self.out_dir}/carry")
            prev = carries.read_before(batch_id, self.CARRY)
            rows = (scanned.join(prev, "user", "left")
                    .select("shard", "msg_offset", "user", "amount",
                            (F.col("_run") + F.coalesce("carry", F.lit(0))).alias("total")))
            write_batch_output(rows, f"{self.out_dir}/results", batch_id)
            # Each user's total after this batch is the total of its last row in arrival order.
            written = read_outputs(spark, f"{self.out_dir}/results/batch={batch_id}", self.RESULT)
            last = (amounts.join(written.select("shard", "msg_offset", "total"), ["shard", "msg_offset"])
                    .groupBy("user").agg(F.max_by("total", F.struct(*ARRIVAL_ORDER)).alias("carry")))
            carries.write(batch_id, prev.join(last.withColumnRenamed("carry", "_new"), "user", "full")
                          .select("user", F.coalesce("_new", "carry").alias("carry")))

    def results(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, f"{self.out_dir}/results", self.RESULT)


@dataclass(frozen=True)
class BufferedGroups:
    """Each shard releases its messages in full groups of ``n``; the remainder waits in state."""

    out_dir: str
    n: int = 10
    HELD = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                         T.StructField("line", T.StringType())])
    RELEASED = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("released", T.LongType())])
    RESULT = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                           T.StructField("group_index", T.LongType()), T.StructField("line", T.StringType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(batch) as b:
            spark = b.sparkSession
            held = VersionedTable(spark, f"{self.out_dir}/held")
            counts = VersionedTable(spark, f"{self.out_dir}/released")
            pending = (held.read_before(batch_id, self.HELD)
                       .unionByName(b.select("shard", "msg_offset", "line")))
            released = counts.read_before(batch_id, self.RELEASED)
            numbered = ordered_scan(pending, [running_count("_rank", None, inclusive=False)], by=["shard"],
                                    order=["msg_offset"])
            # Per-shard numbers: one entry per shard, passed to the tasks as literal maps.
            sizes = {r.shard: r["count"] for r in pending.groupBy("shard").count().collect()}
            before = {r.shard: r.released for r in released.collect()}
            size_of = _lookup(sizes)
            released_of = _lookup(before)
            numbered = (numbered.withColumn("_g", F.floor(F.col("_rank") / F.lit(self.n)).cast("long"))
                        .withColumn("_full", F.floor(size_of / F.lit(self.n)).cast("long")))
            out = numbered.filter(F.col("_g") < F.col("_full")).select(
                "shard", "msg_offset", (F.col("_g") + released_of).alias("group_index"), "line")
            write_batch_output(out, f"{self.out_dir}/results", batch_id)
            held.write(batch_id, numbered.filter(F.col("_g") >= F.col("_full")).select("shard", "msg_offset",
                                                                                      "line"))
            shards = set(sizes) | set(before)
            counts.write(batch_id, spark.createDataFrame(
                [(s, before.get(s, 0) + sizes.get(s, 0) // self.n) for s in sorted(shards)], self.RELEASED))

    def results(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, f"{self.out_dir}/results", self.RESULT)


def _lookup(values: dict):
    """``values[shard]`` for the row's shard (0 when absent), as a literal map."""
    if not values:
        return F.lit(0).cast("long")
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k).cast("int"), F.lit(v).cast("long")]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col("shard")), F.lit(0).cast("long"))
