"""Plan properties that matter at scale: no Python in built-in paths, pushed-down scans, bounded broadcasts."""

from eventide.operators.ordering import ordered_scan, running_max
from eventide.plans import readings, visits


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_runs_in_the_jvm_and_broadcasts_only_the_carry(spark, data_root):
    df = visits.drop_late_visits(spark, f"{data_root}/sf0.001")
    df.count()
    plan = _plan(df)
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_window_job_prunes_columns_at_the_scan(spark, data_root):
    df = readings.proc_tumbling_all(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<shard:int,msg_offset:bigint,arrival_ts:timestamp,line:string>" in plan


def test_scan_is_stable_inside_larger_plans(spark):
    rows = [("k" if i % 3 else None, i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    a = ordered_scan(df, [running_max("m", "v")], by=["k"], order=["seq"], buckets=6)
    b = ordered_scan(df, [running_max("m", "v")], by=["k"], order=["seq"], buckets=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_spreads_over_buckets(spark):
    from pyspark.sql import functions as F

    from eventide.operators.ordering import bucket_of, sample_boundaries
    # one key holds a third of the rows
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("key"), F.col("id").alias("seq"))
    bounds = sample_boundaries(df, ["key", "seq"], 16)
    types = [df.schema["key"].dataType, df.schema["seq"].dataType]
    sizes = df.withColumn("b", bucket_of(["key", "seq"], bounds, types)).groupBy("b").count()
    hot_buckets = df.filter("key = 'hot'").withColumn("b", bucket_of(["key", "seq"], bounds, types)) \
        .select("b").distinct().count()
    assert hot_buckets >= 4
    assert sizes.agg(F.max("count")).first()[0] < 30000 / 16 * 2


def test_many_buckets_use_the_array_search(spark):
    rows = [(f"k{i % 7}" if i % 5 else "hot", i, (i * 53) % 211) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    few = ordered_scan(df, [running_max("m", "v")], by=["k"], order=["seq"], buckets=4)
    many = ordered_scan(df, [running_max("m", "v")], by=["k"], order=["seq"], buckets=300)
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0


def test_results_do_not_depend_on_the_session_zone(spark, data_root):
    from pyspark.sql import functions as F

    from eventide.plans import text

    def digest(df):
        cols = [F.unix_micros(c) if t.startswith("timestamp") else (F.unix_date(c) if t == "date" else F.col(c))
                for c, t in df.dtypes]
        return df.select(F.sum(F.xxhash64(*cols) % 1000003)).first()[0]

    base = f"{data_root}/sf0.001"
    jobs = [text.sink_labeled_lines, visits.lateness_audit, readings.watermark_seeded]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = [digest(j(spark, base)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == [digest(j(spark, base)) for j in jobs]
