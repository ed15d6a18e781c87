"""Stream jobs over small landing files. All messages are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from eventide.functions.parse import strict_date, strict_int, strict_utc_datetime
from eventide.functions.text import split_tokens
from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.ingest import land_raw_messages, land_text_lines, raw_messages, read_text_files, text_line_stream
from eventide.streaming.messages import MessageLog, start_on_new_messages
from eventide.streaming.upserts import DailyTotals
from eventide.streaming.visits import DistinctUsersPerMinute, start_distinct_users_per_minute

T0 = dt.datetime(2026, 1, 1)


def stream(spark, folder):
    return spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def parts_of(lines, parts, days_apart=0):
    """Messages in arrival order, cut into parts; each part also replays the very first message."""
    rows = [(i % 2, i // 2, T0 + dt.timedelta(seconds=i, days=days_apart * (i * parts // len(lines))), line) for i, line in enumerate(lines)]
    size = -(-len(rows) // parts)
    return [[*rows[i:i + size], rows[0]] if i else rows[:size] for i in range(0, len(rows), size)]


def land(spark, folder, part, number):
    """One part as three files, its rows in no order."""
    random.Random(number).shuffle(part)
    spark.createDataFrame(part, LANDING_SCHEMA).repartition(3).write.parquet(f"{folder}/part{number:04d}")


def test_messages_land_once_however_late_they_are_replayed(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else None for i in range(60)]
    for number, part in enumerate(parts_of(lines, 3, days_apart=30)):
        land(spark, f"{tmp_path}/in", part, number)
        land_raw_messages(stream(spark, f"{tmp_path}/in"), f"{tmp_path}/raw", f"{tmp_path}/ck").awaitTermination()
    got = raw_messages(spark, f"{tmp_path}/raw").collect()
    assert sorted((r.msg_offset * 2 + r.shard, r.value) for r in got) == list(enumerate(lines))


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    log = MessageLog(str(tmp_path))
    first, second = (spark.createDataFrame(p, LANDING_SCHEMA) for p in parts_of([f"x{i}" for i in range(10)], 2))
    for batch, number, new in ((first, 0, 5), (second, 1, 5), (second, 1, 5), (first, 2, 0)):
        assert log.add(batch, number).count() == new
    assert log.read(spark).count() == 10


def test_older_messages_in_a_later_batch_are_an_error(spark, tmp_path):
    first, second = parts_of(["2026-01-01&u||1"] * 20, 2)
    job = DailyTotals(f"{tmp_path}/out")
    start = lambda: start_on_new_messages(stream(spark, f"{tmp_path}/in"), job, MessageLog(f"{tmp_path}/log"), f"{tmp_path}/ck")
    land(spark, f"{tmp_path}/in", second, 0)
    start().awaitTermination()
    land(spark, f"{tmp_path}/in", first[1:], 1)
    with pytest.raises(StreamingQueryException, match="arrived before"):
        start().awaitTermination()


def test_flagship_stream_decides_lateness_per_row(spark, tmp_path):
    visits = [("ann", "10:05"), ("bo", "10:50"), ("ann", "10:59"), ("cy", "12:00"), ("dee", "10:30"), ("ann", "11:10"), ("bo", "14:00"),
              ("cy", "12:59"), ("ann", "13:20"), ("ann", "13:40")]
    lines = [f"{u}&2026-01-01 09:{t}" for u, t in visits] + ["not a visit"]
    for number, part in enumerate(parts_of(lines, 3)):
        land(spark, f"{tmp_path}/in", part, number)
        query, job = start_distinct_users_per_minute(stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ck")
        query.awaitTermination()
    job.flush(spark)
    assert {r.window_start.minute: r.users for r in job.results(spark).collect()} == {10: 2, 11: 1, 12: 1, 13: 1, 14: 1}
    assert [r.line for r in spark.read.parquet(f"{tmp_path}/out/quarantine").select("line").collect()] == ["not a visit"]


def test_windows_stay_open_for_later_visits_without_a_checkpoint_of_the_batch(spark, tmp_path, monkeypatch):
    """The batch is kept while it is handled, so that nothing needs to write it again."""
    monkeypatch.setattr(DataFrame, "checkpoint", lambda *_, **__: pytest.fail("the batch was written again"))
    job = DistinctUsersPerMinute(str(tmp_path))
    lines = ["ann&2026-01-01 09:10:05", "bo&2026-01-01 09:12:10", "cy&2026-01-01 09:10:30", "dee&2026-01-01 09:11:50", None, "&2026-01-01 09:11:50", "ann&2026-01-01 09:12:20"]
    job(spark.createDataFrame([(0, i, T0, line) for i, line in enumerate(lines)], LANDING_SCHEMA), 0)
    assert [(r.window_start.minute, r.users) for r in job.results(spark).collect()] == [(10, 1)]
    job(spark.createDataFrame([(0, 9, T0, "eve&2026-01-01 09:11:01"), (0, 10, T0, "fay&2026-01-01 09:10:59")], LANDING_SCHEMA), 1)
    job.flush(spark)
    assert {r.window_start.minute: r.users for r in job.results(spark).collect()} == {10: 1, 11: 2, 12: 2}
    assert sorted(r.line or "" for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == ["", "&2026-01-01 09:11:50"]


def test_upsert_counts_each_record_once(spark, tmp_path):
    lines = ["2026-01-01&u1||10", "2026-01-01&u2||2147483647", "bad line", "2026-01-02&u1||-5", "2026-01-01&u1||1"]
    job = DailyTotals(f"{tmp_path}/out")
    for number, part in enumerate(parts_of(lines, 2)):
        land(spark, f"{tmp_path}/in", part, number)
        start_on_new_messages(stream(spark, f"{tmp_path}/in"), job, MessageLog(f"{tmp_path}/log"), f"{tmp_path}/ck").awaitTermination()
    got = {str(r.day): (r.records, r.total) for r in job.table(spark).collect()}
    assert got == {"2026-01-01": (3, 10 + 2147483647 + 1), "2026-01-02": (1, -5)}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").filter(F.col("line") == "bad line").count() == 1


def test_text_files_keep_every_line_as_written(spark, tmp_path):
    folder = tmp_path / "text" / "shard=1" / "first=5"
    folder.mkdir(parents=True)
    (folder / "a.txt").write_bytes(b"x\ry\n\n z \n\n")
    assert sorted(r.line for r in read_text_files(spark, str(folder)).collect()) == ["", "", " z ", "x\ry"]
    text_line_stream(spark, str(tmp_path / "text")).writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
        "checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out").orderBy("msg_offset").collect()
    assert [(r.shard, r.msg_offset, r.line) for r in got] == [(1, 5, "x\ry"), (1, 6, ""), (1, 7, " z "), (1, 8, "")]


def test_a_micro_batch_takes_a_text_file_for_each_task(spark, tmp_path):
    tasks = spark.sparkContext.defaultParallelism
    for first in range(2 * tasks):
        folder = tmp_path / "text" / "shard=0" / f"first={first}"
        folder.mkdir(parents=True)
        (folder / "a.txt").write_bytes(b"line\n")
    query = land_text_lines(text_line_stream(spark, str(tmp_path / "text")), f"{tmp_path}/out", f"{tmp_path}/ck")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [tasks, tasks]
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/out").collect()) == list(range(2 * tasks))


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n", " ", "\u2028"])
def test_nothing_may_follow_a_number_or_date(spark, end):
    df = spark.createDataFrame([(f"12{end}", f"2026-01-02{end}", f"2026-01-02 03:04:05{end}", f"ab {end}")], "i string, d string, t string, w string")
    row = df.select(strict_int("i"), strict_date("d"), strict_utc_datetime("t"), split_tokens("w")).first()
    assert row[:3] == (None, None, None)
    assert row[3] == (["ab"] if end == " " else ["ab", end])
