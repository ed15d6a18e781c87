"""Live takings of the day, with quiet hours, payments that come late and a repeated batch."""

import datetime

from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.takings import TakingsToday
from tests.conftest import rows_of

MIDNIGHT = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def payments(spark, start, *paid):
    """Messages made up for the test: minute after the first midnight, and amount or a word that is none."""
    return spark.createDataFrame([(0, start + i, MIDNIGHT + datetime.timedelta(minutes=m), f"2026-03-02&u{i}||{amount}") for i, (m, amount) in enumerate(paid)], LANDING_SCHEMA)


def at(df, minute):
    rows = df.where(f"unix_seconds(as_of) = {int(MIDNIGHT.timestamp()) + 60 * minute}").collect()
    return [(r.payments, r.amount_total, r.day_before_total) for r in rows]


def test_marks_pass_without_payments(spark, tmp_path):
    job = TakingsToday(str(tmp_path / "live"))
    job(payments(spark, 0, (5, 10), (10, 7)), 0)
    assert at(job.table(spark), 10) == [(1, 10, None)] and at(job.table(spark), 20) == []
    job(payments(spark, 10, (65, "none")), 1)
    assert at(job.table(spark), 60) == [(2, 17, None)] and at(job.table(spark), 70) == []
    last = payments(spark, 20, (3000, 4), (62, -2))
    job(last, 2)
    job(last, 2)  # as after a stop before the batch was committed
    job(spark.createDataFrame([], LANDING_SCHEMA), 3)
    table = job.table(spark)
    assert at(table, 70) == at(table, 1440) == [(3, 15, None)]
    assert at(table, 1450) == []  # nothing was paid on the second day
    assert at(table, 2890) == [(0, 0, None)] and at(job.marks_ahead(spark), 3010) == [(1, 4, None)]

    once = TakingsToday(str(tmp_path / "once"))
    once(payments(spark, 0, (5, 10), (10, 7), (65, "none"), (3000, 4), (62, -2)), 0)
    whole = once.table(spark).union(once.marks_ahead(spark))
    assert rows_of(table.union(job.marks_ahead(spark))) == rows_of(whole) and whole.count() == 288


def test_day_before_at_the_same_time(spark, tmp_path):
    job = TakingsToday(str(tmp_path))
    job(payments(spark, 0, (5, 10), (700, 5), (1445, 1)), 0)
    job(payments(spark, 10, (1500, 2), (6, 100)), 1)
    assert at(job.table(spark), 1450) == [(1, 1, 110)] and at(job.marks_ahead(spark), 2880) == [(2, 3, 115)]
