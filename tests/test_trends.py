"""Live rankings, with views that come in several batches, out of order and twice."""

import datetime

from eventide.operators.rankings import slide_counts, top_of_windows
from eventide.operators.event_time import HOUR, MINUTE
from eventide.sources.landing import LANDING_SCHEMA
from eventide.streaming.trends import TrendingItems
from tests.conftest import rows_of

NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)


def views(spark, start, *seen):
    """Messages made up for the test: minute after noon and item."""
    rows = [(0, start + i, NOON + datetime.timedelta(minutes=m), f"u{i}&{item}") for i, (m, item) in enumerate(seen)]
    return spark.createDataFrame([*rows, (1, start, NOON, "no item")], LANDING_SCHEMA)


def test_rankings_follow_all_batches(spark, tmp_path):
    job = TrendingItems(str(tmp_path))
    parts = [views(spark, 0, (1, "b"), (2, "a"), (2, "b"), (59, "c"), (61, "d")), views(spark, 10, (3, "a"), (3, "a"), (200, "e")),
             spark.createDataFrame([], LANDING_SCHEMA), views(spark, 20, (64, "c"), (58, "d"), (58, "d"))]
    for i, part in enumerate(parts):
        job(part, i)
    job(parts[3], 3)  # as after a stop before the batch was committed
    got = job.table(spark)
    noon = [(r.place, r.item, r.views) for r in got.where("hour(window_start) = 12 AND minute(window_start) = 0").orderBy("place").collect()]
    assert noon == [(1, "a", 3), (2, "b", 2), (3, "d", 2)]

    valid = parts[0].union(parts[1]).union(parts[3]).where("shard = 0").selectExpr("arrival_ts", "split_part(line, '&', 2) AS item")
    whole = top_of_windows(slide_counts(valid, "item", 5 * MINUTE), "item", HOUR, 5 * MINUTE, top=3)
    assert rows_of(got) == rows_of(whole)
