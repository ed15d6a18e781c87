"""A caller's own function on whole windows. All readings are made up for the test."""

import datetime as dt

from pyspark.sql import types as T

from eventide.operators.windows import window_apply

START = dt.datetime(2026, 1, 1)
RESULT = T.StructType().add("key", "string").add("window_start", "timestamp").add("window_end", "timestamp").add("letters", "string")


def test_each_window_is_handed_over_whole_and_as_plain_rows(spark):
    windows = [(key, START + dt.timedelta(seconds=5 * i), START + dt.timedelta(seconds=5 * i + 5)) for key in ("a", "b", None) for i in range(300)]
    rows = [(chr(97 + n), *window) for n in range(3) for window in windows]
    df = spark.createDataFrame(rows, "letter string, key string, window_start timestamp, window_end timestamp").repartition(5)
    letters = lambda window, rows: [(*window, "".join(sorted(row.letter for row in rows)))] if window[0] != "b" else []
    found = window_apply(df, ["key"], letters, RESULT)
    assert {tuple(r) for r in found.collect()} == {(*window, "abc") for window in windows if window[0] != "b"}
    assert found.count() == 600
    # a data frame for each window would cost far more than the window's rows
    assert "InPandas" not in found._jdf.queryExecution().toString()
