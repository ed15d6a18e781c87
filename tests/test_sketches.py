"""Approximate distinct counts stay within their stated error of the exact counts."""

from datetime import timedelta

from pyspark.sql import functions as F

from eventide.plans import keyed, visits
from eventide.plans.common import valid_visits


def test_minute_users_estimate_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = visits.approx_distinct_users_per_minute(spark, base)
    exact = visits.distinct_users_per_minute(spark, base)
    joined = exact.join(est, ["window_start", "window_end"], "full")
    assert joined.filter(F.col("users").isNull() | F.col("users_estimate").isNull()).count() == 0
    bad = joined.filter(F.abs(F.col("users") - F.col("users_estimate"))
                        > F.greatest(F.lit(2.0), F.col("users") * 0.05))
    assert bad.count() == 0


def test_daily_estimates_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = keyed.approx_daily_distinct_users(spark, base)
    exact = keyed.daily_users(spark, base)
    joined = exact.join(est, "day", "full")
    assert joined.count() == exact.count()
    for exact_col, est_col in (("users", "users_estimate"), ("devices", "devices_estimate")):
        bad = joined.filter(F.abs(F.col(exact_col) - F.col(est_col))
                            > F.greatest(F.lit(2.0), F.col(exact_col) * 0.03))
        assert bad.count() == 0


def test_spans_from_minute_summaries(spark, data_root):
    base = f"{data_root}/sf0.01"
    visits_by_hour = {}
    for r in valid_visits(spark, base).selectExpr("date_trunc('HOUR', ts) AS hour", "user").distinct().collect():
        visits_by_hour.setdefault(r.hour, set()).add(r.user)
    got = {r.hour_start: tuple(r)[1:] for r in visits.active_users_by_span(spark, base).collect()}
    assert got.keys() == visits_by_hour.keys()
    for hour, estimates in got.items():
        for hours, estimate in zip((1, 24, 168), estimates):
            exact = len(set().union(*(visits_by_hour.get(hour - timedelta(hours=back), ()) for back in range(hours))))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
