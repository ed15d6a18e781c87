"""Every job with a SQL statement of the same result is compared with it on DuckDB."""

import pytest

from eventide.plans import activity, generated, ingest, keyed, readings, sensors, sinks, text, visits
from tests.conftest import assert_matches_sql

JOBS = [
    (ingest.parse_visit_lines, visits.PARSE_VISIT_LINES_SQL),
    (visits.watermark_strategy, visits.WATERMARK_STRATEGY_SQL),
    (visits.lateness_audit, visits.LATENESS_AUDIT_SQL),
    (visits.drop_late_visits, visits.DROP_LATE_VISITS_SQL),
    (visits.late_visits_per_window, visits.LATE_VISITS_PER_WINDOW_SQL),
    (visits.distinct_users_per_minute, visits.DISTINCT_USERS_PER_MINUTE_SQL),
    (visits.event_time_parsed_fallback, visits.EVENT_TIME_PARSED_FALLBACK_SQL),
    (visits.distinct_users_per_minute_fallback, visits.DISTINCT_USERS_PER_MINUTE_FALLBACK_SQL),
    (visits.occurrence_index, visits.OCCURRENCE_INDEX_SQL),
    (visits.user_visit_sessions, visits.USER_VISIT_SESSIONS_SQL),
    (visits.hourly_users_early_results, visits.HOURLY_USERS_EARLY_RESULTS_SQL),
    (visits.broadcast_latest_control, visits.BROADCAST_LATEST_CONTROL_SQL),
    (visits.visits_per_control_setting, visits.VISITS_PER_CONTROL_SETTING_SQL),
    (visits.watermark_min_of_inputs, visits.WATERMARK_MIN_OF_INPUTS_SQL),
    (ingest.parse_reading_lines, readings.PARSE_READING_LINES_SQL),
    (ingest.parse_item_lines, keyed.PARSE_ITEM_LINES_SQL),
    (ingest.parse_device_lines, keyed.PARSE_DEVICE_LINES_SQL),
    (ingest.parse_amount_lines, keyed.PARSE_AMOUNT_LINES_SQL),
    (ingest.ingest_quality_summary, ingest.INGEST_QUALITY_SUMMARY_SQL),
    (readings.event_time_epoch, readings.EVENT_TIME_EPOCH_SQL),
    (readings.watermark_bounded, readings.WATERMARK_BOUNDED_SQL),
    (readings.watermark_seeded, readings.WATERMARK_SEEDED_SQL),
    (readings.state_value_sum, readings.STATE_VALUE_SUM_SQL),
    (readings.running_min, readings.RUNNING_MIN_SQL),
    (readings.running_min_by_key, readings.RUNNING_MIN_BY_SQL),
    (readings.project_fields, readings.PROJECT_FIELDS_SQL),
    (readings.split_select_parity, readings.SPLIT_SELECT_PARITY_SQL),
    (readings.iterate_until_nonpositive_readings, readings.ITERATE_UNTIL_NONPOSITIVE_SQL),
    (readings.connect_co_map, readings.CONNECT_CO_MAP_SQL),
    (readings.tumbling_all, readings.TUMBLING_ALL_SQL),
    (readings.tumbling_keyed, readings.TUMBLING_KEYED_SQL),
    (readings.sliding_all, readings.SLIDING_ALL_SQL),
    (readings.session_keyed, readings.SESSION_KEYED_SQL),
    (readings.proc_session_keyed, readings.PROC_SESSION_KEYED_SQL),
    (readings.proc_tumbling_all, readings.PROC_TUMBLING_ALL_SQL),
    (readings.proc_tumbling_keyed, readings.PROC_TUMBLING_KEYED_SQL),
    (readings.proc_sliding_all, readings.PROC_SLIDING_ALL_SQL),
    (readings.proc_sliding_keyed, readings.PROC_SLIDING_KEYED_SQL),
    (readings.count_window_all, readings.COUNT_WINDOW_ALL_SQL),
    (readings.count_window_keyed, readings.COUNT_WINDOW_KEYED_SQL),
    (readings.window_sum_first, readings.WINDOW_SUM_FIRST_SQL),
    (readings.window_reduce, readings.WINDOW_REDUCE_SQL),
    (readings.window_fold, readings.WINDOW_FOLD_SQL),
    (readings.window_avg, readings.WINDOW_AVG_SQL),
    (readings.window_min_row, readings.WINDOW_MIN_ROW_SQL),
    (readings.window_report, readings.WINDOW_REPORT_SQL),
    (readings.window_apply_sum, readings.WINDOW_APPLY_SQL),
    (readings.window_rows, readings.WINDOW_ROWS_SQL),
    (readings.trigger_on_watermark, readings.TRIGGER_ON_WATERMARK_SQL),
    (readings.trigger_count_or_time, readings.TRIGGER_COUNT_OR_TIME_SQL),
    (readings.trigger_purging_periodic, readings.TRIGGER_PURGING_PERIODIC_SQL),
    (readings.trigger_periodic_cumulative, readings.TRIGGER_PERIODIC_CUMULATIVE_SQL),
    (readings.evict_after_cumulative, readings.EVICT_AFTER_CUMULATIVE_SQL),
    (readings.evict_count, readings.EVICT_COUNT_SQL),
    (readings.evict_time, readings.EVICT_TIME_SQL),
    (readings.evict_predicate, readings.EVICT_PREDICATE_SQL),
    (keyed.user_distinct_items, keyed.USER_DISTINCT_ITEMS_SQL),
    (keyed.running_reduce_items, keyed.RUNNING_REDUCE_SQL),
    (keyed.daily_distinct_users, keyed.DAILY_DISTINCT_USERS_SQL),
    (keyed.daily_running_total, keyed.DAILY_RUNNING_TOTAL_SQL),
    (keyed.running_sum_composite_key, keyed.RUNNING_SUM_COMPOSITE_KEY_SQL),
    (keyed.running_sum_by_field, keyed.RUNNING_SUM_BY_FIELD_SQL),
    (keyed.daily_users, keyed.DAILY_USERS_UPSERT_SQL),
    (keyed.daily_totals, keyed.DAILY_TOTALS_UPSERT_SQL),
    (keyed.user_item_lists, keyed.USER_ITEM_LISTS_UPSERT_SQL),
    (text.map_upper_lines, text.MAP_UPPER_SQL),
    (text.map_partition_tag, text.MAP_PARTITION_TAG_SQL),
    (text.flat_map_words, text.FLAT_MAP_WORDS_SQL),
    (text.filter_prefix_a, text.FILTER_PREFIX_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.running_fold_words, text.RUNNING_FOLD_SQL),
    (text.word_count_totals, text.WORD_COUNT_TOTALS_SQL),
    (text.union_text_and_control, text.UNION_ALL_SQL),
    (text.sink_labeled_lines, text.SINK_LABELED_LINES_SQL),
    (generated.source_elements, generated.SOURCE_ELEMENTS_SQL),
    (generated.source_sequence, generated.SOURCE_SEQUENCE_SQL),
    (generated.source_cyclic, generated.SOURCE_CYCLIC_SQL),
    (generated.source_cyclic_sharded, generated.SOURCE_CYCLIC_SHARDED_SQL),
    (sinks.sink_buffered_groups, sinks.SINK_BUFFERED_GROUPS_SQL),
    (activity.daily_user_activity, activity.DAILY_USER_ACTIVITY_SQL),
    (activity.control_setting_durations, activity.CONTROL_SETTING_DURATIONS_SQL),
    (activity.item_revenue_attribution, activity.ITEM_REVENUE_ATTRIBUTION_SQL),
    (activity.visitor_retention, activity.VISITOR_RETENTION_SQL),
    (keyed.trending_items, keyed.TRENDING_ITEMS_SQL),
    (keyed.revenue_so_far_today, keyed.REVENUE_SO_FAR_TODAY_SQL),
    (sensors.watermark_per_shard, sensors.WATERMARK_PER_SHARD_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_scale(spark, data_root, job, sql):
    base = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, base), base, sql)


ODD = ["lateness_audit", "distinct_users_per_minute", "user_visit_sessions", "broadcast_latest_control",
       "running_min_by_key", "tumbling_keyed", "trigger_periodic_cumulative", "user_distinct_items",
       "daily_distinct_users", "running_word_count", "ingest_quality_summary", "sink_buffered_groups",
       "daily_user_activity", "control_setting_durations", "watermark_per_shard",
       "item_revenue_attribution", "visitor_retention", "trending_items", "revenue_so_far_today"]


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j[0].__name__ in ODD],
                         ids=[j.__name__ for j, _ in JOBS if j.__name__ in ODD])
def test_odd_rows(spark, data_root, job, sql):
    """Nulls, replays and repeated keys: the tables next to the scale folders."""
    import os
    base = f"{data_root}/odd"
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, base), base, sql)
