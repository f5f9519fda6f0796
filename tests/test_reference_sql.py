"""Every job against its reference SQL on small and deliberately messy tables."""

import os

import pytest

from eventloom.plans import activity, behaviour, counters, crowds, live, text, traffic, upkeep

from .compare import assert_same, duck

CASES = [
    (activity, "activity_geo_counts", "GEO_SERVICE_COUNTS_SQL"),
    (activity, "activity_type_counts_upsert", "TYPE_COUNTS_SQL"),
    (activity, "activity_name_enrich", "NAME_ENRICH_SQL"),
    (activity, "activity_box_geocode", "BOX_GEOCODE_SQL"),
    (activity, "activity_service_geocode", "SERVICE_GEOCODE_SQL"),
    (activity, "activity_province_counts", "PROVINCE_COUNTS_SQL"),
    (activity, "activity_counts_trace", "COUNTS_TRACE_SQL"),
    (activity, "activity_hash_entries", "HASH_ENTRIES_SQL"),
    (activity, "activity_log_ingest", "LOG_INGEST_SQL"),
    (activity, "activity_log_parse_quarantine", "PARSE_QUARANTINE_SQL"),
    (activity, "current_activity_names", "CURRENT_NAMES_SQL"),
    (activity, "geo_reply_resolution", "REPLY_RESOLUTION_SQL"),
    (activity, "activity_daily_unique_users", "DAILY_UNIQUE_USERS_SQL"),
    (activity, "top_activities_per_province", "TOP_ACTIVITIES_SQL"),
    (activity, "user_activity_profile", "USER_PROFILE_SQL"),
    (activity, "activity_enriched_table", "ENRICHED_TABLE_SQL"),
    (activity, "activity_box_counts", "BOX_COUNTS_SQL"),
    (activity, "replay_report", "REPLAY_REPORT_SQL"),
    (activity, "activity_type_sliding_counts", "SLIDING_COUNTS_SQL"),
    (activity, "province_hourly_counts", "PROVINCE_HOURLY_SQL"),
    (activity, "activity_lateness_report", "LATENESS_REPORT_SQL"),
    (activity, "hourly_activity_counts", "HOURLY_COUNTS_SQL"),
    (activity, "user_activity_sessions", "USER_SESSIONS_SQL"),
    (activity, "user_name_lookup", "USER_NAME_LOOKUP_SQL"),
    (activity, "broker_topic_read", "TOPIC_READ_SQL"),
    (activity, "activity_late_hourly_counts", "LATE_HOURLY_COUNTS_SQL"),
    (activity, "geocode_agreement", "GEOCODE_AGREEMENT_SQL"),
    (behaviour, "activity_conversion_funnel", "CONVERSION_FUNNEL_SQL"),
    (behaviour, "activity_retention", "RETENTION_SQL"),
    (behaviour, "activity_version_usage", "VERSION_USAGE_SQL"),
    (behaviour, "geocode_retry_list", "GEOCODE_RETRY_SQL"),
    (behaviour, "user_flood_watch", "FLOOD_WATCH_SQL"),
    (traffic, "busiest_sensors_stream", "BUSIEST_SENSORS_SQL"),
    (crowds, "related_activities", "RELATED_SQL"),
    (crowds, "activity_transitions", "TRANSITIONS_SQL"),
    (crowds, "activity_peak_users", "PEAK_USERS_SQL"),
    (upkeep, "missing_names_report", "MISSING_NAMES_SQL"),
    (upkeep, "daily_counts_restated", "DAILY_COUNTS_SQL"),
    (live, "user_participation_trace", "PARTICIPATION_SQL"),
    (live, "sensor_silence_alerts", "SILENCE_SQL"),
    (traffic, "parse_traffic_records", "PARSE_TRAFFIC_SQL"),
    (traffic, "group_sum", "GROUP_SUM_SQL"),
    (traffic, "global_reduce", "GLOBAL_REDUCE_SQL"),
    (traffic, "sensor_tumbling_sum", "SENSOR_TUMBLING_SQL"),
    (traffic, "global_tumbling_sum", "GLOBAL_TUMBLING_SQL"),
    (traffic, "sensor_sliding_sum", "SENSOR_SLIDING_SQL"),
    (traffic, "global_sliding_sum", "GLOBAL_SLIDING_SQL"),
    (traffic, "sensor_processing_sessions", "PROCESSING_SESSIONS_SQL"),
    (traffic, "sensor_event_tumbling", "EVENT_TUMBLING_SQL"),
    (traffic, "sensor_minute_stream_totals", "MINUTE_STREAM_TOTALS_SQL"),
    (traffic, "sensor_event_sliding", "EVENT_SLIDING_SQL"),
    (traffic, "watermark_drop_late", "DROP_LATE_SQL"),
    (traffic, "late_traffic_windows", "LATE_WINDOWS_SQL"),
    (traffic, "late_side_output", "SIDE_OUTPUT_SQL"),
    (traffic, "allowed_lateness_updates", "LATENESS_UPDATES_SQL"),
    (traffic, "window_apply_last_ts", "WINDOW_APPLY_SQL"),
    (traffic, "sensor_event_sessions", "EVENT_SESSIONS_SQL"),
    (counters, "validate_counter_lines", "VALIDATE_SQL"),
    (counters, "word_totals_to_hash", "WORD_HASH_SQL"),
    (counters, "group_reduce", "GROUP_REDUCE_SQL"),
    (counters, "map_state_sum", "MAP_STATE_SQL"),
    (counters, "whole_line_counts", "WHOLE_LINE_SQL"),
    (counters, "approx_frequent_words", "FREQUENT_WORDS_SQL"),
    (counters, "running_sum_trace", "RUNNING_SUM_SQL"),
    (counters, "reject_marker_running_sum", "REJECT_RUNNING_SUM_SQL"),
    (counters, "running_max_trace", "RUNNING_MAX_SQL"),
    (counters, "stateful_count_trace", "STATEFUL_COUNT_SQL"),
    (counters, "running_reduce_trace", "RUNNING_REDUCE_SQL"),
    (counters, "word_count_windows", "WORD_COUNT_WINDOWS_SQL"),
    (counters, "global_count_windows", "GLOBAL_COUNT_WINDOWS_SQL"),
    (counters, "broker_pattern_read", "PATTERN_READ_SQL"),
    (counters, "resumable_pattern_word_count", "PATTERN_WORD_COUNT_SQL"),
    (counters, "connect_streams", "CONNECT_STREAMS_SQL"),
    (counters, "changelog_table", "CHANGELOG_SQL"),
    (text, "tokenize_lines", "TOKENIZE_SQL"),
    (text, "stream_token_count", "TOKEN_COUNT_SQL"),
    (text, "batch_word_count_csv", "CSV_WORD_COUNT_SQL"),
    (text, "expand_place_hierarchy", "PLACE_LEVELS_SQL"),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(os.path.join(data_root, name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, connections, folder, module, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(getattr(module, job)(spark, path), connections[folder], getattr(module, sql))
