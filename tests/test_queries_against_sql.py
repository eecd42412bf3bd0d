"""Check that named queries expressible in SQL return the same schema and rows as DuckDB."""

from pathlib import Path

import pytest

from eventlens.plans import (
    alerts,
    contacts,
    countries,
    late_data,
    messages,
    price_running,
    price_windows,
    records,
    search,
    streak_history,
    ticks,
    users,
    words,
)
from tests.support import assert_matches_sql

CASES = [
    (alerts.streak_alerts_stream, alerts.STREAK_ALERTS_SQL),
    (alerts.alert_delivery, alerts.DELIVERED_ALERTS_SQL),
    (alerts.streak_state_snapshot, alerts.CURRENT_STREAKS_SQL),
    (alerts.streak_alerts_warm_start, alerts.ALERTS_AFTER_CUTOVER_SQL),
    (alerts.streak_alerts_idle_expiry, alerts.EXPIRING_ALERTS_SQL),
    (alerts.alerts_hourly_dashboard, alerts.HOURLY_ALERT_METRICS_SQL),
    (contacts.contact_fields_extract, contacts.CONTACT_TEXTS_SQL),
    (contacts.contact_column_reshape, contacts.LABELLED_CONTACTS_SQL),
    (contacts.contact_first_rows, contacts.FIRST_CONTACTS_SQL),
    (contacts.contact_name_pieces, contacts.NAME_PIECES_SQL),
    (contacts.contact_sql_lateral_parse, contacts.TYPED_CONTACTS_SQL),
    (contacts.contact_map_country, contacts.STRING_COUNTRIES_SQL),
    (contacts.contact_flat_map_city, contacts.CITIES_SQL),
    (contacts.contact_country_insert, contacts.STORED_COUNTRIES_SQL),
    (contacts.contact_age_join, contacts.CONTACTS_WITH_AGES_SQL),
    (contacts.contact_age_join_stream, contacts.CONTACTS_WITH_AGES_SQL),
    (contacts.contact_latest_upsert, contacts.LATEST_CONTACTS_SQL),
    (contacts.contact_version_history, contacts.CONTACT_VERSIONS_SQL),
    (countries.country_count_max, countries.COUNT_AND_MAX_SQL),
    (countries.country_count_max_changelog, countries.COUNT_AND_MAX_CHANGES_SQL),
    (countries.country_tel_rolling_sum, countries.ROLLING_TEL_SUMS_SQL),
    (countries.distinct_countries_stream, countries.FIRST_APPEARANCES_SQL),
    (countries.country_count_sum_custom, countries.COUNT_AND_SUM_SQL),
    (countries.country_two_largest_tel, countries.TWO_LARGEST_TELS_SQL),
    (
        countries.country_two_largest_tel_changelog,
        countries.TWO_LARGEST_TEL_CHANGES_SQL,
    ),
    (countries.country_count_sum_retracting, countries.CURRENT_COUNT_AND_SUM_SQL),
    (countries.country_age_profile, countries.AGE_PROFILE_SQL),
    (late_data.price_tumbling_sum_late_dropped, late_data.ON_TIME_TOTALS_SQL),
    (late_data.watermark_delay_sweep, late_data.DELAY_SWEEP_SQL),
    (late_data.price_late_arrivals, late_data.LATE_PRICES_SQL),
    (late_data.price_window_upsert, late_data.CORRECTED_TOTALS_SQL),
    (late_data.tick_sliding_count_late_dropped, late_data.ON_TIME_TICK_COUNTS_SQL),
    (messages.greeting_count_window_sum, messages.COUNT_WINDOW_SUMS_SQL),
    (messages.greeting_associative_reduce, messages.RUNNING_PEAKS_SQL),
    (messages.topic_json_consume, messages.JSON_GREETINGS_SQL),
    (messages.topic_streak_alerts, messages.TOPIC_ALERTS_SQL),
    (messages.topic_offset_audit, messages.OFFSET_AUDIT_SQL),
    (price_running.price_running_sum_ttl, price_running.EXPIRING_SUMS_SQL),
    (price_running.price_timer_sum, price_running.TIMER_SUMS_SQL),
    (price_running.price_trailing_max, price_running.TRAILING_MAXIMA_SQL),
    (price_running.price_anomaly_detection, price_running.SCORED_PAYMENTS_SQL),
    (price_windows.price_tumbling_sum, price_windows.TUMBLING_TOTALS_SQL),
    (price_windows.price_sliding_sum, price_windows.SLIDING_TOTALS_SQL),
    (price_windows.price_session_sum, price_windows.SESSION_TOTALS_SQL),
    (price_windows.price_tumbling_mean_custom, price_windows.TUMBLING_MEANS_SQL),
    (price_windows.price_window_custom_summary, price_windows.MINUTE_SUMMARIES_SQL),
    (price_windows.price_count_window_custom_moves, price_windows.PRICE_MOVES_SQL),
    (price_windows.price_events_dedup_stream, price_windows.DISTINCT_RECORDS_SQL),
    (price_windows.price_minute_burstiest_names, price_windows.BURSTIEST_NAMES_SQL),
    (price_windows.price_by_country_hourly, price_windows.HOURLY_COUNTRY_TOTALS_SQL),
    (records.records_multi_sink, records.ROUTED_RECORDS_SQL),
    (records.records_id_plus_length, records.RECORD_LENGTHS_SQL),
    (search.index_static_upsert, search.SINGLE_INDEX_ENTRIES_SQL),
    (search.index_dynamic_upsert, search.NAMED_INDEX_ENTRIES_SQL),
    (streak_history.events_error_streak_alerts, streak_history.ERROR_STREAK_ALERTS_SQL),
    (streak_history.streak_alerts_backfill, streak_history.DATED_ALERTS_SQL),
    (streak_history.streak_episodes, streak_history.EPISODES_SQL),
    (streak_history.streak_threshold_sweep, streak_history.THRESHOLD_SWEEP_SQL),
    (streak_history.daily_top_alerted_users, streak_history.MOST_ALERTED_USERS_SQL),
    (streak_history.user_session_streaks, streak_history.VISIT_STREAKS_SQL),
    (streak_history.streak_state_incremental_merge, streak_history.USER_TOTALS_SQL),
    (
        streak_history.streak_alerts_order_audit,
        streak_history.ORDER_DEPENDENT_ALERTS_SQL,
    ),
    (ticks.tick_tumbling_count, ticks.TUMBLING_COUNTS_SQL),
    (ticks.tick_sliding_count, ticks.SLIDING_COUNTS_SQL),
    (ticks.tick_session_count, ticks.FIXED_GAP_SESSIONS_SQL),
    (ticks.tick_session_dynamic_gap, ticks.DYNAMIC_GAP_SESSIONS_SQL),
    (ticks.tick_session_custom_rhythm, ticks.SESSION_INTERVAL_STATS_SQL),
    (users.user_events_ingest, users.EVENTS_BY_STATUS_SQL),
    (users.abnormal_sliding_bursts, users.ABNORMAL_BURSTS_SQL),
    (users.abnormal_unresolved_timers, users.UNRESOLVED_ABNORMALITIES_SQL),
    (users.lockstep_user_groups, users.LOCKSTEP_GROUPS_SQL),
    (words.word_count_text_files, words.WORD_COUNTS_SQL),
    (words.word_count_csv_changelog, words.LIVE_WORD_COUNTS_SQL),
    (words.word_running_counts_stream, words.RUNNING_WORD_COUNTS_SQL),
    (words.word_count_change_records, words.WORD_COUNT_CHANGES_SQL),
    (words.top_words_by_language, words.TOP_WORDS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


ORDER_DEPENDENT_QUERIES = [
    alerts.streak_alerts_stream,
    alerts.streak_alerts_idle_expiry,
    countries.country_count_max_changelog,
    countries.country_two_largest_tel_changelog,
    late_data.price_tumbling_sum_late_dropped,
    messages.greeting_count_window_sum,
    messages.topic_streak_alerts,
    price_running.price_running_sum_ttl,
    price_running.price_timer_sum,
    price_running.price_trailing_max,
    streak_history.user_session_streaks,
    users.abnormal_unresolved_timers,
]


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES)
def test_edge_cases_with_sliced_keys_match_reference_sql(
    spark, tables, as_if_large, query
):
    edge_case_dir = Path(tables).with_name("odd")
    if not edge_case_dir.exists():
        pytest.skip("TEST_DATA_DIR has no tables with odd rows")
    assert_matches_sql(
        query(spark, str(edge_case_dir)), dict(CASES)[query], edge_case_dir
    )
