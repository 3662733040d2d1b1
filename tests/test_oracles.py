"""Each report equals the SQL statement of the same result, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import jobs, log_reports, modeling, streams
from tests.compare import assert_same, duckdb_for

# (function, SQL) pairs: the function builds the result with Spark, the SQL states it.
CASES = {
    "labelled_event_log": (log_reports.labelled_event_log, log_reports.LABELLED_EVENT_LOG_SQL),
    "rejected_events": (log_reports.rejected_events, log_reports.REJECTED_EVENTS_SQL),
    "cleaning_audit": (log_reports.cleaning_audit, log_reports.CLEANING_AUDIT_SQL),
    "churned_users": (log_reports.churned_users, log_reports.CHURNED_USERS_SQL),
    "churned_user_count": (log_reports.churned_user_count, log_reports.CHURNED_USER_COUNT_SQL),
    "repeated_event_rows": (log_reports.repeated_event_rows, log_reports.REPEATED_EVENT_ROWS_SQL),
    "user_length_stats": (log_reports.user_length_stats, log_reports.USER_LENGTH_STATS_SQL),
    "user_song_count": (log_reports.user_song_count, log_reports.USER_SONG_COUNT_SQL),
    "user_session_count": (log_reports.user_session_count, log_reports.USER_SESSION_COUNT_SQL),
    "user_page_counts": (log_reports.user_page_counts, log_reports.USER_PAGE_COUNTS_SQL),
    "page_vocabulary": (log_reports.page_vocabulary, log_reports.PAGE_VOCABULARY_SQL),
    "user_page_pivot": (log_reports.user_page_pivot, log_reports.USER_PAGE_PIVOT_SQL),
    "user_profile": (log_reports.user_profile, log_reports.USER_PROFILE_SQL),
    "user_feature_matrix": (log_reports.user_feature_matrix, log_reports.USER_FEATURE_MATRIX_SQL),
    "cohort_filter": (log_reports.cohort_filter, log_reports.COHORT_FILTER_SQL),
    "matrix_preview": (log_reports.matrix_preview, log_reports.MATRIX_PREVIEW_SQL),
    "tier_membership": (log_reports.tier_membership, log_reports.TIER_MEMBERSHIP_SQL),
    "users_by_cohort_tier": (log_reports.users_by_cohort_tier, log_reports.USERS_BY_COHORT_TIER_SQL),
    "events_by_cohort_page": (log_reports.events_by_cohort_page, log_reports.EVENTS_BY_COHORT_PAGE_SQL),
    "events_by_page": (log_reports.events_by_page, log_reports.EVENTS_BY_PAGE_SQL),
    "page_churn_share": (log_reports.page_churn_share, log_reports.PAGE_CHURN_SHARE_SQL),
    "songs_by_cohort": (log_reports.songs_by_cohort, log_reports.SONGS_BY_COHORT_SQL),
    "songs_histogram": (log_reports.songs_histogram, log_reports.SONGS_HISTOGRAM_SQL),
    "page_series": (log_reports.page_series, log_reports.PAGE_SERIES_SQL),
    "tier_series": (log_reports.tier_series, log_reports.TIER_SERIES_SQL),
    "churn_rate_by_tier": (log_reports.churn_rate_by_tier, log_reports.CHURN_RATE_BY_TIER_SQL),
    "page_rate_by_cohort": (log_reports.page_rate_by_cohort, log_reports.PAGE_RATE_BY_COHORT_SQL),
    "daily_activity_by_cohort": (log_reports.daily_activity_by_cohort, log_reports.DAILY_ACTIVITY_BY_COHORT_SQL),
    "user_activity_span": (log_reports.user_activity_span, log_reports.USER_ACTIVITY_SPAN_SQL),
    "tier_change_users": (log_reports.tier_change_users, log_reports.TIER_CHANGE_USERS_SQL),
    "downgraded_users": (log_reports.downgraded_users, log_reports.DOWNGRADED_USERS_SQL),
    "session_summary": (log_reports.session_summary, log_reports.SESSION_SUMMARY_SQL),
    "churn_label_changes": (log_reports.churn_label_changes, log_reports.CHURN_LABEL_CHANGES_SQL),
    "index_label": (modeling.index_label, modeling.INDEX_LABEL_SQL),
    "train_test_split": (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL),
    "evaluate_f1": (modeling.evaluate_f1, modeling.EVALUATE_F1_SQL),
    "etl_job": (jobs.etl_job, log_reports.USER_FEATURE_MATRIX_SQL),
    "log_ingest_job": (jobs.log_ingest_job, log_reports.LOG_INGEST_SQL),
    "incremental_update_job": (jobs.incremental_update_job, log_reports.MERGED_FEATURE_MATRIX_SQL),
    "matrix_csv_round_trip": (jobs.matrix_csv_round_trip, log_reports.FEATURE_EXPORT_SQL),
    "streaming_log_ingest": (streams.streaming_log_ingest, log_reports.STREAMING_LOG_INGEST_SQL),
    "streaming_feature_matrix": (streams.streaming_feature_matrix, log_reports.USER_FEATURE_MATRIX_SQL),
    "streaming_page_churn_share": (streams.streaming_page_churn_share, log_reports.PAGE_CHURN_SHARE_SQL),
    "streaming_churn_alerts": (streams.streaming_churn_alerts, log_reports.CHURN_ALERTS_SQL),
    "streaming_daily_page_counts": (streams.streaming_daily_page_counts, log_reports.DAILY_PAGE_COUNTS_SQL),
    "streaming_session_summary": (streams.streaming_session_summary, log_reports.SESSION_SUMMARY_SQL),
    "join_feature_blocks": (log_reports.join_feature_blocks, log_reports.USER_FEATURE_MATRIX_SQL),
    "user_tenure": (log_reports.user_tenure, log_reports.USER_TENURE_SQL),
    "churn_rate_by_platform": (log_reports.churn_rate_by_platform, log_reports.CHURN_RATE_BY_PLATFORM_SQL),
    "matrix_column_profile": (log_reports.matrix_column_profile, log_reports.MATRIX_COLUMN_PROFILE_SQL),
    "cohort_feature_summary": (log_reports.cohort_feature_summary, log_reports.COHORT_FEATURE_SUMMARY_SQL),
}

ORDERED = {"page_churn_share", "page_vocabulary", "user_feature_matrix", "matrix_preview", "etl_job"}


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_for(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), con, sql, ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name", ["user_feature_matrix", "page_churn_share", "session_summary", "tier_membership", "repeated_event_rows"]
)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duckdb_for(odd), sql)
