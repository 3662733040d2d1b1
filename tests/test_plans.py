"""Physical plans: one pruned, filtered scan per grain, no Python in the ETL, no full-log join."""

from __future__ import annotations

import pytest

from churnscope import session
from churnscope.operators import cleaning, features
from churnscope.plans import log_reports, tables
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA, LOG_COLUMNS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_is_one_scan_without_joins(spark, sf001):
    text = plan_text(log_reports.user_feature_matrix(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(session_id), Not(EqualTo(user_id,))]" in text


@pytest.mark.parametrize(
    "name",
    ["page_churn_share", "tier_membership", "events_by_cohort_page", "songs_by_cohort", "daily_activity_by_cohort",
     "user_feature_matrix", "churned_user_count", "page_series", "tier_series", "churn_label_changes"],
)
def test_reports_do_not_join_the_log_or_run_python(spark, sf001, name):
    df = getattr(log_reports, name)(spark, sf001)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan_text(log_reports.churned_users(spark, sf001))
    assert "ReadSchema: struct<user_id:string,session_id:bigint,ts_ms:bigint,page:string,level:string>" in text
    assert "EqualTo(page,Cancellation Confirmation)" in text


def test_whole_rows_are_grouped_only_where_there_may_be_copies(spark):
    rows = [tuple({"user_id": "a", "ts_ms": 5, name: "x"}.get(c) for c in LOG_COLUMNS) for name in ("song", "artist", "song", "page")]
    found = cleaning.repeated_event_rows(spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA))
    assert "LeftSemi" in plan_text(found)
    assert [(r.song, r.artist, r.copies) for r in found.collect()] == [("x", None, 2)]


def test_distinct_counts_of_the_matrices_do_not_multiply_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    clean = tables.cleaned_log(spark, sf0001)
    for matrix in (features.user_feature_matrix(clean, sort=False), features.forecast_feature_matrix(clean, 1775001600000)):
        assert "Expand" not in plan_text(matrix)
        assert matrix.rdd.getNumPartitions() == clean.count() // 100 + 1
