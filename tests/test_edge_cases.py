"""The operators on a 15-row log whose results were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.config import FEATURE_PAGES
from churnscope.functions.encoders import event_datetime
from churnscope.operators import cleaning, features, labeling, reports
from churnscope.sources.schemas import MATRIX_COLUMNS
from tests.fixtures import edge_log, make_log


@pytest.fixture()
def clean(spark):
    return cleaning.clean_events(edge_log(spark))


def test_cleaning_keeps_twelve_rows(spark, clean):
    assert clean.count() == 12
    audit = cleaning.cleaning_audit(edge_log(spark)).first().asDict()
    assert audit == {
        "raw_rows": 15, "null_user_rows": 1, "empty_user_rows": 1, "null_session_rows": 1, "clean_rows": 12, "users": 4,
    }
    reasons = sorted(r.reason for r in cleaning.rejected_events(edge_log(spark)).collect())
    assert reasons == ["empty_user", "null_session", "null_user"]


def test_only_u1_churns_and_time_is_truncated(clean):
    labelled = labeling.label_events(clean)
    churn = {r.user_id: r.churn for r in labelled.select("user_id", "churn").distinct().collect()}
    assert churn == {"u1": 1, "u2": 0, "u3": 0, "u4": 0}
    first = labelled.where(F.col("ts_ms") == 1704067260999).first()
    assert first.date_time == "2024-01-01 00:01:00"
    assert [r.user_id for r in labeling.churned_users(clean).collect()] == ["u1"]


def test_feature_matrix_by_hand(clean):
    rows = {r.user_id: r.asDict() for r in features.user_feature_matrix(clean).collect()}
    assert list(features.user_feature_matrix(clean).columns) == list(MATRIX_COLUMNS)
    expected = {
        "u1": (1, 0, 1, 150.0, 250.0, 100.0, 2, 2, 0, 3, 1),
        "u2": (0, 1, 0, 100.0, 100.0, 100.0, 1, 1, 0, 1, 1),
        "u3": (0, 2, 2, None, None, None, None, 1, 1, 0, 0),
        "u4": (0, 1, 0, 50.0, 50.0, 50.0, 1, 1, 1, 1, 0),
    }
    cols = ["churn", "gender_code", "max_level", "avg_length", "max_length", "min_length", "songs_count",
            "session_count", "page_home", "page_next_song", "page_thumbs_up"]
    for user, values in expected.items():
        assert tuple(rows[user][c] for c in cols) == values, user
    others = [c for c in MATRIX_COLUMNS if c.startswith("page_") and c not in cols]
    assert all(rows[u][c] == 0 for u in rows for c in others)


def test_cohort_reports_by_hand(clean):
    share = {(r.page, r.churn): r.prop for r in reports.page_churn_share(clean).collect()}
    assert len(share) == 8
    assert share[("NextSong", 1)] == pytest.approx(0.6)
    assert share[("Thumbs Up", 1)] == pytest.approx(0.5)
    assert share[("Cancel", 1)] == pytest.approx(1.0)
    assert share[("Cancellation Confirmation", 1)] == pytest.approx(0.5)
    assert ("Home", 1) not in share
    assert reports.tier_membership(clean).count() == 6
    assert sorted(tuple(r) for r in reports.songs_by_cohort(clean).collect()) == [(0, 1), (0, 1), (1, 2)]


def test_page_report_is_sorted(clean):
    rows = [(r.page, r.churn) for r in reports.page_churn_share(clean).collect()]
    assert rows == sorted(rows)


def test_empty_log(spark):
    empty = cleaning.clean_events(make_log(spark, []))
    assert features.user_feature_matrix(empty).count() == 0
    audit = cleaning.cleaning_audit(make_log(spark, [])).first()
    assert (audit.raw_rows, audit.clean_rows, audit.users) == (0, 0, 0)
    counted = labeling.churned_user_count(empty).first()
    assert (counted.users, counted.churned, counted.churn_rate) == (0, 0, None)


def test_no_churners(spark):
    clean = cleaning.clean_events(make_log(spark, [(1, "a", 1, "Home", "free", "F", None, None)]))
    assert labeling.churned_users(clean).count() == 0
    assert {r.churn for r in reports.page_churn_share(clean).collect()} == {0}


def test_null_page_keeps_null_share(spark):
    rows = [(1, "a", 1, None, "free", "F", None, None), (2, "a", 1, "Home", "free", "F", None, None)]
    report = {r.page: r for r in reports.page_churn_share(cleaning.clean_events(make_log(spark, rows))).collect()}
    assert report[None].count_s == 1 and report[None]["count"] is None and report[None].prop is None
    assert report["Home"].prop == 1.0


def test_page_names_with_dots_and_collisions():
    assert features.check_page_columns(["Add to Playlist", "NextSong", "a.b"]) == [
        "page_add_to_playlist", "page_next_song", "page_a_b",
    ]
    with pytest.raises(ValueError):
        features.check_page_columns(["Thumbs Up", "Thumbs  Up"])


def test_numeric_user_ids(spark):
    df = spark.createDataFrame([(1, 5, "Home"), (None, 5, "Home"), (2, None, "Home")], "user_id long, session_id long, page string")
    assert cleaning.clean_events(df).count() == 1


def test_python_and_spark_column_names_agree(spark):
    from churnscope.config import ACCOUNT_PAGES
    from churnscope.functions.naming import page_column_name, page_column_name_of

    pages = list(ACCOUNT_PAGES) + ["  Lead blank", "Tab\there", "émoji ☺ page", "ABCDef", "x.y-z"]
    df = spark.createDataFrame([(p,) for p in pages], "page string")
    got = [r.c for r in df.select(page_column_name(F.col("page")).alias("c")).collect()]
    assert got == [page_column_name_of(p) for p in pages]
    assert page_column_name_of("NextSong") == "page_next_song"
    assert len(FEATURE_PAGES) == 17


def test_event_datetime_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(event_datetime(F.lit(1704067260999)).alias("t")).first()
        assert row.t == "2024-01-01 00:01:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
