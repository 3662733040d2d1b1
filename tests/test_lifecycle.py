"""Reports on how users stay and leave."""

from __future__ import annotations

import pytest

from churnscope.operators import features, lifecycle
from churnscope.plans import lifecycle_reports as reports
from churnscope.plans import tables
from churnscope.sources.schemas import FEATURE_COLUMNS
from tests.compare import assert_same, duckdb_for

CASES = {
    "tenure": (reports.user_tenure_features, reports.USER_TENURE_FEATURES_SQL),
    "gaps": (reports.session_gap_features, reports.SESSION_GAP_FEATURES_SQL),
    "retention": (reports.weekly_cohort_retention, reports.WEEKLY_COHORT_RETENTION_SQL),
    "reasons": (reports.churn_reason_pages, reports.CHURN_REASON_PAGES_SQL),
    "survival": (reports.churn_survival_curve, reports.CHURN_SURVIVAL_CURVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), duckdb_for(sf001), sql)


def test_drift_matches_sorted_values(spark, sf001):
    got = {r.feature: r for r in reports.feature_drift_report(spark, sf001).collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    trained = tables.feature_export(spark, sf001).toPandas()
    current = features.user_feature_matrix(tables.cleaned_log(spark, sf001)).toPandas()
    for c in FEATURE_COLUMNS:
        a, b = trained[c].dropna().astype(float), current[c].dropna().astype(float)
        want = max(abs((a <= x).mean() - (b <= x).mean()) for x in {*a, *b})
        assert got[c].distance == pytest.approx(want) and got[c].trained_mean == pytest.approx(a.mean())
        assert got[c].current_nulls == pytest.approx(current[c].isna().mean())
    table = tables.feature_export(spark, sf001)
    assert {r.distance for r in lifecycle.feature_drift(table, table, ["avg_length", "songs_count"]).collect()} == {0.0}


def pair_share(rows) -> float:
    """Share of (1, 0) pairs in which the first has the higher probability; equal ones count half."""
    ones, zeros = ([r[1] for r in rows if r[0] == label] for label in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_forecast_is_fitted_without_reading_the_log_again(spark, sf001, monkeypatch):
    fitted, with_label = [], reports.prepare.with_label
    monkeypatch.setattr(reports.prepare, "with_label", lambda table: fitted.append(table) or with_label(table))
    assert reports.churn_forecast_job(spark, sf001).count() > 0
    assert [len(table.inputFiles()) for table in fitted] == [0]
