"""The weekly hazard model looks back only, and its risks agree with what happened."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from churnscope.ml import hazard
from churnscope.plans import period_reports, tables
from tests.test_lifecycle import pair_share

DAY = 86_400_000


def test_risks_rank_and_add_up(spark, data_root, scratch):
    rows = [r for r in period_reports.weekly_churn_hazard(spark, f"{data_root}/sf0.1", scratch).collect() if r.probability is not None]
    observed = sum(r.churned for r in rows)
    assert observed >= 100 and pair_share([(r.churned, r.probability) for r in rows]) > 0.6
    assert observed / 2 < sum(r.probability for r in rows) < 2 * observed
    riskiest = sorted(rows, key=lambda r: -r.probability)[: len(rows) // 10]
    assert sum(r.churned for r in riskiest) / 2 < sum(r.probability for r in riskiest) < 2 * sum(r.churned for r in riskiest)
    weeks = spark.read.parquet(f"{scratch}/by_week").collect()
    assert sum(r.observed for r in weeks if r.predicted is not None) == observed


def test_later_rows_change_nothing(spark, sf001):
    clean = tables.cleaned_log(spark, sf001)
    cut = date(2026, 4, 13)
    whole = {(r.user_id, r.week): r.probability for r in hazard.weekly_churn_hazard(clean).collect()}
    earlier = hazard.weekly_churn_hazard(clean.where(F.timestamp_millis("ts_ms") < F.lit(cut.isoformat()).cast("timestamp"))).collect()
    assert {(r.user_id, r.week) for r in earlier} == {key for key in whole if key[1] < cut}
    for r in earlier:
        assert r.probability == (None if whole[r.user_id, r.week] is None else pytest.approx(whole[r.user_id, r.week], abs=1e-6))


def test_weeks_of_each_user(spark):
    start = (date(2026, 2, 2) - date(1970, 1, 1)).days * DAY
    rows = [("a", start, "Home"), ("a", start + 20 * DAY, "Cancellation Confirmation"), ("a", start + 30 * DAY, "Home"), ("b", start - 1, "Home"), ("c", start + 34 * DAY, "Home"),
            ("d", start, "Home"), ("d", start + 1, "Cancellation Confirmation")]
    log = spark.createDataFrame([(u, ms, page, "paid") for u, ms, page in rows], "user_id string, ts_ms long, page string, level string")
    got = {}
    for r in hazard.weekly_churn_hazard(log).orderBy("user_id", "week").collect():
        got.setdefault(r.user_id, []).append((r.week, r.churned))
    monday = date(2026, 2, 2)
    assert got == {"a": [(monday + timedelta(7), 0), (monday + timedelta(14), 1)], "b": [(monday + timedelta(7 * k), 0) for k in range(5)]}
    assert hazard.weekly_churn_hazard(log.where("false")).count() == 0
