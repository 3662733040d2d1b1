"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import hashlib
import math

from churnscope.functions.encoders import utc_day
from churnscope.operators import approximate, features, reports
from churnscope.plans import log_reports, tables
from tests.compare import spark_rows


def test_song_count_estimates(spark, sf001):
    clean = tables.cleaned_log(spark, sf001)
    exact = {r.user_id: r.songs_count for r in features.user_song_count(clean).collect()}
    est = {r.user_id: r.songs_estimate for r in approximate.approx_user_song_count(clean).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for u in exact if abs(est[u] - exact[u]) <= 0.05 * exact[u])
    assert close >= 0.99 * len(exact)
    assert all(abs(est[u] - exact[u]) <= max(0.15 * exact[u], 2) for u in exact)


def test_daily_active_user_estimates(spark, sf001):
    clean = tables.cleaned_log(spark, sf001)
    from pyspark.sql import functions as F

    truth = {r.day: (r.users, r.events) for r in clean.groupBy(
        utc_day(F.col("ts_ms")).alias("day")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")).collect()}
    est = {r.day: (r.users_estimate, r.events) for r in approximate.approx_daily_active_users(clean).collect()}
    assert est.keys() == truth.keys()
    for day, (users, events) in truth.items():
        assert est[day][1] == events
        assert abs(est[day][0] - users) <= max(0.05 * users, 2)


def test_quantile_ranks(spark, sf001):
    songs = reports.songs_by_cohort(tables.cleaned_log(spark, sf001))
    values = {}
    for r in songs.collect():
        values.setdefault(r.churn, []).append(r.songs)
    for r in approximate.approx_quantiles_by_cohort(songs).collect():
        xs = sorted(values[r.churn])
        n = len(xs)
        assert r.users == n and r.value in xs
        lo = xs.index(r.value) + 1
        hi = n - xs[::-1].index(r.value)
        target = r.q * n
        assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_user_sample_is_whole_users_and_repeatable(spark, sf001):
    log = tables.activity_log(spark, sf001)
    sample = approximate.user_subset_sample(log, 0.2, seed=11)
    chosen = {r.user_id for r in sample.select("user_id").distinct().collect()}
    users = {r.user_id for r in log.where("user_id IS NOT NULL").select("user_id").distinct().collect()}
    brute = {u for u in users if int(hashlib.md5(f"11:{u}".encode()).hexdigest()[:8], 16) / 2**32 < 0.2}
    assert chosen == brute
    assert sample.count() == log.where(log.user_id.isin(list(brute))).count()
    u = len(users)
    assert abs(len(chosen) - 0.2 * u) <= 3 * math.sqrt(0.2 * u) + 1
    assert spark_rows(sample) == spark_rows(approximate.user_subset_sample(log.repartition(5), 0.2, seed=11))


def test_sampled_page_share(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    exact = {(r.page, r.churn): (r.prop, r["count"]) for r in log_reports.page_churn_share(spark, folder).collect()
             if r.page is not None}
    est = {(r.page, r.churn): r.prop_estimate for r in log_reports.approx_page_churn_share(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, (prop, count) in exact.items():
        if count >= 10_000:
            assert abs(est[key] - prop) <= 0.02
        assert 0.0 <= est[key] <= 1.0
    by_page = {}
    for (page, _), v in est.items():
        by_page[page] = by_page.get(page, 0.0) + v
    assert all(abs(v - 1.0) < 1e-9 for v in by_page.values())
