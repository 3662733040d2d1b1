"""Active users from sketches against exact counts, and change points against all possible cuts."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import periods
from churnscope.plans import period_reports, tables

WEEK = 7 * 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_users_match_exact_counts(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    seen: dict[date, set] = {}
    for r in tables.cleaned_log(spark, path).select(F.timestamp_millis("ts_ms").cast("date").alias("day"), "user_id").distinct().collect():
        seen.setdefault(r.day, set()).add(r.user_id)

    def users(last: date, days: int) -> set:
        return set().union(*(seen.get(last - timedelta(k), set()) for k in range(days)))

    got = {(r.last_day, r.days): r for r in period_reports.active_users_any_period(spark, path, summaries=f"{scratch}/{folder}").collect()}
    assert got.keys() == {(day, n) for day in seen for n in (7, 30)}
    for (last, n), r in got.items():
        now, before = users(last, n), users(last - timedelta(n), n)
        assert (r.active_estimate, r.returning_estimate) == (len(now), len(now & before))  # so few users are counted exactly
    stored = spark.read.parquet(f"{scratch}/{folder}")
    asked = spark.createDataFrame([(min(seen) - timedelta(40), 10), (max(seen), 1)], "last_day date, days int")
    assert {r.last_day: r.active_estimate for r in periods.active_users(stored, asked).collect()} == {min(seen) - timedelta(40): 0, max(seen): len(seen[max(seen)])}


def test_many_users_stay_within_the_error(spark):
    day = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, 1).otherwise(F.col("id") % 2)
    log = spark.range(200_000).select(F.col("id").cast("string").alias("user_id"), (day * 86_400_000).alias("ts_ms"))
    log = log.union(log.where("user_id % 4 = 0").withColumn("ts_ms", 86_400_000 - F.col("ts_ms")))
    sketches = periods.daily_user_sketches(log)
    exact = [{r.user_id for r in log.where(F.col("ts_ms") == ms).collect()} for ms in (0, 86_400_000)]
    r = periods.active_users(sketches, spark.createDataFrame([(date(1970, 1, 2), 1)], "last_day date, days int")).first()
    slack = 0.05 * len(exact[0] | exact[1])
    assert abs(r.active_estimate - len(exact[1])) < slack and abs(r.returning_estimate - len(exact[0] & exact[1])) < slack


def cheapest_cuts(counts: list[int]) -> tuple[int, ...]:
    def cost(cuts: tuple[int, ...]) -> float:
        total = 2 * math.log(len(counts)) * len(cuts)
        for a, b in zip((0, *cuts), (*cuts, len(counts))):
            s = sum(counts[a:b])
            total -= 2 * s * math.log(s / (b - a)) if s else 0
        return total

    every = [cuts for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k)]
    least = min(map(cost, every))
    return min((cuts for cuts in every if cost(cuts) <= least + 1e-9), key=lambda cuts: (len(cuts), cuts))


def test_segments_match_all_possible_cuts():
    draw = np.random.default_rng(7)
    for n in [1, 2, 3, *draw.integers(4, 10, 60)]:
        counts = np.concatenate([draw.poisson(rate, n) for rate in draw.choice([0, 1, 4, 12], 3)])[:n]
        assert tuple(periods.best_segments(counts)[1:]) == cheapest_cuts(counts.tolist()), counts
    assert periods.best_segments(np.array([5, 0, 0, 5])) == [0, *cheapest_cuts([5, 0, 0, 5])]


def test_planted_breaks_are_found(spark):
    rows = []
    for user, rates in {"steady": [3] * 8, "less": [9] * 5 + [1] * 5, "leaver": [2] * 6, "short": []}.items():
        rows.append((user, 0, 0, "Home", "free"))
        rows += [(user, 1 + 100 * week + k, week * WEEK + k + 1, "Home", "free") for week, n in enumerate(rates) for k in range(n - (week == 0))]
    rows += [("leaver", 1, 6 * WEEK, "Cancellation Confirmation", "paid"), ("short", 0, 5, "Cancellation Confirmation", "paid"), ("end", 1, 10 * WEEK, "Home", "paid")]
    log = spark.createDataFrame(rows + rows[:20], "user_id string, session_id long, ts_ms long, page string, level string")
    got = {}
    for r in periods.activity_change_points(log).orderBy("user_id", "segment").collect():
        got.setdefault(r.user_id, []).append((r.start_ms // WEEK, r.weeks, r.sessions))
    assert got == {"steady": [(0, 8, 24), (8, 2, 0)], "less": [(0, 5, 45), (5, 5, 5)], "leaver": [(0, 6, 12)]}


def test_segments_cover_all_whole_weeks(spark, sf001):
    rows = period_reports.activity_change_points(spark, sf001).orderBy("user_id", "segment").collect()
    assert rows and all(b.start_ms == a.start_ms + a.weeks * WEEK and b.segment == a.segment + 1 for a, b in zip(rows, rows[1:]) if a.user_id == b.user_id)
