"""Page sequences and removal effects against plain enumeration and direct solutions."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from churnscope import session
from churnscope.operators import journeys
from churnscope.plans import journey_reports
from churnscope.plans.tables import cleaned_log
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from tests.compare import assert_same, duckdb_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    assert_same(journey_reports.pages_before_leaving(spark, path), duckdb_for(path), journey_reports.PAGES_BEFORE_LEAVING_SQL)


def test_sequences_of_one_session_match_enumeration():
    draw = np.random.default_rng(2)
    for _ in range(50):
        visits = sorted((int(t), "abcd"[p]) for t, p in zip(draw.integers(0, 8, 10), draw.integers(0, 4, 10), strict=True))
        want = {tuple(page for _, page in chosen) for n in (1, 2, 3) for chosen in combinations(visits, n) if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:]))}
        assert journeys.followed_sequences(visits, 3) == want


def walks(rows: list[tuple]) -> list[tuple[list[str], str]]:
    """The path and the end of each session, straight from the definition; rows are (user, session, ts, item, page)."""
    cancel = {}
    for user, _, ts, _, page in rows:
        if page == "Cancellation Confirmation":
            cancel[user] = min(ts, cancel.get(user, ts))
    out = []
    for (user, _), own in groupby(sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3], r[4] or "")), key=lambda r: r[:2]):
        own = list(own)
        path = [r[4] for r in own if r[4] and "Cancel" not in r[4] and r[2] < cancel.get(user, np.inf)]
        left = any(r[4] == "Cancellation Confirmation" and r[2] == cancel[user] for r in own)
        if path:
            out.append((path, "cancelled" if left else "ended"))
    return out


def cancel_chance(paths: list[tuple[list[str], str]], removed: str | None = None) -> float:
    steps = Counter(step for path, end in paths for step in zip(["start", *path], [*path, end]))
    states = sorted({a for a, _ in steps})
    total = {a: sum(n for (x, _), n in steps.items() if x == a) for a in states}
    chain, ends = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == "cancelled":
            ends[states.index(a)] += n / total[a]
        elif b in states and b != removed:
            chain[states.index(a), states.index(b)] -= n / total[a]
    return np.linalg.solve(chain, ends)[states.index("start")]


def test_removal_matches_a_direct_solution_per_page(spark):
    draw = np.random.default_rng(4)
    pages = ["Home", "NextSong", "Help", "Settings", "é", None, "Cancel", "Cancellation Confirmation"]
    rows = [(str(draw.integers(0, 30)), int(draw.integers(0, 3)), int(draw.integers(0, 40)), int(draw.integers(0, 3)), pages[draw.choice(8, p=[0.3, 0.3, 0.1, 0.1, 0.06, 0.05, 0.04, 0.05])]) for _ in range(600)]
    names = ACTIVITY_LOG_SCHEMA.fieldNames()
    log = [tuple(dict(zip(("user_id", "session_id", "ts_ms", "item_in_session", "page"), r, strict=True), level="free").get(n) for n in names) for r in [*rows, *rows[:80]]]
    got = {r.page: r for r in journeys.page_removal_effect(spark.createDataFrame(log, ACTIVITY_LOG_SCHEMA)).collect()}
    paths = walks(rows)
    whole = cancel_chance(paths)
    assert got.keys() == {page for path, _ in paths for page in path} and whole > 0
    for page, r in got.items():
        assert r.sessions == sum(page in path for path, _ in paths)
        assert r.remaining_share == pytest.approx(cancel_chance(paths, page) / whole, abs=1e-9)


def test_steps_are_counted_in_more_tasks_the_more_events_there_are(spark, sf0001, monkeypatch):
    clean = cleaned_log(spark, sf0001)
    want = sorted(map(tuple, journeys.page_steps(clean).collect()), key=str)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    steps = journeys.page_steps(clean)
    assert f"hashpartitioning(user_id, {clean.count() // 100 + 1})" in re.sub(r"#\d+L?", "", steps._jdf.queryExecution().toString())
    assert sorted(map(tuple, steps.collect()), key=str) == want


def test_logs_without_cancellations(spark):
    names = ACTIVITY_LOG_SCHEMA.fieldNames()
    log = spark.createDataFrame([tuple({"user_id": "a", "session_id": 1, "ts_ms": 5, "page": "Home"}.get(n) for n in names)], ACTIVITY_LOG_SCHEMA)
    assert [tuple(r) for r in journeys.page_removal_effect(log).collect()] == [("Home", 1, None)]
    assert journeys.pages_before_leaving(log).count() == 0
    assert journeys.page_removal_effect(log.where("false")).count() == journeys.pages_before_leaving(log.where("false")).count() == 0


def test_last_sessions_are_found_in_more_tasks_the_more_events_there_are(spark, sf0001, monkeypatch):
    clean, plans = cleaned_log(spark, sf0001), []
    want = sorted(map(str, journeys.pages_before_leaving(clean).collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(journeys, "written_once", lambda df: plans.append(df) or session.written_once(df))
    assert sorted(map(str, journeys.pages_before_leaving(clean).collect())) == want
    assert plans[0].rdd.getNumPartitions() == clean.count() // 100 + 1
    assert "Join" not in plans[0]._jdf.queryExecution().toString()  # it could deal the visits out again
