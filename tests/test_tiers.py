"""Tier spells and the comparison of downgraded users with those who stayed."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import tiers
from churnscope.plans import tier_reports
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from tests.compare import assert_same, duckdb_for

CASES = {
    "spells": (tier_reports.tier_spells, tier_reports.TIER_SPELLS_SQL),
    "downgrades": (tier_reports.churn_rate_after_downgrade, tier_reports.CHURN_RATE_AFTER_DOWNGRADE_SQL),
}
DAY = 86_400_000


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    fn, sql = CASES[name]
    assert_same(fn(spark, path), duckdb_for(path), sql)


def log_of(spark, rows: list[dict]):
    names = ACTIVITY_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"session_id": 1, "page": "NextSong"}.get(n) if n not in r else r[n] for n in names) for r in rows], ACTIVITY_LOG_SCHEMA)


def test_random_logs_match_sql(spark, scratch):
    draw = np.random.default_rng(3)
    pages = ["NextSong", "Submit Downgrade", "Cancellation Confirmation", "Home", None]
    rows = []
    for user in range(150):
        sign_up = int(draw.integers(0, 20)) * DAY if draw.random() > 0.1 else None
        for _ in range(draw.integers(1, 12)):
            rows.append({
                "user_id": str(user), "ts_ms": int(draw.integers(0, 60)) * DAY, "level": draw.choice(["free", "paid", "trial", None], p=[0.3, 0.5, 0.1, 0.1]),
                "page": pages[draw.choice(5, p=[0.6, 0.15, 0.05, 0.15, 0.05])], "registration_ms": sign_up,
            })
    log_of(spark, rows + rows[:40]).coalesce(1).write.parquet(f"{scratch}/log")
    con = duckdb_for(scratch)
    con.execute(f"CREATE VIEW activity_log AS SELECT * FROM read_parquet('{scratch}/log/*.parquet')")
    clean = spark.read.parquet(f"{scratch}/log")
    assert_same(tiers.tier_spells(clean).drop("known_ms"), con, tier_reports.TIER_SPELLS_SQL)
    assert_same(tiers.churn_after_downgrade(clean), con, tier_reports.CHURN_RATE_AFTER_DOWNGRADE_SQL)


def test_spells_cover_all_events_and_alternate(spark, sf001):
    spells = tier_reports.tier_spells(spark, sf001).orderBy("user_id", "spell").collect()
    for a, b in zip(spells, spells[1:]):
        if a.user_id == b.user_id:
            assert a.end_ms == b.start_ms and a.level != b.level and b.spell == a.spell + 1
        else:
            assert a.end_ms is None and b.spell == 1


def test_no_log_gives_two_empty_groups(spark):
    empty = log_of(spark, [])
    assert [tuple(r) for r in tiers.churn_after_downgrade(empty).collect()] == [("downgraded", 0, None), ("stayed_paid", 0, None)]
    assert tiers.tier_spells(empty).count() == 0


def test_running_totals_carry_over_slices(spark):
    steps = spark.range(1000).select((F.col("id") * 7 % 300 - 50).alias("at"), F.lit(1).alias("n"))
    got = {r.at: (r.n, r.n_before) for r in tiers.running_totals(steps, "at", ["n"], 16).collect()}
    places = [k * 7 % 300 - 50 for k in range(1000)]
    assert got == {at: (sum(p <= at for p in places), sum(p < at for p in places)) for at in set(places)}
