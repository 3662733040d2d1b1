"""Streams that keep state per user give what one look at the whole log gives, in any order of arrival."""

from __future__ import annotations

import os

import numpy as np
import pytest

from churnscope.plans import streams
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from churnscope.streaming.common import BATCH_COL
from tests.compare import assert_same, duckdb_for

CASES = {
    "inactivity": (streams.streaming_inactivity_alerts, streams.INACTIVITY_ALERTS_SQL),
    "downgrades": (streams.streaming_downgrade_then_cancel, streams.DOWNGRADE_THEN_CANCEL_SQL),
}
DAY = 86_400_000


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    fn, sql = CASES[name]
    assert_same(fn(spark, path), duckdb_for(path), sql)


def deliver(spark, folder: str, rows: list[dict]) -> None:
    """Add one more file of events to the log in ``folder``; its second table stays empty."""
    names = ACTIVITY_LOG_SCHEMA.fieldNames()
    frame = spark.createDataFrame([tuple(({"session_id": 1, "level": "paid"} | row).get(n) for n in names) for row in rows], ACTIVITY_LOG_SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/activity_log.parquet")
    frame.where("false").coalesce(1).write.mode("overwrite").parquet(f"{folder}/activity_update.parquet")


def duckdb_of(folder: str):
    con = duckdb_for("")
    for name in ("activity_log", "activity_update"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


def test_restarts_and_late_rows_match_sql(spark, scratch):
    draw = np.random.default_rng(5)
    pages = ["NextSong", "Submit Downgrade", "Cancellation Confirmation"]
    for delivery in range(4):
        rows = [
            {"user_id": str(draw.integers(0, 40)), "ts_ms": int(draw.integers(0, 40 + 20 * delivery)) * DAY, "page": pages[draw.choice(3, p=[0.7, 0.2, 0.1])]}
            for _ in range(60)
        ]
        deliver(spark, scratch, rows + rows[:5])
        for name, (fn, sql) in CASES.items():
            assert_same(fn(spark, scratch, f"{scratch}/{name}"), duckdb_of(scratch), sql)


def test_late_rows_withdraw_and_move_alerts(spark, scratch):
    def alerts() -> list[tuple]:
        got = streams.streaming_inactivity_alerts(spark, scratch, f"{scratch}/out")
        return sorted((r.silent_since_ms // DAY, r.returned_ms and r.returned_ms // DAY) for r in got.where("user_id = 'a'").collect())

    deliver(spark, scratch, [{"user_id": "a", "ts_ms": 0}, {"user_id": "b", "ts_ms": 14 * DAY - 1}])
    assert alerts() == []
    deliver(spark, scratch, [{"user_id": "b", "ts_ms": 14 * DAY}])
    assert alerts() == [(0, None)]
    changes = spark.read.parquet(f"{scratch}/out/alerts")
    assert alerts() == [(0, None)] and spark.read.parquet(f"{scratch}/out/alerts").count() == changes.count()
    deliver(spark, scratch, [{"user_id": "a", "ts_ms": 5 * DAY}])
    assert alerts() == []
    deliver(spark, scratch, [{"user_id": "b", "ts_ms": 40 * DAY}, {"user_id": "a", "ts_ms": 39 * DAY}])
    assert alerts() == [(5, 39)]
    deliver(spark, scratch, [{"user_id": "a", "ts_ms": 21 * DAY}])
    assert alerts() == [(5, 21), (21, 39)]
    deliver(spark, scratch, [{"user_id": "a", "ts_ms": 20 * DAY, "page": "Cancellation Confirmation"}])
    assert alerts() == [(5, 20)]
    told = spark.read.parquet(f"{scratch}/out/alerts").where("user_id = 'a'")
    assert told.groupBy("silent_since_ms", BATCH_COL).count().where("count > 1").count() == 0
