"""Churn drivers, user segments and the merged log."""

from __future__ import annotations

import os

import numpy as np
import pytest
from churnscope.plans import log_merge, tables
from churnscope.session import checkpoint_root
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from tests.compare import assert_same, duckdb_for, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_log_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    assert_same(log_merge.log_merge_job(spark, path), duckdb_for(path), log_merge.LOG_MERGE_SQL)


def test_merging_again_or_after_a_stop_adds_nothing_twice(spark, sf0001, scratch):
    whole = spark_rows(log_merge.log_merge_job(spark, sf0001, scratch))
    files = {f for _, _, names in os.walk(f"{scratch}/events") for f in names if f.startswith("part-")}
    assert spark_rows(log_merge.log_merge_job(spark, sf0001, scratch)) == whole
    assert files == {f for _, _, names in os.walk(f"{scratch}/events") for f in names if f.startswith("part-")}
    half = tables.activity_log(spark, sf0001, tables.ACTIVITY_UPDATE).where("ts_ms % 2 = 0")
    log_merge.merge_delivery(spark, half, f"{scratch}/other")  # what a merge that was cut off might leave
    for name in (tables.ACTIVITY_UPDATE, tables.ACTIVITY_LOG):
        log_merge.merge_delivery(spark, tables.activity_log(spark, sf0001, name), f"{scratch}/other")
    assert spark_rows(log_merge.stored_log(spark, f"{scratch}/other")) == whole


def test_merging_keeps_rows_apart_by_the_place_of_nulls_and_stores_no_second_copy(spark, scratch):
    def row(**given):
        return tuple(({"user_id": "a", "session_id": 1, "ts_ms": 5} | given).get(name) for name in ACTIVITY_LOG_SCHEMA.fieldNames())

    def checkpoints():
        return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))

    rows = [row(song="x"), row(artist="x"), row(song="x"), row(song=""), row(ts_ms=86_400_005)]
    before = checkpoints()
    for some in (rows[:3], rows, rows):
        log_merge.merge_delivery(spark, spark.createDataFrame(some, ACTIVITY_LOG_SCHEMA), f"{scratch}/log")
    stored = log_merge.stored_log(spark, f"{scratch}/log").drop("event_date").collect()
    assert sorted(map(tuple, stored), key=str) == sorted(set(rows), key=str)
    assert checkpoints() == before
