"""Streaming results equal the batch results, over several batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from churnscope.ml import store
from churnscope.operators import features
from churnscope.plans import jobs, log_reports, streams, tables
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA
from tests.compare import same_rows, spark_rows


def land_in_parts(src: str, dest: str, parts: int, prefix: str = "part") -> list[str]:
    """Copy a table into ``parts`` files in arrival order, as deliveries would land."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(sf001, scratch):
    """A folder laid out like a table folder whose activity log arrives in four files."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    land_in_parts(os.path.join(sf001, "activity_log.parquet"), os.path.join(folder, "activity_log.parquet"), 4)
    pq.write_table(pq.read_table(os.path.join(sf001, "feature_export.parquet")), os.path.join(folder, "feature_export.parquet"))
    return folder


def test_feature_matrix_over_batches_and_restart(spark, sf001, landing, scratch):
    root = os.path.join(scratch, "state")
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    log_dir = os.path.join(partial, "activity_log.parquet")
    os.makedirs(log_dir)
    files = sorted(os.listdir(os.path.join(landing, "activity_log.parquet")))
    for f in files[:2]:
        os.link(os.path.join(landing, "activity_log.parquet", f), os.path.join(log_dir, f))
    streams.streaming_feature_matrix(spark, partial, root, max_files_per_trigger=1).count()
    for f in files[2:]:
        os.link(os.path.join(landing, "activity_log.parquet", f), os.path.join(log_dir, f))
    after_restart = spark_rows(streams.streaming_feature_matrix(spark, partial, root, max_files_per_trigger=1))
    assert same_rows(after_restart, spark_rows(log_reports.user_feature_matrix(spark, sf001)))
    # Running again with nothing new changes nothing.
    assert spark_rows(streams.streaming_feature_matrix(spark, partial, root, max_files_per_trigger=1)) == after_restart


@pytest.mark.parametrize(
    "stream_fn,batch_fn",
    [
        (streams.streaming_page_churn_share, log_reports.page_churn_share),
        (streams.streaming_session_summary, log_reports.session_summary),
    ],
    ids=["page_share", "sessions"],
)
def test_reports_over_batches(spark, sf001, landing, scratch, stream_fn, batch_fn):
    got = spark_rows(stream_fn(spark, landing, os.path.join(scratch, "state"), max_files_per_trigger=1))
    assert same_rows(got, spark_rows(batch_fn(spark, sf001)))


def test_ingest_restart_neither_loses_nor_duplicates(spark, sf001, landing, scratch):
    root = os.path.join(scratch, "ingest")
    first = streams.streaming_log_ingest(spark, landing, root, max_files_per_trigger=1).count()
    again = streams.streaming_log_ingest(spark, landing, root, max_files_per_trigger=1).count()
    assert first == again == jobs.log_ingest_job(spark, sf001).count()


def test_alerts_once_per_user(spark, sf001, scratch):
    root = os.path.join(scratch, "alerts")
    first = spark_rows(streams.streaming_churn_alerts(spark, sf001, root))
    assert len({r[0] for r in first}) == len(first)
    assert spark_rows(streams.streaming_churn_alerts(spark, sf001, root)) == first


def test_earlier_cancellation_that_arrives_later_keeps_one_alert(spark, scratch):
    log = os.path.join(scratch, "activity_log.parquet")
    row = dict.fromkeys(ACTIVITY_LOG_SCHEMA.fieldNames()) | {"user_id": "7", "session_id": 1, "page": "Cancellation Confirmation", "level": "paid"}
    for ms in (2000, 1000, 3000):
        rows = [tuple((row | {"ts_ms": ms}).values())]
        spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        alerts = streams.streaming_churn_alerts(spark, scratch, os.path.join(scratch, "out"))
    assert [r.cancel_ms for r in alerts.collect()] == [1000]
    assert [r.cancel_ms for r in spark.read.parquet(os.path.join(scratch, "out", "alerts")).collect()] == [2000]


def test_daily_page_counts_over_batches_and_restart(spark, sf001, landing, scratch):
    root = os.path.join(scratch, "daily")
    got = spark_rows(streams.streaming_daily_page_counts(spark, landing, root, max_files_per_trigger=1))
    assert spark_rows(streams.streaming_daily_page_counts(spark, landing, root)) == got
    clean = tables.cleaned_log(spark, sf001)
    assert sum(r[2] for r in got) == clean.count() and len({r[:2] for r in got}) == len(got)


def test_scoring_equals_batch_scoring(spark, sf001, landing, scratch):
    root = os.path.join(scratch, "scoring")
    got = spark_rows(streams.streaming_churn_scoring(spark, landing, root, max_files_per_trigger=1))
    matrix = features.user_feature_matrix(tables.cleaned_log(spark, sf001), sort=False)
    want = spark_rows(jobs.score_users(store.load_model(f"{root}/model"), matrix))
    assert same_rows(got, want)


def test_compacted_changelog_reads_the_same(spark, sf001, landing, scratch):
    from churnscope.sources.schemas import FEATURE_TABLE_SCHEMA
    from churnscope.streaming.common import compact_changelog, read_latest

    root = os.path.join(scratch, "matrix")
    before = spark_rows(streams.streaming_feature_matrix(spark, landing, root, max_files_per_trigger=1))
    assert compact_changelog(spark, f"{root}/log", ["user_id"], FEATURE_TABLE_SCHEMA) == 3
    assert spark_rows(read_latest(spark, f"{root}/log", ["user_id"], FEATURE_TABLE_SCHEMA)) == before
