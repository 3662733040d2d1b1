"""Jobs write what their queries return, and reruns change nothing."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from churnscope.config import DOWNGRADE_RULE, FEATURE_PAGES
from churnscope.ml import store
from churnscope.operators import features
from churnscope.plans import jobs, log_reports, tables
from churnscope.sources.writers import read_csv, write_csv, write_partitioned
from tests.compare import same_rows, spark_rows


def test_etl_outputs_equal_their_reports(spark, sf001, scratch):
    out = os.path.join(scratch, "etl")
    matrix = jobs.etl_job(spark, sf001, out)
    assert same_rows(spark_rows(matrix), spark_rows(log_reports.user_feature_matrix(spark, sf001)))
    ids = [r.user_id for r in matrix.collect()]
    assert ids == sorted(ids)
    page = read_csv(spark, f"{out}/page_churn_share", jobs.PAGE_SHARE_SCHEMA)
    assert spark_rows(page) == spark_rows(log_reports.page_churn_share(spark, sf001))
    tier = read_csv(spark, f"{out}/tier_membership", jobs.TIER_SCHEMA)
    assert spark_rows(tier) == spark_rows(log_reports.tier_membership(spark, sf001))
    songs = read_csv(spark, f"{out}/songs_by_cohort", jobs.SONGS_SCHEMA)
    assert spark_rows(songs) == spark_rows(log_reports.songs_by_cohort(spark, sf001))
    before = spark_rows(page)
    jobs.etl_job(spark, sf001, out)
    assert spark_rows(read_csv(spark, f"{out}/page_churn_share", jobs.PAGE_SHARE_SCHEMA)) == before


def test_csv_round_trip_is_exact(spark, sf001, scratch):
    back = jobs.matrix_csv_round_trip(spark, sf001, os.path.join(scratch, "csv"))
    assert spark_rows(back) == spark_rows(tables.feature_export(spark, sf001))
    assert back.schema == tables.feature_export(spark, sf001).schema


def test_ingest_rerun_replaces(spark, sf001, scratch):
    out = os.path.join(scratch, "ingest")
    first = jobs.log_ingest_job(spark, sf001, out).count()
    assert jobs.log_ingest_job(spark, sf001, out).count() == first
    quarantine = spark.read.parquet(f"{out}/quarantine")
    raw = tables.activity_log(spark, sf001).count()
    assert first + quarantine.count() == raw
    assert os.path.isdir(os.path.join(out, "events", "event_date=2026-02-01"))


def test_incremental_merge_once(spark, sf001, scratch):
    root = os.path.join(scratch, "store")
    first = spark_rows(jobs.incremental_update_job(spark, sf001, root))
    second = spark_rows(jobs.incremental_update_job(spark, sf001, root))
    assert first == second
    assert len(jobs.MatrixStore(spark, root).ledger()) == 2
    union = tables.activity_log(spark, sf001).unionByName(tables.activity_log(spark, sf001, tables.ACTIVITY_UPDATE))
    from churnscope.operators import cleaning, features

    assert same_rows(first, spark_rows(features.user_feature_matrix(cleaning.clean_events(union))))


def test_untouched_users_keep_their_rows(spark, sf001, scratch):
    root = os.path.join(scratch, "store")
    merged = jobs.incremental_update_job(spark, sf001, root)
    delivery_users = tables.cleaned_log(spark, sf001, tables.ACTIVITY_UPDATE).select("user_id").distinct()
    before = log_reports.user_feature_matrix(spark, sf001).join(delivery_users, "user_id", "left_anti")
    after = merged.join(delivery_users, "user_id", "left_anti")
    assert same_rows(spark_rows(before), spark_rows(after))


def test_training_job_loads_on_second_run(spark, sf001, scratch):
    models = os.path.join(scratch, "models")
    first = {r.family: r for r in jobs.training_job(spark, sf001, models).collect()}
    second = {r.family: r for r in jobs.training_job(spark, sf001, models).collect()}
    assert not any(r.loaded for r in first.values())
    assert all(r.loaded for r in second.values())
    for family in first:
        assert first[family].weighted_f1 == second[family].weighted_f1
    test = jobs.tuning.prepare_training(tables.feature_export(spark, sf001), 3).where(F.col("split") == "test")
    base = jobs.metrics.evaluate_f1(test.withColumn("prediction", F.lit(0.0))).first().weighted_f1
    assert all(r.weighted_f1 > base for r in first.values())


def test_batch_scoring_is_repeatable(spark, sf001, scratch):
    out = os.path.join(scratch, "scores")
    first = spark_rows(jobs.batch_scoring_job(spark, sf001, out))
    assert len(first) == log_reports.user_feature_matrix(spark, sf001).count()
    assert len({r[2] for r in first}) > 1
    assert all(0.0 <= r[2] <= 1.0 for r in first)
    assert spark_rows(jobs.batch_scoring_job(spark, sf001, out)) == first


def test_two_deliveries_merge_in_turn(spark, sf001, scratch):
    import pyarrow.parquet as pq

    from churnscope.operators import cleaning, features

    update = pq.read_table(os.path.join(sf001, "activity_update.parquet"))
    half = update.num_rows // 2
    first, second = os.path.join(scratch, "first.parquet"), os.path.join(scratch, "second.parquet")
    pq.write_table(update.slice(0, half), first)
    pq.write_table(update.slice(half), second)
    root = os.path.join(scratch, "store")
    for path in (first, second, first):
        jobs.incremental_update_job(spark, sf001, root, delivery_path=path)
    matrix_store = jobs.MatrixStore(spark, root)
    assert len(matrix_store.ledger()) == 3
    with pytest.raises(ValueError, match="built from"):
        matrix_store.initialise(first)
    union = tables.activity_log(spark, sf001).unionByName(tables.activity_log(spark, sf001, tables.ACTIVITY_UPDATE))
    want = spark_rows(features.user_feature_matrix(cleaning.clean_events(union)))
    assert same_rows(spark_rows(matrix_store.current()), want)


def test_small_delivery_leaves_the_history_in_place(spark, sf0001, scratch):
    jobs.incremental_update_job(spark, sf0001, scratch)
    matrix_store = jobs.MatrixStore(spark, scratch)
    delivered = tables.cleaned_log(spark, sf0001, tables.ACTIVITY_UPDATE).where("song is not null").select("user_id", "song")
    new = matrix_store._new_pairs("songs", 2, delivered)
    assert new.count() == 0
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_csv_keeps_every_text(spark, scratch):
    # Made-up texts that CSV readers tend to change.
    texts = [" ", " a", "b ", "", None, 'say "hi"', "a,b", "back\\slash \\n \\N \\s", "\\N", "line\nbreak\r\nend\n", "#x", "'", '"', "\t", "é\U0001f600"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    write_csv(df, f"{scratch}/csv")
    assert dict(read_csv(spark, f"{scratch}/csv", df.schema).collect()) == dict(enumerate(texts))


def test_training_on_another_label_and_page(spark, sf001, scratch):
    pages = (*FEATURE_PAGES, "Cancel")
    matrix = jobs.run_etl(spark, os.path.join(sf001, "activity_log.parquet"), *[f"{scratch}/{k}" for k in "abcd"], rule=DOWNGRADE_RULE, pages=pages)
    columns = [c for c in matrix.columns if c not in ("user_id", "churn", "page_submit_downgrade")]
    assert "page_cancel" in columns
    assert {r.user_id for r in matrix.where("churn = 1").collect()} == {r.user_id for r in log_reports.downgraded_users(spark, sf001).collect()}
    scores = jobs.run_training(spark, matrix, f"{scratch}/models", columns=columns).collect()
    assert len(scores) == 3 and all(0 <= r.weighted_f1 <= 1 for r in scores)
    model = store.load_model(f"{scratch}/models/decision_tree")
    assert store.model_features(model) == columns


def test_churn_study_ranks_and_releases(spark, sf0001):
    rows = jobs.churn_study_job(spark, sf0001, preset="quick").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert [r.test_f1 for r in rows] == sorted((r.test_f1 for r in rows), reverse=True)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_forecast_matrix_matches_sql(spark, sf001):
    cutoff = 1775001600000
    path = os.path.join(sf001, "activity_log.parquet")
    want = duckdb.sql(f"""
        WITH c AS (SELECT * FROM '{path}' WHERE user_id <> '' AND session_id IS NOT NULL),
        x AS (SELECT *, coalesce(page = 'Cancellation Confirmation' AND level IN ('free', 'paid'), false) AS cancels FROM c)
        SELECT user_id, max((cancels AND ts_ms >= {cutoff})::INT), count(DISTINCT song) FILTER (ts_ms < {cutoff}),
               count(DISTINCT session_id) FILTER (ts_ms < {cutoff}), count(*) FILTER (page = 'NextSong' AND ts_ms < {cutoff})
        FROM x GROUP BY user_id HAVING min(ts_ms) < {cutoff} AND NOT bool_or(cancels AND ts_ms < {cutoff})""").fetchall()
    matrix = features.forecast_feature_matrix(tables.cleaned_log(spark, sf001), cutoff)
    got = matrix.selectExpr("user_id", "churn", "coalesce(songs_count, 0)", "session_count", "page_next_song").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_churn_study_fits_on_as_few_partitions_as_its_users_fill(spark, sf0001, monkeypatch):
    class Seen(Exception):
        pass

    def fit(table, *args, **kwargs):
        raise Seen(table.rdd.getNumPartitions())

    monkeypatch.setattr(jobs.tuning, "fit_family", fit)
    monkeypatch.setattr(jobs, "USERS_PER_TASK", 15)
    users = features.user_feature_matrix(tables.cleaned_log(spark, sf0001)).count()
    with pytest.raises(Seen, match=f"^{users // 15 + 1}$"):
        jobs.churn_study_job(spark, sf0001)
    spark.catalog.clearCache()


def test_each_day_gets_few_files_however_the_log_is_split(spark, scratch):
    log = spark.range(0, 1000, 1, 8).selectExpr("id", "id % 2 as day")
    write_partitioned(log, f"{scratch}/days", "day")
    assert [len([f for f in os.listdir(f"{scratch}/days/day={k}") if f.startswith("part-")]) for k in (0, 1)] == [1, 1]
    assert spark.read.parquet(f"{scratch}/days").count() == 1000
