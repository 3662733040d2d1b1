"""Metrics, splits and models on fixtures with known answers."""

from __future__ import annotations

import hashlib
import shutil

import pytest
from pyspark.sql import functions as F

from churnscope.ml import prepare, store, tuning
from churnscope.sources.schemas import FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA


def confusion_frame(spark, tn=44, fp=3, fn=13, tp=3):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "label double, prediction double")


def test_label_index_by_frequency(spark):
    table = spark.createDataFrame([(1,), (1,), (0,)], "churn int")
    got = {r.churn: r.label for r in prepare.index_label(table).collect()}
    assert got == {1: 0.0, 0: 1.0}
    assert [r.label for r in prepare.with_label(table).collect()] == [1.0, 1.0, 0.0]


def test_split_is_the_md5_rule_and_ignores_order(spark, sf001):
    table = spark.read.parquet(f"{sf001}/feature_export.parquet")
    split = {r.user_id: (r.split, r.fold) for r in prepare.train_test_split(table).collect()}
    for user, (side, fold) in split.items():
        h = int(hashlib.md5(f"6:{user}".encode()).hexdigest()[:8], 16)
        assert side == ("train" if h % 100 < 70 else "test")
        assert fold == ((h // 100) % 3 if side == "train" else None)
    shuffled = prepare.train_test_split(table.repartition(7).orderBy(F.rand(3)))
    assert {r.user_id: (r.split, r.fold) for r in shuffled.collect()} == split
    n = len(split)
    test_share = sum(1 for s, _ in split.values() if s == "test") / n
    assert abs(test_share - 0.3) <= 1.4 / n ** 0.5


def test_assembled_features_follow_names(spark, sf001):
    table = spark.read.parquet(f"{sf001}/feature_export.parquet")
    a = {r.user_id: r.features for r in prepare.assemble_features(table).collect()}
    b = {r.user_id: r.features for r in prepare.assemble_features(table.select(*reversed(table.columns))).collect()}
    assert a == b
    assert all(len(v) == 24 for v in a.values())


def planted(spark, n=400):
    """A made-up feature table where churn is fully explained by thumbs-down counts."""
    rows = []
    for i in range(n):
        churn = 1 if i % 4 == 0 else 0
        values = {c: (i * 7 + k) % 11 for k, c in enumerate(FEATURE_COLUMNS)}
        values["page_thumbs_down"] = 20 * churn + i % 5
        rows.append(
            (f"u{i:04d}", churn, int(values["gender_code"] % 3), int(values["max_level"] % 3),
             float(values["avg_length"]), float(values["max_length"]), float(values["min_length"]),
             *[int(values[c]) for c in FEATURE_COLUMNS[5:]])
        )
    return spark.createDataFrame(rows, FEATURE_TABLE_SCHEMA)


def test_save_load_gives_equal_predictions(spark, scratch):
    table = planted(spark)
    tuned, train, test = tuning.fit_family(table, tuning.LOGISTIC_REGRESSION, "quick", parallelism=2)
    path = f"{scratch}/model"
    store.save_model(tuned.model, path)
    loaded = store.load_model(path)
    assert store.model_features(loaded) == list(FEATURE_COLUMNS)
    before = {r.user_id: (r.prediction, r.probability) for r in tuning.predict(tuned.model, test).collect()}
    reordered = test.select(*reversed(test.columns))
    after = {r.user_id: (r.prediction, r.probability) for r in tuning.predict(loaded, reordered).collect()}
    assert before.keys() == after.keys()
    for k in before:
        assert before[k][0] == after[k][0]
        assert before[k][1] == pytest.approx(after[k][1], abs=1e-12)
    train.unpersist()


def test_train_or_load_trains_once(spark, scratch):
    calls = []

    def train():
        calls.append(1)
        pipeline, _ = tuning.pipeline_for(tuning.DECISION_TREE)
        return pipeline.fit(prepare.with_label(planted(spark, 80)))

    path = f"{scratch}/tree"
    _, loaded_first = store.train_or_load(spark, path, train)
    _, loaded_second = store.train_or_load(spark, path, train)
    assert (loaded_first, loaded_second, len(calls)) == (False, True, 1)
    shutil.rmtree(f"{path}/stages")  # as a save that was cut off after its metadata leaves it
    _, loaded_third = store.train_or_load(spark, path, train)
    _, loaded_fourth = store.train_or_load(spark, path, train)
    assert (loaded_third, loaded_fourth, len(calls)) == (False, True, 2)


def test_missing_feature_columns_count_zero(spark):
    table = planted(spark, 40)
    pipeline, _ = tuning.pipeline_for(tuning.LOGISTIC_REGRESSION)
    model = pipeline.fit(prepare.with_label(table))
    scored = store.score_with(model, table.drop("page_help"))
    zeroed = store.score_with(model, table.withColumn("page_help", F.lit(0).cast("long")))
    a = {r.user_id: r.prediction for r in scored.collect()}
    b = {r.user_id: r.prediction for r in zeroed.collect()}
    assert a == b


def test_grid_order_and_size():
    assert [len(tuning.grid_points(f, "full")) for f in tuning.FAMILIES] == [36, 4, 8]
    first = tuning.grid_points(tuning.RANDOM_FOREST, "full")[0]
    assert tuning.params_text(first) == "maxBins=20,maxDepth=3,numTrees=1"
