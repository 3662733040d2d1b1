"""Laws of the registered model queries, on the smallest tables."""

from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from churnscope.ml import tuning
from churnscope.plans import jobs, modeling
from churnscope.plans.tables import feature_export


def test_save_load_predictions_unchanged(spark, sf0001, scratch):
    rows = modeling.model_save_load(spark, sf0001, os.path.join(scratch, "model")).collect()
    assert rows
    for r in rows:
        assert r.prediction_before == r.prediction_after
        assert r.probability_before == pytest.approx(r.probability_after, abs=1e-9)


def test_exported_predictions(spark, sf0001, scratch):
    out = os.path.join(scratch, "predictions")
    rows = modeling.export_predictions(spark, sf0001, out).collect()
    assert rows
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.raw_prediction[0] == pytest.approx(-r.raw_prediction[1])
        assert r.prediction == float(r.probability[1] > r.probability[0])
        assert r.label == float(r.churn)
    written = spark.read.option("header", "true").csv(out)
    assert written.count() == len(rows)
    assert written.first().probability.startswith("[")


def test_grid_scores(spark, sf0001):
    rows = modeling.cross_validate_grid(spark, sf0001).collect()
    assert len(rows) == 48
    for family in tuning.FAMILIES:
        mine = [r for r in rows if r.family == family.name]
        assert len(mine) == len(tuning.grid_points(family, "full"))
        assert sum(r.is_best for r in mine) == 1
        best = max(mine, key=lambda r: r.mean_f1)
        assert next(r for r in mine if r.is_best).mean_f1 == best.mean_f1
        assert all(0.0 <= r.mean_f1 <= 1.0 and r.folds == family.folds for r in mine)


def test_ranking_follows_test_f1(spark, sf0001):
    rows = sorted(modeling.compare_models(spark, sf0001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert [r.test_f1 for r in rows] == sorted((r.test_f1 for r in rows), reverse=True)
    grids = {f.name: {tuning.params_text(p) for p in tuning.grid_points(f, "full")} for f in tuning.FAMILIES}
    assert all(r.best_params in grids[r.family] for r in rows)


def test_one_winner_on_validation(spark, sf0001):
    rows = modeling.model_selection_on_validation(spark, sf0001).collect()
    assert len(rows) == 3 and sum(r.winner for r in rows) == 1
    winner = next(r for r in rows if r.winner)
    assert winner.validation_f1 == max(r.validation_f1 for r in rows)


def test_validation_winner_beats_predicting_retained(spark, sf001):
    winner = modeling.model_selection_on_validation(spark, sf001, preset="quick").where("winner").first()
    split = tuning.prepare_training(feature_export(spark, sf001), 3, train_percent=60, validation_percent=20).where("split = 'test'")
    assert winner.test_f1 > jobs.metrics.evaluate_f1(split.withColumn("prediction", F.lit(0.0))).first().weighted_f1


def test_fits_beat_predicting_retained(spark, sf001):
    forest = partial(modeling.fit_random_forest, preset="quick")
    for fit in (forest, modeling.fit_logistic_regression, modeling.fit_decision_tree):
        predictions = fit(spark, sf001)
        score = jobs.metrics.evaluate_f1(predictions).first().weighted_f1
        base = jobs.metrics.evaluate_f1(predictions.withColumn("prediction", F.lit(0.0))).first().weighted_f1
        assert score > base
        again = {r.user_id: r.prediction for r in fit(spark, sf001).collect()}
        assert again == {r.user_id: r.prediction for r in predictions.collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
