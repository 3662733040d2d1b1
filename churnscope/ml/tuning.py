"""Classifier families, their tuning grids, and cross-validated model selection.

Folds come from a fold column made by hashing the user id, so cross-validation
is repeatable and no fold depends on partitioning. ``CrossValidator`` scores
each grid point by the mean support-weighted F1 over the held-out folds and
refits the best point on all training rows; fits run ``parallelism`` at a
time, each of them distributed.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.functions import vector_to_array

from churnscope.ml.prepare import SPLIT_SEED, feature_stages, split_users, with_label
from churnscope.sources.schemas import FEATURE_COLUMNS

MODEL_SEED = 6


@dataclass(frozen=True)
class Family:
    """A classifier family: its name, fold count and full and quick grids."""

    name: str
    folds: int
    full_grid: tuple[tuple[str, tuple], ...]
    quick_grid: tuple[tuple[str, tuple], ...]

    def grid(self, preset: str) -> tuple[tuple[str, tuple], ...]:
        if preset not in ("full", "quick"):
            raise ValueError("preset must be 'full' or 'quick'")
        return self.full_grid if preset == "full" else self.quick_grid

    def estimator(self):
        if self.name == "random_forest":
            return RandomForestClassifier(labelCol="label", featuresCol="features", seed=MODEL_SEED)
        if self.name == "logistic_regression":
            return LogisticRegression(labelCol="label", featuresCol="features")
        if self.name == "decision_tree":
            return DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=MODEL_SEED)
        raise ValueError(self.name)


# The tuning grids. Full grids search every listed value; quick grids keep the
# library defaults (forest, logistic) or the same small grid (tree).
RANDOM_FOREST = Family(
    "random_forest",
    3,
    (("numTrees", (1, 3, 5)), ("maxDepth", (3, 5, 7, 10)), ("maxBins", (20, 30, 40))),
    (("numTrees", (20,)), ("maxDepth", (5,)), ("maxBins", (32,))),
)
LOGISTIC_REGRESSION = Family(
    "logistic_regression",
    2,
    (("elasticNetParam", (0.1, 1.0)), ("regParam", (0.0, 0.05))),
    (("maxIter", (100,)), ("regParam", (0.0,))),
)
DECISION_TREE = Family(
    "decision_tree",
    3,
    (("impurity", ("entropy", "gini")), ("maxDepth", (2, 4, 6, 8))),
    (("impurity", ("entropy", "gini")), ("maxDepth", (2, 4, 6, 8))),
)
FAMILIES = (RANDOM_FOREST, LOGISTIC_REGRESSION, DECISION_TREE)
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}


def grid_points(family: Family, preset: str) -> list[dict[str, object]]:
    """The grid as a list of {param name: value}, in grid order (first name varies slowest)."""
    names = [n for n, _ in family.grid(preset)]
    values = [v for _, v in family.grid(preset)]
    return [dict(zip(names, combo)) for combo in itertools.product(*values)]


def params_text(point: dict[str, object]) -> str:
    """'name=value' pairs sorted by name, comma-joined."""
    return ",".join(f"{k}={point[k]}" for k in sorted(point))


def pipeline_for(family: Family, columns: Sequence[str] = FEATURE_COLUMNS) -> tuple[Pipeline, object]:
    est = family.estimator()
    return Pipeline(stages=[*feature_stages(columns), est]), est


@dataclass
class TunedModel:
    """The refit best pipeline of a family with its cross-validation scores."""

    family: Family
    model: PipelineModel
    points: list[dict[str, object]]
    mean_f1: list[float]
    best_index: int

    @property
    def best_params(self) -> str:
        return params_text(self.points[self.best_index])

    @property
    def cv_f1(self) -> float:
        return self.mean_f1[self.best_index]


def prepare_training(table: DataFrame, folds: int, seed: int = SPLIT_SEED, train_percent: int = 70,
                     validation_percent: int = 0) -> DataFrame:
    """The feature table with label, split and a fold column for ``folds`` folds."""
    return split_users(with_label(table), seed, train_percent, folds, validation_percent)


def tune(
    train: DataFrame,
    family: Family,
    preset: str = "full",
    columns: Sequence[str] = FEATURE_COLUMNS,
    parallelism: int = 4,
    fold_col: str = "fold",
) -> TunedModel:
    """Cross-validate ``family`` over its grid on ``train`` (which carries ``fold_col``).

    Filling and assembling features learn nothing, so they run once, ahead of the
    parallel fits; the vectors are cached for these and released again. The tuned
    model holds the feature stages and the classifier, and scores raw tables.
    """
    stages, est = feature_stages(columns), family.estimator()
    points = grid_points(family, preset)
    builder = ParamGridBuilder()
    for name, values in family.grid(preset):
        builder = builder.addGrid(est.getParam(name), list(values))
    maps = builder.build()
    # ParamGridBuilder varies the last grid entry slowest; reorder to our grid order.
    by_key = {tuple(sorted((p.name, v) for p, v in m.items())): m for m in maps}
    maps = [by_key[tuple(sorted(point.items()))] for point in points]
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=est,
        estimatorParamMaps=maps,
        evaluator=evaluator,
        numFolds=family.folds,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=MODEL_SEED,
    )
    vectors = PipelineModel(stages).transform(train).select("label", "features", fold_col).persist()
    try:
        cv_model: CrossValidatorModel = cv.fit(vectors)
    finally:
        vectors.unpersist()
    metrics = [float(m) for m in cv_model.avgMetrics]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    return TunedModel(family, PipelineModel([*stages, cv_model.bestModel]), points, metrics, best)


def churn_probability(predictions: DataFrame) -> DataFrame:
    """Replace the probability vector by the probability of churn (class 1)."""
    return predictions.withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    """(user_id, label, prediction, probability of churn) for the rows of ``table``."""
    scored = churn_probability(model.transform(table))
    return scored.select("user_id", "label", "prediction", "probability")


def fit_family(
    table: DataFrame,
    family: Family,
    preset: str = "full",
    seed: int = SPLIT_SEED,
    parallelism: int = 4,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> tuple[TunedModel, DataFrame, DataFrame]:
    """Tune on the 70% train users and return (tuned model, train rows, test rows)."""
    prepared = prepare_training(table, family.folds, seed)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    tuned = tune(train, family, preset, columns, parallelism)
    return tuned, train, test


def grid_scores(tuned: TunedModel) -> list[tuple[str, str, int, float, bool]]:
    """(family, params, folds, mean_f1, is_best) per grid point."""
    return [
        (tuned.family.name, params_text(p), tuned.family.folds, f, i == tuned.best_index)
        for i, (p, f) in enumerate(zip(tuned.points, tuned.mean_f1))
    ]


GRID_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("folds", T.IntegerType()),
        T.StructField("mean_f1", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def grid_score_frame(spark: SparkSession, tuned_models: Sequence[TunedModel]) -> DataFrame:
    """The cross-validation scores of fitted models as a small DataFrame."""
    rows = [r for t in tuned_models for r in grid_scores(t)]
    return spark.createDataFrame(rows, GRID_SCORE_SCHEMA)
