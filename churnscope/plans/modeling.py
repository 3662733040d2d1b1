"""Model training, tuning, evaluation and scoring over the labelled feature table.

Each function takes ``(spark, tables_dir)``. Training input is the
``feature_export`` hand-off: label ``churn``, features every other column but
``user_id``, NULL as 0. Users are split 70/30 by a hash of seed 6 and the
user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.functions import vector_to_array

from churnscope.ml import metrics, prepare, store, tuning
from churnscope.plans.tables import feature_export
from churnscope.session import work_folder

PARALLELISM = 8


def index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn values with their user counts and frequency-ordered label index."""
    return prepare.index_label(feature_export(spark, tables_dir))


INDEX_LABEL_SQL = """
SELECT churn, CAST(count(*) AS BIGINT) AS users,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(churn AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM feature_export GROUP BY churn
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, label, 24-feature array) per user."""
    return prepare.assemble_features(feature_export(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 user split with three folds on train, seed 6."""
    return prepare.train_test_split(feature_export(spark, tables_dir))


TRAIN_TEST_SPLIT_SQL = """
WITH h AS (SELECT user_id, CAST(('0x' || substr(md5('6:' || user_id), 1, 8)) AS BIGINT) AS h FROM feature_export)
SELECT user_id, CASE WHEN h % 100 < 70 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN h % 100 < 70 THEN CAST((h // 100) % 3 AS INTEGER) END AS fold
FROM h
"""


def evaluate_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the thumbs-down rule as a churn classifier over all users."""
    return metrics.evaluate_f1(metrics.rule_predictions(feature_export(spark, tables_dir)))


EVALUATE_F1_SQL = """
WITH p AS (SELECT CAST(churn AS DOUBLE) AS label,
                  CASE WHEN 4 * page_thumbs_down > page_thumbs_up THEN 1.0 ELSE 0.0 END AS prediction
           FROM feature_export),
c AS (SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
             CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn FROM p),
r AS (SELECT *, tp + fp + tn + fn AS n,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r)
SELECT tp, fp, tn, fn, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
       CASE WHEN n > 0 THEN ((tp + fn) * f1 + (tn + fp) * f0) / n ELSE 0 END AS weighted_f1,
       p1 AS churn_precision, r1 AS churn_recall, f1 AS churn_f1
FROM f
"""


def _fit(spark: SparkSession, tables_dir: str, family: tuning.Family, preset: str = "full"):
    return tuning.fit_family(feature_export(spark, tables_dir), family, preset, parallelism=PARALLELISM)


def _test_predictions(tuned: tuning.TunedModel, test: DataFrame) -> DataFrame:
    return tuning.predict(tuned.model, test)


def fit_random_forest(spark: SparkSession, tables_dir: str, preset: str = "full") -> DataFrame:
    """Tune a random forest by 3-fold CV and predict the test users."""
    tuned, _, test = _fit(spark, tables_dir, tuning.RANDOM_FOREST, preset)
    return _test_predictions(tuned, test)


def fit_logistic_regression(spark: SparkSession, tables_dir: str, preset: str = "full") -> DataFrame:
    """Tune an elastic-net logistic regression by 2-fold CV and predict the test users."""
    tuned, _, test = _fit(spark, tables_dir, tuning.LOGISTIC_REGRESSION, preset)
    return _test_predictions(tuned, test)


def fit_decision_tree(spark: SparkSession, tables_dir: str, preset: str = "full") -> DataFrame:
    """Tune a decision tree by 3-fold CV and predict the test users."""
    tuned, _, test = _fit(spark, tables_dir, tuning.DECISION_TREE, preset)
    return _test_predictions(tuned, test)


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated weighted F1 of every grid point of the three families."""
    table = feature_export(spark, tables_dir)
    tuned = []
    for family in tuning.FAMILIES:
        tuned.append(tuning.fit_family(table, family, "full", parallelism=PARALLELISM)[0])
    return tuning.grid_score_frame(spark, tuned)


COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("test_f1", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("cv_f1", T.DoubleType()),
        T.StructField("best_params", T.StringType()),
    ]
)


def _ranked(df: DataFrame, score: str) -> DataFrame:
    from pyspark.sql import Window

    order = Window.orderBy(F.col(score).desc(), F.col("family"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def _family_scores(spark: SparkSession, tables_dir: str, preset: str = "full") -> list[tuple]:
    table = feature_export(spark, tables_dir)
    rows = []
    for family in tuning.FAMILIES:
        tuned, _, test = tuning.fit_family(table, family, preset, parallelism=PARALLELISM)
        m = metrics.evaluate_f1(_test_predictions(tuned, test)).first()
        rows.append((family.name, float(m["weighted_f1"]), float(m["accuracy"]), tuned.cv_f1, tuned.best_params))
    return rows


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tuned families ranked by test weighted F1, with CV F1 and best parameters."""
    scores = spark.createDataFrame(_family_scores(spark, tables_dir), COMPARE_SCHEMA)
    return _ranked(scores, "test_f1")


def model_save_load(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions of the tuned logistic model before saving and after loading in a new session."""
    tuned, _, test = _fit(spark, tables_dir, tuning.LOGISTIC_REGRESSION)
    path = model_path or f"{work_folder(spark, 'model_save_load')}/model"
    store.save_model(tuned.model, path)
    before = _test_predictions(tuned, test).select(
        "user_id", F.col("prediction").alias("prediction_before"), F.col("probability").alias("probability_before")
    )
    # Load and score in a new session, reading the users again with the columns reversed.
    fresh = spark.newSession()
    reloaded = store.load_model(path, fresh)
    table = feature_export(fresh, tables_dir)
    test_again = tuning.prepare_training(table, tuning.LOGISTIC_REGRESSION.folds).where(F.col("split") == "test")
    reversed_cols = test_again.select(*reversed(test_again.columns))
    after_path = f"{path}-scores"
    tuning.churn_probability(store.score_with(reloaded, reversed_cols)).select(
        "user_id", F.col("prediction").alias("prediction_after"), F.col("probability").alias("probability_after")
    ).write.mode("overwrite").parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, "user_id").select(
        "user_id", "prediction_before", "prediction_after", "probability_before", "probability_after"
    )


def export_predictions(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Test-user predictions of the tuned logistic model with flattened vectors, written as CSV."""
    from churnscope.sources.schemas import MATRIX_COLUMNS
    from churnscope.sources.writers import write_csv

    tuned, _, test = _fit(spark, tables_dir, tuning.LOGISTIC_REGRESSION)
    scored = tuned.model.transform(test).select(
        *MATRIX_COLUMNS,
        "label",
        vector_to_array(F.col("rawPrediction")).alias("raw_prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        "prediction",
    )
    write_csv(scored, out_path or f"{work_folder(spark, 'export_predictions')}/predictions")
    return scored


SELECTION_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("validation_f1", T.DoubleType()),
        T.StructField("test_f1", T.DoubleType()),
    ]
)


def model_selection_on_validation(spark: SparkSession, tables_dir: str, preset: str = "full") -> DataFrame:
    """Pick the family with the best validation F1 (60/20/20 split); report its untouched test F1."""
    table = feature_export(spark, tables_dir)
    rows = []
    for family in tuning.FAMILIES:
        prepared = tuning.prepare_training(table, family.folds, train_percent=60, validation_percent=20)
        train = prepared.where(F.col("split") == "train")
        tuned = tuning.tune(train, family, preset, parallelism=PARALLELISM)
        val = metrics.evaluate_f1(tuning.predict(tuned.model, prepared.where(F.col("split") == "validation"))).first()
        tst = metrics.evaluate_f1(tuning.predict(tuned.model, prepared.where(F.col("split") == "test"))).first()
        rows.append((family.name, float(val["weighted_f1"]), float(tst["weighted_f1"])))
    winner = sorted(rows, key=lambda r: (-r[1], r[0]))[0][0]
    df = spark.createDataFrame(rows, SELECTION_SCHEMA)
    return df.withColumn("winner", F.col("family") == F.lit(winner))
