"""Saving and loading churn models with their feature list.

A saved model is a whole ``PipelineModel``: the NULL-filling stage, the
assembler (whose input columns are the feature list) and the classifier. It
can be stored on any Hadoop-compatible file system.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from churnscope.ml.prepare import FEATURE_PREFIX, align_features


SAVED_MARKER = "stages/_SAVED"  # an empty file beside the stages, written last


def save_model(model: PipelineModel, path: str, spark: SparkSession | None = None) -> None:
    """Save ``model`` at ``path``, replacing any model there, and mark it as complete."""
    model.write().overwrite().save(path)
    spark = spark or SparkSession.active()
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SAVED_MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load the model at ``path``, in ``spark`` if given, else in the active session."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def model_features(model: PipelineModel) -> list[str]:
    """The feature columns a saved model reads, in vector order."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[len(FEATURE_PREFIX):] for c in stage.getInputCols()]
    raise ValueError("model has no feature assembler")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def model_is_saved(spark: SparkSession, path: str) -> bool:
    """Whether all of a model has been saved at ``path``; a save that was cut off leaves no marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SAVED_MARKER}")


def train_or_load(spark: SparkSession, path: str, train: Callable[[], PipelineModel]) -> tuple[PipelineModel, bool]:
    """Load the model at ``path`` if a whole one was saved there, else train it and save it.

    Returns the model and whether it was loaded.
    """
    if model_is_saved(spark, path):
        return load_model(path), True
    model = train()
    save_model(model, path)
    return model, False


def score_with(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Score ``table`` with a saved model, matching features by name; missing ones count 0."""
    return model.transform(align_features(table, model_features(model)))
