"""Continuous churn scoring with a saved model.

The streaming feature matrix emits, per micro-batch, the complete and exact
feature row of every user the batch touched, straight from Spark's state
store. Those rows are scored with the model loaded once per run and written
to a changelog folder named by batch id (replaced on replay), so the current
scores are the latest row per user and a restart never scores a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnscope.ml.store import load_model
from churnscope.operators.cleaning import clean_events
from churnscope.plans.jobs import SCORES_SCHEMA, score_users
from churnscope.streaming.aggregates import user_feature_stream
from churnscope.streaming.common import BATCH_COL, read_latest, start


def scoring_writer(model_path: str, root: str):
    """``foreachBatch`` function scoring the changed users of each batch."""
    model = load_model(model_path)
    scores_root = f"{root.rstrip('/')}/scores"

    def write(changed_users: DataFrame, batch_id: int) -> None:
        score_users(model, changed_users).write.mode("overwrite").parquet(f"{scores_root}/{BATCH_COL}={batch_id}")

    return write


def start_scoring(spark: SparkSession, stream: DataFrame, model_path: str, root: str, **trigger) -> StreamingQuery:
    """Start the scoring query over a stream of raw log rows."""
    features = user_feature_stream(clean_events(stream))
    return start(features, "churn_scoring", f"{root.rstrip('/')}/checkpoint", scoring_writer(model_path, root), **trigger)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The latest score of every user."""
    return read_latest(spark, f"{root.rstrip('/')}/scores", ["user_id"], SCORES_SCHEMA)
