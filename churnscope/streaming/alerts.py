"""Churn alerts: one row per user the first time a qualifying cancellation arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.functions.encoders import event_datetime
from churnscope.ml.store import path_exists
from churnscope.operators.cleaning import clean_events
from churnscope.streaming.common import BATCH_COL, start

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("cancel_ms", T.LongType()),
        T.StructField("cancel_time", T.StringType()),
    ]
)


def alert_writer(spark: SparkSession, root: str):
    """``foreachBatch`` function: alert each user once, when their first cancellation arrives.

    The alert log gets one row per user, with the least time of that batch. Each
    batch's least times also go to a table of their own, since a cancellation that
    arrives later may be earlier; :func:`read_alerts` takes the least of them. Only
    batches before this one are read back, so a replayed batch rewrites its own rows.
    """
    root = root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("user_id").agg(F.min("ts_ms").alias("cancel_ms"))
        firsts.write.mode("overwrite").parquet(f"{root}_times/{BATCH_COL}={batch_id}")
        if path_exists(spark, root):
            full = T.StructType(ALERT_SCHEMA.fields + [T.StructField(BATCH_COL, T.LongType())])
            alerted = spark.read.schema(full).parquet(root).where(F.col(BATCH_COL) < F.lit(batch_id)).select("user_id")
            firsts = firsts.join(alerted, "user_id", "left_anti")
        alerts = firsts.select("user_id", "cancel_ms", event_datetime(F.col("cancel_ms")).alias("cancel_time"))
        alerts.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")

    return write


def start_alerts(
    spark: SparkSession, stream: DataFrame, root: str, rule: ChurnRule = DEFAULT_RULE, **trigger
) -> StreamingQuery:
    """Start the alert query: qualifying cleaned rows only, the rest is filtered in the scan."""
    qualifying = clean_events(stream).where(
        (F.col("page") == F.lit(rule.cancel_page)) & F.col("level").isin(*rule.levels)
    )
    return start(
        qualifying.select("user_id", "ts_ms"),
        "churn_alerts",
        f"{root}/checkpoint",
        alert_writer(spark, f"{root}/alerts"),
        output_mode="append",
        **trigger,
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per alerted user, with the earliest qualifying cancellation seen."""
    path = f"{root.rstrip('/')}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    times = spark.read.schema(ALERT_SCHEMA).parquet(f"{path}_times")
    return times.groupBy("user_id").agg(F.min("cancel_ms").alias("cancel_ms")).select(
        "user_id", "cancel_ms", event_datetime(F.col("cancel_ms")).alias("cancel_time")
    )
