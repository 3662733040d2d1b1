"""Report downgrades that a cancellation follows, by joining the log's stream with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.config import DEFAULT_RULE, DOWNGRADE_RULE, ChurnRule
from churnscope.ml.store import path_exists
from churnscope.operators.cleaning import clean_events
from churnscope.operators.lifecycle import DAY_MS
from churnscope.streaming.common import changelog_writer, start

PAIRS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("downgrade_ms", T.LongType()), T.StructField("cancel_ms", T.LongType())])


def moments(clean: DataFrame, rule: ChurnRule, name: str) -> DataFrame:
    """The distinct times, as ``name``, at which a user did what ``rule`` describes."""
    matching = clean.where((F.col("page") == rule.cancel_page) & F.col("level").isin(*rule.levels))
    return matching.select("user_id", F.col("ts_ms").alias(name)).dropDuplicates(["user_id", name])


def start_downgrades_with_cancellation(
    spark: SparkSession, stream: DataFrame, root: str, days: int = 30, rule: ChurnRule = DEFAULT_RULE, downgrade: ChurnRule = DOWNGRADE_RULE, **trigger
) -> StreamingQuery:
    """Start the query: each pair of a downgrade and a cancellation up to ``days`` later is written in the batch that completes it.

    There is no watermark, so either side may arrive first and however late. The state holds
    only distinct downgrades and cancellations, a small part of the log.
    """
    clean = clean_events(stream)
    downgrades = moments(clean, downgrade, "downgrade_ms")
    cancellations = moments(clean, rule, "cancel_ms").withColumnRenamed("user_id", "leaver")
    follows = F.col("cancel_ms").between(F.col("downgrade_ms"), F.col("downgrade_ms") + days * DAY_MS)
    pairs = downgrades.join(cancellations, (F.col("user_id") == F.col("leaver")) & follows).drop("leaver")
    return start(pairs, "downgrades_with_cancellation", f"{root.rstrip('/')}/checkpoint", changelog_writer(f"{root.rstrip('/')}/pairs"), output_mode="append", **trigger)


def read_downgrades_with_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported downgrade, with the earliest cancellation that follows it."""
    path = f"{root.rstrip('/')}/pairs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PAIRS_SCHEMA)
    return spark.read.schema(PAIRS_SCHEMA).parquet(path).groupBy("user_id", "downgrade_ms").agg(F.min("cancel_ms").alias("cancel_ms"))
