"""Comparing a log with a later delivery of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.operators.labeling import is_churn_event


def churn_label_changes(clean_log: DataFrame, clean_delivery: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Users whose churn label changes, or who are new, once the delivery is merged.

    Both inputs are cleaned events. The union is tagged by origin and
    aggregated once per user: the label before uses only log rows, the label
    after uses all rows. No join.
    """
    tagged = clean_log.select("user_id", "page", "level", F.lit(False).alias("_new")).unionByName(
        clean_delivery.select("user_id", "page", "level", F.lit(True).alias("_new"))
    )
    churn_event = is_churn_event(rule)
    per_user = tagged.groupBy("user_id").agg(
        F.max(F.when(~F.col("_new"), churn_event.cast("int"))).alias("churn_before"),
        F.max(churn_event.cast("int")).alias("churn_after"),
        F.count_if(F.col("_new")).alias("rows_added"),
    )
    return per_user.where(F.col("churn_before").isNull() | (F.col("churn_before") != F.col("churn_after")))
