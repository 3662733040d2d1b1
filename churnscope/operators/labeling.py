"""Churn labels: who cancelled, and the label on every event.

The label is a per-user aggregate (did any cleaned event confirm a
cancellation on a known tier?). Reports that only need counts compute it in
the same aggregate as their counts, or attach it to a pre-aggregated table
with a window over the user, so that the full log is never joined. Only the
row-level labelled log needs a join of events to churners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.functions.encoders import event_datetime


def is_churn_event(rule: ChurnRule = DEFAULT_RULE) -> Column:
    """True on an event that marks its user as churned; never NULL."""
    cond = (F.col("page") == F.lit(rule.cancel_page)) & F.col("level").isin(*rule.levels)
    return F.coalesce(cond, F.lit(False))


def churn_flag(rule: ChurnRule = DEFAULT_RULE) -> Column:
    """Aggregate expression: 1 if any event of the group is a churn event, else 0."""
    return F.max(is_churn_event(rule).cast("int"))


def churned_users(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """One row per churned user with the first qualifying time and the number of qualifying rows.

    The page and level predicates are pushed into the scan, so only the few
    cancellation rows leave it.
    """
    return (
        clean.where((F.col("page") == F.lit(rule.cancel_page)) & F.col("level").isin(*rule.levels))
        .groupBy("user_id")
        .agg(F.min("ts_ms").alias("first_cancel_ms"), F.count(F.lit(1)).alias("cancellations"))
    )


def user_churn(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """One row per cleaned user with ``churn`` 0 or 1."""
    return clean.groupBy("user_id").agg(churn_flag(rule).alias("churn"))


def churned_user_count(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Distinct users, churned users and the churn rate, as one row."""
    per_user = user_churn(clean, rule)
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("users")))


def label_events(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, with_time: bool = True) -> DataFrame:
    """Every cleaned event with its user's ``churn`` flag and, optionally, ``date_time``.

    Churners are joined back by user id. Their number grows with the users, so
    no broadcast is forced: adaptive execution broadcasts the churner side when
    its measured size is small and otherwise sort-merges, splitting a busy
    user's skewed partition.
    """
    churners = churned_users(clean, rule).select("user_id", F.lit(1).alias("_churned"))
    labelled = clean.join(churners, "user_id", "left").withColumn(
        "churn", F.coalesce(F.col("_churned"), F.lit(0)).cast("int")
    ).drop("_churned")
    if with_time:
        labelled = labelled.withColumn("date_time", event_datetime(F.col("ts_ms")))
    return labelled


def aggregate_with_churn(
    clean: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    rule: ChurnRule = DEFAULT_RULE,
) -> DataFrame:
    """Aggregate cleaned events to (user_id, *keys) and attach each user's churn flag.

    The flag is the maximum of the per-group churn marks over all groups of the
    user, taken with a window on the already aggregated table. A user has at
    most a few groups per key value, so even the busiest user is a small
    window partition, and the raw log is shuffled only after map-side
    combining.
    """
    grouped = clean.groupBy("user_id", *keys).agg(*aggs, churn_flag(rule).alias("_mark"))
    return grouped.withColumn("churn", F.max("_mark").over(Window.partitionBy("user_id"))).drop("_mark")
