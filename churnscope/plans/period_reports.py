"""Reports on periods of activity, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.ml import hazard
from churnscope.operators import periods
from churnscope.plans.tables import cleaned_log
from churnscope.session import work_folder


def active_users_any_period(
    spark: SparkSession, tables_dir: str, asked: DataFrame | None = None, lengths: tuple[int, ...] = (7, 30), summaries: str | None = None
) -> DataFrame:
    """Active and returning users of the periods ``asked`` for, by default those of each length that end on each day of the log.

    One summary per day is stored in ``summaries``, replacing earlier ones; all periods are answered from there.
    """
    path = summaries or work_folder(spark, "active_users_any_period")
    periods.daily_user_sketches(cleaned_log(spark, tables_dir)).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return periods.active_users(stored, periods.periods_ending_daily(stored, lengths) if asked is None else asked)


def activity_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of steady activity of each user, cut where their weekly sessions changed for good."""
    return periods.activity_change_points(cleaned_log(spark, tables_dir))


def weekly_churn_hazard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The risk of each user to cancel in each week, from what was known when it began.

    Predicted and observed cancellations per week are written to ``by_week`` below ``out_dir``.
    """
    risks = hazard.weekly_churn_hazard(cleaned_log(spark, tables_dir))
    out = out_dir.rstrip("/") if out_dir else work_folder(spark, "weekly_churn_hazard")
    hazard.predicted_and_observed(risks).write.mode("overwrite").parquet(f"{out}/by_week")
    return risks
