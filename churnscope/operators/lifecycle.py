"""How long users stay, how often they come back, and what they did before they left."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import CANCEL_CONFIRM_PAGE, DEFAULT_RULE, ChurnRule
from churnscope.operators.labeling import churned_users, is_churn_event

DAY_MS = 86_400_000
CANCELLING_PAGES = ("Cancel", CANCEL_CONFIRM_PAGE)


def tenure_features(clean: DataFrame) -> DataFrame:
    """(user_id, tenure_days): days from the earliest known sign-up to the last event, NULL without a sign-up."""
    days = (F.max("ts_ms") - F.min("registration_ms")) / F.lit(float(DAY_MS))
    return clean.groupBy("user_id").agg(days.alias("tenure_days"))


def session_gap_features(clean: DataFrame) -> DataFrame:
    """(user_id, mean_gap_days, longest_gap_days): pauses between a user's sessions, 0 where sessions overlap.

    Events are first reduced to one row per session, so a user with a large share of
    the log brings only their sessions to one task. NULL for a user with one session.
    """
    sessions = clean.groupBy("user_id", "session_id").agg(F.min("ts_ms").alias("start"), F.max("ts_ms").alias("end"))
    earlier = Window.partitionBy("user_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.col("start") - F.max("end").over(earlier), F.lit(0)) / F.lit(float(DAY_MS))
    gaps = sessions.withColumn("gap", F.when(F.max("end").over(earlier).isNotNull(), gap))
    return gaps.groupBy("user_id").agg(F.avg("gap").alias("mean_gap_days"), F.max("gap").alias("longest_gap_days"))


def week_of(ms: Column) -> Column:
    """The Monday (UTC) of the week that an epoch time in milliseconds lies in."""
    days = F.floor(ms / F.lit(DAY_MS))
    return F.date_add(F.lit("1970-01-01").cast("date"), (F.floor((days + 3) / 7) * 7 - 3).cast("int"))


def weekly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Per sign-up week and later week of the log: users of the cohort, those active, and their share."""
    weeks = clean.select("user_id", week_of(F.col("ts_ms")).alias("activity_week"), "registration_ms").groupBy("user_id", "activity_week").agg(
        F.min("registration_ms").alias("registration_ms")
    )
    active = weeks.select("activity_week", week_of(F.min("registration_ms").over(Window.partitionBy("user_id"))).alias("cohort_week"), "user_id")
    cohorts = active.where("cohort_week is not null").groupBy("cohort_week").agg(F.count_distinct("user_id").alias("cohort_users"))
    counts = active.groupBy("cohort_week", "activity_week").agg(F.count("*").alias("active_users"))
    # Both sides have one row per calendar week.
    pairs = cohorts.join(F.broadcast(weeks.select("activity_week").distinct()), F.col("activity_week") > F.col("cohort_week"))
    return pairs.join(counts, ["cohort_week", "activity_week"], "left").select(
        "cohort_week", "activity_week", (F.datediff("activity_week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention"),
    )


def churn_reason_pages(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, hidden: Sequence[str] = CANCELLING_PAGES) -> DataFrame:
    """Pages that each churned user saw in the last session before the cancellation, the cancelling pages left out."""
    leavers = churned_users(clean, rule).select("user_id", "first_cancel_ms")
    earlier = clean.where(F.col("page").isNotNull() & ~F.col("page").isin(*hidden)).join(leavers, "user_id").where("ts_ms < first_cancel_ms")
    visits = earlier.groupBy("user_id", "page", "session_id").agg(F.count("*").alias("visits"), F.max("ts_ms").alias("last_visit_ms"))
    last = F.max(F.struct("last_visit_ms", "session_id")).over(Window.partitionBy("user_id"))
    return visits.withColumn("last", last).where("session_id = last.session_id").drop("last")


def churn_survival_curve(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(day, cancelled, at_risk, survival): Kaplan-Meier curve over days since sign-up, for users with a sign-up.

    Users count from their first event on and leave with their cancellation or last event.
    """
    def day(ms: Column) -> Column:
        return F.floor((ms - F.col("sign_up")) / F.lit(DAY_MS))

    users = clean.groupBy("user_id").agg(
        F.min("registration_ms").alias("sign_up"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.min(F.when(is_churn_event(rule), F.col("ts_ms"))).alias("cancel"),
    ).where("sign_up is not null")
    spans = users.select(day(F.col("first")).alias("entry"), day(F.coalesce("cancel", "last")).alias("exit"), F.col("cancel").isNotNull().cast("long").alias("left"))
    zero = F.lit(0).cast("long")
    steps = spans.select("entry", zero, F.lit(1)).union(spans.select(F.col("exit") + 1, zero, F.lit(-1))).union(spans.select("exit", "left", zero))
    days = steps.toDF("day", "cancelled", "change").groupBy("day").agg(F.sum("cancelled").alias("cancelled"), F.sum("change").alias("change"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    curve = days.withColumn("at_risk", F.sum("change").over(so_far)).where("cancelled > 0")
    return curve.select("day", "cancelled", "at_risk", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far).alias("survival"))


def feature_drift(trained: DataFrame, current: DataFrame, columns: Sequence[str], slices: int = 100) -> DataFrame:
    """Per feature: share of NULLs and mean on both sides, and the largest distance of the two distributions.

    The distance is exact (Kolmogorov-Smirnov). Values are cut into slices at
    approximate quantiles, and running counts start from the sums of earlier slices,
    so no task sorts a whole feature.
    """
    def long_form(table: DataFrame, is_current: int) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        return table.select(F.inline(entries)).withColumn("is_current", F.lit(is_current))

    values = long_form(trained, 0).union(long_form(current, 1))
    counts = values.groupBy("feature", "value").agg(F.sum(1 - F.col("is_current")).alias("trained"), F.sum("is_current").alias("current"))
    edges = values.groupBy("feature").agg(F.percentile_approx("value", [k / slices for k in range(1, slices)], 1000).alias("edges"))
    known = counts.where("value is not null").join(F.broadcast(edges), "feature").withColumn("slice", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    sums = known.groupBy("feature", "slice").agg(F.sum("trained").alias("t"), F.sum("current").alias("c"))
    before = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    starts = sums.select(
        "feature", "slice", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t0"), F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c0"),
        F.sum("t").over(whole).alias("t_all"), F.sum("c").over(whole).alias("c_all"),
    )
    running = Window.partitionBy("feature", "slice").orderBy("value")
    apart = F.abs(F.try_divide(F.col("t0") + F.sum("trained").over(running), F.col("t_all")) - F.try_divide(F.col("c0") + F.sum("current").over(running), F.col("c_all")))
    distances = known.join(F.broadcast(starts), ["feature", "slice"]).select("feature", apart.alias("apart")).groupBy("feature").agg(F.max("apart").alias("distance"))

    def side(name: str) -> list[Column]:
        rows, nulls = F.sum(name), F.sum(F.when(F.col("value").isNull(), F.col(name)).otherwise(0))
        return [F.try_divide(nulls, rows).alias(f"{name}_nulls"), F.try_divide(F.sum(F.col("value") * F.col(name)), rows - nulls).alias(f"{name}_mean")]

    (trained_nulls, trained_mean), (current_nulls, current_mean) = side("trained"), side("current")
    summary = counts.groupBy("feature").agg(trained_nulls, current_nulls, trained_mean, current_mean)
    return summary.join(distances, "feature", "left")
