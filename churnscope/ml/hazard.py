"""Weekly risk of cancelling: one row per user and week, learned from earlier weeks only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, DOWNGRADE_PAGE, PLAY_PAGE, ChurnRule
from churnscope.functions.encoders import level_code
from churnscope.operators.labeling import is_churn_event
from churnscope.operators.lifecycle import DAY_MS
from churnscope.session import written_once

# Pages that may tell of displeasure or of plans to leave.
WARNING_PAGES = ("Thumbs Down", "Error", "Help", "Roll Advert", "Settings", "Cancel", "Downgrade", DOWNGRADE_PAGE)


def week_number(ms: Column) -> Column:
    """Weeks from Monday, 1969-12-29, 00:00 UTC."""
    return F.floor((F.floor(ms / F.lit(DAY_MS)) + 3) / 7).cast("int")


def week_date(number: Column) -> Column:
    """The Monday of a week number."""
    return F.date_add(F.lit("1969-12-29").cast("date"), number * 7)


def person_weeks(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(user_id, week, churned, features): every week of a user after the first one, up to the first cancellation or the end of the log.

    ``week`` is a week number. ``features`` come from events before the week: how much the user
    did in the last week, in the one before it and on average, how long ago the last event and
    the first week are, the share of plays, visits of each warning page in the last two weeks, and the tier.
    """
    counts = {"events": F.count("*"), "plays": F.count_if(F.col("page") == PLAY_PAGE)}
    counts |= {f"warning_{k}": F.count_if(F.col("page") == page) for k, page in enumerate(WARNING_PAGES)}
    weekly = clean.groupBy("user_id", week_number(F.col("ts_ms")).alias("week")).agg(
        *[column.alias(name) for name, column in counts.items()], F.max("ts_ms").alias("last_ms"),
        F.max(F.struct("ts_ms", level_code(F.col("level")).alias("tier")))["tier"].alias("tier"),
        F.min(F.when(is_churn_event(rule), F.col("ts_ms"))).alias("cancel_ms"),
    )
    last_week = clean.agg(week_number(F.max("ts_ms"))).scalar()
    users = weekly.groupBy("user_id").agg(F.min("week").alias("first"), week_number(F.min("cancel_ms")).alias("cancelled"))
    weeks = users.select("user_id", "first", "cancelled", F.explode(F.sequence("first", F.coalesce("cancelled", last_week))).alias("week"))
    filled = weeks.join(weekly, ["user_id", "week"], "left").fillna(0, list(counts))

    in_order = Window.partitionBy("user_id").orderBy("week")
    before, lately = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(-2, -1)
    age = F.col("week") - F.col("first")
    start_ms = (F.col("week").cast("long") * 7 - 3) * DAY_MS
    features = [
        F.log1p(F.lag("events", 1, 0).over(in_order)), F.log1p(F.lag("events", 2, 0).over(in_order)), F.log1p(F.sum("events").over(before) / age), F.log1p(age),
        F.log1p((start_ms - F.max("last_ms").over(before)) / DAY_MS), F.try_divide(F.sum("plays").over(before), F.sum("events").over(before)),
        *[F.log1p(F.sum(f"warning_{k}").over(lately)) for k in range(len(WARNING_PAGES))], F.last("tier", ignorenulls=True).over(before),
    ]
    rows = filled.select(
        "user_id", "week", "first", F.col("week").eqNullSafe(F.col("cancelled")).cast("int").alias("churned"), F.array(*[f.cast("double") for f in features]).alias("features")
    )
    return rows.where("week > first").drop("first")


def weekly_churn_hazard(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, penalty: float = 0.003) -> DataFrame:
    """(user_id, week, churned, probability): the risk of cancelling in each week, as known when it begins.

    Each week has a logistic model of its own, learned from all weeks before it, so nothing that
    happens later changes a probability. It is NULL until a user has cancelled in an earlier week.
    Only the models' coefficients come to the driver.
    """
    rows = written_once(person_weeks(clean, rule))
    table = rows.select("week", F.col("churned").cast("double").alias("label"), array_to_vector("features").alias("vector"))
    by_week = rows.groupBy("week").agg(F.sum("churned").alias("churned")).orderBy("week").collect()
    first = next((r.week for r in by_week if r.churned), None)
    learner = LogisticRegression(featuresCol="vector", labelCol="label", regParam=penalty, maxIter=30)
    models = []
    for week in [r.week for r in by_week if first is not None and r.week > first]:
        model = learner.fit(table.where(F.col("week") < week))
        models.append((week, float(model.intercept), [float(c) for c in model.coefficients]))
    learned = F.broadcast(clean.sparkSession.createDataFrame(models, "week int, intercept double, weights array<double>"))  # a row per week
    score = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.col("intercept"), lambda a, b: a + b)
    return rows.join(learned, "week", "left").select("user_id", week_date(F.col("week")).alias("week"), "churned", (1 / (1 + F.exp(-score))).alias("probability"))


def predicted_and_observed(hazard: DataFrame) -> DataFrame:
    """(week, users, predicted, observed): cancellations that were expected in each week, and those that came."""
    return hazard.groupBy("week").agg(F.count("*").alias("users"), F.sum("probability").alias("predicted"), F.sum("churned").alias("observed")).orderBy("week")
