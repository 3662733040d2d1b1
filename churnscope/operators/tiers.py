"""Free and paid periods of users, and what a downgrade says about leaving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import CHURN_LEVELS, DEFAULT_RULE, DOWNGRADE_RULE, PLAY_PAGE, ChurnRule
from churnscope.operators.labeling import is_churn_event
from churnscope.operators.lifecycle import DAY_MS
from churnscope.session import written_once

HOUR_MS = 3_600_000


def runs_of(rows: DataFrame, keys: Sequence[str], at: str, level: Column) -> DataFrame:
    """Number the runs of equal ``level`` along ``at`` within ``keys``, in a column ``run``; ``level`` replaces the column of that name."""
    order = Window.partitionBy(*keys).orderBy(at)
    rows = rows.withColumn("level", level)
    starts = ~F.lag("level").over(order).eqNullSafe(F.col("level")) | (F.row_number().over(order) == 1)
    return rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order)).drop("starts")


def tier_spells(clean: DataFrame, levels: Sequence[str] = CHURN_LEVELS) -> DataFrame:
    """(user_id, spell, level, start_ms, end_ms, known_ms, events, plays): each user's unbroken periods on one tier.

    At one time the greatest of ``levels`` by name counts, so 'paid' before 'free'. Times with no
    known tier belong to the tier before them or, at the very start, to the first one after;
    ``known_ms`` is the first time in the spell that states the tier itself. ``end_ms`` is the
    start of the next spell, NULL for the last. Users without a known tier have no spells.

    The log is shuffled once, by user and hour, so a user with a large share of it is spread over
    many tasks, and an hour has at most one row per millisecond. Only the few runs of each hour
    are then brought together by user.
    """
    known = F.when(F.col("level").isin(*levels), F.col("level"))
    rows = clean.select("user_id", F.floor(F.col("ts_ms") / HOUR_MS).alias("hour"), "ts_ms", known.alias("level"), (F.col("page") == PLAY_PAGE).alias("play"))
    times = rows.repartition("user_id", "hour").groupBy("user_id", "hour", "ts_ms").agg(
        F.max("level").alias("level"), F.count("*").alias("events"), F.count_if("play").alias("plays")
    ).withColumn("known_ms", F.when(F.col("level").isNotNull(), F.col("ts_ms")))

    def merged(runs: DataFrame, keys: list[str], start: str) -> DataFrame:
        return runs.groupBy(*keys, "run").agg(
            F.min(start).alias("start_ms"), F.max("level").alias("level"), F.min("known_ms").alias("known_ms"), F.sum("events").alias("events"), F.sum("plays").alias("plays")
        )

    so_far = F.last("level", ignorenulls=True).over(Window.partitionBy("user_id", "hour").orderBy("ts_ms"))
    hourly = merged(runs_of(times, ["user_id", "hour"], "ts_ms", so_far), ["user_id", "hour"], "ts_ms")
    by_user = Window.partitionBy("user_id").orderBy("start_ms")
    later = by_user.rowsBetween(0, Window.unboundedFollowing)
    level = F.coalesce(F.last("level", ignorenulls=True).over(by_user), F.first("level", ignorenulls=True).over(later))
    spells = merged(runs_of(hourly.drop("run"), ["user_id"], "start_ms", level), ["user_id"], "start_ms").where("level is not null")
    return spells.select(
        "user_id", F.col("run").cast("int").alias("spell"), "level", "start_ms", F.lead("start_ms").over(by_user).alias("end_ms"), "known_ms", "events", "plays"
    )


def running_totals(steps: DataFrame, at: str, columns: Sequence[str], width: int) -> DataFrame:
    """One row per value of ``at``: the sum of each column over all rows up to it, and before it as ``<column>_before``.

    Sums are carried over from slice to slice of ``width``, so no task sorts all rows. A slice
    holds at most ``width`` whole numbers, and the sums of the slices are a short table.
    """
    sums = steps.groupBy(at).agg(*[F.sum(c).alias(c) for c in columns]).withColumn("slice", F.floor(F.col(at) / width))
    slices = sums.groupBy("slice").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_carried") for c in columns])
    within = Window.partitionBy("slice").orderBy(at)
    totals = sums.join(carried, "slice")
    up_to = {c: F.col(f"{c}_carried") + F.sum(c).over(within) for c in columns}
    return totals.select(at, *[total.alias(c) for c, total in up_to.items()], *[(total - F.col(c)).alias(f"{c}_before") for c, total in up_to.items()])


def churn_after_downgrade(
    clean: DataFrame, days: int = 30, paid: str = "paid", rule: ChurnRule = DEFAULT_RULE, downgrade: ChurnRule = DOWNGRADE_RULE
) -> DataFrame:
    """Share of users who cancel within ``days`` of their first downgrade, against users who stayed on the paid tier.

    A user who downgrades some time after signing up is compared with everyone who, at that same
    time after their own sign-up, was on the paid tier, had not downgraded and had not cancelled.
    Only users whose next ``days`` lie within the log count, on both sides, and only downgraded
    users with someone to compare. ``stayed_paid`` is the mean over downgraded users of the share
    of their compared users who cancel. Both groups always have a row; the share is NULL without
    users. Users without a sign-up time are left out.

    Everybody's time at risk is an interval since sign-up. Running totals over the ends of these
    intervals tell how many are at risk at each downgrade, so users are never paired.
    """
    horizon = days * DAY_MS
    users = clean.groupBy("user_id").agg(
        F.min("registration_ms").alias("sign_up"), F.max("ts_ms").alias("last_ms"), F.min(F.when(is_churn_event(rule), F.col("ts_ms"))).alias("cancel"),
        F.min(F.when(is_churn_event(downgrade), F.col("ts_ms"))).alias("downgrade"),
    )
    spells = tier_spells(clean).where(F.col("level") == paid).select("user_id", "known_ms", "end_ms")
    histories = written_once(users.join(spells, "user_id", "left"))
    observed = histories.agg(F.max("last_ms") - horizon).scalar()  # the last time that still has all of its next days in the log
    histories = histories.where("sign_up is not null")

    left = histories.where((F.col("downgrade") <= observed) & (F.col("cancel").isNull() | (F.col("cancel") > F.col("downgrade"))))
    left = left.select("user_id", (F.col("downgrade") - F.col("sign_up")).alias("at"), F.coalesce(F.col("cancel") <= F.col("downgrade") + horizon, F.lit(False)).cast("int").alias("cancels")).distinct()

    end = F.least("end_ms", "downgrade", "cancel", observed + 1) - F.col("sign_up")
    at_risk = histories.select("user_id", (F.col("known_ms") - F.col("sign_up")).alias("start"), end.alias("end"), (F.col("cancel") - F.col("sign_up") - horizon).alias("soon")).where("start < end")
    cancelling = at_risk.select(F.greatest("start", "soon").alias("start"), "end").where("soon is not null and start < end")

    def steps(rows: DataFrame, at: str, at_risk: int = 0, cancelling: int = 0, downgrades: int = 0) -> DataFrame:
        return rows.select(F.col(at).alias("at"), *[F.lit(n).cast("long").alias(c) for c, n in (("at_risk", at_risk), ("cancelling", cancelling), ("downgrades", downgrades))])

    changes = steps(at_risk, "start", at_risk=1).union(steps(at_risk, "end", at_risk=-1)).union(steps(cancelling, "start", cancelling=1))
    changes = changes.union(steps(cancelling, "end", cancelling=-1)).union(steps(left, "at", downgrades=1))
    totals = written_once(running_totals(changes, "at", ["at_risk", "cancelling", "downgrades"], HOUR_MS))

    compared = left.join(totals, "at").where("at_risk > 0").agg(
        F.count("*").alias("users"), F.avg("cancels").alias("downgraded"), F.avg(F.col("cancelling") / F.col("at_risk")).alias("stayed_paid")
    )
    before = totals.select("at", "downgrades_before")
    seen = at_risk.join(before.toDF("start", "before"), "start").join(before.toDF("end", "by_end"), "end").where("by_end > before")
    stayed = seen.agg(F.count_distinct("user_id")).scalar()
    groups = F.inline(F.array(
        F.struct(F.lit("downgraded").alias("group"), F.col("users"), F.col("downgraded").alias("cancel_share")),
        F.struct(F.lit("stayed_paid").alias("group"), stayed.alias("users"), F.col("stayed_paid").alias("cancel_share")),
    ))
    return compared.select(groups)
