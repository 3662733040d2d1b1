"""Active users of any period from stored daily sketches, and breaks in the habits of single users."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.functions.encoders import utc_day
from churnscope.operators.labeling import is_churn_event
from churnscope.operators.lifecycle import DAY_MS

SKETCH_BITS = 13  # 2^13 kept hashes: exact for fewer users, else a standard error of about 1.1%
WEEK_MS = 7 * DAY_MS
TIE = 1e-9


def daily_user_sketches(clean: DataFrame) -> DataFrame:
    """(day, users): one theta sketch of the distinct active users per UTC day. Sketches of days can be united and intersected."""
    return clean.select(utc_day(F.col("ts_ms")).alias("day"), "user_id").groupBy("day").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """(last_day, days, active_estimate, returning_estimate) of each of ``periods`` (last_day, days), from daily sketches alone.

    Returning users were also active in the equally long period just before; there are none if
    that period has no sketch. A period without any sketch has no users. Each period meets only
    its own days.
    """
    each = periods.select("last_day", "days").distinct()
    dated = each.select("*", F.explode(F.sequence(F.lit(0), 2 * F.col("days") - 1)).alias("ago")).withColumn("day", F.date_sub("last_day", F.col("ago")))
    now = F.col("ago") < F.col("days")
    united = dated.join(sketches, "day").groupBy("last_day", "days").agg(
        F.theta_union_agg(F.when(now, F.col("users")), SKETCH_BITS).alias("now"), F.theta_union_agg(F.when(~now, F.col("users")), SKETCH_BITS).alias("before")
    )
    active, returning = F.theta_sketch_estimate("now"), F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    known = united.select("last_day", "days", active.alias("active"), F.least(active, returning).alias("returning"))
    return each.join(known, ["last_day", "days"], "left").select(
        "last_day", "days", F.coalesce("active", F.lit(0)).cast("long").alias("active_estimate"), F.coalesce("returning", F.lit(0)).cast("long").alias("returning_estimate")
    )


def periods_ending_daily(sketches: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """A period of each length that ends on each day with a sketch."""
    return sketches.select("day").select(F.col("day").alias("last_day"), F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days"))


def best_segments(counts: np.ndarray) -> list[int]:
    """Where to cut weekly ``counts`` so that segments of steady activity explain them best; starts with 0.

    Each segment costs -2 s ln(s / m) for s sessions in m weeks and each cut 2 ln(n). Of the cheapest
    cuts the fewest are taken, then the earliest.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)])
    sessions, weeks = sums[None, :] - sums[:, None], np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where((weeks > 0) & (sessions > 0), -2 * sessions * np.log(sessions / weeks), 0.0)
    cost[weeks <= 0] = np.inf
    step = cost + 2 * np.log(n)
    least = np.append(np.full(n, np.inf), 0.0)  # of the weeks from i on, whatever the number of cuts
    for i in range(n - 1, -1, -1):
        least[i] = min(cost[i, n], (step[i, i + 1 : n] + least[i + 1 : n]).min(initial=np.inf))
    by_cuts = [cost[:n, n]]  # the same for exactly so many cuts
    while by_cuts[-1][0] > least[0] + TIE:
        by_cuts.append((step[:n, :n] + by_cuts[-1][None, :]).min(1))
    starts, spent = [0], 0.0
    for rest in reversed(by_cuts[:-1]):
        total = spent + step[starts[-1], :n] + rest
        cut = int(np.flatnonzero(total <= least[0] + TIE)[0])
        spent += step[starts[-1], cut]
        starts.append(cut)
    return starts


def activity_change_points(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(user_id, segment, start_ms, weeks, sessions): stretches of steady activity, cut where a user's habits changed.

    Weeks count from a user's first event, as long as they end by the first cancellation or else
    the end of the log. A session counts in the week in which it starts. Users without a whole
    week are left out. Only one number per week of a user reaches the search for cuts.
    """
    last_ms = clean.agg(F.max("ts_ms")).scalar()
    sessions = clean.groupBy("user_id", "session_id").agg(F.min("ts_ms").alias("start_ms"), F.min(F.when(is_churn_event(rule), F.col("ts_ms"))).alias("cancel_ms"))
    whole = Window.partitionBy("user_id")
    placed = sessions.select("user_id", "start_ms", F.min("start_ms").over(whole).alias("first_ms"), F.coalesce(F.min("cancel_ms").over(whole), last_ms).alias("end_ms"))
    weekly = placed.groupBy("user_id", "first_ms", "end_ms", F.floor((F.col("start_ms") - F.col("first_ms")) / WEEK_MS).cast("int").alias("week")).agg(F.count("*").alias("n"))
    n_weeks = F.floor((F.col("end_ms") - F.col("first_ms")) / WEEK_MS).cast("int")
    users = weekly.groupBy("user_id", "first_ms", n_weeks.alias("n_weeks")).agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("found")).where("n_weeks > 0")
    counts = F.transform(F.sequence(F.lit(0), F.col("n_weeks") - 1), lambda week: F.coalesce(F.try_element_at("found", week), F.lit(0)))

    @F.pandas_udf("array<struct<start:int,weeks:int,sessions:long>>")
    def segments(counts: pd.Series) -> pd.Series:
        out = []
        for own in counts:
            starts = best_segments(own)
            out.append([(a, b - a, int(own[a:b].sum())) for a, b in zip(starts, [*starts[1:], len(own)], strict=True)])
        return pd.Series(out, dtype=object)

    found = users.select("user_id", "first_ms", F.posexplode(segments(counts)).alias("place", "part"))
    return found.select(
        "user_id", (F.col("place") + 1).alias("segment"), (F.col("first_ms") + F.col("part.start").cast("long") * WEEK_MS).alias("start_ms"), "part.weeks", "part.sessions"
    )
