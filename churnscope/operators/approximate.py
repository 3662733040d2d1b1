"""Approximate and sampled versions of the reports, for logs too large for exact answers.

Sketches are built-in aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``) and merge across
partitions like any partial aggregate, so their memory per group is fixed
however many rows a group holds. Samples are hash-based and therefore
repeatable whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.functions.encoders import utc_day
from churnscope.functions.hashing import unit_interval_hash
from churnscope.operators.labeling import aggregate_with_churn

# What names one event; repeats of a delivered row share it.
EVENT_KEY = ("user_id", "session_id", "item_in_session", "ts_ms")

# Relative standard deviation of the HyperLogLog++ sketches. 0.02 gives 4096
# registers (a standard error of about 1.6%); 0.01 gives 16384 (about 0.8%).
USER_SKETCH_RSD = 0.02
DAY_SKETCH_RSD = 0.01

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_user_song_count(clean: DataFrame, rsd: float = USER_SKETCH_RSD) -> DataFrame:
    """Estimated distinct songs per user with at least one song; the set of users is exact."""
    return (
        clean.where(F.col("song").isNotNull())
        .groupBy("user_id")
        .agg(F.approx_count_distinct("song", rsd).alias("songs_estimate"))
    )


def approx_daily_active_users(clean: DataFrame, rsd: float = DAY_SKETCH_RSD) -> DataFrame:
    """Estimated distinct users and exact events per UTC day."""
    return clean.groupBy(utc_day(F.col("ts_ms")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_quantiles_by_cohort(
    songs: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``songs`` per churn cohort, with the exact cohort size.

    The rank error is at most ``n / accuracy``; each value is an element of
    the cohort's values.
    """
    qs = [float(q) for q in quantiles]
    per_cohort = songs.groupBy("churn").agg(
        F.percentile_approx("songs", qs, accuracy).alias("_values"), F.count(F.lit(1)).alias("users")
    )
    return per_cohort.select(
        "churn",
        F.posexplode("_values").alias("_i", "value"),
        "users",
    ).select(
        "churn",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"),
        "users",
    )


def user_subset_sample(log: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """All rows of a repeatable ``fraction`` of users; each user is in or out as a whole.

    The choice is a hash of seed and user id, so it needs no shuffle and no
    join, and reruns give the same rows. Rows with a NULL user belong to no user
    and are left out.
    """
    return log.where(F.col("user_id").isNotNull() & (unit_interval_hash(F.col("user_id"), seed) < F.lit(fraction)))


def approx_page_churn_share(
    clean: DataFrame, fraction: float = 0.3, seed: int = 0, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Each cohort's share of a non-NULL page's events, estimated from a sample of events.

    The (page, churn) rows must be exactly those of the exact report, which
    takes the same per-(user, page) pass as the exact report; the sample only
    decides the counts behind each share. A page missing from the sample splits
    evenly over its cohorts. The standard error of an estimate is at most 0.5 / sqrt(fraction * n)
    for a page with n events.
    """
    labelled = aggregate_with_churn(
        clean.withColumn("_sampled", sample_events_flag(fraction, seed)),
        ["page"],
        [F.count_if(F.col("_sampled")).alias("s")],
        rule,
    ).where(F.col("page").isNotNull())
    pairs = labelled.groupBy("page", "churn").agg(F.sum("s").alias("s"))
    page_total = F.sum("s").over(Window.partitionBy("page"))
    pairs_per_page = F.count(F.lit(1)).over(Window.partitionBy("page"))
    return pairs.select(
        "page",
        "churn",
        F.when(page_total > 0, F.col("s") / page_total).otherwise(1.0 / pairs_per_page).alias("prop_estimate"),
    )


def sample_events_flag(fraction: float, seed: int = 0, columns: Sequence[str] = EVENT_KEY) -> Column:
    """True on a repeatable ``fraction`` of rows, chosen by a hash of what names an event and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))
