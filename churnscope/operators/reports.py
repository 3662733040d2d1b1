"""Cohort reports: how churned and retained users differ.

Each report aggregates the cleaned log first (map-side combined) and attaches
the per-user churn flag on the aggregated table, so no report joins the full
log. Cohort-level tables (at most one row per churn value) are the only
broadcast inputs, a bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, DOWNGRADE_PAGE, PLAY_PAGE, UPGRADE_PAGE, ChurnRule
from churnscope.functions.encoders import MS_PER_DAY, level_code, utc_day
from churnscope.operators.labeling import aggregate_with_churn, churn_flag, is_churn_event


def _rows():
    return F.count(F.lit(1))


def events_by_page(clean: DataFrame) -> DataFrame:
    """Cleaned events per page; a NULL page is its own row."""
    return clean.groupBy("page").agg(_rows().alias("count"))


def events_by_cohort_page(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Cleaned events per (churn, page); unseen pairs have no row."""
    per_user = aggregate_with_churn(clean, ["page"], [_rows().alias("n")], rule)
    return per_user.groupBy("churn", "page").agg(F.sum("n").alias("count_s"))


def page_churn_share(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Each cohort's share of a page's events, sorted by page then churn.

    ``count`` is the page total over both cohorts and ``prop = count_s / count``;
    both are NULL for the NULL page. Shares sum to 1 per page.
    """
    return page_share_from_user_pages(aggregate_with_churn(clean, ["page"], [_rows().alias("n")], rule))


def page_share_from_user_pages(per_user_page: DataFrame) -> DataFrame:
    """The page share report from (user_id, page, n, churn) rows."""
    by_cohort = per_user_page.groupBy("churn", "page").agg(F.sum("n").alias("count_s"))
    total = F.sum("count_s").over(Window.partitionBy("page"))
    return (
        by_cohort.withColumn("count", F.when(F.col("page").isNotNull(), total))
        .withColumn("prop", F.col("count_s") / F.col("count"))
        .select("page", "churn", "count_s", "count", "prop")
        .orderBy("page", "churn")
    )


def tier_membership(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Distinct (churn, user_id, level); a user who changed tier appears once per tier."""
    per_user = aggregate_with_churn(clean, ["level"], [], rule)
    return per_user.select("churn", "user_id", "level")


def users_by_cohort_tier(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Distinct users per (churn, level); a user counts under every tier held."""
    return tier_membership(clean, rule).groupBy("churn", "level").agg(_rows().alias("users"))


def songs_by_cohort(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(churn, songs) per user with at least one song; the user id is dropped."""
    return (
        clean.groupBy("user_id")
        .agg(churn_flag(rule).alias("churn"), F.count_distinct("song").alias("songs"))
        .where(F.col("songs") > 0)
        .select("churn", "songs")
    )


def songs_histogram(songs: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``songs`` per churn cohort, ``bins`` rows per cohort.

    Edges span each cohort's own range and the last bin is closed. A cohort
    whose values are all equal gets edges ``lo - 0.5 + i / bins`` and all its
    users in the middle bin. The per-cohort range table has one row per churn
    value, so it is broadcast.
    """
    stats = songs.groupBy("churn").agg(
        F.min("songs").cast("double").alias("lo"), F.max("songs").cast("double").alias("hi")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    flat = F.col("hi") == F.col("lo")
    x = F.col("songs").cast("double")
    bin_of = F.when(flat, F.lit(bins // 2)).otherwise(
        F.least(F.lit(bins - 1), F.floor((x - F.col("lo")) / width).cast("int"))
    )
    counts = (
        songs.join(F.broadcast(stats), "churn")
        .groupBy("churn", bin_of.alias("bin"))
        .agg(_rows().alias("users"))
    )
    b = F.col("bin").cast("double")
    edges = stats.select(
        "churn", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).select(
        "churn",
        "bin",
        F.when(flat, F.col("lo") - 0.5 + b / bins).otherwise(F.col("lo") + b * width).alias("bin_lo"),
        F.when(flat, F.col("lo") - 0.5 + (b + 1) / bins).otherwise(F.col("lo") + (b + 1) * width).alias("bin_hi"),
    )
    return (
        edges.join(counts, ["churn", "bin"], "left")
        .select("churn", "bin", "bin_lo", "bin_hi", F.coalesce("users", F.lit(0)).alias("users"))
    )


def page_series(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Per non-NULL page, retained and churned event counts side by side."""
    by_cohort = events_by_cohort_page(clean, rule).where(F.col("page").isNotNull())
    return by_cohort.groupBy("page").agg(
        F.coalesce(F.sum(F.when(F.col("churn") == 0, F.col("count_s"))), F.lit(0)).cast("long").alias("retained"),
        F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("count_s"))), F.lit(0)).cast("long").alias("churned"),
    )


def tier_series(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Per non-NULL tier, retained and churned users side by side."""
    tiers = tier_membership(clean, rule).where(F.col("level").isNotNull())
    return tiers.groupBy("level").agg(
        F.count_if(F.col("churn") == 0).alias("retained"),
        F.count_if(F.col("churn") == 1).alias("churned"),
    )


def churn_rate_by_tier(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Users, churned users and churn rate per highest tier code ever held."""
    per_user = clean.groupBy("user_id").agg(
        F.max(level_code(F.col("level"))).alias("max_level"), churn_flag(rule).alias("churn")
    )
    return (
        per_user.groupBy("max_level")
        .agg(_rows().alias("users"), F.sum("churn").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("users"))
    )


def page_rate_by_cohort(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Events per user and share of the cohort's events, for every cohort and non-NULL page.

    Every (cohort, page) pair appears, with 0 events when unseen. Pairs are
    completed by pivoting the churn values into columns and unpivoting them
    back, which needs no cross join.
    """
    per_user = aggregate_with_churn(clean, ["page"], [_rows().alias("n")], rule)
    cohorts = (
        per_user.groupBy("user_id", "churn")
        .agg(F.sum("n").alias("n"))
        .groupBy("churn")
        .agg(_rows().alias("cohort_users"), F.sum("n").alias("cohort_events"))
    )
    wide = (
        per_user.where(F.col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.coalesce(F.sum(F.when(F.col("churn") == 0, F.col("n"))), F.lit(0)).cast("long").alias("e0"),
            F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("n"))), F.lit(0)).cast("long").alias("e1"),
        )
    )
    long = wide.select(
        "page",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("churn"), F.col("e0").alias("events")),
                F.struct(F.lit(1).alias("churn"), F.col("e1").alias("events")),
            )
        ).alias("p"),
    ).select("p.churn", "page", "p.events")
    # One row per churn value present: a bounded, broadcast side.
    return long.join(F.broadcast(cohorts), "churn").select(
        "churn",
        "page",
        "events",
        "cohort_users",
        (F.col("events") / F.col("cohort_users")).alias("events_per_user"),
        (F.col("events") / F.col("cohort_events")).alias("share_of_cohort"),
    )


def daily_activity_by_cohort(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Active users, events and plays per (UTC day, churn); late rows count on their event day."""
    per_user = aggregate_with_churn(
        clean.withColumn("day", utc_day(F.col("ts_ms"))),
        ["day"],
        [_rows().alias("n"), F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("p")],
        rule,
    )
    return per_user.groupBy("day", "churn").agg(
        _rows().alias("active_users"), F.sum("n").alias("events"), F.sum("p").alias("plays")
    )


def user_activity_span(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """First and last event time, distinct active UTC days and span in days per user."""
    return clean.groupBy("user_id").agg(
        churn_flag(rule).alias("churn"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.count_distinct(F.floor(F.col("ts_ms") / F.lit(MS_PER_DAY))).alias("active_days"),
    ).withColumn("span_days", (F.col("last_ms") - F.col("first_ms")) / F.lit(float(MS_PER_DAY)))


def tier_change_users(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Users who held both the free and the paid tier, with per-tier events and tier changes."""
    return (
        clean.groupBy("user_id")
        .agg(
            churn_flag(rule).alias("churn"),
            F.count_if(F.col("level") == F.lit("free")).alias("free_events"),
            F.count_if(F.col("level") == F.lit("paid")).alias("paid_events"),
            F.count_if(F.col("page") == F.lit(UPGRADE_PAGE)).alias("upgrades"),
            F.count_if(F.col("page") == F.lit(DOWNGRADE_PAGE)).alias("downgrades"),
        )
        .where((F.col("free_events") > 0) & (F.col("paid_events") > 0))
    )


def downgraded_users(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, page: str = DOWNGRADE_PAGE) -> DataFrame:
    """Users who submitted a downgrade on a known tier: how often and when first."""
    down = F.coalesce((F.col("page") == F.lit(page)) & F.col("level").isin(*rule.levels), F.lit(False))
    return (
        clean.groupBy("user_id")
        .agg(
            churn_flag(rule).alias("churn"),
            F.count_if(down).alias("downgrades"),
            F.min(F.when(down, F.col("ts_ms"))).alias("first_downgrade_ms"),
        )
        .where(F.col("downgrades") > 0)
    )


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per (user_id, session_id): start, end, actions, plays, songs, play seconds.

    Sessions are keyed by the pair, so an id reused by two users is two
    sessions, and a busy user's sessions spread over the reducers.
    """
    return clean.groupBy("user_id", "session_id").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        _rows().alias("actions"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
        F.count_distinct("song").alias("songs"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("play_seconds"),
    )


def user_tenure(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Per user: sign-up time, first and last event and days from sign-up to the last event.

    ``registration_ms`` is the least non-NULL sign-up time of the user's rows;
    ``tenure_days`` is NULL when no row carries one.
    """
    return clean.groupBy("user_id").agg(
        churn_flag(rule).alias("churn"),
        F.min("registration_ms").alias("registration_ms"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    ).withColumn("tenure_days", (F.col("last_ms") - F.col("registration_ms")) / F.lit(float(MS_PER_DAY)))


def client_platform(user_agent):
    """The client platform of a user agent: the text before the first ';' or ')' inside its first parentheses."""
    return F.nullif(F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1)), F.lit(""))


def churn_rate_by_platform(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Users, churned users and churn rate per client platform.

    A user counts under every platform their rows show; rows without a
    recognisable platform form the NULL group.
    """
    per_user = aggregate_with_churn(
        clean.withColumn("platform", client_platform(F.col("user_agent"))), ["platform"], [], rule
    )
    return (
        per_user.groupBy("platform")
        .agg(_rows().alias("users"), F.sum("churn").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("users"))
    )


__all__ = [
    "events_by_page",
    "events_by_cohort_page",
    "page_churn_share",
    "tier_membership",
    "users_by_cohort_tier",
    "songs_by_cohort",
    "songs_histogram",
    "page_series",
    "tier_series",
    "churn_rate_by_tier",
    "page_rate_by_cohort",
    "daily_activity_by_cohort",
    "user_activity_span",
    "tier_change_users",
    "downgraded_users",
    "session_summary",
    "user_tenure",
    "churn_rate_by_platform",
    "is_churn_event",
]
