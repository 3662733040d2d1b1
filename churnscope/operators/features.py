"""Per-user features and the training matrix.

The matrix is one ``groupBy(user_id)`` with every feature as an aggregate of
that group: the label, the profile codes, track-length statistics, exact
distinct song and session counts and one conditional count per page. One
scan and no joins, instead of one aggregate per feature block joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, FEATURE_PAGES, ChurnRule
from churnscope.functions.encoders import gender_code, level_code
from churnscope.functions.naming import page_column_name, page_column_name_of
from churnscope.operators.labeling import is_churn_event
from churnscope.session import gathered


def check_page_columns(pages: Sequence[str]) -> list[str]:
    """The column names of ``pages``; two pages that give one name are rejected."""
    names = [page_column_name_of(p) for p in pages]
    seen: dict[str, str] = {}
    for page, name in zip(pages, names):
        if name in seen:
            raise ValueError(f"pages {seen[name]!r} and {page!r} both give column {name!r}")
        seen[name] = page
    return names


def user_length_stats(clean: DataFrame) -> DataFrame:
    """Mean, largest and smallest non-NULL track length per user; repeats count."""
    return clean.groupBy("user_id").agg(
        F.avg("length").alias("avg_length"),
        F.max("length").alias("max_length"),
        F.min("length").alias("min_length"),
    )


def user_song_count(clean: DataFrame) -> DataFrame:
    """Exact distinct non-NULL song titles per user; users without songs are absent."""
    return (
        clean.where(F.col("song").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("song").alias("songs_count"))
    )


def user_session_count(clean: DataFrame) -> DataFrame:
    """Exact distinct session ids per user."""
    return clean.groupBy("user_id").agg(F.count_distinct("session_id").alias("session_count"))


def user_page_counts(clean: DataFrame) -> DataFrame:
    """Events per (user, page) in long form; a NULL page is its own row."""
    return clean.groupBy("user_id", "page").agg(F.count(F.lit(1)).alias("page_count"))


def page_vocabulary(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Distinct non-NULL pages with their feature column name, label flag and event count."""
    return (
        clean.where(F.col("page").isNotNull())
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "page",
            page_column_name(F.col("page")).alias("column_name"),
            F.col("page").isin(*rule.label_pages).alias("is_label_page"),
            "events",
        )
        .orderBy("page")
    )


def page_count_columns(pages: Sequence[str], keep: Column | None = None) -> list[Column]:
    """One ``count_if(page == p)`` aggregate per page, named by the page column rule."""
    names = check_page_columns(pages)
    out = []
    for page, name in zip(pages, names):
        cond = F.col("page") == F.lit(page)
        if keep is not None:
            cond = cond & keep
        out.append(F.count_if(cond).alias(name))
    return out


def user_page_pivot(clean: DataFrame, pages: Sequence[str] = FEATURE_PAGES) -> DataFrame:
    """One row per user with one count column per vocabulary page (0, never NULL)."""
    return clean.groupBy("user_id").agg(*page_count_columns(pages))


def user_profile(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Label, least gender code and greatest tier code per user.

    Taking the least gender code keeps one row per user when gender varies;
    the greatest tier code lets an unknown tier (2) outrank paid.
    """
    return clean.groupBy("user_id").agg(
        F.max(is_churn_event(rule).cast("int")).alias("churn"),
        F.min(gender_code(F.col("gender"))).alias("gender_code"),
        F.max(level_code(F.col("level"))).alias("max_level"),
    )


def with_first_events(clean: DataFrame) -> DataFrame:
    """Cleaned events, those of a user in one task, marked where a song (``_new_song``) or session (``_new_session``) is the user's first.

    Counting the marks gives exact distinct counts, also of all events before some time. Several
    distinct counts in one aggregate would instead keep every pair of user and song in memory.
    """

    def first(name: str) -> Column:
        return F.col(name).isNotNull() & (F.row_number().over(Window.partitionBy("user_id", name).orderBy("ts_ms")) == 1)

    return gathered(clean, clean.count(), "user_id").withColumn("_new_song", first("song")).withColumn("_new_session", first("session_id"))


def feature_aggregates(
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
    keep: Column | None = None,
    label: Column | None = None,
) -> list[Column]:
    """The aggregate expressions of the matrix over :func:`with_first_events`, in column order.

    ``keep`` restricts the features to the events where it is true (used for
    a cut-off in time); ``label`` replaces the default churn label.
    """

    def kept(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    churn = label if label is not None else F.max(is_churn_event(rule).cast("int"))
    return [
        churn.alias("churn"),
        F.min(kept(gender_code(F.col("gender")))).alias("gender_code"),
        F.max(kept(level_code(F.col("level")))).alias("max_level"),
        F.avg(kept(F.col("length"))).alias("avg_length"),
        F.max(kept(F.col("length"))).alias("max_length"),
        F.min(kept(F.col("length"))).alias("min_length"),
        F.nullif(F.count_if(kept(F.col("_new_song"))), F.lit(0)).alias("songs_count"),
        F.count_if(kept(F.col("_new_session"))).alias("session_count"),
        *page_count_columns(pages, keep),
    ]


def user_feature_matrix(
    clean: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
    sort: bool = True,
) -> DataFrame:
    """The per-user training matrix, one row per cleaned user.

    Columns: user_id, churn, gender_code, max_level, avg_length, max_length,
    min_length, songs_count (NULL without songs), session_count and one count
    per vocabulary page. ``sort`` orders by user id as a string, which costs a
    range exchange; leave it off when the consumer does not need order.
    """
    matrix = with_first_events(clean).groupBy("user_id").agg(*feature_aggregates(rule, pages))
    return matrix.orderBy("user_id") if sort else matrix


def feature_matrix_from_blocks(
    clean: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
    blocks: Sequence[DataFrame] = (),
) -> DataFrame:
    """The matrix of :func:`user_feature_matrix`, with the feature blocks that the caller already holds.

    ``blocks`` are tables keyed by ``user_id`` as the block functions above return
    them. All features that they lack come from one aggregate over the log, whose
    unused columns are pruned.
    """
    names = check_page_columns(pages)
    held = {c for block in blocks for c in block.columns if c != "user_id"}
    rest = user_feature_matrix(clean, rule, pages, sort=False)
    matrix = rest.select([c for c in rest.columns if c not in held])
    for block in blocks:
        matrix = matrix.join(block, "user_id", "left")
    return matrix.select(
        "user_id", "churn", "gender_code", "max_level", "avg_length", "max_length", "min_length",
        "songs_count", "session_count", *names,
    ).orderBy("user_id")


def forecast_feature_matrix(
    clean: DataFrame,
    cutoff_ms: int,
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
) -> DataFrame:
    """Features from events before ``cutoff_ms``, labelled by cancellations at or after it.

    Users with no event before the cut-off, or who already churned before it,
    are left out. All of it is one aggregate with time-conditioned inputs.
    """
    before = F.col("ts_ms") < F.lit(cutoff_ms)
    churn_event = is_churn_event(rule)
    aggs = feature_aggregates(rule, pages, keep=before, label=F.max((churn_event & ~before).cast("int")))
    return (
        with_first_events(clean)
        .groupBy("user_id")
        .agg(
            *aggs,
            F.count_if(before).alias("_before"),
            F.count_if(churn_event & before).alias("_churned_before"),
        )
        .where((F.col("_before") > 0) & (F.col("_churned_before") == 0))
        .drop("_before", "_churned_before")
    )


def user_partials(
    clean: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
    with_distinct: bool = True,
) -> DataFrame:
    """Per-user mergeable partials of the matrix: every column merges by max, min or sum.

    The mean is kept as a sum and a count; the distinct song and session
    counts are exact here and, when merging, are added from pairs not seen
    before (``with_distinct=False`` leaves them 0 for that).
    """
    distinct = (
        [F.count_if("_new_song").alias("songs_count"), F.count_if("_new_session").alias("session_count")]
        if with_distinct
        else [F.lit(0).cast("long").alias("songs_count"), F.lit(0).cast("long").alias("session_count")]
    )
    events = with_first_events(clean) if with_distinct else clean
    return events.groupBy("user_id").agg(
        F.max(is_churn_event(rule).cast("int")).alias("churn"),
        F.min(gender_code(F.col("gender"))).alias("gender_code"),
        F.max(level_code(F.col("level"))).alias("max_level"),
        F.sum("length").alias("length_sum"),
        F.count("length").alias("length_count"),
        F.max("length").alias("max_length"),
        F.min("length").alias("min_length"),
        *distinct,
        *page_count_columns(pages),
    )


_MERGE_MAX = ("churn", "max_level", "max_length")
_MERGE_MIN = ("gender_code", "min_length")


def merge_partials(previous: DataFrame, *updates: DataFrame) -> DataFrame:
    """Union per-user partial tables (missing columns as NULL) and merge them per user."""
    merged = previous
    for update in updates:
        merged = merged.unionByName(update, allowMissingColumns=True)
    aggs = []
    for c in previous.columns:
        if c == "user_id":
            continue
        if c in _MERGE_MAX:
            aggs.append(F.max(c).alias(c))
        elif c in _MERGE_MIN:
            aggs.append(F.min(c).alias(c))
        else:
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast(previous.schema[c].dataType).alias(c)
                        if c != "length_sum" else F.sum(c).alias(c))
    return merged.groupBy("user_id").agg(*aggs)


def matrix_from_partials(partials: DataFrame, pages: Sequence[str] = FEATURE_PAGES) -> DataFrame:
    """The matrix columns from merged per-user partials."""
    return partials.select(
        "user_id",
        "churn",
        "gender_code",
        "max_level",
        (F.col("length_sum") / F.when(F.col("length_count") > 0, F.col("length_count"))).alias("avg_length"),
        "max_length",
        "min_length",
        F.nullif(F.col("songs_count"), F.lit(0)).alias("songs_count"),
        "session_count",
        *check_page_columns(pages),
    )


def cohort_filter(matrix: DataFrame, cohort: int = 0) -> DataFrame:
    """The matrix rows of one churn cohort (0 retained, 1 churned)."""
    if cohort not in (0, 1):
        raise ValueError("cohort must be 0 or 1")
    return matrix.where(F.col("churn") == F.lit(cohort))


def matrix_preview(clean: DataFrame, n: int = 5, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """The ``n`` rows of the feature matrix with the least user ids compared as strings; repeatable.

    The ids are chosen first, from one column of the log; only their events are aggregated.
    """
    first = clean.select("user_id").distinct().orderBy(F.col("user_id").cast("string")).limit(n)
    return user_feature_matrix(clean.join(F.broadcast(first), "user_id", "left_semi"), rule)  # n ids
