"""Streaming reports kept current from Spark's state store.

Each report is one streaming aggregation at the finest grain its final form
needs, so every aggregate in state is mergeable (counts, sums, minima,
maxima, and distinct keys as grouping keys instead of distinct counts).
Each micro-batch writes the changed groups to a changelog; the report is a
small batch aggregation over the latest row of every group. The feature
matrix needs no final step: deduplication in state turns its distinct
counts into plain counts, so its changelog rows are complete matrix rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.config import DEFAULT_RULE, FEATURE_PAGES, PLAY_PAGE, ChurnRule
from churnscope.functions.encoders import gender_code, level_code, utc_day
from churnscope.operators.cleaning import clean_events
from churnscope.operators.features import check_page_columns
from churnscope.operators.labeling import churn_flag, is_churn_event
from churnscope.sources.schemas import FEATURE_TABLE_SCHEMA
from churnscope.streaming.common import changelog_writer, read_latest, start


class StreamAggregate:
    """One streaming aggregation whose changed groups go to a changelog."""

    def __init__(self, name: str, keys: Sequence[str], aggs: Sequence[Column], prepare=None):
        self.name = name
        self.keys = list(keys)
        self.aggs = list(aggs)
        self.prepare = prepare

    def start(self, clean_stream: DataFrame, root: str, **trigger) -> StreamingQuery:
        df = self.prepare(clean_stream) if self.prepare else clean_stream
        grouped = df.groupBy(*self.keys).agg(*self.aggs)
        return start(grouped, self.name, f"{root}/{self.name}/checkpoint", changelog_writer(f"{root}/{self.name}/log"), **trigger)

    def schema(self, clean_stream: DataFrame) -> T.StructType:
        df = self.prepare(clean_stream) if self.prepare else clean_stream
        return df.groupBy(*self.keys).agg(*self.aggs).schema

    def latest(self, spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
        return read_latest(spark, f"{root}/{self.name}/log", self.keys, schema)


def _rows() -> Column:
    return F.count(F.lit(1))


class StreamingReport:
    """A report made of streaming aggregations and a final batch step."""

    def __init__(self, aggregates: Sequence[StreamAggregate], finish):
        self.aggregates = list(aggregates)
        self.finish = finish

    def start(self, spark: SparkSession, stream: DataFrame, root: str, **trigger) -> list[StreamingQuery]:
        clean = clean_events(stream)
        return [a.start(clean, root, **trigger) for a in self.aggregates]

    def result(self, spark: SparkSession, stream_schema_source: DataFrame, root: str) -> DataFrame:
        clean = clean_events(stream_schema_source)
        parts = [a.latest(spark, root, a.schema(clean)) for a in self.aggregates]
        return self.finish(*parts)


def _rows_and_firsts(clean_stream: DataFrame, keys: Sequence[str], distinct_col: str) -> DataFrame:
    """All rows tagged ``_row``, plus the first row of each (keys, distinct_col) tagged ``_first``."""
    rows = clean_stream.withColumn("_row", F.lit(True))
    firsts = (
        clean_stream.where(F.col(distinct_col).isNotNull())
        .dropDuplicates([*keys, distinct_col])
        .withColumn("_row", F.lit(False))
    )
    return rows.unionByName(firsts)


def daily_page_counts_stream(clean_stream: DataFrame) -> DataFrame:
    """Events and exact distinct users per (UTC day, page); each batch emits complete rows."""
    dated = clean_stream.withColumn("day", utc_day(F.col("ts_ms")))
    row = F.col("_row")
    return (
        _rows_and_firsts(dated, ["day", "page"], "user_id")
        .groupBy("day", "page")
        .agg(F.count_if(row).alias("events"), F.count_if(~row).alias("users"))
    )


def session_summary_stream(clean_stream: DataFrame) -> DataFrame:
    """Per (user, session) summaries; a late row updates its session's row in the next batch."""
    row = F.col("_row")
    return (
        _rows_and_firsts(clean_stream, ["user_id", "session_id"], "song")
        .groupBy("user_id", "session_id")
        .agg(
            F.min(F.when(row, F.col("ts_ms"))).alias("start_ms"),
            F.max(F.when(row, F.col("ts_ms"))).alias("end_ms"),
            F.count_if(row).alias("actions"),
            F.count_if(row & (F.col("page") == F.lit(PLAY_PAGE))).alias("plays"),
            F.count_if(~row).alias("songs"),
            F.coalesce(F.sum(F.when(row, F.col("length"))), F.lit(0.0)).alias("play_seconds"),
        )
    )


DAILY_PAGE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("page", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("users", T.LongType()),
    ]
)
SESSION_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("actions", T.LongType()),
        T.StructField("plays", T.LongType()),
        T.StructField("songs", T.LongType()),
        T.StructField("play_seconds", T.DoubleType()),
    ]
)


def start_changelog(stream: DataFrame, name: str, root: str, **trigger) -> StreamingQuery:
    """Start an update-mode streaming result whose changed rows go to ``root/log``."""
    return start(stream, name, f"{root}/checkpoint", changelog_writer(f"{root}/log"), **trigger)


def page_churn_share_report(rule: ChurnRule = DEFAULT_RULE) -> StreamingReport:
    """The page share report; a user's earlier events move cohort when their cancellation arrives."""
    from churnscope.operators.reports import page_share_from_user_pages

    agg = StreamAggregate("user_page", ["user_id", "page"], [_rows().alias("n"), churn_flag(rule).alias("_mark")])

    def finish(latest: DataFrame) -> DataFrame:
        per_user = latest.withColumn("churn", F.max("_mark").over(Window.partitionBy("user_id"))).drop("_mark")
        return page_share_from_user_pages(per_user)

    return StreamingReport([agg], finish)


ROW, NEW_SONG, NEW_SESSION = 0, 1, 2


def user_feature_stream(
    clean_stream: DataFrame, rule: ChurnRule = DEFAULT_RULE, pages: Sequence[str] = FEATURE_PAGES
) -> DataFrame:
    """A streaming per-user feature matrix whose update output is each changed user's full row.

    Exact distinct counts come from two deduplications kept in state, of
    (user, song) and of (user, session): only the first row of each pair
    passes, tagged, into the same per-user aggregation as all rows. So every
    aggregate in state is a plain count, sum, minimum or maximum, and a batch's
    output holds the complete, exact features of every user it touched.
    """
    cols = ["user_id", "session_id", "page", "level", "gender", "song", "length"]
    rows = clean_stream.select(*cols, F.lit(ROW).alias("_kind"))
    songs = (
        clean_stream.where(F.col("song").isNotNull())
        .dropDuplicates(["user_id", "song"])
        .select(*cols, F.lit(NEW_SONG).alias("_kind"))
    )
    sessions = clean_stream.dropDuplicates(["user_id", "session_id"]).select(*cols, F.lit(NEW_SESSION).alias("_kind"))
    row = F.col("_kind") == F.lit(ROW)
    length = F.when(row, F.col("length"))
    page_counts = [
        F.count_if(row & (F.col("page") == F.lit(p))).alias(name)
        for p, name in zip(pages, check_page_columns(pages))
    ]
    per_user = rows.unionByName(songs).unionByName(sessions).groupBy("user_id").agg(
        F.max(F.when(row, is_churn_event(rule).cast("int"))).alias("churn"),
        F.min(F.when(row, gender_code(F.col("gender")))).alias("gender_code"),
        F.max(F.when(row, level_code(F.col("level")))).alias("max_level"),
        F.sum(length).alias("_length_sum"),
        F.count(length).alias("_length_count"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"),
        F.count_if(F.col("_kind") == F.lit(NEW_SONG)).alias("_songs"),
        F.count_if(F.col("_kind") == F.lit(NEW_SESSION)).alias("session_count"),
        *page_counts,
    )
    return per_user.select(
        "user_id",
        "churn",
        "gender_code",
        "max_level",
        (F.col("_length_sum") / F.when(F.col("_length_count") > 0, F.col("_length_count"))).alias("avg_length"),
        "max_length",
        "min_length",
        F.nullif(F.col("_songs"), F.lit(0)).alias("songs_count"),
        "session_count",
        *[c.name for c in FEATURE_TABLE_SCHEMA.fields[9:]],
    )


def start_feature_matrix(spark: SparkSession, stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the streaming matrix; each batch writes its changed users' rows to the changelog."""
    features = user_feature_stream(clean_events(stream))
    return start(features, "feature_matrix", f"{root}/checkpoint", changelog_writer(f"{root}/log"), **trigger)


def read_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The current matrix: the latest changelog row of every user."""
    return read_latest(spark, f"{root}/log", ["user_id"], FEATURE_TABLE_SCHEMA)
