"""Cleaning: which raw log rows are valid events, and why the others are not.

A valid (cleaned) event has a non-NULL user id, a non-NULL session id and a
user id that is not the empty string. Blank-only ids are kept: nothing is
trimmed. Repeated deliveries of a row are kept and counted everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.schemas import LOG_COLUMNS

REASON_NULL_USER = "null_user"
REASON_EMPTY_USER = "empty_user"
REASON_NULL_SESSION = "null_session"


def _user_is_empty(df: DataFrame, user_col: str) -> Column:
    # Only a string id can be empty; comparing a numeric id with '' fails under ANSI mode.
    if isinstance(df.schema[user_col].dataType, T.StringType):
        return F.col(user_col) == F.lit("")
    return F.lit(False)


def rejection_reason(df: DataFrame, user_col: str = "user_id", session_col: str = "session_id") -> Column:
    """The first reason that rejects a row, or NULL for a valid event."""
    return (
        F.when(F.col(user_col).isNull(), F.lit(REASON_NULL_USER))
        .when(_user_is_empty(df, user_col), F.lit(REASON_EMPTY_USER))
        .when(F.col(session_col).isNull(), F.lit(REASON_NULL_SESSION))
    )


def is_valid_event(df: DataFrame, user_col: str = "user_id", session_col: str = "session_id") -> Column:
    """True for cleaned events. Written as plain predicates so they reach the scan."""
    return F.col(user_col).isNotNull() & F.col(session_col).isNotNull() & ~_user_is_empty(df, user_col)


def clean_events(log: DataFrame) -> DataFrame:
    """The cleaned events of a raw log, all columns unchanged, repeats kept."""
    return log.where(is_valid_event(log))


def rejected_events(log: DataFrame) -> DataFrame:
    """The rows cleaning drops, each with its rejection ``reason``."""
    return log.withColumn("reason", rejection_reason(log)).where(F.col("reason").isNotNull())


def cleaning_audit(log: DataFrame) -> DataFrame:
    """One row of counts before and after cleaning, by rejection reason.

    A single aggregate pass; ``users`` is an exact distinct count, which Spark
    plans as a partial de-duplication before the exchange.
    """
    reason = rejection_reason(log)
    valid = reason.isNull()
    return log.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == REASON_NULL_USER).alias("null_user_rows"),
        F.count_if(reason == REASON_EMPTY_USER).alias("empty_user_rows"),
        F.count_if(reason == REASON_NULL_SESSION).alias("null_session_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
    )


def repeated_event_rows(log: DataFrame, columns: tuple[str, ...] = LOG_COLUMNS) -> DataFrame:
    """Rows delivered more than once, with their number of ``copies``.

    Rows are equal when every column is equal, NULL matching NULL. Hashes that
    occur once rule out most rows, so that whole rows are grouped, and kept in
    memory, only where there may be copies. Grouping them by the whole row
    spreads a busy user's rows over many reducers.
    """
    hashed = log.withColumn("_hash", F.xxhash64(*columns))
    often = hashed.groupBy("_hash").count().where(F.col("count") >= 2).select("_hash")
    return (
        # Only the hashes are kept in memory; a sort would take all rows.
        hashed.join(often.hint("shuffle_hash"), "_hash", "left_semi")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
