"""Declared schemas of the activity log and of the per-user feature table."""

from __future__ import annotations

from pyspark.sql import types as T

from churnscope.config import FEATURE_PAGES
from churnscope.functions.naming import page_column_name_of

ACTIVITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("item_in_session", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("registration_ms", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

LOG_COLUMNS = tuple(f.name for f in ACTIVITY_LOG_SCHEMA.fields)

PAGE_FEATURE_COLUMNS = tuple(page_column_name_of(p) for p in FEATURE_PAGES)

# The 24 numeric features, in training order.
FEATURE_COLUMNS = (
    "gender_code",
    "max_level",
    "avg_length",
    "max_length",
    "min_length",
    "songs_count",
    "session_count",
) + PAGE_FEATURE_COLUMNS

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("gender_code", T.IntegerType()),
        T.StructField("max_level", T.IntegerType()),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("max_length", T.DoubleType()),
        T.StructField("min_length", T.DoubleType()),
        T.StructField("songs_count", T.LongType()),
        T.StructField("session_count", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in PAGE_FEATURE_COLUMNS]
)

MATRIX_COLUMNS = tuple(f.name for f in FEATURE_TABLE_SCHEMA.fields)
