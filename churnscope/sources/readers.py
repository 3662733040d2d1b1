"""Readers for the activity log and the feature table.

Every reader declares its schema, so no read pays for an inference pass and
the string user id keeps its leading digits. Parquet is the default format;
JSON lines and CSV are supported for raw deliveries and hand-offs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA, FEATURE_TABLE_SCHEMA


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read one table. ``schema=None`` infers it, which costs an extra pass."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None and fmt == "parquet":
        # Parquet ignores the order of a declared schema; keep the declared one.
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_activity_log(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The raw activity log under its declared 16-column schema."""
    return read_table(spark, path, ACTIVITY_LOG_SCHEMA, fmt, **options)


def read_feature_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """A labelled per-user feature table under its declared schema."""
    return read_table(spark, path, FEATURE_TABLE_SCHEMA, fmt, **options)


def table_path(tables_dir: str, name: str) -> str:
    """The path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
