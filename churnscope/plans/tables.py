"""Loading the standard tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators.cleaning import clean_events
from churnscope.sources.readers import read_activity_log, read_feature_table, table_path

ACTIVITY_LOG = "activity_log"
ACTIVITY_UPDATE = "activity_update"
FEATURE_EXPORT = "feature_export"


def activity_log(spark: SparkSession, tables_dir: str, name: str = ACTIVITY_LOG) -> DataFrame:
    """The raw activity log of a folder of tables."""
    return read_activity_log(spark, table_path(tables_dir, name))


def cleaned_log(spark: SparkSession, tables_dir: str, name: str = ACTIVITY_LOG) -> DataFrame:
    """The cleaned events of a folder's activity log."""
    return clean_events(activity_log(spark, tables_dir, name))


def feature_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled per-user feature table of a folder of tables."""
    return read_feature_table(spark, table_path(tables_dir, FEATURE_EXPORT))
