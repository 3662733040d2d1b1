"""Declared schemas, readers and writers."""

from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA, FEATURE_TABLE_SCHEMA, LOG_COLUMNS
from churnscope.sources.readers import read_activity_log, read_feature_table, read_table
from churnscope.sources.writers import write_csv, write_partitioned, read_csv

__all__ = [
    "ACTIVITY_LOG_SCHEMA",
    "FEATURE_TABLE_SCHEMA",
    "LOG_COLUMNS",
    "read_activity_log",
    "read_feature_table",
    "read_table",
    "write_csv",
    "write_partitioned",
    "read_csv",
]
