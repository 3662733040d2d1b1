"""Column expressions shared by the operators. All are built-in Spark
functions, so they compile into whole-stage generated code."""

from churnscope.functions.encoders import code_of, gender_code, level_code, event_datetime, utc_day
from churnscope.functions.naming import page_column_name, page_column_name_of

__all__ = [
    "code_of",
    "gender_code",
    "level_code",
    "event_datetime",
    "utc_day",
    "page_column_name",
    "page_column_name_of",
]
