"""Fixed-map encoders and time conversions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.config import GENDER_CODES, LEVEL_CODES, UNKNOWN_CODE

MS_PER_DAY = 86_400_000


def code_of(value: Column, mapping: Mapping[str, int], fallback: int = UNKNOWN_CODE) -> Column:
    """Map exact string values to integer codes; anything else or NULL gives ``fallback``."""
    expr = None
    for key, code in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def gender_code(gender: Column) -> Column:
    """'F' -> 0, 'M' -> 1, anything else or NULL -> 2 (case-sensitive)."""
    return code_of(gender, GENDER_CODES)


def level_code(level: Column) -> Column:
    """'free' -> 0, 'paid' -> 1, anything else or NULL -> 2 (case-sensitive)."""
    return code_of(level, LEVEL_CODES)


def utc_day(ts_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("int"))


def event_datetime(ts_ms: Column) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' in UTC, milliseconds truncated.

    Built from integer arithmetic so the result does not depend on the
    session time zone.
    """
    secs_of_day = F.pmod(F.floor(ts_ms / F.lit(1000)), F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(ts_ms), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(secs_of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs_of_day, F.lit(60))),
    )
