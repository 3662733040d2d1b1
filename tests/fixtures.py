"""Small hand-made inputs with known answers.

All rows are made up for the tests; ids, songs and times carry no meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA

BASE_MS = 1704067200999

# (n, user_id, session_id, page, level, gender, song, length) of the edge-case log.
EDGE_ROWS = [
    (1, "u1", 1, "NextSong", "free", "F", "a", 100.0),
    (2, "u1", 1, "NextSong", "free", "F", "a", 100.0),
    (3, "u1", 2, "NextSong", "paid", "F", "b", 250.0),
    (4, "u1", 2, "Thumbs Up", "paid", "F", None, None),
    (5, "u1", 2, "Cancel", "paid", "F", None, None),
    (6, "u1", 2, "Cancellation Confirmation", "paid", "F", None, None),
    (7, "u2", 1, "NextSong", "free", "M", "a", 100.0),
    (8, "u2", 1, "Thumbs Up", "free", "M", None, None),
    (9, "u2", None, "Cancellation Confirmation", "free", "M", None, None),
    (10, "u3", 3, "Home", "paid", None, None, None),
    (11, "u3", 3, "Cancellation Confirmation", None, None, None, None),
    (12, "u4", 5, "NextSong", "free", "M", "c", 50.0),
    (13, "u4", 5, "Home", "free", None, None, None),
    (14, "", 4, "Home", "free", None, None, None),
    (15, None, 4, "Home", "free", None, None, None),
]


def log_rows(rows) -> list[tuple]:
    """Full 16-column log rows from (n, user, session, page, level, gender, song, length)."""
    out = []
    for n, user, session, page, level, gender, song, length in rows:
        out.append(
            (user, session, n, BASE_MS + 60000 * n, page, "Logged In", "PUT", 200, level, gender, song,
             None if song is None else "artist", length, None, None, None)
        )
    return out


def make_log(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(log_rows(rows), ACTIVITY_LOG_SCHEMA)


def edge_log(spark: SparkSession) -> DataFrame:
    return make_log(spark, EDGE_ROWS)
