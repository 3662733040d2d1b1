"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows from the shared checkpoint folder, so that later reads see one version of them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_slices(frames: Iterator[pd.DataFrame], max_chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut incoming frames into runs of whole rows of about ``max_chars`` of text.

    Null texts become empty ones. One text longer than the limit is a slice of
    its own, so memory follows the longest text and not the batch size.
    """
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(text=frame["text"].fillna("")).reset_index(drop=True)
        run = frame["text"].str.len().cumsum() // max_chars
        for _, part in frame.groupby(run, sort=False):
            yield part.reset_index(drop=True)


def rows_per_group(df: DataFrame, rows: int) -> int:
    """How many hash groups of about ``rows`` rows ``df`` fills."""
    return max(1, -(-df.count() // rows))


def unsigned_hash(*columns: str) -> F.Column:
    """A non-negative 63-bit hash of the columns."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str, parts: int = 16) -> DataFrame:
    """Join ``rows`` with a table of one row per key, the rows of a frequent key dealt over ``parts`` tasks by a hash of ``spread_by``."""
    dealt = rows.withColumn("dealt", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    every = lookup.withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(every, [*keys, "dealt"]).drop("dealt")
