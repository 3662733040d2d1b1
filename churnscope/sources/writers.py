"""Distributed sinks: CSV reports, partitioned tables and CSV read-back.

Writers never collect to the driver. A CSV sink writes one part file per
task; ``single_file=True`` coalesces to one part for small reports only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV has no array type: arrays of doubles become '[a, b]' strings."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(
                F.concat(F.lit("["), F.array_join(F.col(field.name).cast("array<string>"), ", "), F.lit("]")).alias(
                    field.name
                )
            )
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


NULL_TOKEN = r"\N"
# Text in CSV: a line break in a value would end its row, so it is written as two
# characters, and the backslash too, which leaves \N free to mean NULL.
ESCAPES = (("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r"))


def _replace_text(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Replace each pair's first string by its second in every text column, in order."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def replaced(name: str) -> Column:
        column = F.col(f"`{name}`")
        for old, new in pairs:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(name)

    return df.select(*[replaced(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    Text keeps its outer blanks, line breaks and backslashes are escaped, NULL is
    ``\\N`` and an empty string is a quoted "", so that :func:`read_csv` returns
    every value unchanged and each row stays on one line.
    """
    out = _replace_text(_csv_ready(df), ESCAPES)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` under a declared schema."""
    table = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _replace_text(table, [(new, old) for old, new in reversed(ESCAPES)])


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing earlier output.

    A rerun after a failure neither loses nor duplicates rows; until it has
    finished, the output may be missing, as the earlier one is removed first. Each task sorts its rows by
    partition value, so rows are rebalanced first: tasks stay small however large the
    input files are, and each partition value gets few files, a frequent one several.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )
