"""Column profiles of feature tables: one aggregate pass, then unpivoted.

Both profiles compute every statistic of every column in a single
aggregation and turn the one wide row per group into long form with a
generator, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_form(wide: DataFrame, keys: Sequence[str], entries: list) -> DataFrame:
    return wide.select(*keys, F.inline(F.array(*entries))).select(*keys, "*")


def matrix_column_profile(table: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows, NULLs, min, max, mean and negatives per column; duplicates for the key.

    The key column's row reports duplicates (rows minus distinct values) in
    ``negative`` and leaves the numeric fields NULL.
    """
    columns = [c for c in table.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count(key).alias("_k_nn"), F.count_distinct(key).alias("_k_distinct")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"_nn{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
            F.avg(v).alias(f"_avg{i}"),
            F.count_if(v < 0).alias(f"_neg{i}"),
        ]
    wide = table.agg(*aggs)
    null_double = F.lit(None).cast("double")
    entries = [
        F.struct(
            F.lit(key).alias("column"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col("_k_nn")).alias("nulls"),
            null_double.alias("min_value"),
            null_double.alias("max_value"),
            null_double.alias("mean"),
            (F.col("_rows") - F.col("_k_distinct")).alias("negative"),
        )
    ]
    for i, c in enumerate(columns):
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                F.col(f"_min{i}").alias("min_value"),
                F.col(f"_max{i}").alias("max_value"),
                F.col(f"_avg{i}").alias("mean"),
                F.col(f"_neg{i}").alias("negative"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))


def cohort_feature_summary(matrix: DataFrame, key: str = "user_id", label: str = "churn") -> DataFrame:
    """Per churn cohort and numeric feature: users, non-NULL rows, mean, min and max."""
    features = [c for c in matrix.columns if c not in (key, label)]
    aggs = [F.count(F.lit(1)).alias("_users")]
    for i, c in enumerate(features):
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"_nn{i}"), F.avg(v).alias(f"_avg{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    wide = matrix.groupBy(label).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("_users").alias("users"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_avg{i}").alias("mean"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, c in enumerate(features)
    ]
    return wide.select(F.col(label).alias("churn"), F.inline(F.array(*entries)))
