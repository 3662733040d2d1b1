"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns a, b); the component is its least id.

    Stars are moved to ever smaller centres until nothing changes, which takes few
    steps even for long chains. Each step reads the one before from a checkpoint.
    """
    pairs = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        large = both.join(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        centre = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(centre)
        moved = checkpointed(small.distinct())
        if not moved.join(pairs, ["a", "b"], "left_anti").limit(1).count() and moved.count() == pairs.count():
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        pairs = moved
