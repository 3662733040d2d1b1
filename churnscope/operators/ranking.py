"""Number all rows of a table in order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import written_once


def numbered_rows(table: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """The rows with their place in ``order``, from 0, as a bigint column ``name``.

    Rows are sorted across partitions. Each partition's rows are counted on from the sizes of
    those before it.
    """
    # The low 33 bits of this id count the rows of a partition, the others name the partition.
    placed = written_once(table.sort(*order).withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    row = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "part").select(*table.columns, (F.col("start") + row).alias(name))  # one row per partition
