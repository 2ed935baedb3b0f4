"""Exact global row numbers without gathering all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import stored

ROW_BITS = 33  # monotonically_increasing_id holds the row number in these bits, the partition above them


def dense_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """1-based position of every row in ``order`` (a total order), with no gaps.

    A range-partitioned sort spreads the rows over many tasks in order, and
    each row notes its partition and its place there. The sorted rows are
    written once: a second sort could cut the ranges elsewhere, and counts and
    places would no longer fit together. One row per partition then turns local
    places into global ones.
    """
    rows = stored(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part, row = F.shiftright("_place", ROW_BITS), F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (rows.withColumn("_part", part).join(offsets, "_part")
            .withColumn(name, F.col("_offset") + row + 1).drop("_part", "_place", "_offset"))
