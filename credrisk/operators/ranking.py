"""Positions of all rows of a table in a stated order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from credrisk.session import checkpointed


def ranked(df: DataFrame, order: Column, rank: str) -> DataFrame:
    """``df`` with each row's position (from 0) by ``order`` as ``rank``.

    Ranges are sorted side by side and shifted by the sizes of the ranges
    before them, so no task sees the whole table.
    """
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = checkpointed(df.repartitionByRange(order).sortWithinPartitions(order)
                          .select("*", F.spark_partition_id().alias("_range"), inside.alias("_inside")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
             .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (ranges.join(sizes, "_range")
            .withColumn(rank, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before"))
