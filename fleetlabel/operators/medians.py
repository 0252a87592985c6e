"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, size, median): the mean of the middle two where a group's size is even.

    Neither ``group`` nor the double ``value`` may be NULL.  Equal values are counted first, and
    values are counted by their whole part.  Only the distinct values that share it with the median are then put in order."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")).withColumn("whole", F.floor(value))
    own = Window.partitionBy(group)
    before = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = (counts.groupBy(group, "whole").agg(F.sum("n").alias("rows"))
              .select(group, "whole", "rows", before("rows", own.orderBy("whole")).alias("below"), F.sum("rows").over(own).alias("size"))
              .withColumns({"lower": F.expr("(size + 1) DIV 2"), "upper": F.expr("size DIV 2 + 1")})
              .where("below < upper AND below + rows >= lower"))
    placed = counts.join(middle, [group, "whole"]).withColumn("first", F.col("below") + before("n", Window.partitionBy(group, "whole").orderBy(value)) + 1)
    at = lambda place: F.max(F.when(F.col(place).between(F.col("first"), F.col("first") + F.col("n") - 1), F.col(value)))
    return placed.groupBy(group, "size").agg(((at("lower") + at("upper")) / 2).alias("median"))
