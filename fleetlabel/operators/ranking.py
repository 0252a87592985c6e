"""Top-k selections that stay distributed.

Within groups, a ranking window is followed by a filter on the rank.  Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so every map task forwards at most k rows per group: a
province with millions of engines never moves more than k rows per task into the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number: ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k by the highest ``value``, keeping ties at the cut: rank = 1 + number of rows strictly ahead.

    Only the k highest distinct values and their row counts are ranked in one task; the rows
    then find their value's rank by a broadcast join, however many of them tie."""
    place = F.rank().over(Window.orderBy(F.col(value).desc()))
    highest = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_place", place).where(F.col("_place") <= k)
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = highest.select(value, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).cast("int").alias(rank_col)).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranks), value).select(*df.columns, rank_col)
