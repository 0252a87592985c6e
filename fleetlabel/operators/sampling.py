"""Uniform per-group sampling without replacement.

Every row gets a pseudo-random key derived from a seed and the row's *position* (its file and
row index within the file), so the sample is reproducible for the same input and seed however
the files are split into tasks, and identical copies of a row are still drawn independently.
The k smallest keys of each group are kept: a ranking window with a filter on the rank, which
Spark plans with a partial group limit before the shuffle (each task forwards at most k rows
per group), so a group holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.operators.ranking import top_k_per_group


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and add ``_file`` and ``_row`` (row index within the file)."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def sample_per_group(df: DataFrame, group: Sequence[str], k: int, seed: int,
                     position: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(k, n) rows of every group of n rows, chosen uniformly.

    ``position`` names columns that identify a row's position (e.g. ``_file``, ``_row``); when
    absent, Spark's seeded ``rand`` is used, which is reproducible for a fixed task layout."""
    if position:
        key: Column = F.xxhash64(F.lit(seed), *[F.col(c) for c in position])
        tie: list[Column] = [F.col(c) for c in position]
    else:
        key = F.rand(seed)
        tie = []
    keyed = df.withColumn("_sample_key", key)
    picked = top_k_per_group(keyed, list(group), [F.col("_sample_key"), *tie], k, rank_col="_sample_rank")
    return picked.drop("_sample_key", "_sample_rank")
