"""The per-group sampler: exact sizes, reproducibility and uniform choice of positions."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fleetlabel.operators.sampling import read_with_positions, sample_per_group
from fleetlabel.plans.quality_jobs import sample_heartbeats_per_provider_day


def _positions_file(spark, groups: int, size: int) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="sample-"), "rows.parquet")
    # Made-up rows: every group has the same shape, and half of the rows are exact copies of
    # their neighbour, so copies must still be drawn independently.
    df = spark.range(groups * size).select(
        (F.col("id") / size).cast("long").alias("g"), (F.col("id") % size).alias("pos"),
        (F.col("id") / 2).cast("long").alias("payload"))
    df.coalesce(1).write.parquet(path)
    return path


def test_sample_sizes_and_uniformity(spark):
    groups, size, k = 600, 10, 3
    rows = read_with_positions(spark, _positions_file(spark, groups, size))
    picked = sample_per_group(rows, ["g"], k, seed=11, position=["_file", "_row"]).collect()
    per_group = Counter(r.g for r in picked)
    assert set(per_group.values()) == {k} and len(per_group) == groups
    freq = Counter(r.pos for r in picked)
    expected = groups * k / size
    assert all(abs(freq[p] - expected) < 5 * (expected * (1 - k / size)) ** 0.5 for p in range(size))
    again = sample_per_group(rows, ["g"], k, seed=11, position=["_file", "_row"]).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in picked)
    other = sample_per_group(rows, ["g"], k, seed=12, position=["_file", "_row"]).collect()
    assert sorted(tuple(r) for r in other) != sorted(tuple(r) for r in picked)


def test_small_groups_are_taken_whole(spark):
    rows = read_with_positions(spark, _positions_file(spark, 5, 2))
    picked = sample_per_group(rows, ["g"], 50, seed=1, position=["_file", "_row"])
    assert picked.count() == 10


def test_full_rows_are_only_read_for_the_chosen_positions(spark, sf001):
    """No full-width row is sorted or ranked: the wide scan only meets the list of positions."""
    picked = sample_heartbeats_per_provider_day(spark, sf001, k=2)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    positions = read_with_positions(spark, f"{sf001}/heartbeat_raw.parquet").select("folder_provider", "folder_day", "_file", "_row")
    drawn = sample_per_group(positions, ["folder_provider", "folder_day"], 2, seed=1, position=["_file", "_row"])
    assert "WindowGroupLimit" in drawn._jdf.queryExecution().executedPlan().toString()
    sizes = {r["count"] for r in picked.groupBy("folder_provider", "folder_day").count().collect()}
    assert sizes <= {1, 2}
