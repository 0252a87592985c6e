"""Named-table access for jobs.

Jobs read their inputs as ``<root>/<name>.parquet``.  Reading through this one helper keeps
column pruning and filter push-down intact: nothing is selected eagerly, so Catalyst narrows
each scan to the columns and predicates the job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEARTBEATS = "heartbeat_raw"
GEO_GRID = "geo_grid"
ROAD_GRID = "road_grid"
ROAD_GRID_FINE = "road_grid_fine"
ENGINE_REGISTRY = "engine_registry"
ENGINE_BUILD = "engine_build"
VIN_RULE_LINES = "vin_rule_lines"
TRIM_SNAPSHOT = "trim_snapshot"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)

