"""Correcting days of the labelled table that were loaded before.

The table is kept by delivery folder (provider and folder day).  When the engine master changes, a
day is labelled again and takes the place of its earlier rows, so nothing is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.plans.heartbeat_jobs import DEFAULT_AS_OF, cell_lookup, engine_lookup
from fleetlabel.plans.labelling import label_heartbeats, pack_signals
from fleetlabel.plans.publish_jobs import DEFAULT_BACKFILL_DAY
from fleetlabel.session import discard_run_dir, new_run_dir
from fleetlabel.sources import tables as t
from fleetlabel.sources.heartbeats import PROVIDERS, folder_day

FOLDER = ("folder_provider", "folder_day")


def labelled_folders(spark: SparkSession, root: str, as_of: str, day: str | None = None) -> DataFrame:
    """Labelled heartbeats of the six providers with their folder, of one ``day`` or of all, by the engine master as of ``as_of``."""
    raw = t.read_table(spark, root, t.HEARTBEATS).where(F.col("folder_provider").isin(list(PROVIDERS)))
    if day is not None:
        raw = raw.where(F.col("folder_day") == folder_day(day))
    labelled = label_heartbeats(raw, t.read_table(spark, root, t.GEO_GRID), t.read_table(spark, root, t.ROAD_GRID),
                                engine_lookup(spark, root, as_of), cells=cell_lookup(spark, root), keep=FOLDER)
    return pack_signals(labelled, keep=FOLDER)


def write_folders(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to the table at ``path``; each folder among them replaces its earlier rows, all others stay."""
    (rows.hint("rebalance", *[F.col(c) for c in FOLDER]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FOLDER).parquet(path))


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; folder names are text, whatever they look like."""
    table = spark.read.parquet(path)
    return table.withColumns({c: F.col(c).cast("string") for c in FOLDER})


def reload_day(spark: SparkSession, root: str, path: str, day: str = DEFAULT_BACKFILL_DAY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Label folder day ``day`` again, by the engine master as of ``as_of``, and replace its rows in the labelled table at ``path``.

    The new rows are complete in a folder of their own before the table is touched: when labelling
    fails, the earlier rows are still there.  Reloading a day again changes nothing.  A provider that
    delivered nothing on that day keeps what the table has.  Returns the whole table."""
    staged = new_run_dir(spark, "reloaded_day")
    labelled_folders(spark, root, as_of, day).write.parquet(staged)
    write_folders(spark.read.parquet(staged), path)
    discard_run_dir(spark, staged)
    return read_folders(spark, path)
