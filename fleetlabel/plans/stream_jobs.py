"""Streaming jobs run over the delivered heartbeat files until the input is exhausted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlabel.plans.heartbeat_jobs import DEFAULT_AS_OF, cell_lookup, engine_lookup
from fleetlabel.plans.labelling import LABELLED_COLUMNS, pack_signals
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t
from fleetlabel.streaming.heartbeat_streams import read_daily_counts, read_heartbeat_stream, run_daily_counts, run_dedupe, run_label_stream


def _stream(spark: SparkSession, root: str) -> DataFrame:
    schema = t.read_table(spark, root, t.HEARTBEATS).schema
    return read_heartbeat_stream(spark, t.table_path(root, t.HEARTBEATS), schema)


def stream_daily_counts_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats per provider and reporting date, counted by a checkpointed stream."""
    run = new_run_dir(spark, "stream_daily_counts")
    run_daily_counts(_stream(spark, root), f"{run}/table", f"{run}/checkpoint")
    return read_daily_counts(spark, f"{run}/table")


def stream_dedupe_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct heartbeat once, emitted by a checkpointed de-duplicating stream."""
    run = new_run_dir(spark, "stream_dedupe")
    schema = t.read_table(spark, root, t.HEARTBEATS).schema
    run_dedupe(_stream(spark, root), f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(schema).parquet(f"{run}/out")


def stream_label_heartbeats(spark: SparkSession, root: str, out_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Labelled heartbeats as a checkpointed stream writes them, signals packed into lists.

    Name ``out_path`` and ``checkpoint`` to go on where an earlier run stopped."""
    run = new_run_dir(spark, "stream_label")
    out_path = out_path or f"{run}/out"
    run_label_stream(_stream(spark, root), t.read_table(spark, root, t.GEO_GRID), t.read_table(spark, root, t.ROAD_GRID),
                     engine_lookup(spark, root, DEFAULT_AS_OF), out_path, checkpoint or f"{run}/checkpoint", cells=cell_lookup(spark, root))
    return pack_signals(spark.read.parquet(out_path).select(*LABELLED_COLUMNS))


STREAM_DAILY_COUNTS_BY_PROVIDER_SQL = """
SELECT folder_provider, strftime(h6 + INTERVAL 8 HOUR, '%Y%m%d') AS report_date, count(*) AS heartbeats
FROM heartbeat_raw GROUP BY ALL
"""


# Each distinct message once: rows are the same when all columns are equal, maps compared as
# sets of entries.
STREAM_DEDUPE_HEARTBEATS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY folder_provider, folder_day, h5, h6, h30, h43, h44, h53, h54, h55, h56, h57, h58, h59, h60,
                     h62, h63, h64, list_sort(map_entries(h70)), list_sort(map_entries(h71)),
                     list_sort(map_entries(h72)), h73, h74, h75, h76, h77, h78, h79, h80, h151) AS rn
    FROM heartbeat_raw)
WHERE rn = 1
"""
