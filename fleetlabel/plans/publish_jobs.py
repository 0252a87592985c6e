"""Jobs that write tables: backfill runs, the layered engine master, the bucketed altitude
table, the engine master CSV export and the latest-state table.

Each job writes below a fresh folder of the session's shared work folder (``spark.checkpoint.dir``
on a cluster) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.operators.state import merge_state
from fleetlabel.plans.engine_jobs import DEFAULT_AS_OF, build_engine_master
from fleetlabel.plans.engine_master import MASTER_COLUMNS, publish_engine_master
from fleetlabel.plans.heartbeat_jobs import cell_lookup, engine_lookup
from fleetlabel.plans import sql_rules as q
from fleetlabel.plans.labelling import label_heartbeats, pack_signals
from fleetlabel.plans.runs import run_backfill
from fleetlabel.session import new_run_dir, unique_table_name
from fleetlabel.sinks.logs import append_log, read_log
from fleetlabel.sinks.tables import (
    append_orc_table,
    decode_partition_key,
    export_csv,
    insert_partitioned,
    normalize_column_name,
    read_exported_csv,
    save_bucketed,
    save_layered_table as write_layered,
)
from fleetlabel.sources import tables as t
from fleetlabel.sources.heartbeats import HEARTBEAT_SCHEMA, PROVIDERS, folder_day, scan_heartbeats, stamp_partition

DEFAULT_BACKFILL_DAY = "2020-08-25"


def run_backfill_day(spark: SparkSession, root: str, day: str = DEFAULT_BACKFILL_DAY, table: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Backfill one day: label and append each provider's folder independently to ``table`` at
    ``path`` (a new table of this run when not named) and report each provider's outcome."""
    folder_day(day)  # an unusable day is rejected before anything is written
    out = path or new_run_dir(spark, "labelled_heartbeats")
    engines = engine_lookup(spark, root, DEFAULT_AS_OF)
    return run_backfill(spark, t.read_table(spark, root, t.HEARTBEATS), t.read_table(spark, root, t.GEO_GRID),
                        t.read_table(spark, root, t.ROAD_GRID), engines, day,
                        table or unique_table_name("labelled_heartbeats"), out, cells=cell_lookup(spark, root))


def published_engine_master(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Overwrite the engine master table, columns by position, and return its rows."""
    name = table or unique_table_name("engine_master")
    path = None if table else new_run_dir(spark, name)
    return publish_engine_master(spark, t.read_table(spark, root, t.ENGINE_REGISTRY), t.read_table(spark, root, t.ENGINE_BUILD),
                                 t.read_table(spark, root, t.VIN_RULE_LINES), as_of, name, path)


def run_daily_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Label the day before ``as_of`` (a Beijing date) for all six providers, append it to
    ``table`` and return the appended rows, signals packed into lists.

    Fails before it writes anything when a provider delivered nothing."""
    day = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    raw = t.read_table(spark, root, t.HEARTBEATS)
    delivered = {r[0] for r in raw.where(F.col("folder_day") == folder_day(day)).select("folder_provider").distinct().collect()}
    if missing := sorted(set(PROVIDERS) - delivered):
        raise FileNotFoundError(f"no heartbeats delivered on {day} by {', '.join(missing)}")
    # The day's rows are written once; the table takes them from there, all or none.
    staged = new_run_dir(spark, "daily_labels")
    rows = raw.where((F.col("folder_day") == folder_day(day)) & F.col("folder_provider").isin(list(PROVIDERS)))
    label_heartbeats(rows, t.read_table(spark, root, t.GEO_GRID), t.read_table(spark, root, t.ROAD_GRID),
                     engine_lookup(spark, root, as_of), cells=cell_lookup(spark, root)).write.parquet(staged)
    labelled = spark.read.parquet(staged)
    append_orc_table(labelled, table or unique_table_name("labelled_heartbeats"), path or new_run_dir(spark, "labelled_heartbeats"))
    return pack_signals(labelled)


def label_delivered_day(spark: SparkSession, root: str, delivered: str, day: str = DEFAULT_BACKFILL_DAY, as_of: str = DEFAULT_AS_OF,
                        fmt: str = "orc") -> DataFrame:
    """Label one day straight from the six providers' folders ``<provider>/<yyyyMMdd>`` below ``delivered``.

    The lookups come from the tables below ``root``.  A provider without a folder fails the job."""
    rows = scan_heartbeats(spark, delivered, PROVIDERS, day, fmt, HEARTBEAT_SCHEMA)
    return pack_signals(label_heartbeats(rows, t.read_table(spark, root, t.GEO_GRID), t.read_table(spark, root, t.ROAD_GRID),
                                         engine_lookup(spark, root, as_of), cells=cell_lookup(spark, root)))


def append_day_altitudes(spark: SparkSession, root: str, day: str = DEFAULT_BACKFILL_DAY, table: str | None = None) -> DataFrame:
    """Append (h64, h58) of one folder day to a table partitioned by ``report_date``, all stamped with that day; returns the day's partition.

    The table is created when it does not exist.  Every run appends: a day that is run twice is there twice."""
    stamp = folder_day(day)
    raw = t.read_table(spark, root, t.HEARTBEATS).where(F.col("folder_day") == stamp)
    name = table or unique_table_name("day_altitudes")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} (h64 STRING, h58 STRING, report_date STRING) USING parquet PARTITIONED BY (report_date) "
                  f"LOCATION '{new_run_dir(spark, 'day_altitudes')}'")
    insert_partitioned(stamp_partition(raw, ["h64", "h58"], stamp), name)
    return spark.table(name).where(F.col("report_date") == stamp)


APPEND_DAY_ALTITUDES_SQL = "SELECT h64, h58, folder_day AS report_date FROM heartbeat_raw WHERE folder_day = '20200825'"


def save_layered_table(spark: SparkSession, root: str, database: str = "fleet_Primary",
                       table: str = "engine_master") -> DataFrame:
    """Write the engine master to its warehouse-layer location, partitioned by plant and
    emission level, and return the table's rows."""
    master = build_engine_master(spark, root)
    name = write_layered(spark, master, database, table, new_run_dir(spark, "warehouse"),
                         ["PLANT", "EMISSION_LEVEL"])
    keys = ("PLANT", "EMISSION_LEVEL")
    return spark.table(name).select(*[decode_partition_key(F.col(c)).alias(c) if c in keys else c
                                      for c in map(normalize_column_name, MASTER_COLUMNS)])


SAVE_LAYERED_TABLE_SQL = (
    f"WITH {q.engine_master_cte(DEFAULT_AS_OF)}\nSELECT "
    + ", ".join(MASTER_COLUMNS[:-1])
    + ", engine_model_group AS ENGINE_MODEL_GROUP FROM engine_master"
)


def save_bucketed_by_esn(spark: SparkSession, root: str, buckets: int = 3) -> DataFrame:
    """Write (esn, altitude, report_date = folder day) partitioned by day and bucketed by
    engine, and return the table's rows."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    narrow = raw.select(F.col("h64").alias("esn"), F.col("h58").alias("altitude"),
                        F.col("folder_day").alias("report_date"))
    name = unique_table_name("engine_altitude")
    save_bucketed(narrow, name, "esn", buckets, "report_date", path=new_run_dir(spark, name))
    return spark.table(name).select("esn", "altitude", "report_date")


def export_engine_master_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the engine master as one CSV file with a header; returns it read back as text."""
    path = new_run_dir(spark, "engine_master_csv")
    export_csv(build_engine_master(spark, root), path, files=1)
    return read_exported_csv(spark, path)


# Read back from CSV, an empty text and a NULL are both empty fields and both read as NULL.
EXPORT_ENGINE_MASTER_CSV_SQL = (
    f"WITH {q.engine_master_cte(DEFAULT_AS_OF)}\nSELECT "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in MASTER_COLUMNS) + " FROM engine_master"
)

SAVE_BUCKETED_BY_ESN_SQL = "SELECT h64 AS esn, h58 AS altitude, folder_day AS report_date FROM heartbeat_raw"

LATEST_STATE_ORDER = ("last_time", "folder_day", "latitude", "longitude", "speed")


def engine_latest_state(spark: SparkSession, root: str, as_of: str = "2020-09-15 00:00:00", state_path: str | None = None) -> DataFrame:
    """One current-state row per engine, kept in a state table below ``state_path``.

    Only folder days that no earlier run has merged are read, all at once: reduced to each engine's
    latest row, that is what merging one after another ends in.  The result is a new copy of
    the table.  A line in the list of runs, written last, makes it the current one, so an
    interrupted run leaves no trace.  Times after ``as_of`` come from clocks that run ahead and are left out."""
    state_path = state_path or new_run_dir(spark, "engine_latest_state")
    runs = read_log(spark, f"{state_path}/runs", _STATE_RUN)
    merged = sorted({day for r in runs for day in r["days"]})
    raw = t.read_table(spark, root, t.HEARTBEATS)
    if merged:
        raw = raw.where(~F.col("folder_day").isin(merged))
    days = [r[0] for r in raw.select("folder_day").distinct().collect()]
    newest = max(runs, key=lambda r: r["run"], default=None)
    if newest and not days:
        return spark.read.parquet(f"{state_path}/{newest['folder']}").select("esn", *LATEST_STATE_ORDER)
    rows = raw.where(F.col("folder_day").isin(days) & F.col("h64").isNotNull() & (F.col("h64") != "") & F.col("h6").isNotNull()
                     & (F.col("h6") <= F.lit(as_of).cast("timestamp_ntz"))).select(
        F.col("h64").alias("esn"), F.col("h6").alias("last_time"), "folder_day",
        F.col("h56").alias("latitude"), F.col("h57").alias("longitude"), F.col("h63").alias("speed"))
    state = spark.read.parquet(f"{state_path}/{newest['folder']}") if newest else None
    folder = f"state-{uuid.uuid4().hex}"
    merge_state(state, rows, "esn", LATEST_STATE_ORDER[:2], LATEST_STATE_ORDER[2:]).write.parquet(f"{state_path}/{folder}")
    append_log(spark, f"{state_path}/runs", _STATE_RUN, [(newest["run"] + 1 if newest else 0, folder, days)])
    return spark.read.parquet(f"{state_path}/{folder}").select("esn", *LATEST_STATE_ORDER)


_STATE_RUN = "run long, folder string, days array<string>"


ENGINE_LATEST_STATE_SQL = """
SELECT esn, last_time, folder_day, latitude, longitude, speed FROM (
    SELECT h64 AS esn, h6 AS last_time, folder_day, h56 AS latitude, h57 AS longitude, h63 AS speed,
           row_number() OVER (PARTITION BY h64 ORDER BY h6 DESC, folder_day DESC, h56 DESC NULLS LAST,
                              h57 DESC NULLS LAST, h63 DESC NULLS LAST) AS rn
    FROM heartbeat_raw
    WHERE h64 IS NOT NULL AND h64 <> '' AND h6 IS NOT NULL AND h6 <= TIMESTAMP '2020-09-15 00:00:00')
WHERE rn = 1
"""
