"""Jobs that keep history: heartbeats by true reporting date, engine names by period, and the
registration that was valid when a heartbeat was sent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.functions.dates import report_date
from fleetlabel.operators.validity import apply_snapshot, nulls_last, registration_at_event
from fleetlabel.plans import sql_rules as q
from fleetlabel.plans.engine_master import engine_identity
from fleetlabel.session import new_run_dir
from fleetlabel.sinks.logs import append_log, read_log
from fleetlabel.sources import tables as t
from fleetlabel.sources.heartbeats import HEARTBEAT_SCHEMA, delivered_folders, scan_folders

FOLDER = ("folder_provider", "folder_day")
_LOAD = "number long, load string, folder_provider string, folder_day string"


def gather_other_days(rows: DataFrame) -> DataFrame:
    """Bring heartbeats of one ``report_date`` together, except those of their folder's own day: its files hold them together already."""
    own_day = F.col("report_date").eqNullSafe(F.col("folder_day"))
    return rows.filter(own_day).unionByName(rows.filter(~own_day).hint("rebalance", F.col("report_date")))


def load_folders(spark: SparkSession, delivered: str, history: str, folders: Sequence[tuple[str, str]] | None = None, fmt: str = "orc") -> DataFrame:
    """Load provider folders ``<provider>/<yyyyMMdd>`` below ``delivered`` into the table at ``history`` and return the whole table.

    ``folders`` are (provider, folder day) pairs; all that exist by default.  The table is
    partitioned by ``report_date``, the Beijing day on which a heartbeat was sent, so late ones
    land on their own day.  A folder that is loaded again replaces exactly the rows it brought
    before, on whatever days they are.  A load counts once its line in the list of loads is
    written, which happens last: a failed one changes nothing.  Run one load at a time.  Replaced
    rows are no longer read, but their files stay."""
    folders = delivered_folders(spark, delivered) if folders is None else folders
    if not folders:
        raise FileNotFoundError(f"no folders <provider>/<yyyyMMdd> to load below {delivered}")
    load = uuid.uuid4().hex
    rows = scan_folders(spark, delivered, folders, fmt, HEARTBEAT_SCHEMA).withColumns({"report_date": report_date(F.col("h6")), "load": F.lit(load)})
    gather_other_days(rows).write.mode("append").partitionBy("report_date", "load").parquet(f"{history}/rows")
    number = max((r["number"] for r in read_log(spark, f"{history}/loads", _LOAD)), default=0) + 1
    append_log(spark, f"{history}/loads", _LOAD, [(number, load, *folder) for folder in folders])
    return read_history(spark, history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The heartbeats in the table at ``history``: of every folder, the rows of its latest load."""
    rows = spark.read.schema(f"folder_provider string, folder_day string, {HEARTBEAT_SCHEMA}, report_date string, load string").parquet(f"{history}/rows")
    latest = spark.read.schema(_LOAD).parquet(f"{history}/loads").groupBy(*FOLDER).agg(F.max_by("load", "number").alias("load"))
    return rows.join(latest, [*FOLDER, "load"], "left_semi").drop("load")


def engine_identity_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Every heartbeat's engine and time with the registration valid then, so that engines registered again are not counted twice."""
    events = t.read_table(spark, root, t.HEARTBEATS).select(F.col("h64").alias("esn"), F.col("h6").alias("event_time"))
    return registration_at_event(events, t.read_table(spark, root, t.ENGINE_REGISTRY))


ENGINE_IDENTITY_AT_EVENT_SQL = """
WITH heartbeats AS (SELECT row_number() OVER () AS id, h64 AS esn, h6 AS event_time FROM heartbeat_raw),
matched AS (
    SELECT h.*, r.ENGINE_SERIAL_NUM AS engine, r.TSP AS tsp, r.VIN AS vin, r.create_time AS registered_at,
           r.ENGINE_SERIAL_NUM IS NOT NULL AND event_time IS NOT NULL AND (r.create_time IS NULL OR r.create_time <= event_time) AS fits
    FROM heartbeats h LEFT JOIN engine_registry r ON h.esn = r.ENGINE_SERIAL_NUM),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fits DESC, registered_at DESC NULLS LAST, tsp NULLS LAST, vin NULLS LAST) AS place FROM matched)
SELECT esn, event_time, CASE WHEN fits THEN tsp END AS tsp, CASE WHEN fits THEN vin END AS vin, CASE WHEN fits THEN registered_at END AS registered_at,
       CASE WHEN engine IS NULL THEN 'unregistered' WHEN event_time IS NULL THEN 'no_time' WHEN NOT fits THEN 'too_early' ELSE 'valid' END AS status
FROM ranked WHERE place = 1
"""

NAMES = ("ENGINE_NAME", "engine_model_group")
_VERSION = "number long, folder string"


def engine_names_on(spark: SparkSession, root: str, day: str) -> DataFrame:
    """(ESN, ENGINE_NAME, engine_model_group) as the engine master had them at the start of ``day``: one row per engine, by its latest registration."""
    registry = t.read_table(spark, root, t.ENGINE_REGISTRY).filter(F.col("create_time").isNull() | (F.col("create_time") < F.lit(day).cast("timestamp_ntz")))
    latest = registry.groupBy(F.col("ENGINE_SERIAL_NUM").alias("_esn")).agg(F.max("create_time").alias("_latest"))
    newest = registry.join(latest, F.expr("ENGINE_SERIAL_NUM = _esn AND create_time <=> _latest"), "left_semi")
    names = engine_identity(newest, t.read_table(spark, root, t.ENGINE_BUILD), day)
    return names.groupBy("ESN").agg(F.min(F.struct(*nulls_last(*NAMES))).alias("n")).select("ESN", *[f"n.{c}" for c in NAMES])


def record_engine_names(spark: SparkSession, root: str, history: str, day: str) -> DataFrame:
    """Bring the table of engine names at ``history`` up to ``day`` and return it: (ESN, valid_from, valid_to, names).

    Applying the latest day again changes nothing.  An earlier day takes the table back to it.  The
    table is written as a new version, which counts once it is listed."""
    versions = read_log(spark, f"{history}/versions", _VERSION)
    newest = max(versions, key=lambda v: v["number"], default=None)
    periods = (spark.read.parquet(f"{history}/{newest['folder']}") if newest
               else spark.createDataFrame([], "ESN string, valid_from date, valid_to date, ENGINE_NAME string, engine_model_group string"))
    folder = f"periods-{uuid.uuid4().hex}"
    apply_snapshot(periods, engine_names_on(spark, root, day), day, "ESN", NAMES).write.parquet(f"{history}/{folder}")
    append_log(spark, f"{history}/versions", _VERSION, [(newest["number"] + 1 if newest else 0, folder)])
    return spark.read.parquet(f"{history}/{folder}")


def month_starts(first: str, last: str) -> list[str]:
    """The first day of every month from ``first`` to ``last``."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [dt.date(m // 12, m % 12 + 1, 1).isoformat() for m in range(a.year * 12 + a.month - 1, b.year * 12 + b.month)]


def engine_master_history(spark: SparkSession, root: str, first: str = "2019-10-01", last: str = "2020-09-01", history: str | None = None) -> DataFrame:
    """Which name and model group each engine had in which period, by the engine master on the first day of every month."""
    history = history or new_run_dir(spark, "engine_master_history")
    for day in month_starts(first, last):
        periods = record_engine_names(spark, root, history, day)
    return periods


def _names_on_sql(number: int, day: str) -> str:
    return f"""SELECT {number} AS number, ESN, ENGINE_NAME, engine_model_group FROM (
    WITH {q.engine_labels_cte(day)}
    SELECT *, row_number() OVER (PARTITION BY ESN ORDER BY CREATE_TIME DESC NULLS LAST, ENGINE_NAME, engine_model_group) AS place
    FROM engine_labels WHERE CREATE_TIME IS NULL OR CREATE_TIME < '{day}') WHERE place = 1"""


ENGINE_MASTER_HISTORY_SQL = f"""
WITH snapshots AS ({" UNION ALL ".join(_names_on_sql(i, d) for i, d in enumerate(month_starts("2019-10-01", "2020-09-01")))}),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY ESN, ENGINE_NAME, engine_model_group ORDER BY number) AS run FROM snapshots)
SELECT ESN, CAST(DATE '2019-10-01' + to_months(CAST(min(number) AS INTEGER)) AS DATE) AS valid_from,
       CASE WHEN max(number) < 11 THEN CAST(DATE '2019-10-01' + to_months(CAST(max(number) + 1 AS INTEGER)) AS DATE) END AS valid_to,
       ENGINE_NAME, engine_model_group
FROM runs GROUP BY ESN, ENGINE_NAME, engine_model_group, run
"""
