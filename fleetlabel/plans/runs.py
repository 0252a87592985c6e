"""Daily and backfill runs of the labelling job.

``run_daily`` labels one day for all providers as a single write: either every provider's
rows land or none do.  ``run_backfill`` labels a given day provider by provider with one
independent append each and reports every provider's outcome (rows written or the error),
so one provider's missing folder never hides or blocks the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlabel.plans.labelling import label_heartbeats
from fleetlabel.sinks.tables import append_orc_table, replace_provider_day
from fleetlabel.sources.heartbeats import PROVIDERS, folder_day

STATUS_SCHEMA = StructType([
    StructField("provider", StringType()), StructField("folder_day", StringType()),
    StructField("status", StringType()), StructField("rows_written", LongType()),
    StructField("error", StringType()),
])


def beijing_yesterday(as_of_utc: dt.datetime) -> str:
    """The Beijing calendar day before ``as_of_utc`` (a UTC wall time), as ``yyyy-MM-dd``:
    the day a daily run started at ``as_of_utc`` labels."""
    local = as_of_utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Asia/Shanghai"))
    return (local.date() - dt.timedelta(days=1)).isoformat()


def run_daily(raw: DataFrame, geo: DataFrame, roads: DataFrame, engines: DataFrame, day: str,
              table: str, path: str, providers: Sequence[str] = PROVIDERS,
              cells: DataFrame | None = None) -> None:
    """Label ``day`` (``yyyy-MM-dd``) for all ``providers`` and append it in one write."""
    fd = folder_day(day)
    rows = raw.where((F.col("folder_day") == fd) & F.col("folder_provider").isin(list(providers)))
    append_orc_table(label_heartbeats(rows, geo, roads, engines, cells=cells), table, path)


def run_backfill(spark: SparkSession, raw: DataFrame, geo: DataFrame, roads: DataFrame,
                 engines: DataFrame, day: str, table: str, path: str,
                 providers: Sequence[str] = PROVIDERS,
                 writer: Callable[[DataFrame, str, str], None] = append_orc_table,
                 replace: bool = False, cells: DataFrame | None = None) -> DataFrame:
    """Label ``day`` for each provider independently; returns one status row per provider.

    By default each provider's rows are appended, so running a day twice loads it twice.  With
    ``replace`` the table is partitioned by (provider, folder day) and a rerun replaces exactly
    that provider's folder day."""
    fd = folder_day(day)
    results = []
    for provider in providers:
        try:
            rows = raw.where((F.col("folder_provider") == provider) & (F.col("folder_day") == fd))
            if rows.limit(1).count() == 0:
                raise FileNotFoundError(f"no heartbeats delivered for provider {provider} on {fd}")
            observed = Observation(f"backfill_{provider}_{uuid.uuid4().hex}")
            labelled = label_heartbeats(rows, geo, roads, engines, cells=cells).observe(observed, F.count(F.lit(1)).alias("rows"))
            if replace:
                replace_provider_day(labelled, table, path, provider, fd)
            else:
                writer(labelled, table, path)
            results.append((provider, fd, "succeeded", int(observed.get["rows"]), None))
        except Exception as exc:  # each provider's failure is reported, the others continue
            results.append((provider, fd, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(results, STATUS_SCHEMA)
