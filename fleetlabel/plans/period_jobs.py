"""Engines over longer periods: how many were active, answered from small stored summaries, and how
much fuel each uses compared with its peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.functions.dates import compact_date, folder_day_date, report_date
from fleetlabel.operators.medians import group_medians
from fleetlabel.plans.activity_jobs import ENGINE_FUEL_EFFICIENCY_DAILY_SQL, engine_fuel_efficiency_daily
from fleetlabel.plans.engine_jobs import ENGINE_NAMES_SQL, engine_names
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t

#: Binary logarithm of a sketch's size: 16 KB at most, with a standard error of about 0.8 %.
SKETCH_BITS = 14


def add_active_engines(spark: SparkSession, root: str, summaries: str, folder_days: Sequence[str] | None = None) -> None:
    """Add the heartbeats of ``folder_days`` (all by default) to the summaries at ``summaries``; no other day is read.

    A summary is a sketch of the engines that a provider's heartbeats name on one reporting date.
    Sketches merge without counting an engine twice, so adding a day again changes no answer."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    if folder_days is not None:
        raw = raw.where(F.col("folder_day").isin(list(folder_days)))
    (raw.groupBy("folder_provider", report_date(F.col("h6")).alias("report_date"))
     .agg(F.hll_sketch_agg(F.when(F.col("h64") != "", F.col("h64")), SKETCH_BITS).alias("engines")).write.mode("append").parquet(summaries))


def active_engines(spark: SparkSession, summaries: str, first_date: str, last_date: str) -> DataFrame:
    """Estimated engines per provider and period, for every period within ``first_date`` to ``last_date`` (``yyyyMMdd``, both included)."""
    stored = spark.read.parquet(summaries)
    daily = stored.where(F.col("report_date").between(first_date, last_date)).groupBy("folder_provider", "report_date").agg(F.hll_union_agg("engines").alias("engines"))
    days = lambda first: F.explode(F.sequence(first, folder_day_date(F.lit(last_date))))
    periods = (stored.select("folder_provider").distinct().select("folder_provider", days(folder_day_date(F.lit(first_date))).alias("a"))
               .select("folder_provider", "a", days(F.col("a")).alias("b"))
               .select("folder_provider", compact_date(F.col("a")).alias("from_date"), compact_date(F.col("b")).alias("to_date")))
    within = F.col("report_date").between(F.col("from_date"), F.col("to_date"))
    return (periods.join(daily.withColumnRenamed("folder_provider", "_provider"), (F.col("folder_provider") == F.col("_provider")) & within, "left")
            .groupBy("folder_provider", "from_date", "to_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("engines")), F.lit(0)).cast("double").alias("engines_estimate")))


def active_engines_any_period(spark: SparkSession, root: str, first_date: str = "20200818", last_date: str = "20200914") -> DataFrame:
    """Summarise all delivered heartbeats, then answer every period between the two dates from the summaries alone."""
    summaries = new_run_dir(spark, "active_engine_summaries")
    add_active_engines(spark, root, summaries)
    return active_engines(spark, summaries, first_date, last_date)


def fuel_use_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each engine's fuel per 100 km beside the median of the engines with the same name.

    Distance and fuel are added up over all days first.  Engines that drove no distance or have
    no name row are left out; one registered under several names counts once under each."""
    usage = (engine_fuel_efficiency_daily(spark, root).groupBy("esn").agg(F.sum("distance_km").alias("distance_km"), F.sum("fuel_used").alias("fuel_used"))
             .where("distance_km != 0").select("esn", "distance_km", (100 * F.col("fuel_used") / F.col("distance_km")).alias("fuel_per_100km")))
    names = engine_names(spark, root).select(F.col("ESN").alias("_esn"), F.col("ENGINE_NAME").alias("engine_name")).distinct()
    # One row per engine and name, written once because the medians and the result both read it.
    path = new_run_dir(spark, "fuel_use")
    usage.join(names, F.col("esn") == F.col("_esn")).drop("_esn").write.parquet(path)
    engines = spark.read.parquet(path)
    return engines.join(group_medians(engines, "engine_name", "fuel_per_100km"), "engine_name").select(
        "esn", "engine_name", "distance_km", "fuel_per_100km", F.col("size").alias("peers"), F.col("median").alias("peer_median"),
        F.when(F.col("median") != 0, F.col("fuel_per_100km") / F.col("median")).alias("ratio"))


FUEL_USE_AGAINST_PEERS_SQL = f"""
WITH usage AS (SELECT esn, sum(distance_km) AS distance_km, 100 * sum(fuel_used) / sum(distance_km) AS fuel_per_100km
               FROM ({ENGINE_FUEL_EFFICIENCY_DAILY_SQL}) GROUP BY esn HAVING sum(distance_km) <> 0),
engines AS (SELECT esn, engine_name, distance_km, fuel_per_100km FROM usage JOIN (SELECT DISTINCT ESN AS name_esn, ENGINE_NAME AS engine_name FROM ({ENGINE_NAMES_SQL})) ON esn = name_esn),
peers AS (SELECT *, count(*) OVER (PARTITION BY engine_name) AS peers, median(fuel_per_100km) OVER (PARTITION BY engine_name) AS peer_median FROM engines)
SELECT *, CASE WHEN peer_median <> 0 THEN fuel_per_100km / peer_median END AS ratio FROM peers
"""
