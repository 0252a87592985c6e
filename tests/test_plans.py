"""Plan-shape checks: every job stays on the JVM (no Python evaluation), builds no Cartesian
product, and the scans read only the columns a job needs."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fleetlabel.plans import activity_jobs as A
from fleetlabel.plans import engine_jobs as E
from fleetlabel.plans import heartbeat_jobs as H
from fleetlabel.plans import quality_jobs as Q

JOBS = [
    H.labelled_heartbeats, H.heartbeat_admin_area, H.heartbeat_terrain, H.heartbeats_by_province_terrain_climate,
    H.label_heartbeats_legacy, H.label_by_provider_precision,
    A.daily_active_engines_by_province, A.approx_daily_active_engines_by_province, A.highway_daily_traffic,
    A.engine_daily_summary, A.top_cells_by_heartbeats, A.top_engines_per_province, A.engine_home_province,
    A.engine_trips, A.weekly_engine_activity, A.active_fault_daily_counts, A.stop_location_clusters,
    A.approx_speed_quantiles_by_model_group,
    Q.grid_key_coverage, Q.duplicate_heartbeats, Q.signal_key_coverage, Q.signal_numeric_quality,
    Q.undeclared_signal_keys, Q.unknown_engine_heartbeats, Q.sample_heartbeats_per_provider_day,
    E.build_engine_master, E.decode_vins, E.vin_mismatch_heartbeat_registry, E.build_registry_reconciliation,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_top_k_is_limited_before_shuffle(spark, sf001):
    for job in (A.top_engines_per_province, A.top_cells_by_heartbeats):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan, job.__name__


def test_narrow_scan(spark, sf001):
    plan = _plan(H.heartbeat_admin_area(spark, sf001))
    scan = [line for line in plan.splitlines() if "heartbeat_raw" in line][0]
    assert "ReadSchema: struct<h56:string,h57:string>" in scan
    plan = _plan(E.latest_engine_build(spark, sf001))
    assert "PushedFilters" in plan and "EMISSION_LEVEL" in plan


def test_hot_cell_and_hot_engine_are_split(spark, sf001):
    """Grids too large to broadcast, one cell and one engine holding a third of the rows:
    adaptive execution splits both hot keys of the labelling joins."""
    from pyspark.sql import functions as F

    from fleetlabel.plans.heartbeat_jobs import engine_lookup
    from fleetlabel.plans.labelling import label_heartbeats
    from fleetlabel.sources import tables as t

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw = t.read_table(spark, sf001, t.HEARTBEATS)
        hot = raw.where("h56 like '3%.%' and h64 <> ''").limit(1).select("h56", "h57", "h64").collect()[0]
        pick = F.rand(5) < 0.34
        skewed = (raw.repartition(8)  # several map tasks, as any large input has
                  .withColumn("_hot", pick)
                  .withColumn("h56", F.when(F.col("_hot"), F.lit(hot.h56)).otherwise(F.col("h56")))
                  .withColumn("h57", F.when(F.col("_hot"), F.lit(hot.h57)).otherwise(F.col("h57")))
                  .withColumn("h64", F.when(F.col("_hot"), F.lit(hot.h64)).otherwise(F.col("h64")))
                  .drop("_hot"))
        df = label_heartbeats(skewed, t.read_table(spark, sf001, t.GEO_GRID), t.read_table(spark, sf001, t.ROAD_GRID),
                              engine_lookup(spark, sf001))
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("SortMergeJoin(skew=true)") == 2
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
