"""Invariants: results do not depend on the number of shuffle partitions, and labelling keeps
one row per heartbeat when every dimension key is unique."""

import pytest
from pyspark.sql import functions as F

from fleetlabel.plans import activity_jobs as A
from fleetlabel.plans import engine_jobs as E
from fleetlabel.plans import quality_jobs as Q
from fleetlabel.plans.engine_master import engine_identity
from fleetlabel.plans.labelling import label_heartbeats
from fleetlabel.sources import tables as t
from tests.compare import normalised_rows

JOBS = [A.daily_active_engines_by_province, A.top_engines_per_province, A.engine_trips, A.top_cells_by_heartbeats,
        Q.duplicate_heartbeats, Q.signal_key_coverage, E.decode_vins, E.esn_vin_components,
        Q.sample_heartbeats_per_provider_day]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partitioning_does_not_change_results(spark, odd, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalised_rows(job(spark, odd).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_unique_dimensions_keep_row_count(spark, odd):
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    geo = t.read_table(spark, odd, t.GEO_GRID).dropDuplicates(["lat", "lgt"])
    roads = t.read_table(spark, odd, t.ROAD_GRID).dropDuplicates(["lat", "lgt"])
    engines = engine_identity(t.read_table(spark, odd, t.ENGINE_REGISTRY),
                              t.read_table(spark, odd, t.ENGINE_BUILD), "2020-09-14").dropDuplicates(["ESN"])
    labelled = label_heartbeats(raw, geo, roads, engines)
    assert labelled.count() == raw.count()
    assert labelled.where(F.col("report_date").isNull()).count() == raw.where(F.col("h6").isNull()).count()
