from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlabel.plans import activity_jobs as J
from tests.compare import assert_same, duck

CASES = [
    (J.daily_active_engines_by_province, J.DAILY_ACTIVE_ENGINES_BY_PROVINCE_SQL),
    (J.highway_daily_traffic, J.HIGHWAY_DAILY_TRAFFIC_SQL),
    (J.engine_daily_summary, J.ENGINE_DAILY_SUMMARY_SQL),
    (J.model_group_terrain_mix, J.MODEL_GROUP_TERRAIN_MIX_SQL),
    (J.climate_exposure_by_engine, J.CLIMATE_EXPOSURE_BY_ENGINE_SQL),
    (J.top_cells_by_heartbeats, J.TOP_CELLS_BY_HEARTBEATS_SQL),
    (J.top_engines_per_province, J.TOP_ENGINES_PER_PROVINCE_SQL),
    (J.engine_home_province, J.ENGINE_HOME_PROVINCE_SQL),
    (J.weekly_engine_activity, J.WEEKLY_ENGINE_ACTIVITY_SQL),
    (J.engine_trips, J.ENGINE_TRIPS_SQL),
    (J.active_fault_daily_counts, J.ACTIVE_FAULT_DAILY_COUNTS_SQL),
    (J.engine_fault_episodes, J.ENGINE_FAULT_EPISODES_SQL),
    (J.city_trip_flows, J.CITY_TRIP_FLOWS_SQL),
]


def test_trip_flows_add_up_and_ignore_repeated_heartbeats(spark, sf001, tmp_path):
    flows = sorted(map(tuple, J.city_trip_flows(spark, sf001).collect()), key=str)
    assert sum(f[4] for f in flows) == J.engine_trips(spark, sf001).count()
    raw = spark.read.parquet(f"{sf001}/heartbeat_raw.parquet")
    raw.unionAll(raw).write.parquet(f"{tmp_path}/heartbeat_raw.parquet")
    (tmp_path / "geo_grid.parquet").symlink_to(f"{sf001}/geo_grid.parquet")
    assert sorted(map(tuple, J.city_trip_flows(spark, str(tmp_path)).collect()), key=str) == flows
    episodes = lambda root: sorted(map(tuple, J.engine_fault_episodes(spark, root).collect()), key=str)
    assert episodes(str(tmp_path)) == episodes(sf001)


def test_fault_episodes_of_one_engine(spark, tmp_path):
    hour = lambda h: datetime(2020, 8, 25 + h // 24, h % 24)
    rows = [("e", hour(0), [(1, None, 0), (1, None, 5), (None, 3, 0)]), ("e", hour(3), None), ("e", hour(24), [(1, None, 0), (1, 0, 0)]),
            ("e", hour(49), [(1, None, 0)]), ("", hour(50), [(1, 0, 0)]), ("e", None, [(1, 0, 0)]), ("e", hour(49), [(1, None, 7)])]
    spark.createDataFrame(rows, "h64 string, h6 timestamp_ntz, h151 array<struct<spn:bigint,fmi:int,oc:int>>").write.parquet(f"{tmp_path}/heartbeat_raw.parquet")
    found = {tuple(r) for r in J.engine_fault_episodes(spark, str(tmp_path)).collect()}
    assert found == {("e", 1, None, 1, hour(0), hour(24), 2), ("e", 1, None, 2, hour(49), hour(49), 1), ("e", 1, 0, 1, hour(24), hour(24), 1)}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_engines_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in J.daily_active_engines_by_province(spark, root).collect()}
    approx = J.approx_daily_active_engines_by_province(spark, root).collect()
    assert len(approx) == len(exact)
    for rd, prov, est, hb in approx:
        engines, heartbeats = exact[(rd, prov)]
        assert hb == heartbeats
        bound = 2 if engines < 40 else 0.05 * engines
        assert abs(est - engines) <= bound


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_speed_quantiles_within_rank_bound(spark, request, which):
    import math
    root = request.getfixturevalue(which)
    got = J.approx_speed_quantiles_by_model_group(spark, root).collect()
    con = duck(root)
    from fleetlabel.plans import sql_rules as q
    rows = con.execute(f"WITH {q.labelled_rows_cte('2020-09-14')} SELECT engine_model_group, "
                       f"{q.plain_number('h63')} AS s FROM labelled").fetchall()
    groups = {}
    for g, s in rows:
        if s is not None:
            groups.setdefault(g, []).append(s)
    assert len(got) == len(groups)
    for g, n, p50, p95 in got:
        values = sorted(groups[g])
        assert n == len(values)
        for qv, v in ((0.5, p50), (0.95, p95)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_stop_locations_are_recurring(spark, sf001):
    out = J.stop_location_clusters(spark, sf001)
    assert out.where(F.col("days") < 2).count() == 0
    assert out.groupBy("esn", "location_rank").count().where("count > 1").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stop_locations_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(J.stop_location_clusters(spark, root), root, J.STOP_LOCATION_CLUSTERS_SQL)


def test_depot_on_a_cell_border_is_one_location(spark, tmp_path):
    """Made-up stops: one engine parks on both sides of a cell corner, one day each, and far away once."""
    rows = [("e1", datetime(2020, 9, day, 3), lat, lgt, "0") for day, lat, lgt in
            [(1, "30.00499", "120.00499"), (2, "30.00501", "120.00501"), (3, "31.5", "121.5")]]
    rows.append(("e2", datetime(2020, 9, 3, 3), "30.00499", "120.00501", "0"))
    spark.createDataFrame(rows, "h64 string, h6 timestamp_ntz, h56 string, h57 string, h63 string").write.parquet(f"{tmp_path}/heartbeat_raw.parquet")
    found = J.stop_location_clusters(spark, str(tmp_path)).collect()
    assert [(r.esn, r.cells, r.stops, r.days) for r in found] == [("e1", 2, 2, 2)]
