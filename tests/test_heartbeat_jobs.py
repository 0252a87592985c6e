import pytest

from fleetlabel.plans import heartbeat_jobs as J
from tests.compare import assert_same

CASES = [
    (J.heartbeat_admin_area, J.HEARTBEAT_ADMIN_AREA_SQL),
    (J.heartbeat_road_labels, J.HEARTBEAT_ROAD_LABELS_SQL),
    (J.heartbeat_terrain, J.HEARTBEAT_TERRAIN_SQL),
    (J.heartbeat_climate_zone, J.HEARTBEAT_CLIMATE_ZONE_SQL),
    (J.heartbeat_report_date, J.HEARTBEAT_REPORT_DATE_SQL),
    (J.beijing_day_anchors, J.BEIJING_DAY_ANCHORS_SQL),
    (J.heartbeats_by_province_terrain_climate, J.HEARTBEATS_BY_PROVINCE_TERRAIN_CLIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
