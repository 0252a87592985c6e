"""Time-based jobs give the same rows whatever the session time zone."""

import pytest

from fleetlabel.plans import activity_jobs as A
from fleetlabel.plans import engine_jobs as E
from fleetlabel.plans import heartbeat_jobs as H
from fleetlabel.plans import publish_jobs as P
from fleetlabel.plans import quality_jobs as Q
from tests.compare import normalised_rows

JOBS = [H.heartbeat_report_date, H.beijing_day_anchors, A.engine_daily_summary, A.weekly_engine_activity,
        A.engine_trips, Q.late_heartbeats_profile, Q.provider_day_inventory, E.engine_names,
        E.registry_duplicate_esns, P.engine_latest_state]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_other_zones(spark, odd, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = normalised_rows(job(spark, odd).collect())
        for zone in ("America/Los_Angeles", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert normalised_rows(job(spark, odd).collect()) == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
