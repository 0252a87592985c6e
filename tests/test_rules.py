"""Expected-value cases for the column rules, on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlabel.functions.climate import climate_zone
from fleetlabel.functions.dates import event_month, report_date
from fleetlabel.functions.geo import grid_key
from fleetlabel.functions.terrain import terrain


def _one_col(spark, values, schema="x string"):
    return spark.createDataFrame([(v,) for v in values], schema)


GRID_CASES = [
    ("39.90429", "39.904", "39.9042"), ("39.9049", "39.904", "39.9049"), ("39.904", "39.904", ""),
    ("39.90", "", ""), ("-33.8688", "33.868", "33.8688"), ("-116.4074", "-116", "116.4074"),
    ("39,9042", "39,904", "39,9042"), ("1234", "1234", ""), (None, None, None),
]


def test_grid_key(spark):
    df = _one_col(spark, [c[0] for c in GRID_CASES])
    got = df.select("x", grid_key(F.col("x"), 3), grid_key(F.col("x"), 4)).collect()
    assert {tuple(r) for r in got} == set(GRID_CASES)


TERRAIN_CASES = [
    ("0", None, "Plain"), ("200", "70", "Plain"), ("200.5", None, "Hills"), ("500", None, "Hills"),
    ("1000", None, "Mountain_Area"), ("2400", None, "Plateau"), ("2400.1", None, "High_Plateau"),
    ("-5", "80", ""), (None, "101.325", "Plain"), ("", "97", "Hills"), (None, "92", "Mountain_Area"),
    (None, "0", "High_Plateau"), (None, "101.4", ""), (None, "101.6", ""), (None, "-1", ""),
    (None, "null", ""), ("null", "80", "Plateau"), (None, None, ""), ("", "", ""),
]


def test_terrain(spark):
    df = spark.createDataFrame(TERRAIN_CASES, "a string, p string, want string")
    for a, p, want, got in df.select("*", terrain(F.col("a"), F.col("p")).alias("got")).collect():
        assert got == want, (a, p)


CLIMATE_CASES = [
    ("新疆维吾尔自治区", "吐鲁番市", "07", "Hot_Dry_Area"), ("新疆维吾尔自治区", "吐鲁番市", "01", "Others"),
    ("新疆维吾尔自治区", "哈密市", "12", "Cold_Region"), ("海南省", None, "05", "Hot_Humid_Area"),
    ("海南省", "三亚市", "10", "Others"), ("青海省", None, "02", "Cold_Region"), ("青海省", None, "2", "Others"),
    ("四川省", "成都市", "01", "Others"), (None, None, "01", "Others"), ("内蒙古自治区", "包头市", "01", "Cold_Region"),
    ("内蒙古自治区", None, "01", "Others"),
]


def test_climate(spark):
    df = spark.createDataFrame(CLIMATE_CASES, "p string, c string, m string, want string")
    for p, c, m, want, got in df.select(
            "*", climate_zone(F.col("p"), F.col("c"), F.col("m")).alias("got")).collect():
        assert got == want, (p, c, m)


REPORT_CASES = [
    ("1980-10-24 12:05:46", "19801024", "10"), ("2020-03-24 15:59:59", "20200324", "03"),
    ("2020-03-24 16:00:00", "20200325", "03"), ("2020-02-29 16:00:00", "20200301", "02"),
    ("1988-07-01 15:30:00", "19880701", "07"), ("2020-08-31 16:00:00", "20200901", "08"),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_report_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime.fromisoformat(ts),) for ts, _, _ in REPORT_CASES] + [(None,)]
        df = spark.createDataFrame(rows, "ts timestamp_ntz")
        got = df.select(report_date(F.col("ts")), event_month(F.col("ts"))).collect()
        want = [(r, m) for _, r, m in REPORT_CASES] + [(None, None)]
        assert [tuple(g) for g in got] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
@pytest.mark.parametrize("run_time,day", [("2020-09-14 10:00:00", "2020-09-13"), ("2020-09-14 08:59:00", "2020-09-14"),
                                          ("2020-09-14 09:00:00", "2020-09-13"), ("2020-09-12 00:00:00", "2020-09-12")])
def test_snapshot_day_choice(spark, zone, run_time, day):
    from fleetlabel.plans.engine_master import select_trim_snapshot

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trim = spark.createDataFrame(
            [(f"E{d}", d, "p", "t", "l", "h", "c", "r", "s") for d in ("2020-09-12", "2020-09-13", "2020-09-14")],
            "ESN string, date string, Advertised_Engine_Power string, Peak_Torque string, "
            "LSI_Breakpoint_Speed string, HSG_Breakpoint_Speed_1 string, Engine_CPL string, "
            "Rear_Axle_Ratio_Low string, Tire_Size string")
        got = [r.ESN for r in select_trim_snapshot(trim, run_time).collect()]
        assert got == [f"E{day}"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_beijing_yesterday():
    from fleetlabel.plans.runs import beijing_yesterday

    assert beijing_yesterday(dt.datetime(2020, 8, 25, 15, 59, 59)) == "2020-08-24"
    assert beijing_yesterday(dt.datetime(2020, 8, 25, 16, 0, 0)) == "2020-08-25"
    assert beijing_yesterday(dt.datetime(2020, 1, 1, 0, 0, 0)) == "2019-12-31"
