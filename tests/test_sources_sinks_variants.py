import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlabel.plans import heartbeat_jobs as H
from fleetlabel.plans.engine_master import engine_identity
from fleetlabel.plans.labelling import LABELLED_COLUMNS, LEGACY_COLUMNS
from fleetlabel.plans.runs import run_daily
from fleetlabel.sinks.tables import insert_partitioned, overwrite_table
from fleetlabel.sources import tables as t
from fleetlabel.sources.heartbeats import folder_day, scan_heartbeats, stamp_partition, union_providers
from fleetlabel.sources.lookups import scan_road_grid_csv, scan_vin_rules
from tests.compare import assert_same, duck, normalised_rows


def test_label_layout_and_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        df = H.labelled_heartbeats(spark, root)
        assert tuple(df.columns) == LABELLED_COLUMNS and len(df.columns) == 150
        assert_same(df, root, H.LABEL_HEARTBEATS_SQL)


def test_legacy_layout(spark, sf001):
    df = H.label_heartbeats_legacy(spark, sf001)
    assert tuple(df.columns) == LEGACY_COLUMNS and len(df.columns) == 136
    raw = t.read_table(spark, sf001, t.HEARTBEATS)
    got = sorted(r[0] for r in df.groupBy("report_date").count().select("report_date").collect())
    assert got == sorted(r[0] for r in raw.select("folder_day").distinct().collect())


PRECISION_SQL = """
SELECT h.folder_provider, g.province, CASE WHEN h.folder_provider = 'Cty' THEN g.roadName ELSE f.roadname END AS road
FROM (SELECT *, regexp_extract(h56, '([0-9]*.[0-9]{3})', 1) AS la, regexp_extract(h57, '([0-9]*.[0-9]{3})', 1) AS lo,
             regexp_extract(h56, '([0-9]*.[0-9]{4})', 1) AS la4, regexp_extract(h57, '([0-9]*.[0-9]{4})', 1) AS lo4
      FROM heartbeat_raw) h
LEFT JOIN geo_grid g ON g.lat = h.la AND g.lgt = h.lo
LEFT JOIN road_grid_fine f ON h.folder_provider <> 'Cty' AND f.lat = h.la4 AND f.lgt = h.lo4
"""


def test_provider_precision_variant(spark, odd, sf001):
    for root in (odd, sf001):
        df = H.label_by_provider_precision(spark, root)
        assert "month" in df.columns and "region" in df.columns and len(df.columns) == 136
        got = df.select("province", "roadName")
        want = duck(root).execute(PRECISION_SQL).fetchall()
        assert got.count() == len(want)
        assert normalised_rows(got.collect()) == normalised_rows([(p, r) for _, p, r in want])


def _write_provider_folders(spark, root, base):
    raw = t.read_table(spark, root, t.HEARTBEATS).where("folder_day = '20200825'")
    for provider in ("G7", "DF"):
        part = raw.where(F.col("folder_provider") == provider).drop("folder_provider", "folder_day")
        part.write.orc(os.path.join(base, provider, "20200825"))
    return raw


def test_scan_heartbeats_tags_folders(spark, sf001):
    base = tempfile.mkdtemp(prefix="hb-folders-")
    raw = _write_provider_folders(spark, sf001, base)
    got = scan_heartbeats(spark, base, ["G7", "DF"], "2020-08-25")
    want = raw.where(F.col("folder_provider").isin("G7", "DF"))
    assert normalised_rows(got.select(*want.columns).collect()) == normalised_rows(want.collect())
    with pytest.raises(Exception):
        scan_heartbeats(spark, base, ["G7", "LG"], "2020-08-25").count()
    with pytest.raises(ValueError):
        folder_day("20200825")


def test_union_and_stamp(spark):
    a = spark.createDataFrame([("1", "x")], "esn string, h58 string")
    b = spark.createDataFrame([("2",)], "esn string")
    u = union_providers([a, b])
    assert sorted(normalised_rows(u.collect())) == [("1", "x"), ("2", None)]
    s = stamp_partition(a, ["esn"], "20200825")
    assert s.collect()[0].asDict() == {"esn": "1", "report_date": "20200825"}


def test_road_grid_csv_and_rule_text(spark):
    d = tempfile.mkdtemp(prefix="lookups-")
    # Made-up grid and rule lines for the test.
    with open(os.path.join(d, "roads.csv"), "w", encoding="utf-8") as f:
        f.write("116.4074,39.9042,G6京藏高速,1\n116.4075,39.9043,,\n")
    roads = scan_road_grid_csv(spark, os.path.join(d, "roads.csv")).collect()
    assert [tuple(r) for r in roads] == [("116.4074", "39.9042", "G6京藏高速", "1"), ("116.4075", "39.9043", None, None)]
    with open(os.path.join(d, "rules.csv"), "w", encoding="utf-8") as f:
        f.write(',,10,K,生产年份,2019,\n\n"A,B",,4,G,车型,x,\n')
    lines = [tuple(r) for r in scan_vin_rules(spark, os.path.join(d, "rules.csv")).collect()]
    assert lines[:3] == [(1, ",,10,K,生产年份,2019,"), (2, ""), (3, '"A,B",,4,G,车型,x,')]


def test_run_daily_single_write_and_sinks(spark, sf001):
    base = tempfile.mkdtemp(prefix="daily-")
    raw = t.read_table(spark, sf001, t.HEARTBEATS)
    engines = engine_identity(t.read_table(spark, sf001, t.ENGINE_REGISTRY),
                              t.read_table(spark, sf001, t.ENGINE_BUILD), "2020-09-14")
    run_daily(raw, t.read_table(spark, sf001, t.GEO_GRID), t.read_table(spark, sf001, t.ROAD_GRID), engines,
              "2020-08-25", "daily_labels_test", os.path.join(base, "labels"))
    written = spark.table("daily_labels_test")
    want = H.labelled_heartbeats(spark, sf001)
    n = raw.where("folder_day = '20200825' and folder_provider in ('Zhike','Cty','G7','DF','LG','JAC')").count()
    assert written.count() >= n and len(written.columns) == 150
    # Positional overwrite replaces rows and keeps the table's column names.
    small = spark.createDataFrame([("a", 1)], "x string, y int")
    overwrite_table(spark, small, "ow_test", path=os.path.join(base, "ow"))
    overwrite_table(spark, spark.createDataFrame([("b", 2)], "p string, q int"), "ow_test")
    assert [tuple(r) for r in spark.table("ow_test").collect()] == [("b", 2)]
    spark.sql(f"CREATE TABLE part_test (esn string, report_date string) USING parquet PARTITIONED BY (report_date) "
              f"LOCATION '{os.path.join(base, 'part')}'")
    insert_partitioned(spark.createDataFrame([("e1", "20200825")], "esn string, report_date string"), "part_test")
    insert_partitioned(spark.createDataFrame([("e2", "20200826")], "esn string, report_date string"), "part_test")
    assert sorted(tuple(r) for r in spark.table("part_test").collect()) == [("e1", "20200825"), ("e2", "20200826")]
    assert want.count() >= n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_legacy_layouts_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(H.label_heartbeats_legacy(spark, root), root, H.LABEL_HEARTBEATS_LEGACY_SQL)
    assert_same(H.label_by_provider_precision(spark, root), root, H.LABEL_BY_PROVIDER_PRECISION_SQL)


def test_catalog_and_orc_grid_readers(spark, sf001):
    from fleetlabel.sources.lookups import scan_geo_grid
    from fleetlabel.sources.tables import scan_table

    base = tempfile.mkdtemp(prefix="grid-orc-")
    geo = t.read_table(spark, sf001, t.GEO_GRID)
    geo.write.orc(os.path.join(base, "geo"))
    back = scan_geo_grid(spark, os.path.join(base, "geo"))
    assert normalised_rows(back.collect()) == normalised_rows(geo.collect())
    geo.write.mode("overwrite").option("path", os.path.join(base, "geo_table")).saveAsTable("geo_grid_catalog")
    assert scan_table(spark, "geo_grid_catalog").count() == geo.count()


def test_resolve_esn_and_signal_column(spark):
    from fleetlabel.functions.engines import resolve_esn
    from fleetlabel.operators.signals import SIGNALS, signal_column

    df = spark.createDataFrame([("70000001", 1), (None, 70000002), (None, None)], "r string, b bigint")
    got = [r[0] for r in df.select(resolve_esn(F.col("r"), F.col("b"))).collect()]
    assert got == ["70000001", "70000002", None]
    pressure = [s for s in SIGNALS if s.key == "pn7"][0]
    maps = spark.createDataFrame([({"pn7": "97"},), ({},), (None,)], "h71 map<string,string>")
    assert [r[0] for r in maps.select(signal_column(pressure)).collect()] == ["97", None, None]
