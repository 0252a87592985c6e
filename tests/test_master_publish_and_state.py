import os
import tempfile

from pyspark.sql import functions as F

from fleetlabel.operators.state import merge_state
from fleetlabel.plans.engine_master import MASTER_COLUMNS, build_engine_master, publish_engine_master
from fleetlabel.sources import tables as t
from fleetlabel.sources.lookups import scan_vin_rules
from tests.compare import normalised_rows


def test_publish_overwrites_by_position_and_mirrors_written_table(spark, sf001):
    base = tempfile.mkdtemp(prefix="master-")
    # The rule file as delivered: text lines.
    lines = [r.line for r in t.read_table(spark, sf001, t.VIN_RULE_LINES).orderBy("line_no").collect()]
    with open(os.path.join(base, "rules.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rules = scan_vin_rules(spark, os.path.join(base, "rules.csv"))
    reg, bld = t.read_table(spark, sf001, t.ENGINE_REGISTRY), t.read_table(spark, sf001, t.ENGINE_BUILD)
    # An existing table whose last column has the legacy name: the write matches by position.
    cols = ", ".join(f"`{c}` string" for c in MASTER_COLUMNS[:-1]) + ", `PARTITION` string"
    spark.sql(f"CREATE TABLE master_pub ({cols}) USING parquet LOCATION '{os.path.join(base, 'master')}'")
    mirrored = []
    out = publish_engine_master(spark, reg, bld, rules, "2020-09-14", "master_pub", mirror=mirrored.append)
    assert out.columns[-1] == "PARTITION"
    want = build_engine_master(reg, bld, t.read_table(spark, sf001, t.VIN_RULE_LINES), "2020-09-14")
    assert normalised_rows(out.collect()) == normalised_rows(want.collect())
    assert "master_pub" in mirrored[0]._jdf.queryExecution().analyzed().toString()


def test_state_merge_is_idempotent(spark, odd):
    raw = t.read_table(spark, odd, t.HEARTBEATS).where("h64 <> '' and h6 is not null").select(
        F.col("h64").alias("esn"), F.col("h6").alias("last_time"), "folder_day",
        F.col("h56").alias("latitude"), F.col("h57").alias("longitude"), F.col("h63").alias("speed"))
    order, payload = ("last_time", "folder_day"), ("latitude", "longitude", "speed")
    day = raw.where("folder_day = '20200825'")
    once = merge_state(None, day, "esn", order, payload)
    twice = merge_state(once, day, "esn", order, payload)
    assert normalised_rows(once.collect()) == normalised_rows(twice.collect())
    later = merge_state(twice, raw.where("folder_day = '20200826'"), "esn", order, payload)
    direct = merge_state(None, raw.where("folder_day in ('20200825', '20200826')"), "esn", order, payload)
    assert normalised_rows(later.collect()) == normalised_rows(direct.collect())
