import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlabel.plans import publish_jobs as P
from fleetlabel.plans import quality_jobs as Q
from fleetlabel.plans import stream_jobs as S
from fleetlabel.plans.engine_jobs import build_engine_master
from fleetlabel.sinks.tables import layer_location, normalize_column_name
from fleetlabel.sources import tables as t
from fleetlabel.streaming.heartbeat_streams import read_daily_counts, read_heartbeat_stream, run_daily_counts, run_dedupe
from tests.compare import assert_same, duck, normalised_rows


def test_layer_location():
    assert layer_location("/W", "fleet_Primary", "Engine_Master") == "/W/primary/fleet/engine_master"
    assert layer_location("/W", "x_modelinput", "t") == "/W/mi/x/t"
    assert layer_location("/W", "ops_monitoring", "t") == "/W/reference/ops_monitoring/t"
    assert layer_location("/W", "plain", "t") == "/W/na/plain/t"
    assert layer_location("/W", "flat_raw", "t", flat_databases=["flat_raw"]) == "/W/flat/t"


def test_column_name_rule():
    assert normalize_column_name("A/C_High_Pressure_Fan_Switch") == "AC_HIGH_PRESSURE_FAN_SWITCH"
    assert normalize_column_name("Actual_Engine_-_Percent_Torque_(Fractional)") == "ACTUAL_ENGINE___PERCENT_TORQUE_FRACTIONAL"
    assert normalize_column_name("Engine_Intake_Manifold_#1_Pressure") == "ENGINE_INTAKE_MANIFOLD_#1_PRESSURE"
    assert normalize_column_name("Driver's_Demand_Engine_-_Percent_Torque") == "DRIVER'S_DEMAND_ENGINE___PERCENT_TORQUE"


def test_engine_latest_state(spark, odd):
    assert_same(P.engine_latest_state(spark, odd), odd, P.ENGINE_LATEST_STATE_SQL)


def test_backfill_reports_each_provider(spark, odd):
    with pytest.raises(ValueError):
        P.run_backfill_day(spark, odd, "20200825")
    status = {r.provider: r for r in P.run_backfill_day(spark, odd, "2020-08-25").collect()}
    assert set(status) == {"Zhike", "Cty", "G7", "DF", "LG", "JAC"}
    con = duck(odd)
    for p, r in status.items():
        n = con.execute(f"SELECT count(*) FROM heartbeat_raw WHERE folder_provider = '{p}' AND folder_day = '20200825'").fetchall()[0][0]
        if n:
            assert r.status == "succeeded" and r.rows_written >= n and r.error is None
        else:
            assert r.status == "failed" and r.rows_written == 0 and r.error


def test_backfill_missing_provider_fails_alone(spark, sf001):
    status = {r.provider: r.status for r in P.run_backfill_day(spark, sf001, "1999-01-01").collect()}
    assert set(status.values()) == {"failed"}


def test_layered_table_round_trip(spark, sf001):
    out = P.save_layered_table(spark, sf001)
    master = build_engine_master(spark, sf001)
    assert out.columns[-1] == "ENGINE_MODEL_GROUP" and len(out.columns) == 21
    assert out.count() == master.count()
    loc = spark.sql("DESCRIBE TABLE EXTENDED fleet_primary.engine_master").where("col_name = 'Location'").collect()[0][1]
    assert loc.endswith("/primary/fleet/engine_master")
    parts = spark.sql("SHOW PARTITIONS fleet_primary.engine_master").collect()
    assert parts and all("PLANT=" in p[0] and "EMISSION_LEVEL=" in p[0] for p in parts)


def test_bucketed_table(spark, sf001):
    out = P.save_bucketed_by_esn(spark, sf001)
    raw = t.read_table(spark, sf001, t.HEARTBEATS)
    want = raw.select(F.col("h64"), F.col("h58"), F.col("folder_day"))
    assert normalised_rows(out.collect()) == normalised_rows(want.collect())


def test_csv_export_round_trip(spark, sf001):
    got = P.export_engine_master_csv(spark, sf001)
    master = build_engine_master(spark, sf001)
    assert got.columns == master.columns
    blank = lambda rows: [tuple("" if v is None else v for v in r) for r in rows]
    assert sorted(blank(got.collect())) == sorted(blank(master.collect()))


def test_stream_counts_match_batch(spark, sf001):
    assert_same(S.stream_daily_counts_by_provider(spark, sf001), sf001, S.STREAM_DAILY_COUNTS_BY_PROVIDER_SQL)


def test_stream_dedupe_matches_distinct_rows(spark, odd):
    out = S.stream_dedupe_heartbeats(spark, odd)
    total = sum(r.distinct_rows for r in Q.duplicate_heartbeats(spark, odd).collect())
    assert out.count() == total
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    assert set(normalised_rows(out.collect())) == set(normalised_rows(raw.collect()))


def test_streams_restart_without_loss_or_duplicates(spark, odd):
    """Input arrives as two files; the query stops after the first and restarts."""
    work = tempfile.mkdtemp(prefix="stream-restart-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    first.coalesce(1).write.parquet(os.path.join(work, "a"))
    second.unionByName(first.limit(50)).coalesce(1).write.parquet(os.path.join(work, "b"))
    for i, part in enumerate(("a", "b")):
        f = [n for n in os.listdir(os.path.join(work, part)) if n.endswith(".parquet")][0]
        shutil.copy(os.path.join(work, part, f), os.path.join(src, f"part{i}.parquet"))
        run_daily_counts(read_heartbeat_stream(spark, src, raw.schema), os.path.join(work, "counts"),
                         os.path.join(work, "ck_counts"))
        run_dedupe(read_heartbeat_stream(spark, src, raw.schema), os.path.join(work, "dedup"),
                   os.path.join(work, "ck_dedup"))
    counts = read_daily_counts(spark, os.path.join(work, "counts"))
    assert counts.agg(F.sum("heartbeats")).collect()[0][0] == raw.count() + 50
    dedup = spark.read.schema(raw.schema).parquet(os.path.join(work, "dedup"))
    assert dedup.count() == sum(r.distinct_rows for r in Q.duplicate_heartbeats(spark, odd).collect())


def test_label_stream_matches_batch(spark, odd):
    from fleetlabel.plans.heartbeat_jobs import cell_lookup, engine_lookup, labelled_heartbeats
    from fleetlabel.streaming.heartbeat_streams import run_label_stream

    work = tempfile.mkdtemp(prefix="label-stream-")
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    stream = read_heartbeat_stream(spark, t.table_path(odd, t.HEARTBEATS), raw.schema)
    run_label_stream(stream, t.read_table(spark, odd, t.GEO_GRID), t.read_table(spark, odd, t.ROAD_GRID),
                     engine_lookup(spark, odd), os.path.join(work, "out"), os.path.join(work, "ck"),
                     cells=cell_lookup(spark, odd))
    batch = labelled_heartbeats(spark, odd)
    streamed = spark.read.schema(batch.schema).parquet(os.path.join(work, "out"))
    assert normalised_rows(streamed.collect()) == normalised_rows(batch.collect())


def test_backfill_replace_is_rerun_safe(spark, odd):
    from fleetlabel.plans.heartbeat_jobs import engine_lookup
    from fleetlabel.plans.runs import run_backfill

    base = tempfile.mkdtemp(prefix="backfill-replace-")
    args = (spark, t.read_table(spark, odd, t.HEARTBEATS), t.read_table(spark, odd, t.GEO_GRID),
            t.read_table(spark, odd, t.ROAD_GRID), engine_lookup(spark, odd))
    first = run_backfill(*args, "2020-08-25", "replace_test", os.path.join(base, "t"), replace=True).collect()
    n1 = spark.table("replace_test").count()
    run_backfill(*args, "2020-08-25", "replace_test", os.path.join(base, "t"), replace=True)
    run_backfill(*args, "2020-08-26", "replace_test", os.path.join(base, "t"), replace=True)
    table = spark.table("replace_test")
    assert table.where("folder_day = '20200825'").count() == n1 == sum(r.rows_written for r in first)
    assert table.where("folder_day = '20200826'").count() > 0


@pytest.mark.parametrize("job,sql", [
    (P.export_engine_master_csv, P.EXPORT_ENGINE_MASTER_CSV_SQL),
    (P.save_layered_table, P.SAVE_LAYERED_TABLE_SQL),
    (P.save_bucketed_by_esn, P.SAVE_BUCKETED_BY_ESN_SQL),
], ids=["export_engine_master_csv", "save_layered_table", "save_bucketed_by_esn"])
def test_written_tables_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_stream_dedupe_matches_reference_sql(spark, odd):
    assert_same(S.stream_dedupe_heartbeats(spark, odd), odd, S.STREAM_DEDUPE_HEARTBEATS_SQL)


def test_stream_dedupe_with_retention(spark, odd):
    work = tempfile.mkdtemp(prefix="dedupe-retention-")
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    stream = read_heartbeat_stream(spark, t.table_path(odd, t.HEARTBEATS), raw.schema)
    run_dedupe(stream, os.path.join(work, "out"), os.path.join(work, "ck"), retention="7 days")
    out = spark.read.schema(raw.schema).parquet(os.path.join(work, "out"))
    assert out.count() == sum(r.distinct_rows for r in Q.duplicate_heartbeats(spark, odd).collect())
