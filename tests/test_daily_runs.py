"""Daily and backfill runs, kept state, unchanged values in written tables, and stream layouts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlabel.operators.identity import distinct_rows
from fleetlabel.plans import activity_jobs as A
from fleetlabel.plans import heartbeat_jobs as H
from fleetlabel.plans import publish_jobs as P
from fleetlabel.plans import reload_jobs as R
from fleetlabel.plans import stream_jobs as S
from fleetlabel.plans.labelling import pack_signals
from fleetlabel.sinks import tables as sinks
from fleetlabel.sources import tables as t
from tests.compare import assert_same, normalised_rows


def _root_with(spark, root, heartbeats, parts):
    """A data folder like ``root`` whose heartbeats are a folder of part files."""
    new = tempfile.mkdtemp(prefix="daily-runs-")
    for name in os.listdir(root):
        if name.endswith(".parquet") and not name.startswith(t.HEARTBEATS):
            os.symlink(os.path.join(root, name), os.path.join(new, name))
    heartbeats.repartition(parts).write.parquet(t.table_path(new, t.HEARTBEATS))
    return new


def test_streams_read_folder_tables(spark, odd):
    root = _root_with(spark, odd, t.read_table(spark, odd, t.HEARTBEATS), 3)
    assert_same(S.stream_daily_counts_by_provider(spark, root), odd, S.STREAM_DAILY_COUNTS_BY_PROVIDER_SQL)
    assert S.stream_dedupe_heartbeats(spark, root).count() == S.stream_dedupe_heartbeats(spark, odd).count() > 0


def test_label_stream_goes_on_after_a_restart(spark, odd):
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    first, second = raw.filter("folder_day < '20200901'"), raw.filter("folder_day >= '20200901'")
    root, work = _root_with(spark, odd, first, 1), tempfile.mkdtemp(prefix="label-stream-")
    args = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    S.stream_label_heartbeats(spark, root, *args)
    second.write.mode("append").parquet(t.table_path(root, t.HEARTBEATS))
    S.stream_label_heartbeats(spark, root, *args)
    streamed = S.stream_label_heartbeats(spark, root, *args)
    assert len(streamed.columns) == 28
    assert normalised_rows(streamed.collect()) == normalised_rows(pack_signals(H.labelled_heartbeats(spark, odd)).collect())


def test_rows_that_differ_in_nested_nulls_stay_apart(spark):
    rows = [([(1, None, 5)], {"a": None, "b": "c"}), ([(1, 5, None)], {"a": None, "b": "c"}), ([], {"a": "b", "c": None}), ([(None, None, None)], {}),
            ([None], {}), (None, {}), (None, None), ([(1, 5, None)], {"b": "c", "a": None})]
    df = spark.createDataFrame(rows, "h151 array<struct<spn:bigint,fmi:int,oc:int>>, h70 map<string,string>")
    assert distinct_rows(df).count() == len(rows) - 1


def test_writers_keep_values(spark):
    values = [" a ", "\ta\t", 'say "x"', "a,b", "back\\slash\\", "two\nlines", "", "(empty)", "((empty)", None]
    df = spark.createDataFrame([(str(i), v, v) for i, v in enumerate(values)], "id string, PLANT string, text string")
    work = tempfile.mkdtemp(prefix="writers-")
    sinks.export_csv(df, os.path.join(work, "csv"))
    assert {r.id: r.text for r in sinks.read_exported_csv(spark, os.path.join(work, "csv")).collect()} == {str(i): v or None for i, v in enumerate(values)}
    table = sinks.save_layered_table(spark, df, "values_raw", "kept", work, ["PLANT"])
    read = spark.table(table).select("ID", sinks.decode_partition_key(F.col("PLANT")).alias("PLANT"))
    assert {r.ID: r.PLANT for r in read.collect()} == dict(enumerate(values)) or {int(r.ID): r.PLANT for r in read.collect()} == dict(enumerate(values))


def test_backfill_checks_the_day_first_and_fills_the_named_table(spark, odd, monkeypatch):
    work = tempfile.mkdtemp(prefix="backfill-")
    status = P.run_backfill_day(spark, odd, table="backfilled", path=os.path.join(work, "t")).collect()
    assert spark.table("backfilled").count() == sum(r.rows_written for r in status) > 0
    monkeypatch.setattr(P, "new_run_dir", lambda *a: pytest.fail("wrote before it checked the day"))
    monkeypatch.setattr(P, "engine_lookup", lambda *a: pytest.fail("wrote before it checked the day"))
    with pytest.raises(ValueError):
        P.run_backfill_day(spark, odd, "20200825")


def test_daily_run_appends_one_day_or_nothing(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="daily-"), "t")
    rows = P.run_daily_labels(spark, sf001, table="daily_labels", path=path)
    raw = t.read_table(spark, sf001, t.HEARTBEATS).filter("folder_day = '20200913' AND folder_provider != 'TBX'")
    expected = rows.count()
    assert expected >= raw.count() > 0 and spark.table("daily_labels").count() == expected
    with pytest.raises(FileNotFoundError):
        P.run_daily_labels(spark, sf001, as_of="2021-01-01", table="daily_labels", path=path)
    assert spark.table("daily_labels").count() == expected


def test_master_table_is_overwritten(spark, odd):
    first = P.published_engine_master(spark, odd, table="engine_master_test").collect()
    assert normalised_rows(P.published_engine_master(spark, odd, table="engine_master_test").collect()) == normalised_rows(first)


def test_state_is_kept_between_runs(spark, odd):
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    early = _root_with(spark, odd, raw.filter("folder_day < '20200901'"), 1)
    state = os.path.join(tempfile.mkdtemp(prefix="state-"), "latest")
    once = normalised_rows(P.engine_latest_state(spark, early, state_path=state).collect())
    assert normalised_rows(P.engine_latest_state(spark, early, state_path=state).collect()) == once
    late = _root_with(spark, odd, raw.filter("folder_day >= '20200901'"), 1)
    assert_same(P.engine_latest_state(spark, late, state_path=state), odd, P.ENGINE_LATEST_STATE_SQL)


def test_known_engines_only(spark, odd):
    every = pack_signals(H.labelled_heartbeats(spark, odd)).filter("engine_name IS NOT NULL")
    assert normalised_rows(H.label_known_engines(spark, odd).collect()) == normalised_rows(every.collect())


def test_fuel_efficiency(spark, odd):
    assert_same(A.engine_fuel_efficiency_daily(spark, odd), odd, A.ENGINE_FUEL_EFFICIENCY_DAILY_SQL)


def test_fuel_efficiency_leaves_out_resets(spark):
    """Made-up counters: 100 km on 30 l, a reset, then 50 km on 10 l; one reading is repeated."""
    readings = [("08:00", "1000", "500"), ("09:00", "1100", "530"), ("09:00", "1100", "530"), ("10:00", "5", "1"), ("11:00", "55", "11"), ("12:00", "65535", "12")]
    rows = spark.createDataFrame(readings, "at string, km string, fuel string").select(
        F.lit("7").alias("h64"), F.concat(F.lit("2020-09-01 "), "at").cast("timestamp_ntz").alias("h6"),
        F.create_map(F.lit("pn14"), "fuel").alias("h71"), F.create_map(F.lit("pi15"), "km").alias("h72"))
    root = tempfile.mkdtemp(prefix="fuel-")
    rows.write.parquet(t.table_path(root, t.HEARTBEATS))
    assert [tuple(r) for r in A.engine_fuel_efficiency_daily(spark, root).collect()] == [("7", "20200901", 150.0, 40.0, 1, 100 * 40 / 150)]


def test_state_survives_empty_and_interrupted_runs(spark, odd):
    raw = t.read_table(spark, odd, t.HEARTBEATS)
    state = os.path.join(tempfile.mkdtemp(prefix="state-"), "latest")
    unusable = _root_with(spark, odd, raw.filter("folder_day = '20200825' AND h6 IS NULL"), 1)
    assert P.engine_latest_state(spark, unusable, state_path=state).collect() == []
    raw.limit(3).write.parquet(f"{state}/state-unfinished")  # left by a run that never reached its last step
    rest = _root_with(spark, odd, raw.filter("folder_day != '20200825'"), 1)
    found = P.engine_latest_state(spark, rest, state_path=state)
    assert_same(found, rest, P.ENGINE_LATEST_STATE_SQL)
    # Merged days are not read again: nothing of them is needed any more.
    assert normalised_rows(P.engine_latest_state(spark, _root_with(spark, odd, raw.filter("false"), 1), state_path=state).collect()) == normalised_rows(found.collect())


def test_reloading_a_day_replaces_only_its_rows(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="labelled-"), "table")
    old, new = (R.labelled_folders(spark, odd, as_of) for as_of in ("2019-06-30", "2020-09-14"))
    R.write_folders(old, path)
    before = normalised_rows(R.read_folders(spark, path).collect())
    assert before == normalised_rows(old.collect())
    expected = normalised_rows(old.filter("folder_day != '20200825'").unionByName(new.filter("folder_day = '20200825'")).collect())
    assert expected != before and len(expected) == len(before)
    for _ in range(2):
        assert normalised_rows(R.reload_day(spark, odd, path).collect()) == expected
    with pytest.raises(Exception):
        R.reload_day(spark, os.path.join(path, "nothing here"), path)
    assert normalised_rows(R.read_folders(spark, path).collect()) == expected
