import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlabel.operators import validity
from fleetlabel.plans import history_jobs as H
from fleetlabel.plans import publish_jobs as P
from tests.compare import assert_same, spark_rows

DAY = "20200825"


def deliver(spark, rows, path, provider, day):
    """Write the rows of one folder as its provider would: without the folder's own two columns."""
    rows.where((F.col("folder_provider") == provider) & (F.col("folder_day") == day)).drop("folder_provider", "folder_day").write.mode("overwrite").orc(f"{path}/{provider}/{day}")


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(H.engine_identity_at_event, H.ENGINE_IDENTITY_AT_EVENT_SQL), (H.engine_master_history, H.ENGINE_MASTER_HISTORY_SQL),
                                     (P.append_day_altitudes, P.APPEND_DAY_ALTITUDES_SQL)], ids=["identity", "history", "altitudes"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_registrations_over_several_rows(spark, monkeypatch):
    """An engine registered more often than one lookup row holds, against a plain search."""
    monkeypatch.setattr(validity, "REGISTRATIONS_PER_ROW", 3)
    at = lambda m: None if m is None else datetime(2020, 1, 1 + m // 60, 0, m % 60)
    registry = [("e", f"t{m}", None if m % 4 else f"v{m}", at(m)) for m in range(10, 200, 9)] * 2 + [("e", None, "v", at(10)), ("n", "t", "v", None), ("n", "u", None, at(50)), ("l", "t", "v", at(90))]
    events = [(e, at(m)) for e in ("e", "n", "l", "x", None) for m in [None, *range(0, 230, 3), 10, 10, 19, 50]]

    def expected(esn, time):
        own = [r for r in registry if r[0] == esn]
        if not own or time is None:
            return (esn, time, None, None, None, "no_time" if own else "unregistered")
        fits = [r for r in own if r[3] is None or r[3] <= time]
        if not fits:
            return (esn, time, None, None, None, "too_early")
        latest = max((r[3] or datetime.min) for r in fits)
        best = min((r for r in fits if (r[3] or datetime.min) == latest), key=lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or ""))
        return (esn, time, best[1], best[2], best[3], "valid")

    found = validity.registration_at_event(spark.createDataFrame(events, "esn string, event_time timestamp_ntz"),
                                           spark.createDataFrame(registry, "ENGINE_SERIAL_NUM string, TSP string, VIN string, create_time timestamp_ntz"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((expected(*e) for e in events), key=repr)


def test_periods_from_snapshots(spark):
    """Names that change, vanish and come back; the latest snapshot again, and a corrected one."""
    periods = spark.createDataFrame([], "k string, valid_from date, valid_to date, v string")
    snapshots = {"2020-01-01": [("a", "x"), ("b", None)], "2020-02-01": [("a", "y"), ("b", None)], "2020-03-01": [("a", "x"), ("c", "z")]}
    apply = lambda p, rows, day: validity.apply_snapshot(p, spark.createDataFrame(rows, "k string, v string"), day, "k", ["v"])
    for day, rows in snapshots.items():
        periods = apply(periods, rows, day)
    jan, feb, mar = (date(2020, m, 1) for m in (1, 2, 3))
    expected = {("a", jan, feb, "x"), ("a", feb, mar, "y"), ("a", mar, None, "x"), ("b", jan, mar, None), ("c", mar, None, "z")}
    listed = lambda p: sorted(map(tuple, p.collect()), key=repr)
    assert listed(periods) == sorted(expected, key=repr)
    assert listed(apply(periods, snapshots["2020-03-01"], "2020-03-01")) == listed(periods)
    assert listed(apply(periods, [("a", "y"), ("b", None)], "2020-03-01")) == sorted([("a", jan, feb, "x"), ("a", feb, None, "y"), ("b", jan, None, None)], key=repr)


def test_folders_are_loaded_replaced_and_kept_apart(spark, odd, tmp_path):
    delivered, history = f"{tmp_path}/in", f"{tmp_path}/history"
    raw = spark.read.parquet(f"{odd}/heartbeat_raw.parquet")
    folders = [("G7", DAY), ("TBX", DAY), ("G7", "20200826")]
    for folder in folders:
        deliver(spark, raw, delivered, *folder)
    chosen = lambda *which: raw.where(F.concat("folder_provider", "folder_day").isin(["".join(w) for w in which]))
    dated = lambda rows: spark_rows(rows.withColumn("report_date", F.date_format(F.col("h6") + F.expr("INTERVAL 8 HOURS"), "yyyyMMdd")))

    H.load_folders(spark, delivered, history, folders[1:])
    assert spark_rows(H.load_folders(spark, delivered, history, folders[:1])) == dated(chosen(*folders))
    assert spark_rows(H.load_folders(spark, delivered, history)) == dated(chosen(*folders))
    assert any(name.startswith("report_date=202008") for name in os.listdir(f"{history}/rows"))

    # A corrected folder lacks some days it had before, and a column.
    corrected = chosen(folders[0]).where(F.col("h6") > datetime(2020, 8, 24, 16)).drop("h72")
    deliver(spark, corrected, delivered, *folders[0])
    want = dated(chosen(*folders[1:]).unionAll(corrected.withColumn("h72", F.lit(None).cast("map<string,string>")).select(raw.columns)))
    assert spark_rows(H.load_folders(spark, delivered, history, folders[:1])) == want

    # Made up for this test: a folder whose file is damaged.
    os.makedirs(f"{delivered}/G7/20200827")
    with open(f"{delivered}/G7/20200827/part-0.orc", "w") as broken:
        broken.write("not a heartbeat file")
    with pytest.raises(Exception):
        H.load_folders(spark, delivered, history)
    assert spark_rows(H.read_history(spark, history)) == want


def test_labels_from_folders_equal_labels_from_the_table(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/heartbeat_raw.parquet")
    for provider in P.PROVIDERS:
        deliver(spark, raw, str(tmp_path), provider, DAY)
    assert spark_rows(P.label_delivered_day(spark, sf001, str(tmp_path))) == spark_rows(P.run_daily_labels(spark, sf001, as_of="2020-08-26"))


def test_only_heartbeats_of_other_days_are_moved(spark):
    """Heartbeats of their folder's own day stay in the task that read them; none is lost."""
    dates = ["20200825", "20200825", "20200825", "20200824", None]
    rows = spark.range(0, 500, 1, 5).select("id", F.lit("20200825").alias("folder_day"), F.element_at(F.array(*map(F.lit, dates)), (F.col("id") % 5 + 1).cast("int")).alias("report_date"))
    placed = H.gather_other_days(rows.withColumn("read_by", F.spark_partition_id())).withColumn("written_by", F.spark_partition_id()).collect()
    assert sorted(r.id for r in placed) == list(range(500))
    assert all(r.read_by == r.written_by for r in placed if r.report_date == r.folder_day)
    assert len({r.written_by for r in placed if r.report_date == "20200824"}) == 1
