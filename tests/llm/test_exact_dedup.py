"""Exact copies against a plain grouping; the compressed exchange against its input."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from fleetlabel.llm import exact_dedup
from fleetlabel.llm.exact_dedup import drop_exact_copies, find_exact_copies
from fleetlabel.llm.fingerprints import decode_sorted, encode_sorted
from fleetlabel.session import new_run_dir


def test_rice_code_round_trip():
    rng = np.random.default_rng(4)
    for n, top in ((0, 9), (1, 1), (1, 2**48), (3, 4), (5000, 2**20), (5000, 2**48), (70_000, 2**17)):
        values = np.unique(rng.integers(0, top, n, np.uint64))
        assert (decode_sorted(encode_sorted(values)) == values).all()


def _docs(spark):
    rng = random.Random(8)
    texts = [None, "", "a", "A", "a ", "é", "é", "x" * 300_000, "x" * 300_000, *(f"t{rng.randrange(300)}" for _ in range(500)), *["hot"] * 400]
    rows = [(i, t, "s", 0) for i, t in enumerate(texts)]
    rows += [(3000, "again", "s", 0), (3000, "again", "s", 0), (2999, "again", "s", 0), (None, "again", "s", 0), (None, "alone", "s", 0)]
    # Columns that clash with the operator's own names.
    return rows, spark.createDataFrame(rows, "doc_id long, text string, keep_id string, row int").repartition(12)


def test_decisions(spark):
    rows, docs = _docs(spark)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = [tuple(r) for r in find_exact_copies(spark, docs, new_run_dir(spark, "test")).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_dropping_keeps_one_row_per_text(spark):
    rows, docs = _docs(spark)
    kept = drop_exact_copies(spark, docs, new_run_dir(spark, "test"))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert len(found) == len({t or "" for _, t, *_ in rows})
    assert {r.text or "": r.doc_id for r in found}["again"] == 3000


def test_whole_rows_are_not_moved_to_drop_copies(spark, monkeypatch):
    """The digests of repeated texts come to the rows, however low Spark's own limit for that is."""
    _, docs = _docs(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda: drop_exact_copies(spark, docs, new_run_dir(spark, "test"))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan()
        kept = sorted(map(str, drop_exact_copies(spark, docs, new_run_dir(spark, "test")).select("text").collect()))
        monkeypatch.setattr(exact_dedup, "BROADCAST_ROWS", 0)
        assert "SortMergeJoin" in plan()
        assert kept == sorted(map(str, drop_exact_copies(spark, docs, new_run_dir(spark, "test")).select("text").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_table(spark):
    _, docs = _docs(spark)
    assert find_exact_copies(spark, docs.limit(0), new_run_dir(spark, "test")).count() == 0
    assert drop_exact_copies(spark, docs.limit(0), new_run_dir(spark, "test")).count() == 0
