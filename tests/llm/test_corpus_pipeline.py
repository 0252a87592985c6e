"""The corpus pipeline keeps every document that has text in a language."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlabel.session import BATCH_BYTES, bound_python_batches


@pytest.mark.parametrize("lang", [None, "aa"])
def test_labels_do_not_decide_what_stays(spark, lang):
    rows = [(1, "kato rimu", None), (2, "漢字", None), (3, None, lang), (4, "", None), (5, "12 + 3 = ...", lang), (6, "kato\nneri", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_long_texts_reach_python_workers_in_small_batches(spark):
    """40 MB of made-up text in one partition; Spark alone would send all of it as one batch."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    docs = spark.range(0, 4_000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("kato rimu "), 1_000).alias("text"), F.lit("aa").alias("lang"))
    corpus_pipeline.keep_known_language(spark, docs, "")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches)
    found = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 40_000_000 and max(found) <= 1.1 * BATCH_BYTES
    spark.conf.set(limit, 1_000_000)
    bound_python_batches(spark)
    assert spark.conf.get(limit).startswith("1000000")  # the user's own limit is kept
    spark.conf.unset(limit)


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents: a copy, a near copy, a benchmark passage and a text without letters go; the others stay."""
    rng = random.Random(14)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))
    docs = {i: text(80) for i in range(30)}
    item = text(20)
    docs |= {40: docs[3], 41: docs[4] + " end", 42: f"{text(50)} {item} {text(50)}", 43: "12 ...", 44: None}
    rows = [(i, t, "en" if i % 2 else None, "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of exact copies the largest id stays, of near copies the smallest.
    assert sorted(r.doc_id for r in found) == sorted(set(range(30)) - {3} | {40})
    assert all(len(r.token_ids) for r in found)
