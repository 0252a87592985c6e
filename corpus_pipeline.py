"""Corpus pipeline: from raw documents to token ids for training.

``STAGES`` run in order.  Each takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm import bpe_codec, contamination, exact_dedup, jaccard_join, language_id
from fleetlabel.llm.corpus_jobs import byte_vocabulary
from fleetlabel.session import bound_python_batches, discard_run_dir, new_run_dir
from fleetlabel.sources.tables import read_table


#: Lists of documents to drop are broadcast up to this many; above, the documents are shuffled to meet them.
BROADCAST_ROWS = 1_000_000


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``dropped``, which is worked out in ``work_dir``; only the list is kept of that folder."""
    listed = new_run_dir(spark, "dropped_documents")
    dropped.select("doc_id").distinct().write.parquet(listed)
    discard_run_dir(spark, work_dir)
    ids = spark.read.parquet(listed)
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any text in a language: NULL, empty, or without a letter.

    Where no document is labelled there is no model to ask, and every text with a letter stays."""
    bound_python_batches(spark)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(model)
    return docs.select("*", found.alias("_language")).filter(F.col("_language.lang_pred") != language_id.UNDETERMINED).drop("_language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_dedup.drop_exact_copies(spark, docs, new_run_dir(spark, "exact_dedup"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    work = new_run_dir(spark, "near_duplicates")
    return _without(spark, docs, jaccard_join.near_duplicates(spark, docs, work).filter("doc_id != component_id"), work)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    work = new_run_dir(spark, "contamination")
    return _without(spark, docs, contamination.find_contaminated(spark, docs, read_table(spark, root, "benchmark"), work), work)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document: ``doc_id``, ``token_ids``."""
    bound_python_batches(spark)
    return bpe_codec.encode_texts(docs, byte_vocabulary())


STAGES = [
    ("language", keep_known_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    work = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
