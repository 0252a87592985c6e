"""Exact de-duplication through a Golomb-coded fingerprint exchange.

Partitions exchange short fingerprints of their texts (see ``fingerprints``) and learn which of
their rows may have a copy elsewhere.  Only those suspects are then compared byte by byte, by
grouping on the text itself; copies that lie in one task meet there first, so a text that fills
a third of the table moves as one row per task.  All other rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm.fingerprints import fingerprint_bits, frequent_fingerprints

#: Suspect fingerprints and repeated texts' digests are broadcast up to this many; above, a shuffled join takes over.
BROADCAST_ROWS = 1_000_000


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _copied_texts(spark: SparkSession, docs: DataFrame, work_dir: str, text: str, key: str) -> DataFrame:
    """One row per text that occurs more than once: ``text_sha256``, ``keep_id``, ``group_size``."""
    rows = docs.count()
    bits = fingerprint_bits(rows, spare=12)
    fingerprint = F.shiftrightunsigned(F.xxhash64(_text(text)), 64 - bits)

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)

    suspects = frequent_fingerprints(spark, docs.select(fingerprint.alias("fingerprint")), read, bits, rows, 2, work_dir)
    suspects.write.parquet(f"{work_dir}/suspects")
    suspects = spark.read.parquet(f"{work_dir}/suspects")
    if suspects.count() <= BROADCAST_ROWS:
        suspects = F.broadcast(suspects)
    copied = (docs.select(F.col(key).alias("id"), _text(text).alias("text"), fingerprint.alias("fingerprint"))
              .join(suspects, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    copied.write.parquet(f"{work_dir}/copied")
    return spark.read.parquet(f"{work_dir}/copied")


def find_exact_copies(spark: SparkSession, docs: DataFrame, work_dir: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; NULL counts as empty.  Of equal texts the row with the
    largest ``key`` stays (a NULL key never beats another).  Rows that repeat both key and text
    are all marked alike; ``drop_exact_copies`` keeps one of them.  Other columns are not read.
    """
    copied = _copied_texts(spark, docs, work_dir, text, key)
    return (docs.select(F.col(key).alias("id"), F.sha2(_text(text).cast("binary"), 256).alias("text_sha256"))
            .join(copied, "text_sha256", "left")
            .select(F.col("id").alias(key), F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, work_dir: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept; see ``find_exact_copies``."""
    copied = _copied_texts(spark, docs, work_dir, text, key)
    if copied.count() <= BROADCAST_ROWS:  # whole rows are not moved to meet a short list
        copied = F.broadcast(copied)
    rows = (docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.sha2(_text(text).cast("binary"), 256).alias("text_sha256"))
            .join(copied, "text_sha256", "left"))
    stays = rows.filter(F.col("id").eqNullSafe(F.col("keep_id")) & F.col("group_size").isNotNull())
    # Rows that repeat key and text are left over here: one of them is enough.
    return (rows.filter("group_size IS NULL").select("row.*")
            .unionByName(stays.groupBy("text_sha256").agg(F.first("row").alias("row")).select("row.*")))
