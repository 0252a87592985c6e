"""Benchmark decontamination: size-partitioned MinHash containment search.

A short test item inside a long document has a tiny Jaccard similarity to the whole document, so
MinHash would miss it.  Items are therefore partitioned by size, and for each partition documents
are cut into overlapping windows just large enough that any item of that size lies wholly in one.
An item and the window that holds it are similar enough for MinHash to find them: with
``HASHES`` hashes, one agreement suffices, and an item of containment 0.8 is missed about once in
a million cases.  Candidates are verified by exact containment of the item's shingles.

Only windows with at least one shingle of some test item are hashed.  A bit table of fixed size
tells them apart; its false positives cost time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm.shingles import shingles, word_hashes

#: Least share of an item's distinct shingles that a contaminated document holds, in percent.
CONTAINED = 80
HASHES = 64
#: Size of the bit table over all test shingles: 2 MB whatever the size of the benchmark.
TABLE_BITS = 24

_SLOTS = np.random.default_rng(77).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _lower(texts: pa.Array) -> list[str]:
    """Lower case in all scripts: a copied passage may have been set in capitals."""
    return [(t.as_py() or "").lower() for t in texts]


def _minhash(values: np.ndarray) -> np.ndarray:
    return (values[None, :] * _SLOTS[:, None]).min(axis=1)


def _part(n: int) -> int:
    """The size partition of an item: part p holds sizes from 2^p to 2^(p+1) - 1."""
    return n.bit_length() - 1


def _item_rows(items: DataFrame, text: str, key: str) -> DataFrame:
    """(item, size, part, slot, value): with slot -1 each distinct shingle, else the MinHash of each slot."""
    kind = items.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(word_hashes(_lower(batch.column(1)))):
                own = np.unique(shingles(words))
                if len(own):
                    slots = np.concatenate([np.full(len(own), -1), np.arange(HASHES)])
                    n = len(slots)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([i] * n)), pa.array([len(own)] * n, pa.int64()), pa.array([_part(len(own))] * n, pa.int32()),
                         pa.array(slots, pa.int32()), pa.array(np.concatenate([own, _minhash(own)]).view(np.int64))],
                        ["item", "size", "part", "slot", "value"])

    return (items.select(F.col(key).alias("item"), F.col(text).alias("text"))
            .mapInArrow(run, f"item {kind}, size long, part int, slot int, value long"))


def _bit_table(shingle_rows: DataFrame) -> np.ndarray:
    """Which of the 2^``TABLE_BITS`` places some test shingle falls on; at most one row per byte is collected."""
    place = F.shiftrightunsigned("value", 64 - TABLE_BITS)
    rows = shingle_rows.groupBy((place / 8).cast("long").alias("byte")).agg(F.expr(f"bit_or(shiftleft(1, cast(shiftrightunsigned(value, {64 - TABLE_BITS}) % 8 as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return np.unpackbits(table, bitorder="little").astype(bool)


def _document_rows(docs: DataFrame, text: str, key: str, table, parts: list[int]) -> DataFrame:
    """(id, part, slot, value) of every window that may hold an item; slot -1 as in ``_item_rows``."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = table.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for i, words in enumerate(word_hashes(_lower(batch.column(1).slice(start, 256))), start):
                    own = shingles(words)
                    at = np.flatnonzero(hit[own >> np.uint64(64 - TABLE_BITS)])
                    if not len(at):
                        continue
                    rows = [(0, np.full(len(found := np.unique(own[at])), -1), found)]
                    for part in parts:
                        stride = 2 << part  # windows of two strides
                        near = np.unique(at // stride)
                        for w in np.unique(np.concatenate([near, near[near > 0] - 1])):
                            rows.append((part, np.arange(HASHES), _minhash(own[w * stride:(w + 2) * stride])))
                    sizes = [len(r[1]) for r in rows]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.full(sum(sizes), i))), pa.array(np.repeat([r[0] for r in rows], sizes), pa.int32()),
                         pa.array(np.concatenate([r[1] for r in rows]), pa.int32()), pa.array(np.concatenate([r[2] for r in rows]).view(np.int64))],
                        ["id", "part", "slot", "value"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, part int, slot int, value long"))


def find_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, work_dir: str, text: str = "text",
                      key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """One row per document and test item that it holds: ``key``, ``item_key``, ``item_shingles``,
    ``shared_shingles``, ``containment``.

    A document holds an item when it has 80 % or more of the item's distinct five-word shingles
    (words as in ``shingles``) and a passage of it resembles the item.  An item of fewer than five
    words is one shingle and found only in documents of the same words.  NULL and empty texts
    hold nothing and are found nowhere; rows that repeat a key count as one document or item.
    """
    _item_rows(items, item_text, item_key).write.parquet(f"{work_dir}/items")
    found = spark.read.parquet(f"{work_dir}/items")
    parts = sorted(r["part"] for r in found.select("part").distinct().collect())
    table = spark.sparkContext.broadcast(_bit_table(found.filter("slot = -1").select("value")))
    _document_rows(docs, text, key, table, parts).write.parquet(f"{work_dir}/windows")
    windows = spark.read.parquet(f"{work_dir}/windows")
    # MinHash finds the candidates; shingles are counted for these pairs alone.
    (windows.filter("slot >= 0").join(found.filter("slot >= 0"), ["part", "slot", "value"]).select("id", "item").distinct()
     .write.parquet(f"{work_dir}/candidates"))
    return (spark.read.parquet(f"{work_dir}/candidates")
            .join(found.filter("slot = -1").select("item", "size", "value").distinct(), "item")
            .join(windows.filter("slot = -1").select("id", "value").distinct(), ["id", "value"])
            .groupBy("id", "item", "size").agg(F.count("*").alias("shared")).filter(f"100 * shared >= {CONTAINED} * size")
            .select(F.col("id").alias(key), F.col("item").alias(item_key), F.col("size").alias("item_shingles"),
                    F.col("shared").alias("shared_shingles"), (F.col("shared") / F.col("size")).alias("containment")))
