"""Ranked lexical search through hashed max-sketches.

Each document keeps a small array of counts: every term falls on two places of it, and a place holds
the highest count among its terms.  The lower of a term's two places is thus never below its
count, and the score built from such counts never below the document's true score.

A batch of queries looks up its terms in all sketches and gets these upper bounds.  The
documents with the highest bounds are scored exactly from their texts first.  The score that a query's last
listed document reaches there is the threshold: only documents whose bound reaches it can still enter the
list, and they are scored exactly too.  Texts of all other documents are not read again, and the result is exact.

A score adds up, over the terms of the query, the term's weight times its saturated count:
rare terms weigh more, repeats count less and less, and long documents are toned down.  All of it is whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlabel.llm.shingles import mix, word_hashes
from fleetlabel.session import discard_run_dir

#: Places of a sketch per distinct term, at least.
PLACES_PER_TERM = 16
#: Documents scored exactly before the threshold is set, per query and listed document.
FIRST_LOOK = 4
#: Candidates are found in ``docs`` by a broadcast up to this many, by a shuffled join above.
BROADCAST_ROWS = 1_000_000
#: Terms that one batch of queries may hold, repeats included.
BATCH_TERMS = 1_000_000
#: Numbers held at once while bounds are computed.
_STEP = 1 << 21
#: Highest count a sketch tells apart; a larger one is taken for unlimited.
_MANY = 255
#: What an unlimited count scores.
_LIMIT = 1_000_000

#: Every ASCII character but letters and digits becomes a blank; A-Z become lower case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def term_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Hashes of each text's terms: runs of ASCII letters, digits and all characters beyond ASCII."""
    return word_hashes([t and t.encode().translate(_TERM_BYTES).decode() for t in texts])


@dataclass(frozen=True)
class Batch:
    """Queries as arrays: the terms of query ``i`` are ``term[start[i]:start[i + 1]]``, places in ``terms``."""

    terms: np.ndarray
    term: np.ndarray
    start: np.ndarray
    weight: np.ndarray  #: weight of each of ``terms``

    def scores(self, saturated: np.ndarray, queries: np.ndarray | None = None) -> np.ndarray:
        """Scores (rows x queries) from saturated counts (rows x terms)."""
        weighted = saturated * self.weight
        if queries is None:
            return np.add.reduceat(weighted[:, self.term], self.start[:-1], axis=1)
        return np.array([[row[self.term[self.start[q]:self.start[q + 1]]].sum() for q in queries] for row in weighted])


def _batch(texts: list[str]) -> Batch:
    """Every text must have a term."""
    found = list(term_hashes(texts))
    terms, term = np.unique(np.concatenate(found), return_inverse=True)
    return Batch(terms, term, np.cumsum([0, *map(len, found)]), np.zeros(len(terms), np.int64))


def _sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sketch of a document with these distinct terms; its size is a power of two."""
    size = 1 << max(5, (PLACES_PER_TERM * len(terms) - 1).bit_length())
    sketch = np.zeros(size, np.uint8)
    order = np.argsort(counts, kind="stable")  # of terms on one place, the last and highest stays
    codes = np.minimum(counts[order], _MANY)
    for places in _places(terms[order], size):
        sketch[places] = np.maximum(sketch[places], codes)
    return sketch


def _places(terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(size - 1)
    return (terms & mask).astype(np.int64), (mix(terms) & mask).astype(np.int64)


def _saturated(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What each count scores, by document (rows)."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * damping[:, None], 1)


def _damping(n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    return 25 + 75 * n_terms.astype(np.int64) * documents // all_terms


def _sketches(docs: DataFrame, text: str, key: str, terms) -> DataFrame:
    """(id, n_terms, sketch) of each document with a term, and (term, holders) with the documents of a task that hold a query term."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n_terms long, sketch binary, term int, holders long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = terms.value
        holders = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for i, found in enumerate(term_hashes(batch.column(1).slice(start, 256).to_pylist()), start):
                    if len(found):
                        own, counts = np.unique(found, return_counts=True)
                        at = np.searchsorted(wanted, own)
                        at[wanted[np.minimum(at, len(wanted) - 1)] != own] = len(wanted)
                        holders[at] += 1
                        rows.append((i, len(found), _sketch(own, counts).tobytes()))
                if rows:
                    at, n, sketches = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(n, pa.int64()), pa.array(sketches, pa.binary()),
                                                      pa.nulls(len(at), pa.int32()), pa.nulls(len(at), pa.int64())], ["id", "n_terms", "sketch", "term", "holders"])
        held = np.flatnonzero(holders[:-1])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(held), docs_type), pa.nulls(len(held), pa.int64()), pa.nulls(len(held), pa.binary()),
                                          pa.array(held.astype(np.int32)), pa.array(holders[held])], ["id", "n_terms", "sketch", "term", "holders"])

    from pyspark.sql.pandas.types import to_arrow_type
    docs_type = to_arrow_type(docs.schema[key].dataType)
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def _bounds(batch: Batch, sketches: list[bytes], damping: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places of documents, their bounds for every query), in steps of documents with sketches of one size."""
    sizes = np.fromiter(map(len, sketches), np.int64, len(sketches))
    rows = max(1, _STEP // max(len(batch.term), 1))
    for size in np.unique(sizes):
        first, second = _places(batch.terms, int(size))
        of_size = np.flatnonzero(sizes == size)
        for start in range(0, len(of_size), rows):
            at = of_size[start:start + rows]
            table = np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(len(at), size)
            counts = np.minimum(table[:, first], table[:, second])
            saturated = np.where(counts == _MANY, _LIMIT, _saturated(counts, damping[at]))
            yield at, batch.scores(saturated)


def _candidates(sketches: DataFrame, batch, documents: int, all_terms: int, least: int | None, threshold: np.ndarray | None) -> DataFrame:
    """(id, query, bound): per task the ``least`` highest bounds of each query, or all that reach the query's ``threshold``."""
    kind = sketches.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = batch.value
        floor = np.ones(len(queries.start) - 1, np.int64) if threshold is None else np.maximum(threshold, 1)
        kept: list[pa.RecordBatch] = []
        waiting = 0

        def best() -> pa.RecordBatch:
            """The highest bounds so far; what falls below them later is not even gathered."""
            table = pa.Table.from_batches(kept).combine_chunks()
            query, bound = table["query"].to_numpy(), table["bound"].to_numpy()
            order = np.lexsort([-bound, query])
            first = np.flatnonzero(np.diff(query[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
            last = order[place == least - 1]
            floor[query[last]] = bound[last] + 1
            return table.take(pa.array(order[place < least])).to_batches()[0]

        for rows in batches:
            damping = _damping(rows.column("n_terms").to_numpy(), documents, all_terms)
            for at, bounds in _bounds(queries, rows.column("sketch").to_pylist(), damping):
                doc, query = np.nonzero(bounds >= floor)
                if not len(doc):
                    continue
                found = pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(at[doc])), pa.array(query), pa.array(bounds[doc, query])], ["id", "query", "bound"])
                if least is None:
                    yield found
                    continue
                kept.append(found)
                waiting += len(doc)
                if waiting > 2 * least * len(floor) + 10_000:
                    kept = [best()]
                    waiting = 0
        if kept:
            yield best()

    return sketches.select("id", "n_terms", "sketch").mapInArrow(run, f"id {kind}, query long, bound long")


def _scored(docs: DataFrame, candidates: DataFrame, text: str, key: str, batch, documents: int, all_terms: int) -> DataFrame:
    """(id, query, score) of candidates with a score above 0, from the whole texts."""
    kind = docs.schema[key].dataType.simpleString()
    wanted = candidates.groupBy(F.col("id").alias("wanted")).agg(F.collect_set("query").alias("queries"))
    if candidates.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = batch.value
        for rows in batches:
            for start in range(0, rows.num_rows, 256):
                part = rows.slice(start, 256)
                found = []
                for i, (terms, asked) in enumerate(zip(term_hashes(part.column("text").to_pylist()), part.column("queries"))):
                    if not len(terms):
                        continue
                    own, n = np.unique(terms, return_counts=True)
                    at = np.minimum(np.searchsorted(own, queries.terms), len(own) - 1)
                    counts = np.where(own[at] == queries.terms, n[at], 0)
                    asked = np.array(asked.as_py())
                    scores = queries.scores(_saturated(counts[None, :], _damping(np.array([len(terms)]), documents, all_terms)), asked)[0]
                    found += [(i, q, s) for q, s in zip(asked, scores) if s > 0]
                if found:
                    at, query, score = zip(*found)
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(at)), pa.array(query, pa.int64()), pa.array(score, pa.int64())], ["id", "query", "score"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("wanted")))
            .select("id", "text", "queries").mapInArrow(run, f"id {kind}, query long, score long"))


def _ranked(rows: DataFrame, by: str, top: int) -> DataFrame:
    """The ``top`` rows of each query, highest ``by`` first, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), F.col("id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_batch(spark: SparkSession, docs: DataFrame, texts: list[str], work_dir: str, text: str, key: str, top: int) -> DataFrame:
    """(query, rank, id, score) for queries numbered by their place in ``texts``."""
    save = lambda df, name: (df.write.parquet(f"{work_dir}/{name}"), spark.read.parquet(f"{work_dir}/{name}"))[1]
    send = spark.sparkContext.broadcast
    queries = _batch(texts)
    indexed = save(_sketches(docs, text, key, send(queries.terms)), "sketches")
    sketches = indexed.filter("sketch IS NOT NULL")
    documents, all_terms = sketches.agg(F.count("*"), F.sum("n_terms")).first()
    for r in indexed.filter("term IS NOT NULL").groupBy("term").agg(F.sum("holders").alias("n")).collect():
        queries.weight[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["n"] + 1)))
    # A term that no document holds keeps weight 0, so that it raises no bound.
    sent = send(queries)
    look = lambda **how: _candidates(sketches, sent, documents, all_terms, **how)
    score = lambda found: _scored(docs, found, text, key, sent, documents, all_terms)

    first = save(_ranked(look(least=FIRST_LOOK * top, threshold=None), "bound", FIRST_LOOK * top), "first")
    threshold = np.zeros(len(texts), np.int64)
    for r in _ranked(score(first), "score", top).filter(F.col("rank") == top).select("query", "score").collect():
        threshold[r["query"]] = r["score"]
    reach = save(look(least=None, threshold=threshold), "reach")
    ranked = save(_ranked(score(reach), "score", top), "ranked")
    discard_run_dir(spark, f"{work_dir}/sketches")
    return ranked.select("query", "rank", "id", "score")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, work_dir: str, text: str = "text", key: str = "doc_id",
           item_text: str = "text", item_key: str = "item_id", top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_key``, ``rank`` (from 1), ``key``, ``score``.

    Equal scores are ordered by ``key``, NULL last.  Only documents with a score above 0 are listed, so items
    without a term (NULL, empty, punctuation only) or without a common term have no row.  Rows that repeat a
    key are documents of their own; items that repeat key and text count once.  Other columns are not read.

    Terms are compared by 64-bit hashes.  Items are searched in batches of ``BATCH_TERMS`` terms.
    """
    batches: list[list] = [[]]
    size = 0
    has_term = F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    for row in items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct().filter(has_term).toLocalIterator():
        size += len(row["text"]) // 2 + 1  # no text has more terms
        if size > BATCH_TERMS and batches[-1]:
            batches.append([])
            size = len(row["text"]) // 2 + 1
        batches[-1].append(row)
    item_kind, kind = (t.schema[k].dataType.simpleString() for t, k in ((items, item_key), (docs, key)))
    result = spark.createDataFrame([], f"item {item_kind}, rank int, id {kind}, score long")
    for i, batch in enumerate(batches):
        if batch and not docs.isEmpty():
            found = _search_batch(spark, docs, [r["text"] for r in batch], f"{work_dir}/{i}", text, key, top)
            names = spark.createDataFrame([(n, r["item"]) for n, r in enumerate(batch)], f"query long, item {item_kind}")
            result = result.unionByName(found.join(F.broadcast(names), "query").select("item", "rank", "id", "score"))
    return result.withColumnsRenamed({"item": item_key, "id": key})
