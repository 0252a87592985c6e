"""Near-duplicate join: exact Jaccard similarity of word shingles through token-combination prefixes.

Two sets of sizes n and m with Jaccard similarity of 0.8 or more share so much that a short
prefix of each, under one global order of shingles, must already show it.

* Shingles fall into two classes by the number of documents that hold them.  Rare ones come
  first in the order, frequent ones last, by hash within a class.
* A set is indexed by the rare shingles of its prefix.  When those do not suffice, the prefix is
  extended into the frequent ones, and these are indexed by pairs: frequent shingles are dealt
  into groups, and two documents meet on two common shingles of one group.
* The prefix is long enough when, counting every rare shingle and all but one of each group, it
  holds one more shingle than the set may lack.  Similar sets then share a rare shingle or a pair.

Counting is done with the compressed exchange of ``fingerprints``, and so is finding the index
entries that more than one document has.  Documents with equal sets are one node from the start.

Crowded index entries come first.  The node closest to all others of an entry heads a family, and every
node is compared with its head once.  Two members of a family are similar only if their differences from the
head agree in large part, so members are matched by the rarest of these differences, not by what the whole
family has in common.  Families of thousands of near copies thus never become all their pairs.

Then candidates from different families and different components are counted.  Since a prefix lists the
lowest hashes of its set, the number of entries that two nodes share tells most accidental
candidates from similar sets; the rest is verified on the full sets.  No link is lost that could
join two components.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlabel.llm.fingerprints import fingerprint_bits, frequent_fingerprints
from fleetlabel.llm.shingles import mix, shingle_sets
from fleetlabel.operators.components import component_labels
from fleetlabel.session import discard_run_dir

#: Similarity threshold in percent.
SIMILAR = 80
#: A shingle in more documents than this is frequent.
FREQUENT_ABOVE = 50
#: The list of frequent shingles never exceeds this: the class border rises with the corpus.
MOST_FREQUENT = 1 << 22
#: Families are formed in rounds while at least one in this many nodes still finds one.
WORTHWHILE = 10
#: Least similarity to the head of a family, in percent.
RELATED = 50
#: An index entry with more nodes is crowded.
CROWDED_ABOVE = 24
#: Documents to verify are found by a broadcast of their keys up to this many, by a shuffle above.
BROADCAST_ROWS = 1_000_000


def _slices(batch: pa.RecordBatch, column: int, rows: int = 256) -> Iterator[tuple[int, list]]:
    for start in range(0, batch.num_rows, rows):
        yield start, batch.column(column).slice(start, rows).to_pylist()


def _set_key(hashes: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), np.int64).tolist())


def _allowed_to_lack(n: int) -> int:
    """Most shingles of a set of size ``n`` that a similar set can be without."""
    return n - -(-SIMILAR * n // 100)


def signatures(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index entries of a set.  ``frequent`` marks the frequent ones of its ascending hashes."""
    n = len(hashes)
    rare, common = hashes[~frequent], hashes[frequent]
    need = _allowed_to_lack(n) + 1
    if n < 2:  # a similar set would be equal
        return np.empty(0, np.uint64)
    if len(rare) >= need:
        return rare[:need]
    found = [rare]
    # Similar sets may fall into neighbouring size bands; both are then indexed in both.
    for band in {size.bit_length() for size in (max(2, -(-SIMILAR * n // 100)), n, 100 * n // SIMILAR)}:
        groups = max(1, 2 ** (band - 1) // 16)
        group = (mix(common) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        first = np.append(True, np.diff(group[order]) > 0) if len(order) else np.empty(0, bool)
        counted = np.ones(len(common), bool)
        counted[order[first]] = False  # the first of each group does not count
        reach = np.flatnonzero(np.cumsum(counted) >= need - len(rare))
        size = reach[0] + 1 if len(reach) else len(common)
        chosen, group = common[:size], group[:size]
        order = np.argsort(group, kind="stable")
        for part in np.split(chosen[order], np.flatnonzero(np.diff(group[order])) + 1):
            i, j = np.triu_indices(len(part), 1)
            found.append(mix(part[i] * np.uint64(3) + mix(part[j] + np.uint64(band))))
    return np.unique(np.concatenate(found))


def _nodes(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(id, n_shingles, key1, key2): equal sets have equal keys."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch, 1):
                sets = list(shingle_sets(texts))
                keys = [_set_key(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64())],
                    ["id", "n_shingles", "key1", "key2"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, n_shingles long, key1 long, key2 long"))


def _frequent_shingles(spark: SparkSession, docs: DataFrame, text: str, total: int, above: int, work_dir: str) -> tuple[np.ndarray, int]:
    """Fingerprints of the frequent shingles, at most ``MOST_FREQUENT``, and their width in bits."""
    bits = fingerprint_bits(total, spare=3)

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        seen = set()
        for _, texts in _slices(batch, 0):
            for hashes in shingle_sets(texts):
                if (own := _set_key(hashes)[0]) not in seen:  # a copy is no further document
                    seen.add(own)
                    yield hashes >> np.uint64(64 - bits)

    least = max(above, total // MOST_FREQUENT) + 1
    found = frequent_fingerprints(spark, docs.select(F.col(text).alias("text")), read, bits, total, least, work_dir)
    return np.sort(found.toPandas()["fingerprint"].to_numpy(np.uint64)), bits


def _postings(docs: DataFrame, text: str, frequent, bits: int) -> DataFrame:
    """(signature, node, n, pure): every set under each of its signatures.

    ``pure``: the signatures are exactly the first rare shingles that the prefix needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = frequent.value, set()
        for batch in batches:
            for _, texts in _slices(batch, 0):
                rows = []
                for hashes in shingle_sets(texts):
                    node = _set_key(hashes)[0]
                    if node in seen:
                        continue
                    seen.add(node)
                    if len(table):
                        short = hashes >> np.uint64(64 - bits)
                        marks = table[np.minimum(np.searchsorted(table, short), len(table) - 1)] == short
                    else:
                        marks = np.zeros(len(hashes), bool)
                    pure = len(hashes) - np.count_nonzero(marks) > _allowed_to_lack(len(hashes))
                    rows.append((signatures(hashes, marks), node, len(hashes), pure))
                sizes = [len(r[0]) for r in rows]
                if sum(sizes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                         *(pa.array(np.repeat([r[i] for r in rows], sizes)) for i in (1, 2, 3))],
                        ["signature", "node", "n", "pure"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "signature long, node long, n long, pure boolean")


def _sets(docs: DataFrame, text: str) -> DataFrame:
    """(node, hashes) of each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch, 0):
                sets = list(shingle_sets(texts))
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s)[0] for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "hashes"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "node long, hashes binary")


def _compared(pairs: DataFrame, sets: DataFrame, keep_below: int) -> DataFrame:
    """(a, b, n, similar, difference) for the pairs (a, b) of sets with a similarity of at least ``keep_below`` percent.

    ``n`` is the size of ``a``; ``difference`` holds what only one of the two sets has, unless only similar pairs are asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, rows = [], []
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                twice = both[1:] == both[:-1]
                shared = int(np.count_nonzero(twice))
                if 100 * shared >= keep_below * (len(both) - shared):
                    once = ~(np.append(twice, False) | np.append(False, twice)) if keep_below < SIMILAR else np.zeros(len(both), bool)
                    keep.append(i)
                    rows.append((len(x), 100 * shared >= SIMILAR * (len(both) - shared), both[once].view(np.int64)))
            if keep:
                n, similar, difference = zip(*rows)
                yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).take(pa.array(keep)).columns, pa.array(n, pa.int64()), pa.array(similar),
                                                  pa.array(difference, pa.list_(pa.int64()))], ["a", "b", "n", "similar", "difference"])

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a long, b long, n long, similar boolean, difference array<long>"))


def _shared_postings(spark: SparkSession, postings: DataFrame, work_dir: str) -> DataFrame:
    """The distinct postings whose signature occurs more than once."""
    total = postings.count()
    bits = fingerprint_bits(total, spare=6)

    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)

    shared = frequent_fingerprints(spark, postings.select("signature"), read, bits, total, 2, work_dir)
    return (postings.withColumn("fingerprint", F.shiftrightunsigned("signature", 64 - bits))
            .join(shared, "fingerprint", "left_semi").distinct().drop("fingerprint"))  # still placed by fingerprint


_SIZE_FITS = f"{SIMILAR} * greatest(n, m) <= 100 * least(n, m)"


def _heads(crowded: DataFrame) -> DataFrame:
    """(a, b): each node with the node that heads most of its entries.

    An entry is headed by the node whose entries hold the most nodes in all: of a family of
    changed copies, that is the one closest to all others."""
    reach = crowded.groupBy("node").agg(F.sum("size").alias("reach"))
    heads = crowded.join(reach, "node").groupBy("signature").agg(F.max(F.struct("reach", "node", "n")).alias("head"))
    return (crowded.join(heads, "signature").filter("node != head.node").withColumn("m", F.col("head.n")).filter(_SIZE_FITS)
            .groupBy(F.col("node").alias("a"), F.col("head.node").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))


def _links_in_families(members: DataFrame) -> DataFrame:
    """Links (a, b) between members of a family of which at least one is not similar to the head.

    ``members`` are rows of ``_compared`` with the head as ``b``.  Let members x and y differ from the head in p and q
    shingles.  They differ from each other in p + q - 2s, where s of the differences are the same.  If x is not similar to the
    head but to y, it follows that s > q * (1 - t) / 2, where t is the largest part of the summed sizes in which similar
    sets differ.  So x has one of the rarest q - s + 1 differences of y.  With all differences of a family in one order, rarest
    first, the first that x and y share must leave room for s of them in both lists."""
    most = (100 - SIMILAR) / (100 + SIMILAR)
    found = members.select(F.col("b").alias("head"), F.col("a").alias("node"), "n", "similar", F.size("difference").alias("q"), F.explode("difference").alias("shingle"))
    common = found.groupBy("head", "shingle").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("head", "node").orderBy("holders", "shingle")
    found = found.join(common, ["head", "shingle"]).withColumn("place", F.row_number().over(order)).filter("holders > 1")
    listed = (found.filter(f"place <= q - floor(q * {(1 - most) / 2})")
              .select("head", "shingle", F.col("node").alias("b"), F.col("n").alias("m"), F.col("q").alias("q_b"), F.col("place").alias("place_b")))
    enough = f"{100 + SIMILAR} * (q + q_b) - {100 - SIMILAR} * (n + m) <= {2 * (100 + SIMILAR)} * (1 + least(q - place, q_b - place_b))"
    pairs = (found.filter("NOT similar").withColumnRenamed("node", "a").join(listed, ["head", "shingle"])
             .filter(f"a != b AND {enough}").select("a", "b").distinct())
    side = lambda name, n, d: members.select(F.col("a").alias(name), F.col("n").alias(n), F.col("difference").alias(d))
    apart = "(size(d) + size(e) - 2 * size(array_intersect(d, e)))"
    return (pairs.join(side("a", "n", "d"), "a").join(side("b", "m", "e"), "b")
            .filter(f"{100 + SIMILAR} * {apart} <= {100 - SIMILAR} * (n + m)").select("a", "b"))


def _remaining_pairs(entries: DataFrame) -> DataFrame:
    """All pairs of different components and families that share enough entries to be similar.

    Take the set whose prefix ends first: the other set lists every common shingle up to there,
    so what is not shared is lacking.  A pure prefix holds ``need`` shingles; of those, similar
    sets of sizes n and m share all but n minus the least overlap.  A pure prefix ends before
    one that reaches the frequent shingles; of two of those, any shared entry counts.

    The largest family of an entry only meets the nodes outside it."""
    main = (entries.groupBy("signature", "head").count().groupBy("signature").agg(F.max(F.struct("count", "head")).alias("main"))
            .select("signature", F.col("main.head").alias("main")))
    entries = entries.join(main, "signature").withColumn("inside", F.col("head") == F.col("main")).drop("main")
    other = entries.toDF(*[c if c == "signature" else f"{c}_b" for c in entries.columns])
    overlap = f"ceil({SIMILAR} * (n + n_b) / {100 + SIMILAR})"
    least = lambda n: f"({overlap} - ceil({SIMILAR} * {n} / 100) + 1)"
    return (entries.filter("NOT inside").join(other, "signature")
            .filter("(inside_b OR node < node_b) AND label != label_b AND head != head_b").filter(_SIZE_FITS.replace("m)", "n_b)"))
            .select(*[F.when(F.col("node") < F.col("node_b"), F.col(x)).otherwise(F.col(y)).alias(name) for name, x, y in
                      [("a", "node", "node_b"), ("b", "node_b", "node"), ("n", "n", "n_b"), ("n_b", "n_b", "n"), ("pure", "pure", "pure_b"), ("pure_b", "pure_b", "pure")]])
            .groupBy("a", "b", "n", "n_b", "pure", "pure_b").agg(F.count("*").alias("shared"))
            .filter(f"""shared >= CASE WHEN pure AND pure_b THEN least({least('n')}, {least('n_b')})
                                       WHEN pure THEN {least('n')} WHEN pure_b THEN {least('n_b')} ELSE 1 END""")
            .select("a", "b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, work_dir: str, text: str = "text", key: str = "doc_id",
                    frequent_above: int = FREQUENT_ABOVE) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their distinct five-word shingles is 0.8 or
    more; a text of fewer words has one shingle, its whole word sequence.  ``component_id`` is the
    smallest ``key`` reachable by links.  NULL, empty and blank texts have no shingle and link
    with nothing; repeated rows are linked like copies.  Other columns are not read.
    """
    save = lambda df, name: (df.write.parquet(f"{work_dir}/{name}"), spark.read.parquet(f"{work_dir}/{name}"))[1]
    nodes = save(_nodes(docs, text, key), "nodes")
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    frequent, bits = _frequent_shingles(spark, docs, text, total, frequent_above, f"{work_dir}/counts")
    sent = spark.sparkContext.broadcast(frequent)
    postings = save(_postings(docs, text, sent, bits), "postings")
    postings = save(_shared_postings(spark, postings, f"{work_dir}/entries"), "shared")
    discard_run_dir(spark, f"{work_dir}/postings")
    groups = nodes.filter("n_shingles > 0").groupBy("n_shingles", "key1", "key2").agg(F.min("id").alias("id"))

    def compare(pairs: DataFrame, name: str, keep_below: int) -> DataFrame:
        """``_compared`` for ``pairs``; only their documents are read again."""
        pairs = save(pairs, f"pairs_{name}")
        ends = pairs.select(F.col("a").alias("key1")).union(pairs.select("b")).distinct()
        wanted = save(groups.join(ends, "key1").select(F.col("id").alias("wanted")), f"wanted_{name}")
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        found = docs.select(F.col(key).alias("wanted"), F.col(text).alias("text")).join(wanted, "wanted", "left_semi")
        sets = save(_sets(found, "text").dropDuplicates(["node"]), f"sets_{name}")
        compared = save(_compared(pairs, sets, keep_below), f"compared_{name}")
        discard_run_dir(spark, f"{work_dir}/sets_{name}")
        return compared

    sizes = postings.groupBy("signature").agg(F.count("*").alias("size")).filter(F.col("size") > CROWDED_ABOVE)
    crowded = save(postings.join(sizes, "signature"), "crowded")
    members = spark.createDataFrame([], "a long, b long, n long, similar boolean, difference array<long>")
    links = members.select("a", "b")
    for i in itertools.count():
        left = crowded.join(members.selectExpr("a AS node").union(members.selectExpr("b")).distinct(), "node", "left_anti")
        found = compare(_heads(left), str(i), RELATED)
        links = links.unionByName(found.filter("similar").select("a", "b"))
        # The head of a family is no member of another one.
        members = members.unionByName(found.join(found.select(F.col("b").alias("a")).distinct(), "a", "left_anti"))
        if found.count() * WORTHWHILE <= spark.read.parquet(f"{work_dir}/pairs_{i}").count():
            break
    discard_run_dir(spark, f"{work_dir}/crowded")
    links = save(links.unionByName(_links_in_families(members)), "family_links")
    labels = save(component_labels(spark, links, f"{work_dir}/family_components"), "labels")

    families = members.selectExpr("a AS node", "b AS head").unionByName(members.selectExpr("b AS node", "b AS head").distinct())
    known = save(labels.join(families, "node", "full"), "known")
    entries = save(postings.join(known, "node", "left").select("signature", "node", "n", "pure", F.coalesce("component", "node").alias("label"),
                                                               F.coalesce("head", "node").alias("head")), "labelled")
    discard_run_dir(spark, f"{work_dir}/shared")
    # Only entries whose nodes are in different components and families still matter.
    apart = (entries.groupBy("signature").agg(*[f(c) for c in ("label", "head") for f in (F.min, F.max)])
             .filter("`min(label)` < `max(label)` AND `min(head)` < `max(head)`").select("signature"))
    links = links.unionByName(compare(_remaining_pairs(entries.join(apart, "signature")), "rest", SIMILAR).select("a", "b"))
    discard_run_dir(spark, f"{work_dir}/labelled")
    labels = component_labels(spark, links, f"{work_dir}/components")

    # A component of nodes is named after its smallest document.
    named = save(groups.join(labels, groups["key1"] == labels["node"], "left")
                 .select("n_shingles", "key1", "key2", "id", F.coalesce("component", "key1").alias("component"),
                         F.col("component").isNotNull().alias("linked")), "named")
    smallest = named.filter("linked").groupBy("component").agg(F.min("id").alias("smallest"))
    named = (named.join(smallest, "component", "left")
             .select("n_shingles", "key1", "key2", F.coalesce("smallest", "id").alias("component_id")))
    return (nodes.join(named, ["n_shingles", "key1", "key2"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
