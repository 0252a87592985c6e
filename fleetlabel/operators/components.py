"""Connected components by alternating large-star and small-star steps.

Both steps replace the edges around a node by edges to the smallest node it knows: the large
star moves its larger neighbours there, the small star its smaller neighbours and the node
itself.  The graph shrinks to one star per component around the component's smallest node, in a
number of rounds that grows with the logarithm of the longest path, chains included.

A step is a grouped minimum and a join over the edge list, so no neighbourhood is gathered into
one task and adaptive execution can split a node that has very many edges.  Each round is
written to the shared work folder and read back: the lineage restarts there, and a lost executor
costs at most one round.  Convergence is seen from figures observed during that write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlabel.session import discard_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def component_labels(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``edges``: columns ``a``, ``b`` of one ordered type.  Returns (``node``, ``component``) for
    every node of an edge; the component is named after its smallest node.

    Self-links, repeated and reversed edges are allowed; edges with a NULL end are ignored."""
    seen = None
    previous = None
    # A self-link keeps its node when it has no other edge.
    start = f"{work_dir}/edges_{uuid.uuid4().hex}"
    (edges.filter("a IS NOT NULL AND b IS NOT NULL")
     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(start))
    current = spark.read.parquet(start)
    while True:
        figures = Observation(f"component_edges_{uuid.uuid4().hex}")
        step = _small_star(_large_star(current.filter("a > b"))).observe(
            figures, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest"))
        path = f"{work_dir}/star_{uuid.uuid4().hex}"
        step.write.parquet(path)
        if previous:
            discard_run_dir(spark, previous)
        previous, current = path, spark.read.parquet(path)
        found = (figures.get["n"], figures.get["digest"])
        if found == seen:
            break
        seen = found
    nodes = spark.read.parquet(start).selectExpr("a AS node").union(spark.read.parquet(start).selectExpr("b")).distinct()
    return (nodes.join(current.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def connected_components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``edges``: columns ``esn``, ``vin``.  Returns (node_type, node, component).

    Nodes are typed, so equal texts of different types stay different nodes.  Every edge has a
    serial number, and those sort first, so a component is named after its smallest one."""
    typed = edges.select(F.concat(F.lit("e"), "esn").alias("a"), F.concat(F.lit("v"), "vin").alias("b"))
    labels = component_labels(spark, typed, work_dir)
    return labels.select(F.when(F.col("node").startswith("e"), "esn").otherwise("vin").alias("node_type"),
                         F.substring("node", 2, 2**31 - 1).alias("node"), F.substring("component", 2, 2**31 - 1).alias("component"))


def component_sizes(nodes: DataFrame) -> DataFrame:
    """Add per-component counts of serial numbers (``esns``) and VINs (``vins``)."""
    sizes = nodes.groupBy("component").agg(
        F.count(F.when(F.col("node_type") == "esn", F.lit(1))).alias("esns"),
        F.count(F.when(F.col("node_type") == "vin", F.lit(1))).alias("vins"))
    return nodes.join(sizes, "component").select("node_type", "node", "component", "esns", "vins")
