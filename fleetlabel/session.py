"""Session-level helpers: where a job may write intermediate and output data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Most bytes of the rows that a Python worker gets at once.  A batch is in memory several times, in Spark and in the worker.
BATCH_BYTES = 8 << 20
#: Run folders made by this process; only these may be discarded.
_made: set[str] = set()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``.  A local session (everything in one JVM)
    may leave it unset: a folder below the warehouse then serves, and the checkpoint directory
    is set below it so that ``checkpoint()`` works.  On a cluster an unset folder is an error,
    because a machine-local default would lose data without a message.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError(f"master {master} runs tasks on other machines: name a folder that all of them share in spark.checkpoint.dir")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    work = f"{warehouse}/_fleetlabel_work"
    spark.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    return work


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work folder, unique to one run of one job."""
    path = f"{shared_work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``new_run_dir`` in this process, or a table inside one."""
    if not any(path == made or path.startswith(f"{made}/") for made in _made):
        raise ValueError(f"not made by this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def bound_python_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of ``BATCH_BYTES``, also when they hold long texts.

    Spark reads the limit when a query runs, so it stays set for the session.  One that the user has set is kept."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
