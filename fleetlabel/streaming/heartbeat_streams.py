"""Structured Streaming over heartbeat files.

* ``daily_counts``: heartbeats per provider and reporting date.  No watermark: rows years late
  or ahead must still count, and the state is tiny (providers x dates).  The sink receives the
  complete result every micro-batch and overwrites its table, so a restart from the checkpoint
  neither loses nor double-counts rows.
* ``dedupe``: each distinct message once.  De-duplication is keyed on the 128-bit row
  fingerprint (see ``fleetlabel.operators.identity``), so the state per message is two longs;
  copies arriving in any later batch are dropped.  Output is appended by the file sink, which
  commits exactly once per batch through the checkpoint.  An optional retention bounds the
  state for very long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlabel.functions.dates import report_date
from fleetlabel.operators.identity import FINGERPRINT, with_fingerprint


def read_heartbeat_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The heartbeat table at ``path`` as a stream: one Parquet file, or a folder that files arrive in.

    Each micro-batch takes all files that have arrived, unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's stream takes a single file only from a pattern; this one matches ``path`` alone.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def daily_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("folder_provider", report_date(F.col("h6")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("heartbeats"))


def dedupe(stream: DataFrame, retention: str | None = None) -> DataFrame:
    """Drop repeated messages.

    With ``retention`` unset, every copy is dropped however late it arrives, and the state
    holds one fingerprint per distinct message forever.  With ``retention`` (e.g.
    ``"7 days"``) a fingerprint is kept only that long after it was first seen, measured on
    ingestion time, so the state stays bounded.  Late events are never dropped either way,
    but a copy arriving more than ``retention`` after its original is emitted again."""
    keyed = with_fingerprint(stream)
    if retention is None:
        return keyed.dropDuplicates(list(FINGERPRINT)).drop(*FINGERPRINT)
    keyed = keyed.withColumn("_ingested", F.current_timestamp()).withWatermark("_ingested", retention)
    return keyed.dropDuplicatesWithinWatermark(list(FINGERPRINT)).drop(*FINGERPRINT, "_ingested")


def run_daily_counts(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run the count stream until all available input is processed.

    Every micro-batch writes the complete counts to a folder of its own, ``version=<batch>``, so
    readers never see a table that is missing or half written (``read_daily_counts``)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    query = (daily_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete version of the counts."""
    versions = spark.read.parquet(table_path)
    return versions.filter(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version")


def run_dedupe(stream: DataFrame, out_path: str, checkpoint: str, retention: str | None = None) -> None:
    """Run the de-duplicating stream until all available input is processed."""
    query = (dedupe(stream, retention).writeStream.outputMode("append").format("parquet")
             .option("path", out_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_label_stream(stream: DataFrame, geo: DataFrame, roads: DataFrame, engines: DataFrame,
                     out_path: str, checkpoint: str, cells: DataFrame | None = None) -> None:
    """Label heartbeat files as they arrive: the labelling pipeline is stateless, so it runs
    unchanged on a stream with the grids and the engine lookup as static join sides.  Pass the
    written cell lookup as ``cells`` so the static side's size is known (streams plan without
    adaptive execution).  Output
    is appended exactly once per batch by the file sink."""
    from fleetlabel.plans.labelling import label_heartbeats

    query = (label_heartbeats(stream, geo, roads, engines, cells=cells).writeStream.outputMode("append")
             .format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
