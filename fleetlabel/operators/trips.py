"""Trip segmentation of engine time series without a per-engine sort of all its data.

A trip starts at an engine's first time and wherever the gap to the previous time exceeds the
threshold.  The previous time of ``t`` lies either in the same threshold-wide time bucket or in
the bucket just before it, so the test needs only (engine, bucket) groups and the maximum time
of the previous bucket -- both bounded by the reporting rate, never by how many rows one busy
engine has overall.  Trip numbers are then a running count of trip starts over the engine's
bucket summaries (one row per non-empty bucket) plus a running count within the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_trips(points: DataFrame, key: str, time: str, gap_minutes: int = 30) -> DataFrame:
    """Assign ``trip_no`` (1, 2, ... in time order per key) to distinct (key, time) points."""
    gap_us = gap_minutes * 60 * 1_000_000
    pts = (points.select(F.col(key).alias("k"), F.col(time).alias("t")).distinct()
           .withColumn("us", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                                    "CAST(t AS TIMESTAMP_NTZ))"))
           .withColumn("bucket", F.floor(F.col("us") / F.lit(gap_us))))
    # Latest time of each bucket, offered to the next bucket as its "previous bucket" time.
    prev = (pts.groupBy("k", "bucket").agg(F.max("us").alias("prev_us"))
            .withColumn("bucket", F.col("bucket") + 1))
    in_bucket = Window.partitionBy("k", "bucket").orderBy("us")
    flagged = (pts.join(prev, ["k", "bucket"], "left")
               .withColumn("before", F.coalesce(F.lag("us").over(in_bucket), F.col("prev_us")))
               .withColumn("start", (F.col("before").isNull()
                                     | (F.col("us") - F.col("before") > F.lit(gap_us))).cast("int"))
               .withColumn("starts_so_far", F.sum("start").over(
                   in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    per_bucket = flagged.groupBy("k", "bucket").agg(F.sum("start").alias("bucket_starts"))
    over_buckets = Window.partitionBy("k").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    offsets = per_bucket.withColumn(
        "starts_before", F.coalesce(F.sum("bucket_starts").over(over_buckets), F.lit(0)))
    out = flagged.join(offsets.select("k", "bucket", "starts_before"), ["k", "bucket"])
    return out.select(F.col("k").alias(key), F.col("t").alias(time),
                      (F.col("starts_before") + F.col("starts_so_far")).cast("int").alias("trip_no"))


def summarize_trips(segmented: DataFrame, key: str, time: str) -> DataFrame:
    return (segmented.groupBy(key, "trip_no")
            .agg(F.min(time).alias("start_time"), F.max(time).alias("end_time"),
                 F.count(F.lit(1)).alias("points")))
