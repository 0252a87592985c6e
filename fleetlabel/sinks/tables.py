"""Writers for labelled heartbeats and the engine master."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append_orc_table(df: DataFrame, table: str, path: str) -> None:
    """Append to an external ORC table at ``path`` (created on first use)."""
    df.write.format("orc").option("path", path).mode("append").saveAsTable(table)


def replace_provider_day(df: DataFrame, table: str, path: str, provider: str, folder_day: str,
                         fmt: str = "orc") -> None:
    """Idempotent load of one provider's folder day: the rows are written to the table's
    (provider, folder_day) partition, replacing whatever an earlier run wrote there and leaving
    every other partition -- including other days' late rows -- untouched."""
    out = df.withColumn("provider", F.lit(provider)).withColumn("folder_day", F.lit(folder_day))
    if out.sparkSession.catalog.tableExists(table):
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
    else:
        # The overwrite mode is stored with the table, so later inserts replace partitions only.
        (out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("provider", "folder_day").option("path", path).saveAsTable(table))


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet",
                    path: str | None = None) -> None:
    """Replace all rows of ``table``, matching columns by position; create it if absent."""
    if spark.catalog.tableExists(table):
        df.write.insertInto(table, overwrite=True)
    else:
        writer = df.write.format(fmt).mode("overwrite")
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(table)


def insert_partitioned(df: DataFrame, table: str) -> None:
    """Append into a partitioned table; partition values come from the trailing columns."""
    df.write.insertInto(table, overwrite=False)


def save_bucketed(df: DataFrame, table: str, bucket_column: str, buckets: int = 3,
                  partition_column: str = "report_date", fmt: str = "parquet",
                  path: str | None = None, mode: str = "overwrite") -> None:
    """Save as a catalog table partitioned by ``partition_column`` and bucketed by
    ``bucket_column``, so later joins and aggregations on it need no shuffle.

    Rows are first brought together by partition and bucket, so a bucket gets one file; Spark
    splits the largest ones into several."""
    placed = (df.withColumn("_bucket", F.pmod(F.hash(bucket_column), F.lit(buckets)))
              .hint("rebalance", F.col(partition_column), F.col("_bucket")).drop("_bucket"))
    writer = placed.write.format(fmt).mode(mode).partitionBy(partition_column).bucketBy(buckets, bucket_column)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


#: Values are written as they are: spaces at either end stay, quotes are doubled.
CSV_FORMAT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def export_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Write comma-separated text with a header line into ``files`` files.

    The upstream plan stays parallel; only the final write is narrowed (``repartition``, not
    ``coalesce``).  Intended for bounded tables such as the engine master."""
    df.repartition(files).write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported table as text; NULL and empty text both read as NULL."""
    return spark.read.options(**CSV_FORMAT, multiLine="true").csv(path)


def refresh_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table's rows, keeping its definition: truncate, then append.

    Between the truncate and the end of the append the table is empty; readers may see that.
    ``df`` must not be read from the table being refreshed."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()


# ---------------------------------------------------------------------------------------------
# Warehouse layers
# ---------------------------------------------------------------------------------------------

# Ordered layer rules: (substrings that select the layer, layer folder, substrings removed from
# the database name in this order).  The first rule whose test matches wins.
LAYER_RULES: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = (
    (("_raw",), "raw", ("_raw",)),
    (("_primary",), "primary", ("_primary",)),
    (("_features", "_feature"), "features", ("_features", "_feature")),
    (("_mi", "_modelinput"), "mi", ("_modelinput", "_mi")),
    (("_modeloutput",), "mo", ("_modeloutput", "_mo")),
    (("_rpt", "_report"), "rpt", ("_report", "_rpt")),
    (("_reference", "_monitoring"), "reference", ("_reference",)),
)
NO_LAYER = "na"


def layer_location(root: str, database: str, table: str, flat_databases: Sequence[str] = ()) -> str:
    """``<root>/<layer>/<stripped database>/<table>``, all but the root lower-cased.
    Databases in ``flat_databases`` omit the layer folder."""
    db = database.lower()
    layer, stripped = NO_LAYER, db
    for tests, name, removals in LAYER_RULES:
        if any(s in db for s in tests):
            layer = name
            for r in removals:
                stripped = stripped.replace(r, "")
            break
    base = root.rstrip("/")
    if db in {d.lower() for d in flat_databases}:
        return f"{base}/{stripped}/{table.lower()}"
    return f"{base}/{layer}/{stripped}/{table.lower()}"


_DROP = re.compile(r"[()|/\\]")
_UNDERSCORE = re.compile(r"[ \-]")


def normalize_column_name(name: str) -> str:
    """Delete ``( ) | / \\``, turn spaces and ``-`` into ``_`` and upper-case; ``#``,
    apostrophes and repeated ``_`` stay."""
    return _UNDERSCORE.sub("_", _DROP.sub("", name)).upper()


def normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def normalized_name_column(name):
    """The same rule as a Spark expression over a column of names."""
    return F.upper(F.regexp_replace(F.regexp_replace(name, r"[()|/\\]", ""), r"[ \-]", "_"))


#: How an empty text is written in a partition folder's name, where it would read back as NULL.
EMPTY_KEY = "(empty)"


def encode_partition_key(key: Column) -> Column:
    """``''`` becomes ``(empty)``; a text of that form gains one more parenthesis in front."""
    return F.when(key == "", EMPTY_KEY).when(key.rlike(r"^\(+empty\)$"), F.concat(F.lit("("), key)).otherwise(key)


def decode_partition_key(key: Column) -> Column:
    return F.when(key == EMPTY_KEY, "").when(key.rlike(r"^\(+empty\)$"), F.substring(key, 2, 2**31 - 1)).otherwise(key)


def save_layered_table(spark: SparkSession, df: DataFrame, database: str, table: str, root: str,
                       partition_keys: Sequence[str], mode: str = "overwrite", fmt: str = "parquet",
                       flat_databases: Sequence[str] = ()) -> str:
    """Write ``df`` with normalised column names to its warehouse-layer location, partitioned
    by all ``partition_keys``, and register it in the catalog.  Returns the table name.

    Text keys are stored encoded (``decode_partition_key``), so that an empty one is not lost."""
    location = layer_location(root, database, table, flat_databases)
    out = normalize_column_names(df)
    keys = [normalize_column_name(k) for k in partition_keys]
    texts = [k for k in keys if out.schema[k].dataType.simpleString() == "string"]
    out = out.withColumns({k: encode_partition_key(F.col(k)) for k in texts})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    out.write.format(fmt).mode(mode).partitionBy(*keys).option("path", location).saveAsTable(name)
    return name
