"""Grid, registry and rule-file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The delivered fine road grid is headerless CSV, longitude first.
ROAD_GRID_CSV_SCHEMA = StructType([
    StructField("lgt", StringType()), StructField("lat", StringType()),
    StructField("roadname", StringType()), StructField("high_resolution", StringType()),
])


def scan_geo_grid(spark: SparkSession, path: str, fmt: str = "orc") -> DataFrame:
    """The administrative grid (lat, lgt, province, city, roadName) from files."""
    return spark.read.format(fmt).load(path)


def scan_road_grid_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless road grid CSV as four strings, longitude first."""
    return spark.read.schema(ROAD_GRID_CSV_SCHEMA).option("header", "false").csv(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table.  With a numeric ``partition_column`` and bounds the read is
    split into ``num_partitions`` parallel range queries instead of one task."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()


def scan_vin_rules(spark: SparkSession, path: str) -> DataFrame:
    """The VIN rule text file as (line_no, line), line numbers 1-based and stable.

    The file is small (a few thousand lines), so it is read whole and split into lines; the
    line number of each rule is what orders later rules over earlier ones."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("bigint").alias("line_no"),
                        F.regexp_replace("line", "\r$", "").alias("line"))
