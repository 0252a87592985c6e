"""Raw heartbeat folders: ``<root>/<provider>/<yyyyMMdd>/`` holding ORC (or Parquet) files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROVIDERS: tuple[str, ...] = ("Zhike", "Cty", "G7", "DF", "LG", "JAC")

#: Columns of a heartbeat file.  A provider may leave out those that it never fills.
HEARTBEAT_SCHEMA = """h5 string, h6 timestamp_ntz, h30 string, h43 string, h44 string, h53 string, h54 string, h55 string, h56 string,
h57 string, h58 string, h59 string, h60 string, h62 string, h63 string, h64 string, h70 map<string,string>, h71 map<string,string>,
h72 map<string,string>, h73 string, h74 string, h75 string, h76 string, h77 string, h78 string, h79 string, h80 string,
h151 array<struct<spn:bigint,fmi:int,oc:int>>"""


def folder_day(day: str) -> str:
    """``yyyy-MM-dd`` -> ``yyyyMMdd``; anything that is not three ``-``-separated parts is
    rejected before any work is done."""
    parts = str(day).split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        raise ValueError(f"day must look like yyyy-MM-dd, got {day!r}")
    return "".join(parts)


def provider_day_path(root: str, provider: str, day: str) -> str:
    return f"{root.rstrip('/')}/{provider}/{folder_day(day)}"


def delivered_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(provider, folder day) of every folder ``<provider>/<yyyyMMdd>`` below ``root``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{'[0-9]' * 8}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted((f.getPath().getParent().getName(), f.getPath().getName()) for f in found or [])


def scan_folders(spark: SparkSession, root: str, folders: Sequence[tuple[str, str]],
                 fmt: str = "orc", schema: StructType | str | None = None) -> DataFrame:
    """Read (provider, folder day) folders as one DataFrame (one multi-path scan: a missing
    folder fails the read loudly) and tag each row with ``folder_provider`` and ``folder_day``
    taken from its file path.  With a ``schema``, a column that a folder lacks is NULL."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load([f"{root.rstrip('/')}/{provider}/{day}" for provider, day in folders])
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, r"/([^/]+)/([0-9]{8})/[^/]*$", 1).alias("folder_provider"),
        F.regexp_extract(path, r"/([^/]+)/([0-9]{8})/[^/]*$", 2).alias("folder_day"),
        *[F.col(c) for c in df.columns if c not in ("folder_provider", "folder_day")],
    )


def scan_heartbeats(spark: SparkSession, root: str, providers: Sequence[str], day: str,
                    fmt: str = "orc", schema: StructType | str | None = None) -> DataFrame:
    """The given providers' folders for one day (``yyyy-MM-dd``), read by ``scan_folders``."""
    return scan_folders(spark, root, [(p, folder_day(day)) for p in providers], fmt, schema)


def union_providers(frames: Sequence[DataFrame]) -> DataFrame:
    """All providers' heartbeats as one DataFrame (``UNION ALL`` by column name; a column one
    provider lacks is NULL for its rows)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stamp_partition(df: DataFrame, columns: Sequence[str], day: str, name: str = "report_date") -> DataFrame:
    """Narrow projection of ``columns`` plus a constant partition value ``day``."""
    return df.select(*[F.col(c) for c in columns], F.lit(day).alias(name))
