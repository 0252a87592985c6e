"""Lists of finished runs, kept beside a table.

A job writes its rows first and its line in the list last.  Readers go by the list, so an
interrupted run leaves no trace in the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def read_log(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All lines of the list at ``path``; none when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_log(spark: SparkSession, path: str, schema: str, lines: list[tuple]) -> None:
    """Add ``lines`` in a single file, so that they appear together or not at all."""
    spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(path)
