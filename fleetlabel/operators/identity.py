"""Whole-row identity for retransmission checks and de-duplication.

Two heartbeats are the same message when every column is equal, NULL equal to NULL, maps
equal as sets of entries and lists equal element by element.  Maps are not comparable in
Spark, so each map is replaced by its entries sorted by key (``canonical_columns``).

Grouping whole rows would shuffle every byte of the table.  Instead each row gets a 128-bit
fingerprint (two independent 64-bit xxHash chains over the canonical columns, each column
tagged with its NULL flag so that NULLs cannot shift between columns) and only the
fingerprint is shuffled.  Spark's hash skips NULLs inside nested values, so each list and map
also contributes which of its places are NULL.  For n rows the chance that two different rows share a fingerprint
is about n^2 / 2^129: below 1e-16 even for 1e11 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

FINGERPRINT = ("_fp_a", "_fp_b")


def canonical_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """Comparable form of each column: maps become key-sorted entry arrays."""
    cols = []
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, MapType):
            c = F.sort_array(F.map_entries(c))
        cols.append(c.alias(field.name))
    return cols


def _null_places(value: Column, kind: DataType) -> Column:
    """Booleans in the shape of ``value`` that tell its NULLs, and so its lengths, apart."""
    if isinstance(kind, ArrayType):
        return F.struct(value.isNull(), F.transform(value, lambda x: _null_places(x, kind.elementType)))
    if isinstance(kind, MapType) and isinstance(kind.valueType, StringType):
        # Values in one text, NULL as a character that texts don't hold; the values are hashed beside it.
        return F.struct(value.isNull(), F.size(value), F.array_join(value["value"], "|", "\0"))
    if isinstance(kind, MapType):
        entry = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _null_places(value, ArrayType(entry))
    if isinstance(kind, StructType):
        return F.struct(value.isNull(), *[_null_places(value[f.name], f.dataType) for f in kind.fields])
    return value.isNull()


def _tagged(df: DataFrame, columns: Sequence[str] | None) -> list[Column]:
    kinds = [f.dataType for f in df.schema.fields if columns is None or f.name in columns]
    return [F.struct(_null_places(c, kind), c) for c, kind in zip(canonical_columns(df, columns), kinds)]


def with_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the two 64-bit fingerprint columns of the whole row (or of ``columns``)."""
    tagged = _tagged(df, columns)
    return df.withColumn(FINGERPRINT[0], F.xxhash64(F.lit("row-a"), *tagged)).withColumn(
        FINGERPRINT[1], F.xxhash64(F.lit("row-b"), *tagged))


def duplicate_counts(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: rows, distinct rows and repeated rows (rows - distinct rows)."""
    fp = with_fingerprint(df).select(*group, *FINGERPRINT)
    per_row = fp.groupBy(*group, *FINGERPRINT).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(*group).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, all columns unchanged."""
    return with_fingerprint(df).dropDuplicates(list(FINGERPRINT)).drop(*FINGERPRINT)
