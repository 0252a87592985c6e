"""Keyed latest-state table maintained by merging daily batches.

The state holds one row per key.  Merging a batch keeps, per key, the row with the greatest
ordering struct over the old state and the batch -- an upsert that inserts new keys and
replaces a key only when a newer row arrives.  ``max`` over structs is idempotent and
order-free, so re-merging a batch changes nothing.  The merge is a grouped aggregate with
partial (map-side) reduction, so the busiest engine's many rows shrink to one per task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest (``order``..., ``payload``...) in code-point order,
    NULL lowest."""
    best = rows.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *payload)])


def merge_state(state: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str],
                payload: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``state`` (both with columns key, *order, *payload)."""
    cols = [key, *order, *payload]
    combined = batch.select(*cols) if state is None else state.select(*cols).unionByName(batch.select(*cols))
    return latest_per_key(combined, key, order, payload)
