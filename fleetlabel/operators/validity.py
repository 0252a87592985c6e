"""Values that hold for a time: which registration was valid at an event, and periods from successive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Registrations of one engine in a row of the lookup.  Engines with more have several rows, each for its span of time.
REGISTRATIONS_PER_ROW = 256


def nulls_last(*names: str) -> list[Column]:
    """Struct fields by which the smallest value comes first and NULL last."""
    return [c for n in names for c in (F.col(n).isNull().alias(f"{n}_null"), F.col(n).alias(n))]


def registration_spans(registry: DataFrame) -> DataFrame:
    """(engine, starts, ends, registrations): each engine's registrations in order of time.

    An engine has one row, unless it was registered very often; then ``starts`` (included) and
    ``ends`` part the time among its rows, NULL meaning no bound.  Of registrations at the same
    time, the lowest TSP, then the lowest VIN counts."""
    distinct = (registry.groupBy(F.col("ENGINE_SERIAL_NUM").alias("engine"), F.col("create_time").alias("registered_at"))
                .agg(F.min(F.struct(*nulls_last("TSP", "VIN"))).alias("r")))
    in_time = Window.partitionBy("engine").orderBy(F.col("registered_at").asc_nulls_first())
    spans = (distinct.withColumn("span", F.floor((F.row_number().over(in_time) - 1) / REGISTRATIONS_PER_ROW))
             .groupBy("engine", "span")
             .agg(F.sort_array(F.collect_list(F.struct("registered_at", F.col("r.TSP").alias("tsp"), F.col("r.VIN").alias("vin")))).alias("registrations")))
    first = F.col("registrations")[0]["registered_at"]
    return spans.select("engine", F.when(F.col("span") > 0, first).alias("starts"),
                        F.lead(first).over(Window.partitionBy("engine").orderBy("span")).alias("ends"), "registrations")


def registration_at_event(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Each row of ``events`` (esn, event_time) with the registration valid at its time: tsp, vin, registered_at, status.

    The latest registration not after the event is valid; one without a time is earlier than all
    others.  Every event meets at most one row of the lookup, so none is repeated, and an engine's
    events need not come together in one task: a small lookup is broadcast, a large one is joined
    with Spark's splitting of skewed keys."""
    spans = registration_spans(registry)
    time, starts, ends = F.col("event_time"), F.col("starts"), F.col("ends")
    in_span = (starts.isNull() | (time >= starts)) & (ends.isNull() | (time < ends) | (time.isNull() & starts.isNull()))
    valid = F.try_element_at(F.filter("registrations", lambda r: r["registered_at"].isNull() | (r["registered_at"] <= F.col("event_time"))), F.lit(-1))
    found = events.join(spans, (F.col("esn") == F.col("engine")) & in_span, "left").withColumn("_valid", F.when(time.isNotNull(), valid))
    status = (F.when(F.col("engine").isNull(), "unregistered").when(time.isNull(), "no_time")
              .when(F.col("_valid").isNull(), "too_early").otherwise("valid"))
    return found.select(*events.columns, "_valid.tsp", "_valid.vin", "_valid.registered_at", status.alias("status"))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, day: str, key: str, values: Sequence[str]) -> DataFrame:
    """The periods in ``history`` (key, valid_from, valid_to, values) after the snapshot of ``day``.

    A period goes on while snapshots repeat its values and ends on the day of the first that does
    not.  What this or a later snapshot did before is undone first, so applying the latest one
    again changes nothing, and a corrected one takes the place of its first version.  ``snapshot`` has one row per key."""
    day = F.lit(day).cast("date")
    columns = [key, "valid_from", "valid_to", *values]
    earlier = history.filter(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    ended, running = earlier.filter("valid_to IS NOT NULL"), earlier.filter("valid_to IS NULL")

    def same(other: DataFrame) -> tuple[DataFrame, Column]:
        renamed = other.select(*[F.col(c).alias(f"_{c}") for c in (key, *values)])
        return renamed, F.expr(" AND ".join([f"{key} = _{key}", *[f"{v} <=> _{v}" for v in values]]))

    repeated, changed = same(snapshot), same(running)
    running = running.join(*repeated, "left").withColumn("valid_to", F.when(F.col(f"_{key}").isNull(), day))
    begun = snapshot.join(*changed, "left_anti").withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    return ended.select(columns).unionByName(running.select(columns)).unionByName(begun.select(columns))
