"""Heartbeat labelling pipelines.

``label_heartbeats`` is the flagship: decode 141 signals, attach province and city (geo grid),
road and expressway code (road grid), terrain, climate zone, engine name and model group
(engine master) and the Beijing reporting date, in a fixed 150-column layout.

Plan shape.  Joins run on the raw rows first and the 141-column decode is one final
projection ("join first, widen last"), which keeps the joins inside whole-stage code
generation.  The geo and road grids are combined per cell first (at grid size), so the
heartbeats meet the grids in one join on the computed cell keys, then the engine lookup in one
join on the serial number.  Join strategy (broadcast or sort-merge) is left to Spark's size
statistics and adaptive execution; when the joins are sort-merged, adaptive skew handling
splits hot keys such as a depot cell or the busiest engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlabel.functions.climate import climate_zone
from fleetlabel.functions.dates import event_month, report_date
from fleetlabel.functions.numbers import strip_percent
from fleetlabel.functions.terrain import terrain
from fleetlabel.operators import grids
from fleetlabel.operators.signals import SIGNALS, decode_signals, legacy_signals

# Labelled layout: the first 128 decoded signals, seven labels, the 13 later signals, then
# the model group and reporting date.
LABEL_COLUMNS = ("province", "city", "roadname", "highway_code", "landscape", "climate_zone", "engine_name")
LABELLED_COLUMNS: tuple[str, ...] = (
    tuple(s.name for s in SIGNALS[:128]) + LABEL_COLUMNS
    + tuple(s.name for s in SIGNALS[128:]) + ("engine_model_group", "report_date")
)

# Legacy layout: 128 signals under their legacy names, then eight labels.
LEGACY_LABEL_COLUMNS = ("province", "city", "roadName", "region", "highway_code", "Landscape",
                        "Climate_Zone", "report_date")
LEGACY_COLUMNS: tuple[str, ...] = tuple(s.legacy or s.name for s in legacy_signals()) + LEGACY_LABEL_COLUMNS

_LABEL_INPUTS = ("province", "city", "roadname", "engine_name", "engine_model_group")


def attach_engine(df: DataFrame, engines: DataFrame, esn_col: str = "h64", known_only: bool = False) -> DataFrame:
    """Join on the serial number (exact text) adding ``engine_name`` and
    ``engine_model_group``; every master row of the engine yields a row.  Heartbeats of
    unknown engines keep NULLs, or are dropped with ``known_only``."""
    side = engines.select(F.col("ESN").alias("_e_esn"), F.col("ENGINE_NAME").alias("engine_name"),
                          F.col("engine_model_group"))
    how = "inner" if known_only else "left"
    return df.join(side, F.col(esn_col) == F.col("_e_esn"), how).drop("_e_esn")


def pack_signals(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The labelled layout in 28 columns: box, vehicle and map signals become lists, in the order
    of their raw fields and key numbers.  Columns in ``keep`` follow unchanged."""
    number = lambda s: int("".join(filter(str.isdigit, s.key or s.field)))
    lists = {"box_fields": [s for s in SIGNALS if s.field in ("h53", "h54", "h55")]}
    lists |= {name: sorted((s for s in SIGNALS if s.field == field), key=number)
              for name, field in (("pc_signals", "h70"), ("pn_signals", "h71"), ("pi_signals", "h72"))}
    lists["vehicle_fields"] = [s for s in SIGNALS if s.key is None and "h73" <= s.field <= "h80" and len(s.field) == 3]
    packed = {name: F.array(*[F.col(s.name) for s in own]).alias(name) for name, own in lists.items()}
    single = lambda fields: [s.name for s in SIGNALS if s.key is None and s.field in fields]
    return labelled.select(*single(("h5", "h6", "h30", "h43", "h44")), packed["box_fields"],
                           *single(("h56", "h57", "h58", "h59", "h60", "h62", "h63", "h64")),
                           *[packed[c] for c in ("pc_signals", "pn_signals", "pi_signals", "vehicle_fields")],
                           *LABEL_COLUMNS, "Active_Faults", "engine_model_group", "report_date", *keep)


def label_heartbeats(raw: DataFrame, geo: DataFrame, roads: DataFrame, engines: DataFrame,
                     cells: DataFrame | None = None, known_only: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Label raw heartbeats: 150 columns in the labelled layout, then the raw columns in ``keep``.

    ``known_only`` leaves out heartbeats whose engine is not in ``engines``.

    ``engines`` needs ``ESN``, ``ENGINE_NAME`` and ``engine_model_group`` (the engine master or
    ``engine_identity``).  ``cells`` is the combined grid (``grids.combined_grid``) when it has
    been prepared already, e.g. written once and read back so that its size is known."""
    keyed = grids.with_grid_keys(raw)
    if cells is None:
        cells = grids.combined_grid(geo, roads)
    located = grids.join_grid(keyed, cells, {"province": "province", "city": "city", "roadname": "roadname"})
    joined = attach_engine(located, engines, known_only=known_only)
    decoded = decode_signals(joined, keep=(*_LABEL_INPUTS, *keep))
    labelled = decoded.select(
        *[F.col(c) for c in decoded.columns if c != "Fuel_TANK_Level"],
        strip_percent(F.col("Fuel_TANK_Level")).alias("Fuel_TANK_Level"),
        grids.highway_code(F.col("roadname")).alias("highway_code"),
        terrain(F.col("Altitude"), F.col("Barometric_Pressure")).alias("landscape"),
        climate_zone(F.col("province"), F.col("city"), event_month(F.col("Occurrence_Date_Time"))).alias("climate_zone"),
        report_date(F.col("Occurrence_Date_Time")).alias("report_date"),
    )
    return labelled.select(*LABELLED_COLUMNS, *keep)


def label_heartbeats_legacy(raw: DataFrame, geo: DataFrame, roads: DataFrame, day: str | Column,
                            cells: DataFrame | None = None) -> DataFrame:
    """The legacy 136-column layout: 128 signals under legacy names, admin area, road,
    ``region`` (a copy of province), expressway, terrain, climate and the reporting day of the
    run (a constant text, or a column of the raw rows such as their folder day).
    The fuel level keeps its ``%`` and no engine is attached."""
    day_col = day if isinstance(day, Column) else F.lit(day)
    keyed = grids.with_grid_keys(raw.withColumn("_run_day", day_col))
    if cells is None:
        cells = grids.combined_grid(geo, roads)
    located = grids.join_grid(keyed, cells, {"province": "province", "city": "city", "roadname": "roadName"})
    decoded = decode_signals(located, signals=legacy_signals(), legacy=True,
                             keep=("province", "city", "roadName", "h6", "h58", "h71", "_run_day"))
    out = decoded.select(
        "*",
        F.col("province").alias("region"),
        grids.highway_code(F.col("roadName")).alias("highway_code"),
        terrain(F.col("h58"), F.try_element_at(F.col("h71"), F.lit("pn7"))).alias("Landscape"),
        climate_zone(F.col("province"), F.col("city"), event_month(F.col("h6"))).alias("Climate_Zone"),
        F.col("_run_day").cast("string").alias("report_date"),
    )
    return out.select(*LEGACY_COLUMNS)


def label_by_provider_precision(raw: DataFrame, geo: DataFrame, fine_roads: DataFrame,
                                single_grid_provider: str = "Cty",
                                provider_col: str = "folder_provider") -> DataFrame:
    """Legacy-layout labelling where one provider takes its road from the geo grid itself and
    the others from the 0.0001-degree road grid.  Keeps ``month`` and ``region``."""
    keyed = grids.with_grid_keys(raw)
    keyed = grids.with_grid_keys(keyed, digits=4, lat_key="lat_key4", lgt_key="lgt_key4")
    # The single-grid provider never looks up the fine grid, so its rows are not multiplied
    # by duplicate fine cells.
    fine_lookup = F.col(provider_col) != F.lit(single_grid_provider)
    keyed = (keyed.withColumn("lat_key4", F.when(fine_lookup, F.col("lat_key4")))
             .withColumn("lgt_key4", F.when(fine_lookup, F.col("lgt_key4"))))
    located = grids.join_grid(keyed, geo, {"province": "province", "city": "city", "roadName": "_geo_road"})
    located = grids.join_grid(located, grids.fine_road_grid(fine_roads), {"roadName": "_fine_road"},
                              lat_key="lat_key4", lgt_key="lgt_key4")
    road = F.when(F.col(provider_col) == single_grid_provider, F.col("_geo_road")).otherwise(F.col("_fine_road"))
    decoded = decode_signals(located.withColumn("roadName", road), signals=legacy_signals(), legacy=True,
                             keep=("province", "city", "roadName", "h6", "h58", "h71"))
    month = event_month(F.col("h6"))
    out = decoded.select(
        "*",
        F.col("province").alias("region"),
        grids.highway_code(F.col("roadName")).alias("highway_code"),
        terrain(F.col("h58"), F.try_element_at(F.col("h71"), F.lit("pn7"))).alias("Landscape"),
        climate_zone(F.col("province"), F.col("city"), month).alias("Climate_Zone"),
        month.alias("month"),
    )
    return out.select(*[c for c in LEGACY_COLUMNS if c != "report_date"], "month")
