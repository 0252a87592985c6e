"""Jobs that label heartbeats: admin area, roads, terrain, climate, reporting date, Beijing
day anchors, the full 150-column labelled table, the two legacy layouts and the
province/terrain/climate counts.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns a DataFrame.
Each ``*_SQL`` constant states the same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.functions.climate import climate_zone
from fleetlabel.functions.dates import event_month, local_day_anchors, report_date
from fleetlabel.functions.geo import highway_code
from fleetlabel.functions.terrain import effective_altitude, landscape
from fleetlabel.operators import grids
from fleetlabel.plans import sql_rules as q
from fleetlabel.plans.engine_master import engine_identity, write_engine_lookup
from fleetlabel.plans.labelling import label_by_provider_precision as label_precision
from fleetlabel.plans.labelling import label_heartbeats, pack_signals
from fleetlabel.plans.labelling import label_heartbeats_legacy as label_legacy
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t

DEFAULT_AS_OF = "2020-09-14"


def _admin_area_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = t.read_table(spark, root, t.HEARTBEATS)
    return grids.join_admin_area(grids.with_grid_keys(raw), t.read_table(spark, root, t.GEO_GRID))


def heartbeat_admin_area(spark: SparkSession, root: str) -> DataFrame:
    """Province and city of every heartbeat via its 0.001-degree cell key (left join; duplicate
    grid keys multiply rows, misses keep one row with NULLs)."""
    return _admin_area_rows(spark, root).select(
        F.col("h56").alias("Latitude"), F.col("h57").alias("Longitude"),
        "lat_key", "lgt_key", "province", "city")


HEARTBEAT_ADMIN_AREA_SQL = f"""
SELECT h56 AS Latitude, h57 AS Longitude, lat_key, lgt_key, g.province, g.city
FROM (SELECT h56, h57, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
"""


def heartbeat_road_labels(spark: SparkSession, root: str) -> DataFrame:
    """Road name and expressway code of every heartbeat via the 0.001-degree road grid."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    joined = grids.join_road(grids.with_grid_keys(raw), t.read_table(spark, root, t.ROAD_GRID))
    return joined.select(F.col("h56").alias("Latitude"), F.col("h57").alias("Longitude"),
                         "roadname", highway_code(F.col("roadname")).alias("highway_code"))


HEARTBEAT_ROAD_LABELS_SQL = f"""
SELECT h56 AS Latitude, h57 AS Longitude, r.roadName AS roadname, {q.highway_code('r.roadName')} AS highway_code
FROM (SELECT h56, h57, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
LEFT JOIN road_grid r ON h.lat_key = r.lat AND h.lgt_key = r.lgt
"""


def heartbeat_terrain(spark: SparkSession, root: str) -> DataFrame:
    """Terrain of every heartbeat from altitude, or barometric pressure when altitude is
    missing or unreadable."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    pressure = F.try_element_at(F.col("h71"), F.lit("pn7"))
    alt = effective_altitude(F.col("h58"), pressure)
    return raw.select(F.col("h58").alias("Altitude"), pressure.alias("Barometric_Pressure"),
                      alt.alias("altitude_m"), landscape(alt).alias("landscape"))


HEARTBEAT_TERRAIN_SQL = f"""
SELECT Altitude, Barometric_Pressure, altitude_m, {q.landscape('altitude_m')} AS landscape
FROM (SELECT h58 AS Altitude, h71['pn7'] AS Barometric_Pressure,
             {q.altitude_m('h58', "h71['pn7']")} AS altitude_m FROM heartbeat_raw)
"""


def heartbeat_climate_zone(spark: SparkSession, root: str) -> DataFrame:
    """Climate zone of every (heartbeat, geo match) from province, city and the unshifted
    event month."""
    rows = _admin_area_rows(spark, root).withColumn("month", event_month(F.col("h6")))
    return rows.select("province", "city", "month",
                       climate_zone(F.col("province"), F.col("city"), F.col("month")).alias("climate_zone"))


HEARTBEAT_CLIMATE_ZONE_SQL = f"""
SELECT province, city, month, {q.climate_zone('province', 'city', 'month')} AS climate_zone
FROM (SELECT g.province, g.city, {q.event_month('h.h6')} AS month
      FROM (SELECT h6, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
      LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt)
"""


def heartbeat_report_date(spark: SparkSession, root: str) -> DataFrame:
    """Beijing reporting date (event time + 8 hours, ``yyyyMMdd``) and unshifted month."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    return raw.select(F.col("h6").alias("Occurrence_Date_Time"), event_month(F.col("h6")).alias("month"),
                      report_date(F.col("h6")).alias("report_date"))


HEARTBEAT_REPORT_DATE_SQL = f"""
SELECT h6 AS Occurrence_Date_Time, {q.event_month('h6')} AS month, {q.report_date('h6')} AS report_date
FROM heartbeat_raw
"""


def beijing_day_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Beijing local time and date of each heartbeat, with the previous day and ten days
    earlier (the day anchors used to pick daily and backfill windows)."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    return raw.select(F.col("h6").alias("Occurrence_Date_Time"), *local_day_anchors(F.col("h6")))


BEIJING_DAY_ANCHORS_SQL = """
SELECT Occurrence_Date_Time, beijing_time, CAST(beijing_time AS DATE) AS beijing_date,
       CAST(beijing_time AS DATE) - 1 AS beijing_yesterday, CAST(beijing_time AS DATE) - 10 AS beijing_minus_10
FROM (SELECT h6 AS Occurrence_Date_Time,
             CAST(timezone('Asia/Shanghai', timezone('UTC', h6)) AS TIMESTAMP) AS beijing_time
      FROM heartbeat_raw)
"""


def engine_lookup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The engine names and model groups as of ``as_of``, written to the shared work folder
    and read back (what labelling joins to)."""
    engines = engine_identity(t.read_table(spark, root, t.ENGINE_REGISTRY),
                              t.read_table(spark, root, t.ENGINE_BUILD), as_of)
    return write_engine_lookup(spark, engines, new_run_dir(spark, "engine_lookup"))


def cell_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Province, city and road per grid cell, written to the shared work folder and read back
    (what labelling joins to)."""
    return grids.write_combined_grid(spark, t.read_table(spark, root, t.GEO_GRID),
                                     t.read_table(spark, root, t.ROAD_GRID), new_run_dir(spark, "cell_lookup"))


def labelled_heartbeats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 150-column labelled heartbeat table (engine master as of ``as_of``)."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    engines = engine_lookup(spark, root, as_of)
    return label_heartbeats(raw, t.read_table(spark, root, t.GEO_GRID),
                            t.read_table(spark, root, t.ROAD_GRID), engines, cells=cell_lookup(spark, root))


def label_known_engines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled heartbeats of registered engines only, signals packed into lists."""
    return pack_signals(label_heartbeats(
        t.read_table(spark, root, t.HEARTBEATS), t.read_table(spark, root, t.GEO_GRID), t.read_table(spark, root, t.ROAD_GRID),
        engine_lookup(spark, root, as_of), cells=cell_lookup(spark, root), known_only=True))


def heartbeats_by_province_terrain_climate(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeat counts per (province, terrain, climate zone) over the admin-area rows."""
    rows = _admin_area_rows(spark, root)
    alt = effective_altitude(F.col("h58"), F.try_element_at(F.col("h71"), F.lit("pn7")))
    labelled = rows.select(
        "province",
        landscape(alt).alias("landscape"),
        climate_zone(F.col("province"), F.col("city"), event_month(F.col("h6"))).alias("climate_zone"),
    )
    return labelled.groupBy("province", "landscape", "climate_zone").agg(F.count(F.lit(1)).alias("heartbeats"))


HEARTBEATS_BY_PROVINCE_TERRAIN_CLIMATE_SQL = f"""
SELECT province, landscape, climate_zone, count(*) AS heartbeats
FROM (SELECT g.province,
             {q.landscape(q.altitude_m('h.h58', "h.h71['pn7']"))} AS landscape,
             {q.climate_zone('g.province', 'g.city', q.event_month('h.h6'))} AS climate_zone
      FROM (SELECT *, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
      LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt)
GROUP BY ALL
"""


def label_heartbeats_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy 136-column labelled layout; each row's reporting date is the folder day it
    was delivered in (the legacy daily run stamped its run day)."""
    return label_legacy(t.read_table(spark, root, t.HEARTBEATS), t.read_table(spark, root, t.GEO_GRID),
                        t.read_table(spark, root, t.ROAD_GRID), F.col("folder_day"), cells=cell_lookup(spark, root))


def label_by_provider_precision(spark: SparkSession, root: str) -> DataFrame:
    """Legacy-layout labels where provider ``Cty`` takes its road from the geo grid and every
    other provider from the 0.0001-degree road grid."""
    return label_precision(t.read_table(spark, root, t.HEARTBEATS), t.read_table(spark, root, t.GEO_GRID),
                           t.read_table(spark, root, t.ROAD_GRID_FINE))


def _label_select_sql() -> str:
    from fleetlabel.operators.signals import SIGNALS

    def col(s):
        if s.name == "Fuel_TANK_Level":
            return "replace(h77, '%', '') AS Fuel_TANK_Level"
        if s.key is None:
            return f"{s.field} AS {s.name}"
        return f"{s.field}['{s.key}'] AS {s.name}"

    first, later = SIGNALS[:128], SIGNALS[128:]
    parts = [col(s) for s in first]
    parts += ["province", "city", "roadname", "highway_code", "landscape", "climate_zone", "engine_name"]
    parts += [col(s) for s in later]
    parts += ["engine_model_group", "report_date"]
    return ",\n       ".join(parts)


LABEL_HEARTBEATS_SQL = f"""
WITH {q.labelled_rows_cte(DEFAULT_AS_OF)}
SELECT {_label_select_sql()}
FROM labelled
"""


def _legacy_select_sql(road: str) -> str:
    from fleetlabel.operators.signals import legacy_signals

    def col(s):
        name = '"' + (s.legacy or s.name).replace('"', '""') + '"'
        return f"h.{s.field} AS {name}" if s.key is None else f"h.{s.field}['{s.key}'] AS {name}"

    parts = [col(s) for s in legacy_signals()]
    parts += ["g.province", "g.city", f"{road} AS roadName", "g.province AS region",
              f"{q.highway_code(road)} AS highway_code",
              f"{q.landscape(q.altitude_m('h.h58', "h.h71['pn7']"))} AS Landscape",
              f"{q.climate_zone('g.province', 'g.city', q.event_month('h.h6'))} AS Climate_Zone"]
    return ",\n       ".join(parts)


_KEYS_3_AND_4 = f"""SELECT *, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key,
             regexp_extract(h56, '([0-9]*.[0-9]{{4}})', 1) AS lat_key4,
             regexp_extract(h57, '([0-9]*.[0-9]{{4}})', 1) AS lgt_key4
      FROM heartbeat_raw"""

LABEL_HEARTBEATS_LEGACY_SQL = f"""
SELECT {_legacy_select_sql('r.roadName')},
       h.folder_day AS report_date
FROM ({_KEYS_3_AND_4}) h
LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
LEFT JOIN road_grid r ON h.lat_key = r.lat AND h.lgt_key = r.lgt
"""

LABEL_BY_PROVIDER_PRECISION_SQL = f"""
SELECT {_legacy_select_sql("CASE WHEN h.folder_provider = 'Cty' THEN g.roadName ELSE f.roadname END")},
       {q.event_month('h.h6')} AS month
FROM ({_KEYS_3_AND_4}) h
LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
LEFT JOIN road_grid_fine f ON h.folder_provider <> 'Cty' AND h.lat_key4 = f.lat AND h.lgt_key4 = f.lgt
"""
