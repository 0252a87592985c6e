"""Fleet activity reports over heartbeats: active engines, expressway traffic, per-engine daily
and weekly summaries, trips, home province, top engines and cells, speed quantiles, climate
exposure, terrain mix, fault counts and stop locations.

All counts are grouped aggregates, planned with partial (map-side) aggregation, so the busiest
engine or cell is reduced inside each map task before any shuffle.  Distinct counts shuffle the
(group, engine) pairs, never whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlabel.functions.dates import report_date, report_day, week_start
from fleetlabel.functions.geo import highway_code
from fleetlabel.functions.numbers import plain_number
from fleetlabel.functions.engines import has_text
from fleetlabel.operators import grids
from fleetlabel.operators.components import component_labels
from fleetlabel.operators.ranking import top_k_per_group, top_k_with_ties
from fleetlabel.operators.trips import segment_trips, summarize_trips
from fleetlabel.plans import sql_rules as q
from fleetlabel.plans.heartbeat_jobs import DEFAULT_AS_OF, labelled_heartbeats
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t



def _admin_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = t.read_table(spark, root, t.HEARTBEATS)
    return grids.join_admin_area(grids.with_grid_keys(raw), t.read_table(spark, root, t.GEO_GRID))


def daily_active_engines_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active engines and heartbeats per reporting date and province."""
    rows = _admin_rows(spark, root).withColumn("report_date", report_date(F.col("h6")))
    return (rows.where(F.col("report_date").isNotNull())
            .groupBy("report_date", "province")
            .agg(F.count_distinct(F.when(has_text(F.col("h64")), F.col("h64"))).alias("engines"),
                 F.count(F.lit(1)).alias("heartbeats")))


DAILY_ACTIVE_ENGINES_BY_PROVINCE_SQL = f"""
SELECT report_date, province, count(DISTINCT CASE WHEN h64 <> '' THEN h64 END) AS engines, count(*) AS heartbeats
FROM (SELECT {q.report_date('h.h6')} AS report_date, g.province, h.h64
      FROM (SELECT h6, h64, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
      LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt)
WHERE report_date IS NOT NULL
GROUP BY ALL
"""


def approx_daily_active_engines_by_province(spark: SparkSession, root: str,
                                            relative_sd: float = 0.01) -> DataFrame:
    """As ``daily_active_engines_by_province`` with the engine count estimated by
    HyperLogLog++ (mergeable sketches: no (group, engine) shuffle at all)."""
    rows = _admin_rows(spark, root).withColumn("report_date", report_date(F.col("h6")))
    return (rows.where(F.col("report_date").isNotNull())
            .groupBy("report_date", "province")
            .agg(F.approx_count_distinct(F.when(has_text(F.col("h64")), F.col("h64")), relative_sd)
                 .cast("double").alias("engines_estimate"),
                 F.count(F.lit(1)).alias("heartbeats")))


def highway_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats and distinct engines per expressway and reporting date."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    rows = grids.join_road(grids.with_grid_keys(raw), t.read_table(spark, root, t.ROAD_GRID))
    rows = rows.select("h64", highway_code(F.col("roadname")).alias("highway_code"),
                       report_date(F.col("h6")).alias("report_date"))
    return (rows.where((F.col("highway_code") != "Others") & F.col("report_date").isNotNull())
            .groupBy("report_date", "highway_code")
            .agg(F.count(F.lit(1)).alias("heartbeats"),
                 F.count_distinct(F.when(has_text(F.col("h64")), F.col("h64"))).alias("engines")))


HIGHWAY_DAILY_TRAFFIC_SQL = f"""
SELECT report_date, highway_code, count(*) AS heartbeats, count(DISTINCT CASE WHEN h64 <> '' THEN h64 END) AS engines
FROM (SELECT {q.report_date('h.h6')} AS report_date, {q.highway_code('r.roadName')} AS highway_code, h.h64
      FROM (SELECT h6, h64, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
      LEFT JOIN road_grid r ON h.lat_key = r.lat AND h.lgt_key = r.lgt)
WHERE highway_code <> 'Others' AND report_date IS NOT NULL
GROUP BY ALL
"""


def engine_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per engine and reporting date: heartbeats, first and last event time, distance driven
    and fuel used (max - min of the cumulative odometer and fuel counters)."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    rows = raw.where(has_text(F.col("h64")) & F.col("h6").isNotNull()).select(
        F.col("h64").alias("esn"), F.col("h6"), report_date(F.col("h6")).alias("report_date"),
        plain_number(F.try_element_at(F.col("h72"), F.lit("pi15"))).alias("km"),
        plain_number(F.try_element_at(F.col("h71"), F.lit("pn14"))).alias("fuel"))
    return rows.groupBy("esn", "report_date").agg(
        F.count(F.lit(1)).alias("heartbeats"),
        F.min("h6").alias("first_time"), F.max("h6").alias("last_time"),
        (F.max("km") - F.min("km")).alias("distance_km"),
        (F.max("fuel") - F.min("fuel")).alias("fuel_used"))


ENGINE_DAILY_SUMMARY_SQL = f"""
SELECT h64 AS esn, {q.report_date('h6')} AS report_date, count(*) AS heartbeats,
       min(h6) AS first_time, max(h6) AS last_time,
       max({q.plain_number("h72['pi15']")}) - min({q.plain_number("h72['pi15']")}) AS distance_km,
       max({q.plain_number("h71['pn14']")}) - min({q.plain_number("h71['pn14']")}) AS fuel_used
FROM heartbeat_raw
WHERE h64 IS NOT NULL AND h64 <> '' AND h6 IS NOT NULL
GROUP BY ALL
"""


def model_group_terrain_mix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled heartbeats per engine model group and terrain, with each terrain's share of
    the model group."""
    counts = (labelled_heartbeats(spark, root, as_of)
              .groupBy("engine_model_group", "landscape").agg(F.count(F.lit(1)).alias("heartbeats")))
    total = F.sum("heartbeats").over(Window.partitionBy("engine_model_group"))
    return counts.withColumn("share", F.col("heartbeats") / total)


MODEL_GROUP_TERRAIN_MIX_SQL = f"""
WITH {q.labelled_rows_cte(DEFAULT_AS_OF)}
SELECT engine_model_group, landscape, heartbeats,
       heartbeats / sum(heartbeats) OVER (PARTITION BY engine_model_group) AS share
FROM (SELECT engine_model_group, landscape, count(*) AS heartbeats FROM labelled GROUP BY ALL)
"""


def climate_exposure_by_engine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per engine and climate zone: distinct reporting days and heartbeats."""
    rows = labelled_heartbeats(spark, root, as_of).where(
        has_text(F.col("Engine_Serial_Number")) & F.col("report_date").isNotNull())
    return (rows.groupBy(F.col("Engine_Serial_Number").alias("esn"), "climate_zone")
            .agg(F.count_distinct("report_date").alias("days"), F.count(F.lit(1)).alias("heartbeats")))


CLIMATE_EXPOSURE_BY_ENGINE_SQL = f"""
WITH {q.labelled_rows_cte(DEFAULT_AS_OF)}
SELECT h64 AS esn, climate_zone, count(DISTINCT report_date) AS days, count(*) AS heartbeats
FROM labelled WHERE h64 IS NOT NULL AND h64 <> '' AND report_date IS NOT NULL
GROUP BY ALL
"""


def top_cells_by_heartbeats(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k busiest 0.001-degree cells by heartbeat count, all ties at the cut kept."""
    keyed = grids.with_grid_keys(t.read_table(spark, root, t.HEARTBEATS).select("h56", "h57"))
    counts = (keyed.where(F.col("lat_key").isNotNull() & (F.col("lat_key") != "")
                          & F.col("lgt_key").isNotNull() & (F.col("lgt_key") != ""))
              .groupBy("lat_key", "lgt_key").agg(F.count(F.lit(1)).alias("heartbeats")))
    return top_k_with_ties(counts, "heartbeats", k)


TOP_CELLS_BY_HEARTBEATS_SQL = f"""
SELECT lat_key, lgt_key, heartbeats, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (ORDER BY heartbeats DESC) AS rank FROM (
        SELECT {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key, count(*) AS heartbeats
        FROM heartbeat_raw
        WHERE {q.key3('h56')} <> '' AND {q.key3('h57')} <> ''
        GROUP BY ALL))
WHERE rank <= 100
"""


def approx_speed_quantiles_by_model_group(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                          accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile GPS speed per engine model group from mergeable quantile
    sketches (rank error at most n / accuracy)."""
    speeds = (labelled_heartbeats(spark, root, as_of)
              .select("engine_model_group", plain_number(F.col("GPS_Vehicle_Speed")).alias("speed"))
              .where(F.col("speed").isNotNull()))
    return speeds.groupBy("engine_model_group").agg(
        F.count(F.lit(1)).alias("speeds"),
        F.percentile_approx("speed", 0.5, accuracy).alias("p50"),
        F.percentile_approx("speed", 0.95, accuracy).alias("p95"))


def top_engines_per_province(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per province, the k engines with the most heartbeats (ties by serial number)."""
    rows = _admin_rows(spark, root).where(F.col("province").isNotNull() & has_text(F.col("h64")))
    counts = rows.groupBy("province", F.col("h64").alias("esn")).agg(F.count(F.lit(1)).alias("heartbeats"))
    ranked = top_k_per_group(counts, ["province"], [F.col("heartbeats").desc(), F.col("esn")], k)
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "esn", "heartbeats")


TOP_ENGINES_PER_PROVINCE_SQL = f"""
SELECT province, CAST(rank AS INTEGER) AS rank, esn, heartbeats FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY heartbeats DESC, esn) AS rank FROM (
        SELECT g.province, h.h64 AS esn, count(*) AS heartbeats
        FROM (SELECT h64, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
        JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
        WHERE g.province IS NOT NULL AND h.h64 <> ''
        GROUP BY ALL))
WHERE rank <= 10
"""


def engine_home_province(spark: SparkSession, root: str) -> DataFrame:
    """Each engine's home province: where it sent most heartbeats (ties by province), with
    that province's share of the engine's located heartbeats."""
    rows = _admin_rows(spark, root).where(F.col("province").isNotNull() & has_text(F.col("h64")))
    counts = rows.groupBy(F.col("h64").alias("esn"), "province").agg(F.count(F.lit(1)).alias("heartbeats"))
    counts = counts.withColumn("total", F.sum("heartbeats").over(Window.partitionBy("esn")))
    best = top_k_per_group(counts, ["esn"], [F.col("heartbeats").desc(), F.col("province")], 1)
    return best.select("esn", "province", "heartbeats", (F.col("heartbeats") / F.col("total")).alias("share"))


ENGINE_HOME_PROVINCE_SQL = f"""
SELECT esn, province, heartbeats, heartbeats / total AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY esn ORDER BY heartbeats DESC, province) AS rn,
           sum(heartbeats) OVER (PARTITION BY esn) AS total FROM (
        SELECT h.h64 AS esn, g.province, count(*) AS heartbeats
        FROM (SELECT h64, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
        JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
        WHERE g.province IS NOT NULL AND h.h64 <> ''
        GROUP BY ALL))
WHERE rn = 1
"""


def weekly_engine_activity(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats and active days per engine in Monday-to-Sunday weeks of reporting date."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    rows = raw.where(has_text(F.col("h64")) & F.col("h6").isNotNull()).select(
        F.col("h64").alias("esn"), report_day(F.col("h6")).alias("day"))
    weekly = rows.groupBy("esn", week_start(F.col("day")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("heartbeats"), F.count_distinct("day").cast("int").alias("active_days"))
    return weekly.select("esn", "week_start", F.date_sub("week_start", 7).alias("prior_week_start"),
                         "heartbeats", "active_days")


WEEKLY_ENGINE_ACTIVITY_SQL = f"""
SELECT esn, week_start, week_start - 7 AS prior_week_start, count(*) AS heartbeats,
       CAST(count(DISTINCT day) AS INTEGER) AS active_days
FROM (SELECT h64 AS esn, {q.report_day('h6')} AS day,
             {q.report_day('h6')} - CAST(isodow({q.report_day('h6')}) - 1 AS INTEGER) AS week_start
      FROM heartbeat_raw WHERE h64 IS NOT NULL AND h64 <> '' AND h6 IS NOT NULL)
GROUP BY esn, week_start
"""


def engine_trips(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Trips per engine: runs of distinct event times with no gap over ``gap_minutes``."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    points = raw.where(has_text(F.col("h64")) & F.col("h6").isNotNull()).select(F.col("h64").alias("esn"), "h6")
    trips = summarize_trips(segment_trips(points, "esn", "h6", gap_minutes), "esn", "h6")
    return trips.select("esn", "trip_no", "start_time", "end_time", "points")


ENGINE_TRIPS_SQL = """
SELECT esn, CAST(trip_no AS INTEGER) AS trip_no, min(t) AS start_time, max(t) AS end_time, count(*) AS points
FROM (SELECT esn, t, sum(start) OVER (PARTITION BY esn ORDER BY t) AS trip_no FROM (
        SELECT esn, t, CASE WHEN lag(t) OVER (PARTITION BY esn ORDER BY t) IS NULL
                             OR t - lag(t) OVER (PARTITION BY esn ORDER BY t) > INTERVAL 30 MINUTE
                            THEN 1 ELSE 0 END AS start
        FROM (SELECT DISTINCT h64 AS esn, h6 AS t FROM heartbeat_raw
              WHERE h64 IS NOT NULL AND h64 <> '' AND h6 IS NOT NULL)))
GROUP BY esn, trip_no
"""


def city_trip_flows(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Trips and engines between each origin and destination city.

    Trips are those of ``engine_trips``.  A trip begins where its first heartbeat in a known province was sent and
    ends where the last one was; without any, all four places are NULL.  Where one moment has several places, the
    lowest province and city count."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    sent = raw.where(has_text(F.col("h64")) & F.col("h6").isNotNull())
    trips = segment_trips(sent.select(F.col("h64").alias("esn"), "h6"), "esn", "h6", gap_minutes)
    cells = grids.with_grid_keys(sent).select(F.col("h64").alias("esn"), "h6", "lat_key", "lgt_key").distinct()
    # An unnamed city comes after all others.
    place = F.struct("province", F.col("city").isNull().alias("unnamed"), "city")
    placed = (grids.join_admin_area(cells, t.read_table(spark, root, t.GEO_GRID)).where("province IS NOT NULL")
              .groupBy("esn", "h6").agg(F.min(place).alias("place")))
    ends = (trips.join(placed, ["esn", "h6"], "left").withColumn("at", F.when(F.col("place").isNotNull(), F.col("h6")))
            .groupBy("esn", "trip_no").agg(F.min_by("place", "at").alias("origin"), F.max_by("place", "at").alias("destination")))
    return (ends.groupBy(*[F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("origin", "destination") for part in ("province", "city")])
            .agg(F.count("*").alias("trips"), F.count_distinct("esn").alias("engines")))


CITY_TRIP_FLOWS_SQL = f"""
WITH points AS (SELECT DISTINCT h64 AS esn, h6 AS t, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw
                WHERE h64 IS NOT NULL AND h64 <> '' AND h6 IS NOT NULL),
times AS (SELECT DISTINCT esn, t FROM points),
trips AS (SELECT esn, t, sum(start) OVER (PARTITION BY esn ORDER BY t) AS trip_no FROM (
    SELECT esn, t, CASE WHEN t - lag(t) OVER (PARTITION BY esn ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS start FROM times)),
placed AS (SELECT esn, trip_no, province, city,
                  row_number() OVER (PARTITION BY esn, trip_no ORDER BY t, province, city NULLS LAST) AS from_start,
                  row_number() OVER (PARTITION BY esn, trip_no ORDER BY t DESC, province, city NULLS LAST) AS from_end
           FROM points JOIN trips USING (esn, t) JOIN geo_grid g ON lat_key = g.lat AND lgt_key = g.lgt WHERE province IS NOT NULL)
SELECT o.province AS origin_province, o.city AS origin_city, d.province AS destination_province, d.city AS destination_city,
       count(*) AS trips, count(DISTINCT esn) AS engines
FROM (SELECT DISTINCT esn, trip_no FROM trips)
LEFT JOIN (FROM placed WHERE from_start = 1) o USING (esn, trip_no) LEFT JOIN (FROM placed WHERE from_end = 1) d USING (esn, trip_no)
GROUP BY ALL
"""


def engine_fault_episodes(spark: SparkSession, root: str, gap_hours: int = 24) -> DataFrame:
    """Episodes of each fault code per engine: runs of reports with no gap over ``gap_hours``.

    A heartbeat that doesn't list the fault ends nothing, because most list only what changed."""
    raw = t.read_table(spark, root, t.HEARTBEATS).where(has_text(F.col("h64")) & F.col("h6").isNotNull() & (F.size("h151") > 0))
    reports = raw.select(F.col("h64").alias("esn"), "h6", F.explode("h151").alias("fault")).where("fault.spn IS NOT NULL")
    # An absent failure mode is a code of its own, and a NULL would match nothing.
    code = F.struct("esn", "fault.spn", F.col("fault.fmi").isNull().alias("unset"), F.coalesce("fault.fmi", F.lit(0)).alias("fmi"))
    episodes = summarize_trips(segment_trips(reports.select(code.alias("code"), "h6"), "code", "h6", gap_hours * 60), "code", "h6")
    return episodes.select("code.esn", "code.spn", F.when(~F.col("code.unset"), F.col("code.fmi")).alias("fmi"), F.col("trip_no").alias("episode_no"),
                           "start_time", "end_time", F.col("points").alias("reports"))


ENGINE_FAULT_EPISODES_SQL = """
SELECT esn, spn, fmi, CAST(episode_no AS INTEGER) AS episode_no, min(t) AS start_time, max(t) AS end_time, count(*) AS reports
FROM (SELECT *, sum(start) OVER (PARTITION BY esn, spn, fmi ORDER BY t) AS episode_no FROM (
        SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY esn, spn, fmi ORDER BY t) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS start
        FROM (SELECT DISTINCT esn, t, fault.spn AS spn, fault.fmi AS fmi
              FROM (SELECT h64 AS esn, h6 AS t, unnest(h151) AS fault FROM heartbeat_raw WHERE h64 <> '' AND h6 IS NOT NULL)
              WHERE fault.spn IS NOT NULL)))
GROUP BY esn, spn, fmi, episode_no
"""


def active_fault_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting day and active fault code (SPN, FMI): heartbeats listing the fault (a
    heartbeat listing it twice counts once) and distinct engines reporting it."""
    raw = t.read_table(spark, root, t.HEARTBEATS).where(
        F.col("h6").isNotNull() & (F.size("h151") > 0))
    codes = raw.select(
        report_date(F.col("h6")).alias("report_date"), "h64",
        F.explode(F.array_distinct(F.transform("h151", lambda f: F.struct(
            f["spn"].alias("spn"), f["fmi"].alias("fmi"))))).alias("fault"))
    return (codes.groupBy("report_date", F.col("fault.spn").alias("spn"), F.col("fault.fmi").alias("fmi"))
            .agg(F.count(F.lit(1)).alias("heartbeats"),
                 F.count_distinct(F.when(has_text(F.col("h64")), F.col("h64"))).alias("engines")))


ACTIVE_FAULT_DAILY_COUNTS_SQL = f"""
SELECT report_date, fault.spn AS spn, fault.fmi AS fmi, count(*) AS heartbeats,
       count(DISTINCT CASE WHEN h64 <> '' THEN h64 END) AS engines
FROM (SELECT {q.report_date('h6')} AS report_date, h64,
             unnest(list_distinct(list_transform(h151, lambda f: {{'spn': f.spn, 'fmi': f.fmi}}))) AS fault
      FROM heartbeat_raw WHERE h6 IS NOT NULL AND len(h151) > 0)
GROUP BY ALL
"""


def stop_location_clusters(spark: SparkSession, root: str, max_speed_kmh: float = 1.0,
                           cell_degrees: float = 0.005, min_days: int = 2) -> DataFrame:
    """Recurring stop locations per engine.

    A stop is a heartbeat with a readable GPS speed of at most ``max_speed_kmh`` and a
    plausible position (plain decimal latitude 0-90 and longitude 0-180, not the 0.0 sentinel).
    Stops are snapped to ``cell_degrees`` cells (about 500 m), and touching cells of one engine
    are one location, so a depot on a cell border stays whole.  A location the engine stopped at
    on at least ``min_days`` distinct reporting days is recurring (a depot, a customer site).
    Per (engine, location): its first cell, the number of cells, stops, distinct days, first and
    last stop time, the centroid of the stop positions and the location's rank among the
    engine's locations by stops."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    lat = plain_number(F.col("h56"))
    lgt = plain_number(F.col("h57"))
    speed = plain_number(F.col("h63"))
    stops = raw.where(has_text(F.col("h64")) & F.col("h6").isNotNull()).select(
        F.col("h64").alias("esn"), "h6", lat.alias("lat"), lgt.alias("lgt"), speed.alias("speed"),
        report_date(F.col("h6")).alias("report_date"),
    ).where((F.col("speed") <= max_speed_kmh) & F.col("lat").between(0.0, 90.0)
            & F.col("lgt").between(0.0, 180.0) & ~((F.col("lat") == 0.0) & (F.col("lgt") == 0.0)))
    cells = stops.withColumn("cell_lat", F.floor(F.col("lat") / cell_degrees)).withColumn(
        "cell_lgt", F.floor(F.col("lgt") / cell_degrees))
    work = new_run_dir(spark, "stop_locations")
    cells.groupBy(F.struct("esn", "cell_lat", "cell_lgt").alias("cell"), "report_date").agg(
        F.count(F.lit(1)).alias("stops"), F.min("h6").alias("first_stop"), F.max("h6").alias("last_stop"),
        F.sum("lat").alias("lat"), F.sum("lgt").alias("lgt")).write.parquet(f"{work}/cell_days")
    cell_days = spark.read.parquet(f"{work}/cell_days")
    visited = cell_days.select("cell").distinct()
    # Half of the eight neighbours: the other half finds this cell.
    ahead = F.array(*[F.struct(F.col("cell.esn").alias("esn"), (F.col("cell.cell_lat") + i).alias("cell_lat"),
                               (F.col("cell.cell_lgt") + j).alias("cell_lgt")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))])
    touching = visited.select(F.col("cell").alias("a"), F.explode(ahead).alias("b")).join(visited.withColumnRenamed("cell", "b"), "b", "left_semi")
    located = (cell_days.join(component_labels(spark, touching, work).withColumnRenamed("node", "cell"), "cell", "left")
               .withColumn("location", F.coalesce("component", "cell")))
    sites = located.groupBy("location").agg(
        F.count_distinct("cell").alias("cells"), F.sum("stops").alias("stops"), F.count_distinct("report_date").alias("days"),
        F.min("first_stop").alias("first_stop"), F.max("last_stop").alias("last_stop"),
        (F.sum("lat") / F.sum("stops")).alias("center_lat"), (F.sum("lgt") / F.sum("stops")).alias("center_lgt")).select("location.*", "*")
    recurring = sites.where(F.col("days") >= min_days)
    ranked = recurring.withColumn("location_rank", F.row_number().over(
        Window.partitionBy("esn").orderBy(F.col("stops").desc(), "cell_lat", "cell_lgt")))
    return ranked.select(
        "esn", F.col("location_rank").cast("int").alias("location_rank"),
        F.round(F.col("cell_lat") * cell_degrees, 6).alias("cell_lat"),
        F.round(F.col("cell_lgt") * cell_degrees, 6).alias("cell_lgt"),
        "cells", "center_lat", "center_lgt", "stops", "days", "first_stop", "last_stop")


STOP_LOCATION_CLUSTERS_SQL = f"""
WITH RECURSIVE positions AS (
    SELECT h64 AS esn, h6, {q.plain_number('h56')} AS lat, {q.plain_number('h57')} AS lgt,
           {q.plain_number('h63')} AS speed, {q.report_date('h6')} AS report_date
    FROM heartbeat_raw WHERE h64 <> '' AND h6 IS NOT NULL
),
stops AS (
    SELECT *, floor(lat / 0.005) AS y, floor(lgt / 0.005) AS x FROM positions
    WHERE speed <= 1.0 AND lat BETWEEN 0 AND 90 AND lgt BETWEEN 0 AND 180 AND NOT (lat = 0 AND lgt = 0)
),
visited AS (SELECT DISTINCT esn, y, x FROM stops),
reach AS (
    SELECT esn, y, x, y AS to_y, x AS to_x FROM visited
    UNION
    SELECT r.esn, r.y, r.x, v.y, v.x FROM reach r JOIN visited v ON v.esn = r.esn AND abs(v.y - r.to_y) <= 1 AND abs(v.x - r.to_x) <= 1
),
located AS (SELECT esn, y, x, min((to_y, to_x)) AS first_cell FROM reach GROUP BY ALL),
sites AS (
    SELECT esn, first_cell[1] AS cell_lat, first_cell[2] AS cell_lgt, count(DISTINCT (y, x)) AS cells, count(*) AS stops,
           count(DISTINCT report_date) AS days, min(h6) AS first_stop, max(h6) AS last_stop,
           avg(lat) AS center_lat, avg(lgt) AS center_lgt
    FROM stops JOIN located USING (esn, y, x) GROUP BY ALL
)
SELECT esn, CAST(row_number() OVER (PARTITION BY esn ORDER BY stops DESC, cell_lat, cell_lgt) AS INTEGER) AS location_rank,
       round(cell_lat * 0.005, 6) AS cell_lat, round(cell_lgt * 0.005, 6) AS cell_lgt, cells, center_lat, center_lgt, stops, days,
       first_stop, last_stop
FROM sites WHERE days >= 2
"""


def engine_fuel_efficiency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fuel used per 100 km for each engine and reporting day, without counter resets.

    Consecutive readings of the cumulative distance and fuel counters are compared; a step in
    which either falls is a reset and adds nothing.  Repeated readings are merged first.  An
    engine's day is the largest group that one task orders."""
    counter = lambda c: F.when(c.rlike(r"^[0-9]+([.][0-9]+)?$") & (c != "65535"), c.cast("double"))
    readings = (t.read_table(spark, root, t.HEARTBEATS)
                .where(has_text(F.col("h64")) & F.col("h6").isNotNull())
                .select(F.col("h64").alias("esn"), report_date(F.col("h6")).alias("report_date"), F.col("h6").alias("time"),
                        counter(F.try_element_at("h72", F.lit("pi15"))).alias("km"), counter(F.try_element_at("h71", F.lit("pn14"))).alias("fuel"))
                .where("km IS NOT NULL AND fuel IS NOT NULL").distinct())
    order = Window.partitionBy("esn", "report_date").orderBy("time", "km", "fuel")
    steps = readings.withColumns({"d_km": F.col("km") - F.lag("km").over(order), "d_fuel": F.col("fuel") - F.lag("fuel").over(order)})
    reset = (F.col("d_km") < 0) | (F.col("d_fuel") < 0)
    gained = lambda c: F.coalesce(F.sum(F.when(~reset, F.col(c))), F.lit(0.0))
    return (steps.groupBy("esn", "report_date")
            .agg(gained("d_km").alias("distance_km"), gained("d_fuel").alias("fuel_used"), F.count(F.when(reset, 1)).alias("resets"))
            .withColumn("fuel_per_100km", F.when(F.col("distance_km") != 0, 100 * F.col("fuel_used") / F.col("distance_km"))))


ENGINE_FUEL_EFFICIENCY_DAILY_SQL = """
WITH texts AS (
    SELECT DISTINCT h64 AS esn, strftime(h6 + INTERVAL 8 HOUR, '%Y%m%d') AS report_date, h6 AS time,
           h72['pi15'] AS km, h71['pn14'] AS fuel
    FROM heartbeat_raw WHERE h64 <> '' AND h6 IS NOT NULL),
readings AS (
    SELECT DISTINCT esn, report_date, time, TRY_CAST(km AS DOUBLE) AS km, TRY_CAST(fuel AS DOUBLE) AS fuel
    FROM texts WHERE regexp_full_match(km, '[0-9]+([.][0-9]+)?') AND km <> '65535'
                 AND regexp_full_match(fuel, '[0-9]+([.][0-9]+)?') AND fuel <> '65535'),
steps AS (
    SELECT esn, report_date, km - lag(km) OVER w AS d_km, fuel - lag(fuel) OVER w AS d_fuel
    FROM readings WINDOW w AS (PARTITION BY esn, report_date ORDER BY time, km, fuel)),
days AS (
    SELECT esn, report_date, coalesce(sum(d_km) FILTER (WHERE d_km >= 0 AND d_fuel >= 0), 0) AS distance_km,
           coalesce(sum(d_fuel) FILTER (WHERE d_km >= 0 AND d_fuel >= 0), 0) AS fuel_used,
           count(*) FILTER (WHERE d_km < 0 OR d_fuel < 0) AS resets
    FROM steps GROUP BY 1, 2)
SELECT *, CASE WHEN distance_km <> 0 THEN 100 * fuel_used / distance_km END AS fuel_per_100km FROM days
"""
