"""Data-quality and delivery monitoring over raw heartbeats and grids: grid key coverage,
duplicate grid keys, retransmitted heartbeats, late deliveries, unknown engines, signal key
coverage, undeclared keys, numeric signal quality, folder-day inventory and review samples.

Heavy inputs are pre-aggregated before any join: coverage joins distinct (folder, cell) counts
to distinct grid keys, and the unknown-engine check joins distinct (provider, engine) counts to
the registry, so the join inputs grow with cells and engines, not with heartbeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.functions.dates import folder_day_date, report_day
from fleetlabel.functions.numbers import PLAIN_NUMBER
from fleetlabel.functions.engines import has_text
from fleetlabel.operators import grids
from fleetlabel.operators.identity import duplicate_counts
from fleetlabel.operators.sampling import read_with_positions, sample_per_group
from fleetlabel.operators.signals import NUMERIC_GROUPS, SIGNAL_GROUPS, declared_keys
from fleetlabel.plans import sql_rules as q
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t

FOLDER = ("folder_provider", "folder_day")



def grid_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per provider folder day: heartbeats, rows with usable grid keys, and rows whose keys
    have a geo grid and a road grid match (never multiplied by duplicate grid keys)."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    keyed = grids.with_grid_keys(raw.select(*FOLDER, "h56", "h57"))
    cells = keyed.groupBy(*FOLDER, "lat_key", "lgt_key").agg(F.count(F.lit(1)).alias("n"))
    cells = grids.has_match(cells, t.read_table(spark, root, t.GEO_GRID), "geo")
    cells = grids.has_match(cells, t.read_table(spark, root, t.ROAD_GRID), "road")
    usable = (F.col("lat_key").isNotNull() & (F.col("lat_key") != "")
              & F.col("lgt_key").isNotNull() & (F.col("lgt_key") != ""))
    return cells.groupBy(*FOLDER).agg(
        F.sum("n").alias("heartbeats"),
        F.sum(F.when(usable, F.col("n")).otherwise(0)).alias("keyed"),
        F.sum(F.when(F.col("geo"), F.col("n")).otherwise(0)).alias("geo_matched"),
        F.sum(F.when(F.col("road"), F.col("n")).otherwise(0)).alias("road_matched"))


GRID_KEY_COVERAGE_SQL = f"""
SELECT folder_provider, folder_day, count(*) AS heartbeats,
       count(*) FILTER (WHERE lat_key <> '' AND lgt_key <> '') AS keyed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM geo_grid g WHERE g.lat = h.lat_key AND g.lgt = h.lgt_key)) AS geo_matched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM road_grid r WHERE r.lat = h.lat_key AND r.lgt = h.lgt_key)) AS road_matched
FROM (SELECT folder_provider, folder_day, {q.key3('h56')} AS lat_key, {q.key3('h57')} AS lgt_key FROM heartbeat_raw) h
GROUP BY ALL
"""


def duplicate_grid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells keyed more than once in any of the three grids, with how many of the
    repeated rows actually differ."""
    parts = []
    for name in (t.GEO_GRID, t.ROAD_GRID, t.ROAD_GRID_FINE):
        grid = t.read_table(spark, root, name)
        whole = F.struct(*[F.col(c) for c in grid.columns])
        parts.append(grid.groupBy("lat", "lgt")
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
                     .where(F.col("rows") >= 2)
                     .select(F.lit(name).alias("grid"), "lat", "lgt", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_GRID_KEYS_SQL = """
SELECT 'geo_grid' AS grid, lat, lgt, count(*) AS rows, count(DISTINCT (lat, lgt, province, city, roadName)) AS distinct_rows
FROM geo_grid GROUP BY lat, lgt HAVING count(*) >= 2
UNION ALL
SELECT 'road_grid', lat, lgt, count(*), count(DISTINCT (lat, lgt, roadName))
FROM road_grid GROUP BY lat, lgt HAVING count(*) >= 2
UNION ALL
SELECT 'road_grid_fine', lat, lgt, count(*), count(DISTINCT (lgt, lat, roadname, high_resolution))
FROM road_grid_fine GROUP BY lat, lgt HAVING count(*) >= 2
"""


def duplicate_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Per provider folder day: rows, distinct rows and retransmitted copies."""
    return duplicate_counts(t.read_table(spark, root, t.HEARTBEATS), list(FOLDER)).select(
        *FOLDER, "rows", "distinct_rows", "repeated_rows")


RAW_COLUMNS = ("folder_provider", "folder_day", "h5", "h6", "h30", "h43", "h44", "h53", "h54", "h55", "h56",
               "h57", "h58", "h59", "h60", "h62", "h63", "h64", "h70", "h71", "h72", "h73", "h74", "h75",
               "h76", "h77", "h78", "h79", "h80", "h151")

DUPLICATE_HEARTBEATS_SQL = f"""
SELECT folder_provider, folder_day, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT folder_provider, folder_day, count(*) AS c
      FROM (SELECT * REPLACE (list_sort(map_entries(h70)) AS h70, list_sort(map_entries(h71)) AS h71,
                              list_sort(map_entries(h72)) AS h72) FROM heartbeat_raw)
      GROUP BY {", ".join(RAW_COLUMNS)})
GROUP BY ALL
"""


def late_heartbeats_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per provider folder day and lag in days (folder day minus reporting date): heartbeats."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    lag = F.datediff(folder_day_date(F.col("folder_day")), report_day(F.col("h6"))).cast("int")
    return raw.groupBy(*FOLDER, lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("heartbeats"))


LATE_HEARTBEATS_PROFILE_SQL = f"""
SELECT folder_provider, folder_day,
       CAST(date_diff('day', {q.report_day('h6')}, strptime(folder_day, '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
       count(*) AS heartbeats
FROM heartbeat_raw GROUP BY ALL
"""


def unknown_engine_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: heartbeats, heartbeats without a serial number, heartbeats whose serial
    number is not registered, and how many distinct unregistered serial numbers appear."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    per_engine = raw.groupBy("folder_provider", "h64").agg(F.count(F.lit(1)).alias("n"))
    registered = (t.read_table(spark, root, t.ENGINE_REGISTRY)
                  .select(F.col("ENGINE_SERIAL_NUM").alias("_r_esn")).distinct())
    flagged = per_engine.join(registered, F.col("h64") == F.col("_r_esn"), "left")
    unregistered = has_text(F.col("h64")) & F.col("_r_esn").isNull()
    return flagged.groupBy("folder_provider").agg(
        F.sum("n").alias("heartbeats"),
        F.sum(F.when(~has_text(F.col("h64")), F.col("n")).otherwise(0)).alias("missing_esn"),
        F.sum(F.when(unregistered, F.col("n")).otherwise(0)).alias("unregistered"),
        F.count(F.when(unregistered, F.lit(1))).alias("unregistered_esns"))


UNKNOWN_ENGINE_HEARTBEATS_SQL = """
SELECT folder_provider, count(*) AS heartbeats,
       count(*) FILTER (WHERE h64 IS NULL OR h64 = '') AS missing_esn,
       count(*) FILTER (WHERE h64 <> '' AND h64 NOT IN (SELECT ENGINE_SERIAL_NUM FROM engine_registry)) AS unregistered,
       count(DISTINCT h64) FILTER (WHERE h64 <> '' AND h64 NOT IN (SELECT ENGINE_SERIAL_NUM FROM engine_registry)) AS unregistered_esns
FROM heartbeat_raw GROUP BY ALL
"""


def _declared() -> list[tuple[str, str]]:
    return [(g, k) for g in SIGNAL_GROUPS for k in declared_keys(g)]


def _declared_entries(raw: DataFrame, groups, with_provider: bool, with_value: bool) -> DataFrame:
    """One row per declared map entry of the given signal groups: (folder_provider?,
    signal_group, signal_key, value?).  A map holds a key at most once, so counting these rows
    counts heartbeats holding the key."""
    parts = []
    for g in groups:
        declared = declared_keys(g)
        cols = (["folder_provider"] if with_provider else [])
        entries = raw.select(*cols, F.explode(F.col(g)).alias("signal_key", "value"))
        entries = entries.where(F.col("signal_key").isin(declared))
        keep = [*cols, F.lit(g).alias("signal_group"), "signal_key"] + (["value"] if with_value else [])
        parts.append(entries.select(*keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dictionary_rows(df: DataFrame, groups) -> DataFrame:
    """Each row of ``df`` once per declared key of ``groups`` (signal_group, signal_key)."""
    keys = F.array(*[F.struct(F.lit(g).alias("signal_group"), F.lit(k).alias("signal_key"))
                     for g in groups for k in declared_keys(g)])
    return df.select("*", F.inline(keys))


def signal_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and declared signal key: the provider's rows, rows whose map holds the
    key, and the share.  Map entries are exploded and counted with partial aggregation, so each
    task forwards at most (providers x keys) counters."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    present = (_declared_entries(raw, SIGNAL_GROUPS, with_provider=True, with_value=False)
               .groupBy("folder_provider", "signal_group", "signal_key").agg(F.count(F.lit(1)).alias("present")))
    providers = raw.groupBy("folder_provider").agg(F.count(F.lit(1)).alias("rows"))
    grid = _dictionary_rows(providers, SIGNAL_GROUPS)
    out = grid.join(present, ["folder_provider", "signal_group", "signal_key"], "left")
    out = out.withColumn("present", F.coalesce(F.col("present"), F.lit(0)).cast("bigint"))
    return out.select("folder_provider", "signal_group", "signal_key", "rows", "present",
                      (F.col("present") / F.col("rows")).alias("share"))


def _keys_values_sql() -> str:
    return "VALUES " + ", ".join(f"('{g}', '{k}')" for g, k in _declared())


SIGNAL_KEY_COVERAGE_SQL = f"""
WITH keys(signal_group, signal_key) AS ({_keys_values_sql()}),
prov AS (SELECT folder_provider, count(*) AS rows FROM heartbeat_raw GROUP BY ALL),
held AS (
    SELECT folder_provider, signal_group, signal_key, count(*) AS present FROM (
        SELECT folder_provider, 'h70' AS signal_group, unnest(map_keys(h70)) AS signal_key FROM heartbeat_raw
        UNION ALL SELECT folder_provider, 'h71', unnest(map_keys(h71)) FROM heartbeat_raw
        UNION ALL SELECT folder_provider, 'h72', unnest(map_keys(h72)) FROM heartbeat_raw)
    GROUP BY ALL)
SELECT p.folder_provider, k.signal_group, k.signal_key, p.rows, coalesce(h.present, 0) AS present,
       coalesce(h.present, 0) / p.rows AS share
FROM prov p CROSS JOIN keys k
LEFT JOIN held h ON h.folder_provider = p.folder_provider AND h.signal_group = k.signal_group
                AND h.signal_key = k.signal_key
"""


def undeclared_signal_keys(spark: SparkSession, root: str) -> DataFrame:
    """Signal map keys that the dictionary does not declare, with the heartbeat rows holding
    each, per provider."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    parts = []
    for g in SIGNAL_GROUPS:
        declared = declared_keys(g)
        keys = F.map_keys(F.col(g))
        rows = raw.where(F.exists(keys, lambda k: ~k.isin(declared))).select(
            "folder_provider", F.explode(keys).alias("signal_key"))
        parts.append(rows.where(~F.col("signal_key").isin(declared))
                     .select(F.lit(g).alias("signal_group"), "signal_key", "folder_provider"))
    allkeys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allkeys.groupBy("signal_group", "signal_key", "folder_provider").agg(F.count(F.lit(1)).alias("rows"))


UNDECLARED_SIGNAL_KEYS_SQL = f"""
WITH keys(signal_group, signal_key) AS ({_keys_values_sql()})
SELECT signal_group, signal_key, folder_provider, count(*) AS rows FROM (
    SELECT folder_provider, 'h70' AS signal_group, unnest(map_keys(h70)) AS signal_key FROM heartbeat_raw
    UNION ALL SELECT folder_provider, 'h71', unnest(map_keys(h71)) FROM heartbeat_raw
    UNION ALL SELECT folder_provider, 'h72', unnest(map_keys(h72)) FROM heartbeat_raw) e
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.signal_group = e.signal_group AND k.signal_key = e.signal_key)
GROUP BY ALL
"""


def signal_numeric_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric signal key: rows holding it, empty values, plain numbers and other text."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    v = F.col("value")
    stats = (_declared_entries(raw, NUMERIC_GROUPS, with_provider=False, with_value=True)
             .groupBy("signal_group", "signal_key")
             .agg(F.count(F.lit(1)).alias("present"),
                  F.count(F.when(v.isNull() | (v == ""), F.lit(1))).alias("empty"),
                  F.count(F.when(v.rlike(PLAIN_NUMBER), F.lit(1))).alias("numeric")))
    keys = _dictionary_rows(spark.range(1), NUMERIC_GROUPS).drop("id")
    out = keys.join(stats, ["signal_group", "signal_key"], "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("present", "empty", "numeric")]
    out = out.select("signal_group", "signal_key", *counts)
    return out.withColumn("other", F.col("present") - F.col("empty") - F.col("numeric"))


SIGNAL_NUMERIC_QUALITY_SQL = f"""
WITH keys(signal_group, signal_key) AS ({_keys_values_sql()}),
entries AS (
    SELECT 'h71' AS signal_group, unnest(map_entries(h71)) AS e FROM heartbeat_raw
    UNION ALL SELECT 'h72', unnest(map_entries(h72)) FROM heartbeat_raw),
stats AS (
    SELECT signal_group, e.key AS signal_key, count(*) AS present,
           count(*) FILTER (WHERE e.value IS NULL OR e.value = '') AS empty,
           count(*) FILTER (WHERE regexp_full_match(e.value, '-?[0-9]+(\\.[0-9]+)?')) AS numeric
    FROM entries GROUP BY ALL)
SELECT k.signal_group, k.signal_key, coalesce(present, 0) AS present, coalesce(empty, 0) AS empty,
       coalesce(numeric, 0) AS numeric, coalesce(present, 0) - coalesce(empty, 0) - coalesce(numeric, 0) AS other
FROM keys k LEFT JOIN stats s ON s.signal_group = k.signal_group AND s.signal_key = k.signal_key
WHERE k.signal_group IN ('h71', 'h72')
"""


def provider_day_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered provider folder day: rows, engines, rows without time, event-time range."""
    raw = t.read_table(spark, root, t.HEARTBEATS)
    return raw.groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(has_text(F.col("h64")), F.col("h64"))).alias("esns"),
        F.count(F.when(F.col("h6").isNull(), F.lit(1))).alias("null_times"),
        F.min("h6").alias("min_time"), F.max("h6").alias("max_time"))


PROVIDER_DAY_INVENTORY_SQL = """
SELECT folder_provider, folder_day, count(*) AS rows, count(DISTINCT CASE WHEN h64 <> '' THEN h64 END) AS esns,
       count(*) FILTER (WHERE h6 IS NULL) AS null_times, min(h6) AS min_time, max(h6) AS max_time
FROM heartbeat_raw GROUP BY ALL
"""


def sample_heartbeats_per_provider_day(spark: SparkSession, root: str, k: int = 50, seed: int = 20200825) -> DataFrame:
    """Up to k uniformly drawn heartbeats from every provider folder day, for manual review.

    Positions are drawn from narrow rows and written; only then are the chosen rows read in full."""
    rows = read_with_positions(spark, t.table_path(root, t.HEARTBEATS))
    position = ["_file", "_row"]
    chosen = f"{new_run_dir(spark, 'sampled_positions')}/positions"
    sample_per_group(rows.select(*FOLDER, *position), list(FOLDER), k, seed, position=position).select(*position).write.parquet(chosen)
    return rows.join(spark.read.parquet(chosen), position, "left_semi").drop(*position)
