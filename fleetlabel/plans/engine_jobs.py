"""Engine master jobs: build-record selection, platform / emission / name derivation, VIN rule
parsing and decoding, the 21-column master, calibration snapshots and reconciliation audits.

Engine-side tables grow with the fleet, not with telemetry volume.  Joins between them are
left to Spark's size statistics (broadcast when a side is measured small, sort-merge
otherwise); the rule file is tiny and is broadcast on its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.operators.components import component_sizes, connected_components
from fleetlabel.operators.engines import latest_engine_build as select_latest_builds
from fleetlabel.operators.vin import VIN_COLUMNS, decode_vins as decode_vin_attributes
from fleetlabel.operators.vin import parse_vin_rules as split_vin_rules
from fleetlabel.operators.vin import tokenize_vins as vin_tokens
from fleetlabel.operators.vin import vin_position_attributes as position_attributes
from fleetlabel.plans import sql_rules as q
from fleetlabel.plans.engine_master import (
    build_engine_master as assemble_master,
    engine_identity,
    join_trim,
    select_trim_snapshot as pick_snapshot,
)
from fleetlabel.session import new_run_dir
from fleetlabel.sources import tables as t

DEFAULT_AS_OF = "2020-09-14"
DEFAULT_RUN_TIME = "2020-09-14 10:00:00"


def _registry(spark, root):
    return t.read_table(spark, root, t.ENGINE_REGISTRY)


def _builds(spark, root):
    return t.read_table(spark, root, t.ENGINE_BUILD)


def _rules(spark, root):
    rules, _ = split_vin_rules(t.read_table(spark, root, t.VIN_RULE_LINES))
    return rules


def _labels(spark, root, as_of=DEFAULT_AS_OF):
    return engine_identity(_registry(spark, root), _builds(spark, root), as_of)


def latest_engine_build(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Eligible domestic build records, one deterministic latest record per engine."""
    return select_latest_builds(_builds(spark, root), as_of)


def _engine_cte_sql(select: str) -> str:
    return f"WITH {q.engine_labels_cte(DEFAULT_AS_OF)}\n{select}"


LATEST_ENGINE_BUILD_SQL = _engine_cte_sql("SELECT * FROM latest_build")


def engine_platform_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per registry row: raw platform text, normalised platform and cleaned displacement."""
    return _labels(spark, root, as_of).select("ESN", "raw_platform", "PLATFORM", "DISPLACEMENT")


ENGINE_PLATFORM_LABELS_SQL = _engine_cte_sql("SELECT ESN, raw_platform, PLATFORM, DISPLACEMENT FROM engine_labels")


def engine_emission_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per registry row: emission source text and standard emission level name."""
    return _labels(spark, root, as_of).select("ESN", "source", "EMISSION_LEVEL")


ENGINE_EMISSION_LABELS_SQL = _engine_cte_sql("SELECT ESN, source, EMISSION_LEVEL FROM engine_labels")


def engine_names(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per registry row: plant, dates, engine name and reporting model group."""
    return _labels(spark, root, as_of).select(
        "ESN", "TSP", "PLANT", "BUILD_DATE", "CREATE_TIME", "ENGINE_NAME", "engine_model_group")


ENGINE_NAMES_SQL = _engine_cte_sql(
    "SELECT ESN, TSP, PLANT, BUILD_DATE, CREATE_TIME, ENGINE_NAME, engine_model_group FROM engine_labels")


def platform_alias_audit(spark: SparkSession, root: str) -> DataFrame:
    """How raw platform texts map to normalised platforms (unmatched aliases stay unchanged)."""
    labels = engine_platform_labels(spark, root)
    return labels.groupBy("raw_platform").agg(
        F.min("PLATFORM").alias("PLATFORM"), F.count(F.lit(1)).alias("rows")).withColumn(
        "changed", ~F.col("PLATFORM").eqNullSafe(F.col("raw_platform")))


PLATFORM_ALIAS_AUDIT_SQL = _engine_cte_sql(
    "SELECT raw_platform, min(PLATFORM) AS PLATFORM, count(*) AS rows, "
    "min(PLATFORM) IS DISTINCT FROM raw_platform AS changed FROM engine_labels GROUP BY raw_platform")


def emission_alias_audit(spark: SparkSession, root: str) -> DataFrame:
    """How emission source texts map to standard levels; ``mapped`` is false for values that
    pass through unrecognised."""
    labels = engine_emission_labels(spark, root)
    return labels.groupBy("source").agg(
        F.min("EMISSION_LEVEL").alias("EMISSION_LEVEL"), F.count(F.lit(1)).alias("rows")).withColumn(
        "mapped", ~F.col("EMISSION_LEVEL").eqNullSafe(F.col("source")))


EMISSION_ALIAS_AUDIT_SQL = _engine_cte_sql(
    "SELECT source, min(EMISSION_LEVEL) AS EMISSION_LEVEL, count(*) AS rows, "
    "min(EMISSION_LEVEL) IS DISTINCT FROM source AS mapped FROM engine_labels GROUP BY source")


def build_registry_reconciliation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Serial numbers in either the registry or the build records, with row counts on each
    side, whether an eligible build exists, and which side lacks the engine."""
    reg = _registry(spark, root).groupBy(F.col("ENGINE_SERIAL_NUM").alias("esn")).agg(
        F.count(F.lit(1)).alias("registry_rows"))
    bld = _builds(spark, root).groupBy(F.col("ESN_NEW").cast("string").alias("esn")).agg(
        F.count(F.lit(1)).alias("build_rows"))
    eligible = latest_engine_build(spark, root, as_of).select(
        F.col("ESN").cast("string").alias("esn"), F.lit(True).alias("eligible_build"))
    both = reg.join(bld, "esn", "full").join(eligible, "esn", "left")
    return both.select(
        "esn",
        F.coalesce("registry_rows", F.lit(0)).alias("registry_rows"),
        F.coalesce("build_rows", F.lit(0)).alias("build_rows"),
        F.coalesce("eligible_build", F.lit(False)).alias("eligible_build"),
    ).withColumn("status", F.when((F.col("registry_rows") > 0) & (F.col("build_rows") > 0), "both")
                 .when(F.col("registry_rows") > 0, "registry_only").otherwise("build_only"))


BUILD_REGISTRY_RECONCILIATION_SQL = _engine_cte_sql("""
SELECT esn, coalesce(registry_rows, 0) AS registry_rows, coalesce(build_rows, 0) AS build_rows,
       esn IN (SELECT CAST(ESN AS VARCHAR) FROM latest_build) AS eligible_build,
       CASE WHEN coalesce(registry_rows, 0) > 0 AND coalesce(build_rows, 0) > 0 THEN 'both'
            WHEN coalesce(registry_rows, 0) > 0 THEN 'registry_only' ELSE 'build_only' END AS status
FROM (SELECT ENGINE_SERIAL_NUM AS esn, count(*) AS registry_rows FROM engine_registry GROUP BY 1) r
FULL JOIN (SELECT CAST(ESN_NEW AS VARCHAR) AS esn, count(*) AS build_rows FROM engine_build GROUP BY 1) b USING (esn)
""")


def registry_duplicate_esns(spark: SparkSession, root: str) -> DataFrame:
    """Engines registered more than once, and how their registrations differ."""
    reg = _registry(spark, root)
    whole = F.struct(*[F.col(c) for c in reg.columns])
    return (reg.groupBy(F.col("ENGINE_SERIAL_NUM").alias("esn"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"),
                 F.array_sort(F.collect_set("TSP")).alias("tsps"),
                 F.array_sort(F.collect_set("VIN")).alias("vins"),
                 F.min("create_time").alias("first_created"), F.max("create_time").alias("last_created"))
            .where(F.col("rows") >= 2))


REGISTRY_DUPLICATE_ESNS_SQL = """
SELECT ENGINE_SERIAL_NUM AS esn, count(*) AS rows,
       count(DISTINCT (ENGINE_SERIAL_NUM, TSP, VIN, ENGINE_MODEL, DISPLACEMENT_STANDARD, MANUFACTURING_PLANT,
                       DISPLACEMENT, create_time)) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(TSP) FILTER (WHERE TSP IS NOT NULL))), []) AS tsps,
       coalesce(list_sort(list_distinct(list(VIN) FILTER (WHERE VIN IS NOT NULL))), []) AS vins,
       min(create_time) AS first_created, max(create_time) AS last_created
FROM engine_registry GROUP BY 1 HAVING count(*) >= 2
"""


def parse_vin_rules(spark: SparkSession, root: str) -> DataFrame:
    """Typed rule rows of the VIN rule file (blank lines skipped, short lines quarantined)."""
    return _rules(spark, root)


PARSE_VIN_RULES_SQL = """
SELECT line_no, f[1] AS wmi, f[3] AS position, f[4] AS code, f[5] AS attribute, f[6] AS value, f[7] AS upper_value
FROM (SELECT line_no, string_split(line, ',') AS f FROM vin_rule_lines WHERE line <> '')
WHERE len(f) >= 7
"""


def vin_rule_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rule lines rejected as malformed, with line number, text and reason."""
    _, quarantine = split_vin_rules(t.read_table(spark, root, t.VIN_RULE_LINES))
    return quarantine


VIN_RULE_QUARANTINE_SQL = """
SELECT line_no, line, 'fewer than 7 comma-separated fields' AS reason
FROM vin_rule_lines WHERE line <> '' AND len(string_split(line, ',')) < 7
"""


def tokenize_vins(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen lookup tokens of every distinct valid registry VIN."""
    return vin_tokens(_registry(spark, root))


TOKENIZE_VINS_SQL = """
SELECT VIN, CAST(token_no AS INTEGER) AS token_no,
       CASE WHEN token_no = 1 THEN substr(VIN, 1, 3)
            WHEN token_no + 2 = 10 AND substr(VIN, 1, 3) NOT IN ('LGA', 'LRD', 'LJ1') THEN ''
            ELSE substr(VIN, 1, 3) END AS wmi,
       CASE WHEN token_no = 1 THEN '123' ELSE CAST(token_no + 2 AS VARCHAR) END AS position,
       CASE WHEN token_no = 1 THEN substr(VIN, 1, 3) ELSE substr(VIN, token_no + 2, 1) END AS code
FROM (SELECT DISTINCT VIN FROM engine_registry WHERE length(VIN) = 17), range(1, 16) r(token_no)
"""


def vin_position_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes each maker and VIN position can decode."""
    return position_attributes(_rules(spark, root))


VIN_POSITION_ATTRIBUTES_SQL = f"SELECT DISTINCT wmi, position, attribute FROM ({PARSE_VIN_RULES_SQL})"


def decode_vins(spark: SparkSession, root: str) -> DataFrame:
    """Eleven vehicle attributes for every distinct registry VIN."""
    return decode_vin_attributes(_registry(spark, root), _rules(spark, root))


DECODE_VINS_SQL = f"WITH {q.vin_decode_cte()}\nSELECT * FROM decoded_vins"


def build_engine_master(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 21-column engine master, one row per registry row."""
    return assemble_master(_registry(spark, root), _builds(spark, root),
                           t.read_table(spark, root, t.VIN_RULE_LINES), as_of)


BUILD_ENGINE_MASTER_SQL = f"WITH {q.engine_master_cte(DEFAULT_AS_OF)}\nSELECT * FROM engine_master"


def vin_decode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per maker code: valid VINs, how often the maker name was replaced by the raw code, and
    how many VINs decode their year, their type and all eleven attributes."""
    d = decode_vins(spark, root).where(F.length("VIN") == 17).withColumn("wmi", F.substring("VIN", 1, 3))
    full = None
    for c in VIN_COLUMNS:
        cond = F.col(c) != ""
        full = cond if full is None else full & cond
    return d.groupBy("wmi").agg(
        F.count_distinct("VIN").alias("vins"),
        F.count(F.when(F.col("VIN_OEM") == F.col("wmi"), F.lit(1))).alias("oem_is_wmi"),
        F.count(F.when(F.col("VIN_BUILD_YEAR") != "", F.lit(1))).alias("year_decoded"),
        F.count(F.when(F.col("VIN_VECHICLE_TYPE") != "", F.lit(1))).alias("type_decoded"),
        F.count(F.when(full, F.lit(1))).alias("full"))


VIN_DECODE_COVERAGE_SQL = f"""
WITH {q.vin_decode_cte()}
SELECT substr(VIN, 1, 3) AS wmi, count(DISTINCT VIN) AS vins,
       count(*) FILTER (WHERE VIN_OEM = substr(VIN, 1, 3)) AS oem_is_wmi,
       count(*) FILTER (WHERE VIN_BUILD_YEAR <> '') AS year_decoded,
       count(*) FILTER (WHERE VIN_VECHICLE_TYPE <> '') AS type_decoded,
       count(*) FILTER (WHERE {" AND ".join(f"{c} <> ''" for c in VIN_COLUMNS)}) AS full
FROM decoded_vins WHERE length(VIN) = 17 GROUP BY 1
"""


def vin_mismatch_heartbeat_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered engines whose heartbeats report a VIN that the registry does not hold for
    that engine (pairs are counted before the join, so heartbeats never meet the registry)."""
    hb = t.read_table(spark, root, t.HEARTBEATS)
    pairs = (hb.where(F.col("h64").isNotNull() & (F.col("h64") != "") & F.col("h44").isNotNull() & (F.col("h44") != ""))
             .groupBy(F.col("h64").alias("esn"), F.col("h44").alias("heartbeat_vin"))
             .agg(F.count(F.lit(1)).alias("heartbeats")))
    reg = _registry(spark, root).groupBy(F.col("ENGINE_SERIAL_NUM").alias("esn")).agg(
        F.array_sort(F.collect_set("VIN")).alias("registry_vins"))
    joined = pairs.join(reg, "esn")
    return joined.where(~F.array_contains("registry_vins", F.col("heartbeat_vin"))).select(
        "esn", "heartbeat_vin", "heartbeats", "registry_vins")


VIN_MISMATCH_HEARTBEAT_REGISTRY_SQL = """
SELECT p.esn, p.heartbeat_vin, p.heartbeats, r.registry_vins
FROM (SELECT h64 AS esn, h44 AS heartbeat_vin, count(*) AS heartbeats FROM heartbeat_raw
      WHERE h64 <> '' AND h44 <> '' GROUP BY ALL) p
JOIN (SELECT ENGINE_SERIAL_NUM AS esn,
             coalesce(list_sort(list_distinct(list(VIN) FILTER (WHERE VIN IS NOT NULL))), []) AS registry_vins
      FROM engine_registry GROUP BY 1) r ON p.esn = r.esn
WHERE NOT list_contains(r.registry_vins, p.heartbeat_vin)
"""


def esn_vin_components(spark: SparkSession, root: str) -> DataFrame:
    """Engines and vehicles linked by registrations or heartbeats, grouped into connected
    components labelled by their smallest serial number (engine swaps show up as components
    with several engines or several vehicles)."""
    work = new_run_dir(spark, "esn_vin_components")
    reg = _registry(spark, root).select(F.col("ENGINE_SERIAL_NUM").alias("esn"), F.col("VIN").alias("vin"))
    hb = t.read_table(spark, root, t.HEARTBEATS).select(F.col("h64").alias("esn"), F.col("h44").alias("vin"))
    edges = reg.unionByName(hb).where(
        F.col("esn").isNotNull() & (F.col("esn") != "") & F.col("vin").isNotNull() & (F.col("vin") != ""))
    return component_sizes(connected_components(spark, edges, work))


ESN_VIN_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT esn, vin FROM (
        SELECT ENGINE_SERIAL_NUM AS esn, VIN AS vin FROM engine_registry
        UNION ALL SELECT h64, h44 FROM heartbeat_raw)
    WHERE esn <> '' AND vin <> ''
),
reach(esn, other) AS (
    SELECT DISTINCT esn, esn FROM edges
    UNION
    SELECT r.esn, e2.esn FROM reach r JOIN edges e1 ON e1.esn = r.other JOIN edges e2 ON e2.vin = e1.vin
),
esn_component AS (SELECT esn, min(other) AS component FROM reach GROUP BY esn),
nodes AS (
    SELECT 'esn' AS node_type, esn AS node, component FROM esn_component
    UNION ALL
    SELECT 'vin', e.vin, min(c.component) FROM edges e JOIN esn_component c ON e.esn = c.esn GROUP BY e.vin
)
SELECT n.node_type, n.node, n.component, s.esns, s.vins
FROM nodes n JOIN (SELECT component, count(*) FILTER (WHERE node_type = 'esn') AS esns,
                          count(*) FILTER (WHERE node_type = 'vin') AS vins
                   FROM nodes GROUP BY component) s ON n.component = s.component
"""


def fleet_composition(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Registered fleet by engine name, model group and plant: engines and master rows."""
    return _labels(spark, root, as_of).groupBy("ENGINE_NAME", "engine_model_group", "PLANT").agg(
        F.count_distinct("ESN").alias("engines"), F.count(F.lit(1)).alias("rows"))


FLEET_COMPOSITION_SQL = _engine_cte_sql(
    "SELECT ENGINE_NAME, engine_model_group, PLANT, count(DISTINCT ESN) AS engines, count(*) AS rows "
    "FROM engine_labels GROUP BY ALL")


def select_trim_snapshot(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Calibration snapshot rows of the day a run at ``run_time`` (Beijing) uses."""
    return pick_snapshot(t.read_table(spark, root, t.TRIM_SNAPSHOT), run_time)


SELECT_TRIM_SNAPSHOT_SQL = """
SELECT ESN, Advertised_Engine_Power AS AdvertisedEnginePower, Peak_Torque AS PeakTorque,
       LSI_Breakpoint_Speed AS Low_Idle_Speed, HSG_Breakpoint_Speed_1 AS High_Idle_Speed,
       Engine_CPL AS CPL_Number, Rear_Axle_Ratio_Low AS Rear_Axle_Ratio, Tire_Size
FROM trim_snapshot WHERE date = '2020-09-13'
"""


ENGINE_MASTER_WITH_TRIM_SQL = f"""
WITH {q.engine_master_cte(DEFAULT_AS_OF)},
snapshot AS ({SELECT_TRIM_SNAPSHOT_SQL})
SELECT m.*, s.AdvertisedEnginePower, s.PeakTorque, s.Low_Idle_Speed, s.High_Idle_Speed, s.CPL_Number,
       s.Rear_Axle_Ratio, s.Tire_Size
FROM engine_master m LEFT JOIN snapshot s ON m.ESN = s.ESN
"""


def engine_master_with_trim(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The engine master extended with seven calibration values."""
    return join_trim(build_engine_master(spark, root, as_of), select_trim_snapshot(spark, root, run_time))
