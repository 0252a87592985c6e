"""The labelling rules written once more as DuckDB SQL text.

These fragments build the reference SQL statements that sit beside each job (constants named
``*_SQL``); tests run those statements in DuckDB over the same Parquet files and compare the
results with the Spark jobs.  They restate the rules independently of the Spark expressions.
"""

from __future__ import annotations

from fleetlabel.functions.climate import CLIMATE_RULES, DEFAULT_ZONE
from fleetlabel.functions.engines import EXCLUDED_MODEL_GROUPS, EMISSION_ALIASES, PLATFORM_ALIASES
from fleetlabel.functions.geo import HIGHWAY_NAMES


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def key3(x: str) -> str:
    return f"regexp_extract({x}, '([0-9]*.[0-9]{{3}})', 1)"


def report_date(ts: str) -> str:
    return f"strftime({ts} + INTERVAL 8 HOUR, '%Y%m%d')"


def report_day(ts: str) -> str:
    return f"CAST({ts} + INTERVAL 8 HOUR AS DATE)"


def event_month(ts: str) -> str:
    return f"split_part(CAST({ts} AS VARCHAR), '-', 2)"


def plain_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END"


def altitude_m(altitude: str, pressure: str) -> str:
    a = f"TRY_CAST({altitude} AS DOUBLE)"
    p = f"TRY_CAST({pressure} AS DOUBLE)"
    est = f"(44300.0 * (1.0 - pow({p} / 101.325, CAST(1.0 AS DOUBLE) / CAST(5.256 AS DOUBLE))))"
    return (f"CASE WHEN {a} IS NOT NULL AND NOT isnan({a}) THEN {a} "
            f"WHEN {p} <= 101.5 AND NOT isnan({est}) THEN {est} END")


def landscape(alt: str) -> str:
    return (f"CASE WHEN {alt} IS NULL OR {alt} < 0 THEN '' WHEN {alt} <= 200 THEN 'Plain' "
            f"WHEN {alt} <= 500 THEN 'Hills' WHEN {alt} <= 1000 THEN 'Mountain_Area' "
            f"WHEN {alt} <= 2400 THEN 'Plateau' ELSE 'High_Plateau' END")


def climate_zone(province: str, city: str, month: str) -> str:
    whens = []
    for r in CLIMATE_RULES:
        cond = f"{province} = {quote(r.province)} AND {month} IN {in_list(r.months)}"
        if r.cities is not None:
            cond += f" AND {city} IN {in_list(r.cities)}"
        whens.append(f"WHEN {cond} THEN {quote(r.label)}")
    return "CASE " + " ".join(whens) + f" ELSE {quote(DEFAULT_ZONE)} END"


def highway_code(road: str) -> str:
    return f"CASE WHEN {road} IN {in_list(HIGHWAY_NAMES)} THEN {road} ELSE 'Others' END"


def java_trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def alias_lookup(x: str, aliases: dict[str, str]) -> str:
    key = f"upper({java_trim(x)})"
    whens = " ".join(f"WHEN {key} = {quote(k)} THEN {quote(v)}" for k, v in aliases.items())
    return f"CASE WHEN {x} IS NULL THEN 'Unknown' {whens} ELSE {x} END"


def platform_alias(x: str) -> str:
    return alias_lookup(x, PLATFORM_ALIASES)


def emission_alias(x: str) -> str:
    return alias_lookup(x, EMISSION_ALIASES)


def model_group(name: str, build_date: str) -> str:
    return (f"CASE WHEN {name} LIKE '%Unknown%' OR {build_date} = '' OR {name} NOT LIKE '%NSV%' "
            f"OR {name} IN {in_list(EXCLUDED_MODEL_GROUPS)} THEN 'others' ELSE {name} END")


# Engine names per registry row (all derived engine columns), as a reusable CTE body.
ENGINE_LABELS_CTE = f"""
latest_build AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT ESN_NEW AS ESN, ENGINE_PLATFORM, EMISSION_LEVEL, ENGINE_PLANT, DISPLACEMENT, BUILD_DATE, DOM_INT,
               row_number() OVER (PARTITION BY ESN_NEW ORDER BY BUILD_DATE DESC,
                   ENGINE_PLATFORM ASC NULLS LAST, EMISSION_LEVEL ASC NULLS LAST, ENGINE_PLANT ASC NULLS LAST,
                   DISPLACEMENT ASC NULLS LAST, DOM_INT ASC NULLS LAST) AS rn
        FROM engine_build
        WHERE (DOM_INT IS NULL OR DOM_INT <> 'Int')
          AND BUILD_DATE BETWEEN DATE '2014-01-01' AND DATE '{{as_of}}'
          AND EMISSION_LEVEL IN ('E5', 'NS5', 'NS6', 'S5')
    ) WHERE rn = 1
),
reg_build AS (
    SELECT r.ENGINE_SERIAL_NUM AS ESN, r.TSP, r.VIN, r.ENGINE_MODEL, r.DISPLACEMENT_STANDARD,
           r.MANUFACTURING_PLANT, r.DISPLACEMENT AS r_disp, r.create_time AS r_create_time,
           b.ENGINE_PLATFORM, b.EMISSION_LEVEL AS b_emission, b.ENGINE_PLANT, b.DISPLACEMENT AS b_disp,
           b.BUILD_DATE AS b_date
    FROM engine_registry r LEFT JOIN latest_build b ON r.ENGINE_SERIAL_NUM = CAST(b.ESN AS VARCHAR)
),
engine_raw AS (
    SELECT *,
        CASE WHEN ENGINE_PLATFORM IS NULL THEN
                 (CASE WHEN upper(ENGINE_MODEL) = 'ISG' THEN 'X' ELSE coalesce(ENGINE_MODEL, 'Unknown') END)
                 || coalesce(r_disp, 'Unknown')
             WHEN ENGINE_PLATFORM = 'X' THEN 'X' || coalesce(b_disp, 'Unknown')
             ELSE ENGINE_PLATFORM END AS raw_platform,
        coalesce(b_emission, DISPLACEMENT_STANDARD) AS source,
        coalesce(ENGINE_PLANT, MANUFACTURING_PLANT, 'Unknown') AS PLANT,
        CASE WHEN b_disp IS NOT NULL THEN
                 (CASE WHEN b_disp = 'X' THEN b_disp ELSE regexp_replace(b_disp, '[a-zA-Z]', '', 'g') END)
             WHEN r_disp = 'ISG' THEN 'X' ELSE r_disp END AS DISPLACEMENT,
        coalesce(CAST(b_date AS VARCHAR), '') AS BUILD_DATE,
        strftime(r_create_time, '%Y-%m-%d %H:%M:%S') AS CREATE_TIME
    FROM reg_build
),
engine_named AS (
    SELECT *, CASE WHEN PLATFORM LIKE '%Unknown%' THEN 'Unknown'
                   ELSE PLATFORM || '_' || EMISSION_LEVEL || '_' || PLANT END AS ENGINE_NAME
    FROM (SELECT *, {platform_alias('raw_platform')} AS PLATFORM,
                    {emission_alias('source')} AS EMISSION_LEVEL FROM engine_raw)
),
engine_labels AS (
    SELECT *, {model_group('ENGINE_NAME', 'BUILD_DATE')} AS engine_model_group FROM engine_named
)"""


def engine_labels_cte(as_of: str) -> str:
    return ENGINE_LABELS_CTE.replace("{as_of}", as_of)


# Heartbeats with the labels that need only the grids and the engine names (no VIN decoding).
def labelled_rows_cte(as_of: str) -> str:
    return engine_labels_cte(as_of) + f""",
hb_keyed AS (
    SELECT *, {key3('h56')} AS lat_key, {key3('h57')} AS lgt_key FROM heartbeat_raw
),
labelled AS (
    SELECT h.*, g.province, g.city, r.roadName AS roadname,
           {highway_code('r.roadName')} AS highway_code,
           {landscape(altitude_m('h.h58', "h.h71['pn7']"))} AS landscape,
           {climate_zone('g.province', 'g.city', event_month('h.h6'))} AS climate_zone,
           e.ENGINE_NAME AS engine_name, e.engine_model_group,
           {report_date('h.h6')} AS report_date
    FROM hb_keyed h
    LEFT JOIN geo_grid g ON h.lat_key = g.lat AND h.lgt_key = g.lgt
    LEFT JOIN road_grid r ON h.lat_key = r.lat AND h.lgt_key = r.lgt
    LEFT JOIN engine_labels e ON h.h64 = e.ESN
)"""


def vin_decode_cte() -> str:
    """CTEs ending in ``decoded_vins`` (VIN + 11 attributes, '' when not decoded), one row per
    distinct registry VIN.  The last write per attribute wins, ordered by token then rule line."""
    from fleetlabel.operators.vin import ATTRIBUTE_COLUMNS, VIN_COLUMNS

    def writes(attr_col: str, first: str, second: str) -> str:
        whens = []
        for attr, cols in ATTRIBUTE_COLUMNS.items():
            vals = [first] if len(cols) == 1 else [first, second]
            items = ", ".join(f"{{'col': '{c}', 'value': {v}}}" for c, v in zip(cols, vals))
            whens.append(f"WHEN {attr_col} = {quote(attr)} THEN [{items}]")
        return "CASE " + " ".join(whens) + " END"

    recognised = in_list(ATTRIBUTE_COLUMNS)
    pivot = ",\n       ".join(
        f"coalesce(max(value) FILTER (WHERE col = '{c}'), '') AS {c}" for c in VIN_COLUMNS)
    return f"""
rule_rows AS (
    SELECT line_no, f[1] AS wmi, f[3] AS position, f[4] AS code, f[5] AS attribute, f[6] AS value, f[7] AS upper_value
    FROM (SELECT line_no, string_split(line, ',') AS f FROM vin_rule_lines WHERE line <> '')
    WHERE len(f) >= 7
),
position_attrs AS (SELECT DISTINCT wmi, position, attribute FROM rule_rows),
vin_tokens AS (
    SELECT VIN, token_no,
           CASE WHEN token_no = 1 THEN substr(VIN, 1, 3)
                WHEN token_no + 2 = 10 AND substr(VIN, 1, 3) NOT IN ('LGA', 'LRD', 'LJ1') THEN ''
                ELSE substr(VIN, 1, 3) END AS wmi,
           CASE WHEN token_no = 1 THEN '123' ELSE CAST(token_no + 2 AS VARCHAR) END AS position,
           CASE WHEN token_no = 1 THEN substr(VIN, 1, 3) ELSE substr(VIN, token_no + 2, 1) END AS code
    FROM (SELECT DISTINCT VIN FROM engine_registry WHERE length(VIN) = 17), range(1, 16) r(token_no)
),
token_matches AS (
    SELECT t.*, r.line_no, r.attribute, r.value, r.upper_value,
           r.line_no IS NULL OR r.attribute NOT IN {recognised} AS fallback
    FROM vin_tokens t LEFT JOIN rule_rows r ON t.wmi = r.wmi AND t.position = r.position AND t.code = r.code
),
vin_writes AS (
    SELECT VIN, token_no, coalesce(line_no, 0) AS line_no, unnest({writes('attribute', 'value', 'upper_value')}) AS w
    FROM token_matches WHERE NOT fallback
    UNION ALL
    SELECT m.VIN, m.token_no, coalesce(m.line_no, 0), unnest({writes('p.attribute', 'm.code', 'm.code')})
    FROM token_matches m JOIN position_attrs p ON m.fallback AND p.wmi = m.wmi AND p.position = m.position
    UNION ALL
    SELECT VIN, token_no, coalesce(line_no, 0), {{'col': 'VIN_OEM', 'value': wmi}}
    FROM token_matches m
    WHERE fallback AND NOT EXISTS (SELECT 1 FROM position_attrs p WHERE p.wmi = m.wmi AND p.position = m.position)
),
last_writes AS (
    SELECT VIN, w.col AS col, w.value AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY VIN, w.col ORDER BY token_no DESC, line_no DESC) AS rn
        FROM vin_writes WHERE w IS NOT NULL)
    WHERE rn = 1
),
decoded_vins AS (
    SELECT v.VIN,
       {pivot}
    FROM (SELECT DISTINCT VIN FROM engine_registry) v LEFT JOIN last_writes w ON v.VIN = w.VIN
    GROUP BY v.VIN
)"""


def engine_master_cte(as_of: str) -> str:
    """CTEs ending in ``engine_master`` (the 21 master columns, one row per registry row)."""
    from fleetlabel.operators.vin import VIN_COLUMNS

    vin_cols = ", ".join(f"coalesce(d.{c}, '') AS {c}" for c in VIN_COLUMNS)
    return engine_labels_cte(as_of) + "," + vin_decode_cte() + f""",
engine_master AS (
    SELECT e.ESN, e.TSP, e.PLATFORM, e.EMISSION_LEVEL, e.PLANT, e.DISPLACEMENT, e.ENGINE_NAME, e.BUILD_DATE,
           e.CREATE_TIME, {vin_cols}, e.engine_model_group
    FROM engine_labels e LEFT JOIN decoded_vins d ON e.VIN = d.VIN
)"""
