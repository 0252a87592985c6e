"""Engine attribute rules for the engine master.

Build values outrank registry values, and only NULL falls back to the next source: an empty
string is a value.  Alias tables are plain dictionaries that callers can replace.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
OTHERS_GROUP = "others"

# Platform aliases, looked up on the trimmed, upper-cased platform text.
PLATFORM_ALIASES: dict[str, str] = {
    "ISD4.0": "D4.0", "ISD4.5": "D4.5", "ISD6.7": "D6.7",
    "ISB4.0": "B4.0", "ISB4.5": "B4.5", "ISB5.9": "B5.9", "ISB6.2": "B6.2", "ISB6.7": "B6.7",
    "ISC8.3": "C8.3",
    "ISF2.8": "F2.8", "ISF3.8": "F3.8", "ISF4.5": "F4.5",
    "ISL8.9": "L8.9", "ISL9.5": "L9.5",
    "QSM10.8": "QSM11",
    "ISM10.8": "M11", "ISM10.9": "M11",
    "X10.5": "X11", "X11.0": "X11",
    "X11.8": "X12", "X12.0": "X12",
    "X13.0": "X13",
    "ISZ13.0": "Z13", "ISZ13": "Z13",
    "ISZ14.0": "Z14",
    "IS43.0": UNKNOWN, "ISF.": UNKNOWN, "X1T.": UNKNOWN, "": UNKNOWN,
}

# Emission standard aliases, looked up the same way.
EMISSION_ALIASES: dict[str, str] = {
    "T3": "CS3",
    "T4": "CS4",
    "E3": "NSIII", "NS3": "NSIII", "国三": "NSIII",
    "E4": "NSIV", "NS4": "NSIV", "国四": "NSIV",
    "E5": "NSV", "NS5": "NSV", "S5": "NSV", "京V": "NSV", "国五": "NSV",
    "E6": "NSVI", "NS6": "NSVI", "国六": "NSVI", "欧六": "NSVI",
    "": UNKNOWN, "EPA2007": UNKNOWN, "无": UNKNOWN,
}

# Engine names that never form their own reporting group.
EXCLUDED_MODEL_GROUPS: tuple[str, ...] = (
    "B6.2_NSVI_CCEC", "B6.2_NSVI_GCIC", "B6.7_NSV_CCEC", "D4.5_NSVI_GCIC", "D6.7_NSVI_BFCEC",
    "D6.7_NSVI_CCEC", "D6.7_NSV_BFCEC", "F4.5_NSV_DCEC", "F4.5_NSV_XCEC", "X12_NSV_ACPL",
    "X12_NSV_DCEC", "X12_NSV_XCEC",
)


def has_text(value: Column) -> Column:
    """True when the value is present and not the empty string (e.g. a usable serial number)."""
    return value.isNotNull() & (value != "")


def java_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs and control characters too)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal_map(aliases: Mapping[str, str]) -> Column:
    """The alias table as one literal map expression (built in a single call)."""
    body = ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in aliases.items())
    return F.expr(f"map({body})")


def lookup_alias(text: Column, aliases: Mapping[str, str]) -> Column:
    """Alias of the trimmed, upper-cased text; a miss returns the original text; NULL gives
    ``Unknown``."""
    hit = F.try_element_at(_literal_map(aliases), F.upper(java_trim(text)))
    return F.when(text.isNull(), F.lit(UNKNOWN)).otherwise(F.coalesce(hit, text))


def raw_platform(build_platform: Column, build_displacement: Column,
                 registry_model: Column, registry_displacement: Column) -> Column:
    """Platform text before alias lookup.

    A build platform of exactly ``X`` gets the build displacement appended (``Unknown`` when
    NULL); any other build platform is used as is; with none, the registry model (``X`` for
    ``ISG`` in any case, ``Unknown`` when NULL) plus the registry displacement."""
    model = F.when(F.upper(registry_model) == "ISG", F.lit("X")).otherwise(
        F.coalesce(registry_model, F.lit(UNKNOWN)))
    from_registry = F.concat(model, F.coalesce(registry_displacement, F.lit(UNKNOWN)))
    from_x = F.concat(F.lit("X"), F.coalesce(build_displacement, F.lit(UNKNOWN)))
    return (F.when(build_platform.isNull(), from_registry)
            .when(build_platform == "X", from_x)
            .otherwise(build_platform))


def normalize_platform(platform: Column, aliases: Mapping[str, str] = PLATFORM_ALIASES) -> Column:
    return lookup_alias(platform, aliases)


def emission_source(build_level: Column, registry_standard: Column) -> Column:
    return F.coalesce(build_level, registry_standard)


def normalize_emission(source: Column, aliases: Mapping[str, str] = EMISSION_ALIASES) -> Column:
    return lookup_alias(source, aliases)


def resolve_esn(registry_esn: Column, build_esn: Column) -> Column:
    """Registry serial number, else the build record's (as text)."""
    return F.coalesce(registry_esn, build_esn.cast("string"))


def resolve_plant(build_plant: Column, registry_plant: Column) -> Column:
    return F.coalesce(build_plant, registry_plant, F.lit(UNKNOWN))


def clean_displacement(build_displacement: Column, registry_displacement: Column) -> Column:
    """Build displacement without ASCII letters (``X`` stays ``X``); else the registry value
    with exactly ``ISG`` read as ``X``; NULL stays NULL."""
    from_build = F.when(build_displacement == "X", build_displacement).otherwise(
        F.regexp_replace(build_displacement, "[a-zA-Z]", ""))
    from_registry = F.when(registry_displacement == "ISG", F.lit("X")).otherwise(registry_displacement)
    return F.when(build_displacement.isNotNull(), from_build).otherwise(from_registry)


def format_build_date(build_date: Column) -> Column:
    """``yyyy-MM-dd`` text; no date gives ``''``."""
    return F.coalesce(build_date.cast("date").cast("string"), F.lit(""))


def format_create_time(create_time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (sub-seconds dropped); NULL stays NULL."""
    return F.substring(create_time.cast("timestamp_ntz").cast("string"), 1, 19)


def engine_name(platform: Column, emission: Column, plant: Column) -> Column:
    return F.when(platform.contains(UNKNOWN), F.lit(UNKNOWN)).otherwise(
        F.concat_ws("_", platform, emission, plant))


def engine_model_group(name: Column, build_date_text: Column,
                       excluded: Sequence[str] = EXCLUDED_MODEL_GROUPS) -> Column:
    """The engine name for eligible China V / VI engines, else ``others``."""
    ineligible = (name.contains(UNKNOWN) | (build_date_text == "") | ~name.contains("NSV")
                  | name.isin(list(excluded)))
    return F.when(ineligible, F.lit(OTHERS_GROUP)).otherwise(name)
