"""Engine registry and factory build reconciliation.

``latest_engine_build`` keeps one eligible build record per engine with a partial aggregate
(``min`` over an ordering struct), so even an engine with very many build rows is reduced
map-side before the shuffle.  ``engine_labels`` left-joins every registry row (repeats kept) to
that record and derives the normalised platform, emission level, plant, displacement, dates,
engine name and reporting model group with built-in expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlabel.functions import engines as rules

ELIGIBLE_EMISSIONS: tuple[str, ...] = ("E5", "NS5", "NS6", "S5")
EARLIEST_BUILD = dt.date(2014, 1, 1)
EXPORT_MARKER = "Int"

BUILD_COLUMNS = ("ENGINE_PLATFORM", "EMISSION_LEVEL", "ENGINE_PLANT", "DISPLACEMENT", "BUILD_DATE", "DOM_INT")


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10]))


def filter_builds(builds: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Domestic (``DOM_INT`` not exactly ``Int``), built from 2014-01-01 to ``as_of``
    inclusive, China V / VI emission only."""
    return builds.where(
        (F.col("DOM_INT").isNull() | (F.col("DOM_INT") != F.lit(EXPORT_MARKER)))
        & F.col("BUILD_DATE").between(_as_date(EARLIEST_BUILD), _as_date(as_of))
        & F.col("EMISSION_LEVEL").isin(list(ELIGIBLE_EMISSIONS))
    )


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"{name}_null"), F.col(name).alias(name)]


def latest_engine_build(builds: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One deterministic eligible build record per engine.

    The latest build date wins; ties go to the smallest platform, emission, plant,
    displacement and market text (code point order, NULLs last).  The filter comes first."""
    order = [(-F.unix_date(F.col("BUILD_DATE"))).alias("newest_first")]
    for name in ("ENGINE_PLATFORM", "EMISSION_LEVEL", "ENGINE_PLANT", "DISPLACEMENT", "DOM_INT"):
        order += _nulls_last(name)
    best = (filter_builds(builds, as_of)
            .groupBy("ESN_NEW")
            .agg(F.min(F.struct(*order, F.col("BUILD_DATE").alias("BUILD_DATE"))).alias("b")))
    return best.select(
        F.col("ESN_NEW").alias("ESN"),
        *[F.col(f"b.{c}").alias(c) for c in BUILD_COLUMNS],
    )


def join_registry_builds(registry: DataFrame, latest_builds: DataFrame) -> DataFrame:
    """Every registry row with its build record (NULLs when none); build-only engines drop.

    Build and registry fields get distinct names: ``b_*`` for build, ``r_*`` for registry."""
    b = latest_builds.select(
        F.col("ESN").cast("string").alias("_b_esn"),
        *[F.col(c).alias(f"b_{c}") for c in BUILD_COLUMNS],
    )
    r = registry.select(
        F.col("ENGINE_SERIAL_NUM").alias("ESN"),
        F.col("TSP"), F.col("VIN"),
        F.col("ENGINE_MODEL").alias("r_ENGINE_MODEL"),
        F.col("DISPLACEMENT_STANDARD").alias("r_DISPLACEMENT_STANDARD"),
        F.col("MANUFACTURING_PLANT").alias("r_MANUFACTURING_PLANT"),
        F.col("DISPLACEMENT").alias("r_DISPLACEMENT"),
        F.col("create_time").alias("r_create_time"),
    )
    return r.join(b, F.col("ESN") == F.col("_b_esn"), "left").drop("_b_esn")


def engine_labels(registry: DataFrame, latest_builds: DataFrame) -> DataFrame:
    """Registry rows with every derived engine attribute (and the registry VIN for decoding).

    Columns: ESN, TSP, VIN, raw_platform, PLATFORM, DISPLACEMENT, source, EMISSION_LEVEL,
    PLANT, BUILD_DATE, CREATE_TIME, ENGINE_NAME, engine_model_group."""
    j = join_registry_builds(registry, latest_builds)
    raw = rules.raw_platform(F.col("b_ENGINE_PLATFORM"), F.col("b_DISPLACEMENT"),
                             F.col("r_ENGINE_MODEL"), F.col("r_DISPLACEMENT"))
    source = rules.emission_source(F.col("b_EMISSION_LEVEL"), F.col("r_DISPLACEMENT_STANDARD"))
    step = j.select(
        "ESN", "TSP", "VIN",
        raw.alias("raw_platform"),
        rules.clean_displacement(F.col("b_DISPLACEMENT"), F.col("r_DISPLACEMENT")).alias("DISPLACEMENT"),
        source.alias("source"),
        rules.resolve_plant(F.col("b_ENGINE_PLANT"), F.col("r_MANUFACTURING_PLANT")).alias("PLANT"),
        rules.format_build_date(F.col("b_BUILD_DATE")).alias("BUILD_DATE"),
        rules.format_create_time(F.col("r_create_time")).alias("CREATE_TIME"),
    )
    step = step.withColumn("PLATFORM", rules.normalize_platform(F.col("raw_platform"))).withColumn(
        "EMISSION_LEVEL", rules.normalize_emission(F.col("source")))
    step = step.withColumn(
        "ENGINE_NAME", rules.engine_name(F.col("PLATFORM"), F.col("EMISSION_LEVEL"), F.col("PLANT")))
    step = step.withColumn(
        "engine_model_group", rules.engine_model_group(F.col("ENGINE_NAME"), F.col("BUILD_DATE")))
    return step.select("ESN", "TSP", "VIN", "raw_platform", "PLATFORM", "DISPLACEMENT", "source",
                       "EMISSION_LEVEL", "PLANT", "BUILD_DATE", "CREATE_TIME", "ENGINE_NAME",
                       "engine_model_group")
