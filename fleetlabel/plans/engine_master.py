"""Engine master: one row per registry row with normalised engine attributes and decoded VIN.

Built from three inputs: the engine registry, the factory build records and the VIN rule
file.  The VIN is decoded once per distinct VIN and joined back, so the row count equals the
registry's.  The registry VIN itself is not part of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlabel.functions.dates import snapshot_day
from fleetlabel.operators.engines import engine_labels, latest_engine_build
from fleetlabel.operators.vin import VIN_COLUMNS, decode_vins, parse_vin_rules

MASTER_COLUMNS: tuple[str, ...] = (
    "ESN", "TSP", "PLATFORM", "EMISSION_LEVEL", "PLANT", "DISPLACEMENT", "ENGINE_NAME",
    "BUILD_DATE", "CREATE_TIME",
) + VIN_COLUMNS + ("engine_model_group",)

# Calibration snapshot columns -> master column names.
TRIM_COLUMNS: dict[str, str] = {
    "Advertised_Engine_Power": "AdvertisedEnginePower",
    "Peak_Torque": "PeakTorque",
    "LSI_Breakpoint_Speed": "Low_Idle_Speed",
    "HSG_Breakpoint_Speed_1": "High_Idle_Speed",
    "Engine_CPL": "CPL_Number",
    "Rear_Axle_Ratio_Low": "Rear_Axle_Ratio",
    "Tire_Size": "Tire_Size",
}


def engine_identity(registry: DataFrame, builds: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The master's engine columns without VIN decoding (what labelling joins to)."""
    return engine_labels(registry, latest_engine_build(builds, as_of))


def write_engine_lookup(spark, engines: DataFrame, path: str) -> DataFrame:
    """Write the (ESN, ENGINE_NAME, engine_model_group) lookup that labelling joins to and
    read it back.  Read from files, its size is known to the planner, so the engine join is
    broadcast when the fleet is small and sort-merged (with skew splitting) when it is not."""
    engines.select("ESN", "ENGINE_NAME", "engine_model_group").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_engine_master(registry: DataFrame, builds: DataFrame, rule_lines: DataFrame,
                        as_of: str | dt.date) -> DataFrame:
    """The 21-column engine master."""
    labels = engine_identity(registry, builds, as_of)
    rules, _ = parse_vin_rules(rule_lines)
    decoded = decode_vins(registry.select("VIN"), rules)
    # Decoded VINs are unique per VIN, so this join keeps the registry row count.  NULL VINs
    # do not match and take the all-empty attributes.
    joined = labels.join(decoded.withColumnRenamed("VIN", "_d_vin"),
                         F.col("VIN") == F.col("_d_vin"), "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in VIN_COLUMNS else F.col(c) for c in MASTER_COLUMNS]
    )


def select_trim_snapshot(trim: DataFrame, run_time: str | dt.datetime) -> DataFrame:
    """Snapshot rows of the day a run uses: the day before when the run (Beijing local time)
    is past 08:59, else the run's own day.  Values are renamed to master column names."""
    text = run_time.isoformat(sep=" ") if isinstance(run_time, dt.datetime) else str(run_time)
    # A wall-clock literal: parsed as TIMESTAMP_NTZ, so no time zone touches it.
    rt = F.lit(text).cast("timestamp_ntz")
    day = snapshot_day(rt).cast("string")
    return trim.where(F.col("date") == day).select(
        "ESN", *[F.col(src).alias(dst) for src, dst in TRIM_COLUMNS.items()])


def join_trim(master: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Master rows with seven calibration values (exact ESN text; a repeated ESN in the
    snapshot repeats the master row, a miss keeps it with NULLs)."""
    side = snapshot.withColumnRenamed("ESN", "_t_esn")
    out = master.join(side, F.col("ESN") == F.col("_t_esn"), "left")
    return out.select(*master.columns, *TRIM_COLUMNS.values())


def publish_engine_master(spark, registry: DataFrame, builds: DataFrame, rule_lines: DataFrame,
                          as_of: str | dt.date, master_table: str, master_path: str | None = None,
                          mirror=None) -> DataFrame:
    """Production run of the engine master.

    1. Build the master from the given inputs (typically: the registry read over JDBC in
       parallel ranges with ``sources.lookups.scan_jdbc``, the build table from the catalog and
       the rule file read as text lines with ``sources.lookups.scan_vin_rules``).
    2. Overwrite ``master_table``, matching columns by position (created when absent).
    3. Mirror: ``mirror(df)`` receives the master *read back from the written table* -- never
       a recomputation and never the table being refreshed -- e.g. a truncate-then-append JDBC
       write with ``sinks.tables.refresh_jdbc_table``.

    Returns the written table."""
    from fleetlabel.sinks.tables import overwrite_table

    master = build_engine_master(registry, builds, rule_lines, as_of)
    overwrite_table(spark, master, master_table, path=master_path)
    written = spark.table(master_table)
    if mirror is not None:
        mirror(written)
    return written
