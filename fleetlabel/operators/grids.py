"""Grid lookups: attach administrative area and road labels to heartbeats by cell key.

Cell keys are computed once on the heartbeat side (``lat_key``, ``lgt_key``).  When a job needs
both the admin area and the road of a cell, the two grids are first joined to each other
(``combined_grid``: a full outer join on the cell key, at grid size) and the heartbeats meet
the result in a single left join.  That keeps one join on the large side, and it lets adaptive
execution split a hot cell (a depot, the empty key, NULL coordinates): with two chained joins
on the same keys Spark will not split the first, because the second depends on its
partitioning.  No broadcast is forced: a national 0.001-degree grid can be very large, so the
choice is left to Spark's size statistics and to adaptive execution, which switches to a
broadcast join only after measuring the grid side.

Duplicate grid keys multiply heartbeats and a miss keeps the heartbeat with NULL labels: the
joins are plain left equi-joins and never de-duplicate silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlabel.functions.geo import grid_key, highway_code

LAT_KEY = "lat_key"
LGT_KEY = "lgt_key"


def with_grid_keys(df: DataFrame, lat: str = "h56", lgt: str = "h57", digits: int = 3,
                   lat_key: str = LAT_KEY, lgt_key: str = LGT_KEY) -> DataFrame:
    """Add the text cell keys of a heartbeat's latitude and longitude."""
    return df.withColumn(lat_key, grid_key(F.col(lat), digits)).withColumn(
        lgt_key, grid_key(F.col(lgt), digits))


def _grid_side(grid: DataFrame, values: dict[str, str], lat: str = "lat", lgt: str = "lgt") -> DataFrame:
    cols = [F.col(lat).alias("_g_lat"), F.col(lgt).alias("_g_lgt")]
    cols += [F.col(src).alias(dst) for src, dst in values.items()]
    # NULL keys can never match; dropping them here keeps the shuffle small.
    return grid.select(*cols).where(F.col("_g_lat").isNotNull() & F.col("_g_lgt").isNotNull())


def join_grid(keyed: DataFrame, grid: DataFrame, values: dict[str, str],
              lat_key: str = LAT_KEY, lgt_key: str = LGT_KEY) -> DataFrame:
    """Left join keyed heartbeats to a grid on exact key text; ``values`` maps grid columns
    to output names."""
    side = _grid_side(grid, values)
    cond = (F.col(lat_key) == F.col("_g_lat")) & (F.col(lgt_key) == F.col("_g_lgt"))
    return keyed.join(side, cond, "left").drop("_g_lat", "_g_lgt")


def join_admin_area(keyed: DataFrame, geo: DataFrame) -> DataFrame:
    """Add ``province`` and ``city`` from the geo grid."""
    return join_grid(keyed, geo, {"province": "province", "city": "city"})


def join_road(keyed: DataFrame, roads: DataFrame, road_column: str = "roadName",
              name: str = "roadname") -> DataFrame:
    """Add the road name of the cell (``roadname``) from a road grid."""
    return join_grid(keyed, roads, {road_column: name})


def combined_grid(geo: DataFrame, roads: DataFrame, road_column: str = "roadName",
                  road_name: str = "roadname") -> DataFrame:
    """Admin area and road per cell: (lat, lgt, province, city, <road_name>).

    A key held by both grids yields every pairing of its rows; a key held by one grid yields its
    rows with NULLs for the other.  Joining heartbeats to this table on the cell key gives
    exactly the rows of a left join to the geo grid followed by a left join to the road grid."""
    g = geo.select("lat", "lgt", "province", "city").where(F.col("lat").isNotNull() & F.col("lgt").isNotNull())
    r = (roads.select(F.col("lat").alias("_r_lat"), F.col("lgt").alias("_r_lgt"), F.col(road_column).alias(road_name))
         .where(F.col("_r_lat").isNotNull() & F.col("_r_lgt").isNotNull()))
    both = g.join(r, (F.col("lat") == F.col("_r_lat")) & (F.col("lgt") == F.col("_r_lgt")), "full")
    return both.select(F.coalesce("lat", "_r_lat").alias("lat"), F.coalesce("lgt", "_r_lgt").alias("lgt"),
                       "province", "city", road_name)


def write_combined_grid(spark, geo: DataFrame, roads: DataFrame, path: str) -> DataFrame:
    """Write the combined grid and read it back.  Read from files, its real size is known to
    the planner, which then broadcasts it when it is small; the size estimate of an unwritten
    outer join is far too large for that."""
    combined_grid(geo, roads).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fine_road_grid(roads_fine: DataFrame) -> DataFrame:
    """The 0.0001-degree road grid, delivered longitude first, as (lat, lgt, roadName)."""
    return roads_fine.select("lat", "lgt", F.col("roadname").alias("roadName"))


def has_match(keyed: DataFrame, grid: DataFrame, flag: str,
              lat_key: str = LAT_KEY, lgt_key: str = LGT_KEY) -> DataFrame:
    """Add a boolean ``flag``: whether any grid row has the heartbeat's keys.

    The grid side is reduced to its distinct keys first, so duplicate grid keys never
    multiply heartbeats here."""
    keys = (grid.select(F.col("lat").alias("_m_lat"), F.col("lgt").alias("_m_lgt"))
            .where(F.col("_m_lat").isNotNull() & F.col("_m_lgt").isNotNull())
            .distinct().withColumn(flag, F.lit(True)))
    cond = (F.col(lat_key) == F.col("_m_lat")) & (F.col(lgt_key) == F.col("_m_lgt"))
    return (keyed.join(keys, cond, "left").drop("_m_lat", "_m_lgt")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
