"""Altitude and terrain bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlabel.functions.numbers import parsed_number

# Barometric formula constants: sea-level pressure (kPa), scale height (m), exponent divisor.
SEA_LEVEL_KPA = 101.325
SCALE_HEIGHT_M = 44300.0
EXPONENT_DIVISOR = 5.256
# Pressures above this are treated as unusable for the estimate.
MAX_PRESSURE_KPA = 101.5

# Upper bounds (inclusive) of the terrain bands; above the last bound is High_Plateau.
TERRAIN_BANDS: tuple[tuple[float, str], ...] = (
    (200.0, "Plain"),
    (500.0, "Hills"),
    (1000.0, "Mountain_Area"),
    (2400.0, "Plateau"),
)
HIGHEST_BAND = "High_Plateau"


def pressure_altitude(pressure_kpa: Column) -> Column:
    """Altitude in metres estimated from barometric pressure (NaN for negative pressure)."""
    return F.lit(SCALE_HEIGHT_M) * (
        F.lit(1.0) - F.pow(pressure_kpa / F.lit(SEA_LEVEL_KPA), F.lit(1.0 / EXPONENT_DIVISOR))
    )


def effective_altitude(altitude: Column, pressure: Column) -> Column:
    """Reported altitude when it parses as a number, else the barometric estimate for
    pressures up to 101.5 kPa, else NULL.  NaN results are NULL."""
    reported = parsed_number(altitude)
    p = parsed_number(pressure)
    estimate = pressure_altitude(p)
    estimate = F.when((p <= F.lit(MAX_PRESSURE_KPA)) & ~F.isnan(estimate), estimate)
    return F.coalesce(reported, estimate)


def landscape(altitude_m: Column) -> Column:
    """Terrain band of an altitude in metres; negative or NULL altitude gives ``''``."""
    expr = None
    for upper, label in TERRAIN_BANDS:
        cond = altitude_m <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(altitude_m > F.lit(TERRAIN_BANDS[-1][0]), HIGHEST_BAND)
    return F.when(altitude_m >= 0, expr).otherwise(F.lit(""))


def terrain(altitude: Column, pressure: Column) -> Column:
    """Terrain label straight from the altitude and pressure texts."""
    return landscape(effective_altitude(altitude, pressure))
