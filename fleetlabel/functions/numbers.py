"""Numeric readings of text signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction; no spaces or exponents.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """The value of ``text`` as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parsed_number(text: Column) -> Column:
    """Any text Spark reads as a finite double (``'null'``, ``''`` and NaN give NULL)."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def strip_percent(level: Column) -> Column:
    """Fuel level text without any ``%`` sign; the result stays text."""
    return F.regexp_replace(level, "%", "")
