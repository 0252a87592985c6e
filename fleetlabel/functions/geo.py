"""Grid keys and road classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 34 national expressways that keep their own name in ``highway_code``; any other road,
# a near-miss spelling or a missing road becomes ``Others``.
HIGHWAY_NAMES: tuple[str, ...] = (
    "G1京哈高速", "G2京沪高速", "G3京台高速", "G4京港澳高速", "G5京昆高速", "G6京藏高速",
    "G7京新高速", "G10绥满高速", "G11鹤大高速", "G12珲乌高速", "G15沈海高速", "G16丹锡高速",
    "G18荣乌高速", "G20青银高速", "G22青兰高速", "G25长深高速", "G30连霍高速", "G35济广高速",
    "G36宁洛高速", "G40沪陕高速", "G42沪蓉高速", "G45大广高速", "G50沪渝高速", "G55二广高速",
    "G56杭瑞高速", "G60沪昆高速", "G65包茂高速", "G70福银高速", "G72泉南高速", "G75兰海高速",
    "G76厦蓉高速", "G78汕昆高速", "G80广昆高速", "G85渝昆高速",
)

OTHERS = "Others"


def grid_key_pattern(digits: int = 3) -> str:
    """Pattern whose first match is a coordinate's grid key.

    The dot is deliberately unescaped: it matches any character, so ``39,9042`` keys as
    ``39,904`` and the sign of ``-116.4074`` is lost (``-116``), exactly as the grid tables
    were keyed.  The key truncates and never pads: ``39.90`` gives ``''``.
    """
    return "([0-9]*.[0-9]{%d})" % digits


def grid_key(coord: Column, digits: int = 3) -> Column:
    """Cell key of a coordinate held as text: ``''`` when nothing matches, NULL for NULL."""
    return F.regexp_extract(coord, grid_key_pattern(digits), 1)


def highway_code(road: Column, names: Sequence[str] = HIGHWAY_NAMES) -> Column:
    """The road's own name when it is one of ``names`` (exact text), else ``Others``."""
    return F.when(road.isin(list(names)), road).otherwise(F.lit(OTHERS))
