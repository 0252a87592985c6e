"""Climate zone of a heartbeat from its province, city and event month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOT_DRY = "Hot_Dry_Area"
HOT_HUMID = "Hot_Humid_Area"
COLD = "Cold_Region"
DEFAULT_ZONE = "Others"

WINTER = ("12", "01", "02")


@dataclass(frozen=True)
class ClimateRule:
    """One rule: a province, the cities it applies to (``None`` = any city, NULL included),
    the two-digit months it applies to and the label it gives."""

    province: str
    cities: tuple[str, ...] | None
    months: tuple[str, ...]
    label: str


# Ordered climate rules; the first matching rule wins and no match gives ``Others``.
CLIMATE_RULES: tuple[ClimateRule, ...] = (
    ClimateRule("新疆维吾尔自治区", ("吐鲁番市",), ("06", "07", "08"), HOT_DRY),
    ClimateRule("海南省", None, ("05", "06", "07", "08", "09"), HOT_HUMID),
    ClimateRule("黑龙江省", None, WINTER, COLD),
    ClimateRule("青海省", None, WINTER, COLD),
    ClimateRule("西藏自治区", None, WINTER, COLD),
    ClimateRule(
        "内蒙古自治区",
        ("巴彦淖尔市", "赤峰市", "呼伦贝尔市", "兴安盟", "乌兰察布市", "锡林郭勒盟", "呼和浩特市", "包头市"),
        WINTER,
        COLD,
    ),
    ClimateRule(
        "甘肃省",
        ("兰州市", "庆阳市", "陇南市", "天水市", "甘南藏族自治州", "临夏回族自治州", "平凉市", "定西市", "白银市"),
        WINTER,
        COLD,
    ),
    ClimateRule("四川省", ("甘孜藏族自治州", "阿坝藏族羌族自治州"), WINTER, COLD),
    ClimateRule("吉林省", ("通化市", "延边朝鲜族自治州", "松原市", "白山市", "白城市"), WINTER, COLD),
    ClimateRule(
        "新疆维吾尔自治区",
        ("阿勒泰地区", "伊犁哈萨克自治州", "克孜勒苏柯尔克孜自治州", "克拉玛依市", "哈密市", "喀什地区"),
        WINTER,
        COLD,
    ),
)


def climate_zone(
    province: Column, city: Column, month: Column, rules: Sequence[ClimateRule] = CLIMATE_RULES
) -> Column:
    """First matching rule's label, else ``Others``.  Matching is on exact text."""
    expr = None
    for rule in rules:
        cond = (province == F.lit(rule.province)) & month.isin(list(rule.months))
        if rule.cities is not None:
            cond = cond & city.isin(list(rule.cities))
        expr = F.when(cond, rule.label) if expr is None else expr.when(cond, rule.label)
    return expr.otherwise(F.lit(DEFAULT_ZONE))
