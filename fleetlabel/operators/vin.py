"""VIN rule parsing and VIN decoding as joins and aggregates.

The rule file has one rule per line: ``wmi,remark,position,code,attribute,value,upper_value``.
Position ``123`` is the maker rule and an empty wmi marks shared year rules.

Decoding re-expresses a per-VIN loop over 15 lookup tokens as table operations:

1. ``tokenize_vins`` explodes each distinct valid VIN into its 15 tokens.
2. Tokens are left-joined to the rules on (wmi, position, code).  A recognised attribute is a
   *write* of the rule's values; no match, or an unrecognised attribute, triggers the
   *fallback*: every recognised attribute that the (wmi, position) pair can decode receives the
   raw code, or, when the pair has no rule at all, the maker becomes the token's wmi.
3. Writes are ordered by (token, rule line) and the last write per VIN and attribute wins,
   computed with ``max_by`` in one grouped aggregate (partial, map-side).

The rule table is tiny and its size is known from the file, so Spark broadcasts it on its own;
the VIN side is distinct VINs, bounded by the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_FIELDS = ("wmi", "remark", "position", "code", "attribute", "value", "upper_value")
MIN_RULE_FIELDS = 7
MAKER_POSITION = "123"
YEAR_POSITION = 10
# Makers whose year position has maker-specific rules; all others share the rules with an
# empty wmi.
OWN_YEAR_MAKERS: tuple[str, ...] = ("LGA", "LRD", "LJ1")
VIN_LENGTH = 17

# Rule attribute (as written in the rule file) -> output columns it writes.  Two-valued
# attributes write the rule's value to the first column and its upper value to the second.
ATTRIBUTE_COLUMNS: dict[str, tuple[str, ...]] = {
    "OEM": ("VIN_OEM",),
    "车型": ("VIN_VECHICLE_TYPE",),
    "总重": ("VIN_GROSS_WEIGHT_LOWER", "VIN_GROSS_WEIGHT_UPPER"),
    "驾驶室": ("VIN_CAB_TYPE",),
    "驱动": ("VIN_DRIVING_TYPE",),
    "发动机功率范围": ("VIN_POWER_RANGE",),
    "轴距": ("VIN_WHEELBASE_LOWER", "VIN_WHEELBASE_UPPER"),
    "生产年份": ("VIN_BUILD_YEAR",),
    "装配厂": ("VIN_MFG_PLANT",),
}

VIN_COLUMNS: tuple[str, ...] = (
    "VIN_OEM", "VIN_VECHICLE_TYPE", "VIN_GROSS_WEIGHT_LOWER", "VIN_GROSS_WEIGHT_UPPER",
    "VIN_CAB_TYPE", "VIN_DRIVING_TYPE", "VIN_POWER_RANGE", "VIN_WHEELBASE_LOWER",
    "VIN_WHEELBASE_UPPER", "VIN_BUILD_YEAR", "VIN_MFG_PLANT",
)


def split_rule_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line split on every comma, empty fields kept (no quoting)."""
    return lines.withColumn("fields", F.split(F.col("line"), ",", -1))


def parse_vin_rules(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rule lines into (rules, quarantine).

    Empty lines are skipped.  Lines with fewer than seven fields go to the quarantine with
    their line number and text.  Other lines become rules; fields past the seventh are
    ignored and a header-like line is an ordinary rule."""
    split = split_rule_lines(lines.where(F.col("line") != ""))
    kept = split.where(F.size("fields") >= MIN_RULE_FIELDS)
    rules = kept.select(
        "line_no",
        *[F.col("fields")[i].alias(name) for i, name in enumerate(RULE_FIELDS) if name != "remark"],
    )
    quarantine = split.where(F.size("fields") < MIN_RULE_FIELDS).select(
        "line_no", "line", F.lit(f"fewer than {MIN_RULE_FIELDS} comma-separated fields").alias("reason"))
    return rules, quarantine


def vin_position_attributes(rules: DataFrame) -> DataFrame:
    """Distinct (wmi, position, attribute) triples: what each maker and position can decode."""
    return rules.select("wmi", "position", "attribute").distinct()


def _token_sql() -> str:
    """SQL array of the fifteen (token_no, wmi, position, code) structs of column ``VIN``."""
    wmi = "substring(VIN, 1, 3)"
    own_year = ", ".join(f"'{m}'" for m in OWN_YEAR_MAKERS)
    tokens = [f"named_struct('token_no', 1, 'wmi', {wmi}, 'position', '{MAKER_POSITION}', 'code', {wmi})"]
    for pos in range(4, VIN_LENGTH + 1):
        token_wmi = wmi if pos != YEAR_POSITION else f"CASE WHEN {wmi} IN ({own_year}) THEN {wmi} ELSE '' END"
        tokens.append(f"named_struct('token_no', {pos - 2}, 'wmi', {token_wmi}, 'position', '{pos}', "
                      f"'code', substring(VIN, {pos}, 1))")
    return "array(" + ", ".join(tokens) + ")"


def tokenize_vins(vins: DataFrame, vin_col: str = "VIN") -> DataFrame:
    """Fifteen lookup tokens per distinct VIN of exactly 17 characters.

    Token 1 is (wmi, ``123``, wmi); tokens 2..15 are (wmi, position, character) for positions
    4..17, except that the year position uses an empty wmi unless the maker has its own year
    rules."""
    v = vins.select(F.col(vin_col).alias("VIN")).where(F.length("VIN") == VIN_LENGTH).distinct()
    return v.select("VIN", F.inline(F.expr(_token_sql())))


def _attribute_writes(attribute: str, first: str, second: str) -> Column:
    """Array of (col, value) writes for one attribute (columns named by the arguments), empty
    when the attribute is unrecognised.  Built as one SQL expression."""
    whens = []
    for attr, cols in ATTRIBUTE_COLUMNS.items():
        values = [first] if len(cols) == 1 else [first, second]
        structs = ", ".join(f"named_struct('col', '{c}', 'value', {v})" for c, v in zip(cols, values))
        whens.append(f"WHEN {attribute} = '{attr}' THEN array({structs})")
    return F.expr("CASE " + " ".join(whens) + " ELSE CAST(array() AS array<struct<col:string,value:string>>) END")


def _recognised(attribute: Column) -> Column:
    return attribute.isin(list(ATTRIBUTE_COLUMNS))


def decode_tokens(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Decoded attributes per VIN, one row per VIN that has tokens (missing attributes NULL).

    One pass over the tokens: join the rules on (wmi, position, code); mark rows that need the
    fallback; join the fallback rows (only) to the position attributes; turn every row into its
    writes with one generator; keep the last write per attribute."""
    r = rules.select(
        F.col("wmi").alias("r_wmi"), F.col("position").alias("r_position"),
        F.col("code").alias("r_code"), "line_no", "attribute", "value", "upper_value")
    matched = tokens.join(
        r,
        (F.col("wmi") == F.col("r_wmi")) & (F.col("position") == F.col("r_position"))
        & (F.col("code") == F.col("r_code")),
        "left",
    ).withColumn("fallback", F.col("line_no").isNull() | ~_recognised(F.col("attribute")))
    positions = vin_position_attributes(rules).select(
        F.col("wmi").alias("p_wmi"), F.col("position").alias("p_position"),
        F.col("attribute").alias("p_attribute"))
    located = matched.join(
        positions,
        F.col("fallback") & (F.col("wmi") == F.col("p_wmi")) & (F.col("position") == F.col("p_position")),
        "left",
    )
    # Write order: token, then rule line (0 when no rule matched).  Computed before the
    # generator so the struct keeps its field names.
    located = located.withColumn(
        "ord", F.struct(F.col("token_no"), F.coalesce(F.col("line_no"), F.lit(0)).alias("line_no")))
    maker = F.array(F.struct(F.lit("VIN_OEM").alias("col"), F.col("wmi").alias("value")))
    writes = (F.when(~F.col("fallback"),
                     _attribute_writes("attribute", "value", "upper_value"))
              .when(F.col("p_attribute").isNotNull(), _attribute_writes("p_attribute", "code", "code"))
              .otherwise(maker))
    exploded = located.select("VIN", "ord", F.inline(writes))
    aggs = [F.max_by(F.col("value"), F.when(F.col("col") == c, F.col("ord"))).alias(c) for c in VIN_COLUMNS]
    return exploded.groupBy("VIN").agg(*aggs)


def decode_vins(vins: DataFrame, rules: DataFrame, vin_col: str = "VIN") -> DataFrame:
    """One row per distinct VIN (NULL included) with the eleven attributes; ``''`` when not
    decoded, and for every VIN that is not exactly 17 characters long."""
    distinct_vins = vins.select(F.col(vin_col).alias("VIN")).distinct()
    decoded = decode_tokens(tokenize_vins(distinct_vins), rules)
    out = distinct_vins.join(decoded, "VIN", "left")
    return out.select("VIN", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in VIN_COLUMNS])
