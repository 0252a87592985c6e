"""Engine attribute and VIN decoding cases on small invented records."""

import datetime as dt

from fleetlabel.operators.vin import VIN_COLUMNS, decode_vins, parse_vin_rules
from fleetlabel.plans.engine_master import build_engine_master
from fleetlabel.sources import tables as t
from tests.compare import duck

REGISTRY_SCHEMA = ("ENGINE_SERIAL_NUM string, TSP string, VIN string, ENGINE_MODEL string, "
                   "DISPLACEMENT_STANDARD string, MANUFACTURING_PLANT string, DISPLACEMENT string, "
                   "create_time timestamp_ntz")
BUILD_SCHEMA = ("ESN_NEW bigint, ENGINE_PLATFORM string, EMISSION_LEVEL string, ENGINE_PLANT string, "
                "DISPLACEMENT string, BUILD_DATE date, DOM_INT string")

# (build platform, emission, plant, displacement) or None; (model, standard, plant, displacement) or None;
# expected platform, displacement, engine name, model group.
ENGINE_CASES = [
    (("ISB6.7", "NS5", "DCEC", "6.7L"), None, "B6.7", "6.7", "B6.7_NSV_DCEC", "B6.7_NSV_DCEC"),
    (("X", "NS6", "BFCEC", "11.8"), ("ISF", "国四", "CCEC", "2.8"), "X12", "11.8", "X12_NSVI_BFCEC", "X12_NSVI_BFCEC"),
    (("X", "E5", "XCEC", "12.0"), None, "X12", "12.0", "X12_NSV_XCEC", "others"),
    (("B6.7e5", "S5", "DCEC", "6.7"), None, "B6.7e5", "6.7", "B6.7e5_NSV_DCEC", "B6.7e5_NSV_DCEC"),
    (None, ("isg", "国五", "BFCEC", "10.5"), "X11", "10.5", "X11_NSV_BFCEC", "others"),
    (None, (None, None, None, "6.7"), "Unknown6.7", "6.7", "Unknown", "others"),
    (None, ("QSB", "Tier3", None, "6.7"), "QSB6.7", "6.7", "QSB6.7_Tier3_Unknown", "others"),
    (None, ("ISG", "e4", "CCEC", "ISG"), "XISG", "X", "XISG_NSIV_CCEC", "others"),
    (None, None, "UnknownUnknown", None, "Unknown", "others"),
]

# Invented rule file and VINs with the attributes they decode to.
RULE_LINES = """LGA,,123,LGA,OEM,MakerA,
LGA,,4,G,车型,Tractor,
LGA,,5,4,总重,18000,25000
LGA,,6,D,驾驶室,Flat,
LGA,,6,D,驱动,6x4,
LGA,,7,Y,发动机功率范围,300-350,
LGA,,8,3,轴距,3300,3800
LGA,,9,X,other,,
LGA,,10,K,生产年份,2019,
LGA,,11,8,装配厂,Plant8,
LGA,,12,0,other,,
LGA,,13,0,other,,
LGA,,14,0,other,,
LGA,,15,0,other,,
LGA,,16,0,other,,
LGA,,17,0,other,,
LFW,,123,LFW,OEM,MakerB,
LFW,,4,S,车型,Old,
LFW,,4,S,车型,Cargo,
,,10,K,生产年份,Y2019,

too,short
""".split("\n")

VIN_CASES = {
    "LGAG4DY3XK8000001": "MakerA,Tractor,18000,25000,Flat,6x4,300-350,3300,3800,2019,Plant8",
    "LGAZ9EW7XL5000001": "MakerA,Z,9,9,E,E,W,7,7,L,5",
    "LFWSRXSJ0K1000001": "LFW,Cargo,,,,,,,,Y2019,",
    "ZZZ111111M1000001": "ZZZ,,,,,,,,,M,",
    "LRD111111K1000001": "LRD,,,,,,,,,,",
    "LGA123": ",,,,,,,,,,",
    None: ",,,,,,,,,,",
}


def _rule_lines(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(RULE_LINES)], "line_no bigint, line string")


def test_rule_parsing_quarantines_short_lines(spark):
    rules, quarantine = parse_vin_rules(_rule_lines(spark))
    assert rules.count() == 20
    assert [(r.line_no, r.line) for r in quarantine.collect()] == [(22, "too,short")]


def test_vin_cases(spark):
    rules, _ = parse_vin_rules(_rule_lines(spark))
    vins = spark.createDataFrame([(v,) for v in VIN_CASES], "VIN string")
    got = {r["VIN"]: ",".join(r[c] for c in VIN_COLUMNS) for r in decode_vins(vins, rules).collect()}
    assert got == VIN_CASES


def test_engine_cases(spark):
    registry, builds = [], []
    for i, (build, reg, *_rest) in enumerate(ENGINE_CASES):
        esn = str(70000000 + i)
        model, standard, plant, disp = reg or (None, None, None, None)
        registry.append((esn, "G7", None, model, standard, plant, disp, dt.datetime(2020, 1, 1, 8, 0, 0)))
        if build:
            builds.append((70000000 + i, build[0], build[1], build[2], build[3], dt.date(2019, 5, 1), None))
    master = build_engine_master(
        spark.createDataFrame(registry, REGISTRY_SCHEMA),
        spark.createDataFrame(builds, BUILD_SCHEMA),
        _rule_lines(spark), "2020-09-14")
    got = {r["ESN"]: (r["PLATFORM"], r["DISPLACEMENT"], r["ENGINE_NAME"], r["engine_model_group"])
           for r in master.collect()}
    for i, (_b, _r, *want) in enumerate(ENGINE_CASES):
        assert got[str(70000000 + i)] == tuple(want), ENGINE_CASES[i]


def brute_force_decode(lines, vins):
    """Direct per-VIN loop over tokens and rules, the way the rule file is meant to be read."""
    attr_cols = {"OEM": ("VIN_OEM",), "车型": ("VIN_VECHICLE_TYPE",),
                 "总重": ("VIN_GROSS_WEIGHT_LOWER", "VIN_GROSS_WEIGHT_UPPER"), "驾驶室": ("VIN_CAB_TYPE",),
                 "驱动": ("VIN_DRIVING_TYPE",), "发动机功率范围": ("VIN_POWER_RANGE",),
                 "轴距": ("VIN_WHEELBASE_LOWER", "VIN_WHEELBASE_UPPER"), "生产年份": ("VIN_BUILD_YEAR",),
                 "装配厂": ("VIN_MFG_PLANT",)}
    rules = []
    for no, line in sorted(lines):
        if line == "":
            continue
        f = line.split(",")
        if len(f) >= 7:
            rules.append((f[0], f[2], f[3], f[4], f[5], f[6]))
    positions = {}
    for w, p, _c, a, _v, _u in rules:
        positions.setdefault((w, p), set()).add(a)
    out = {}
    for vin in vins:
        rec = dict.fromkeys(VIN_COLUMNS, "")
        if vin is not None and len(vin) == 17:
            wmi = vin[:3]
            tokens = [(wmi, "123", wmi)]
            for pos in range(4, 18):
                w = wmi if pos != 10 or wmi in ("LGA", "LRD", "LJ1") else ""
                tokens.append((w, str(pos), vin[pos - 1]))
            for w, p, c in tokens:
                def fallback():
                    attrs = positions.get((w, p))
                    if not attrs:
                        rec["VIN_OEM"] = w
                        return
                    for a in attrs:
                        for col in attr_cols.get(a, ()):
                            rec[col] = c
                hits = [r for r in rules if r[0] == w and r[1] == p and r[2] == c]
                if not hits:
                    fallback()
                for _w, _p, _c, a, v, u in hits:
                    if a in attr_cols:
                        cols = attr_cols[a]
                        rec[cols[0]] = v
                        if len(cols) == 2:
                            rec[cols[1]] = u
                    else:
                        fallback()
        out[vin] = tuple(rec[c] for c in VIN_COLUMNS)
    return out


def test_decode_matches_brute_force_on_tables(spark, sf001, odd):
    for root in (sf001, odd):
        con = duck(root)
        lines = con.execute("SELECT line_no, line FROM vin_rule_lines").fetchall()
        vins = [r[0] for r in con.execute("SELECT DISTINCT VIN FROM engine_registry").fetchall()]
        rules, _ = parse_vin_rules(t.read_table(spark, root, t.VIN_RULE_LINES))
        got = {r["VIN"]: tuple(r[c] for c in VIN_COLUMNS)
               for r in decode_vins(t.read_table(spark, root, t.ENGINE_REGISTRY), rules).collect()}
        assert got == brute_force_decode(lines, vins)


def test_dash_is_an_ordinary_vin_character(spark):
    from fleetlabel.operators.vin import tokenize_vins

    vin = "LGA-4DY3XK8000001"  # made up for the test
    tokens = tokenize_vins(spark.createDataFrame([(vin,)], "VIN string")).orderBy("token_no").collect()
    assert len(tokens) == 15 and (tokens[1].position, tokens[1].code, tokens[1].wmi) == ("4", "-", "LGA")
    rules, _ = parse_vin_rules(_rule_lines(spark))
    got = decode_vins(spark.createDataFrame([(vin,)], "VIN string"), rules).collect()[0]
    assert got["VIN_VECHICLE_TYPE"] == "-" and got["VIN_OEM"] == "MakerA"
