import pytest
from pyspark.sql import functions as F

from fleetlabel.plans import engine_jobs as J
from tests.compare import assert_same, duck

CASES = [
    (J.latest_engine_build, J.LATEST_ENGINE_BUILD_SQL),
    (J.engine_platform_labels, J.ENGINE_PLATFORM_LABELS_SQL),
    (J.engine_emission_labels, J.ENGINE_EMISSION_LABELS_SQL),
    (J.engine_names, J.ENGINE_NAMES_SQL),
    (J.platform_alias_audit, J.PLATFORM_ALIAS_AUDIT_SQL),
    (J.emission_alias_audit, J.EMISSION_ALIAS_AUDIT_SQL),
    (J.build_registry_reconciliation, J.BUILD_REGISTRY_RECONCILIATION_SQL),
    (J.registry_duplicate_esns, J.REGISTRY_DUPLICATE_ESNS_SQL),
    (J.parse_vin_rules, J.PARSE_VIN_RULES_SQL),
    (J.vin_rule_quarantine, J.VIN_RULE_QUARANTINE_SQL),
    (J.tokenize_vins, J.TOKENIZE_VINS_SQL),
    (J.vin_position_attributes, J.VIN_POSITION_ATTRIBUTES_SQL),
    (J.vin_mismatch_heartbeat_registry, J.VIN_MISMATCH_HEARTBEAT_REGISTRY_SQL),
    (J.fleet_composition, J.FLEET_COMPOSITION_SQL),
    (J.select_trim_snapshot, J.SELECT_TRIM_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_master_keeps_registry_rows(spark, request, which):
    root = request.getfixturevalue(which)
    master = J.build_engine_master(spark, root)
    assert len(master.columns) == 21
    n = duck(root).execute("SELECT count(*) FROM engine_registry").fetchall()[0][0]
    assert master.count() == n
    assert master.where(F.col("VIN_OEM").isNull()).count() == 0


def _components_brute_force(root):
    con = duck(root)
    edges = con.execute("""
        SELECT ENGINE_SERIAL_NUM, VIN FROM engine_registry WHERE ENGINE_SERIAL_NUM <> '' AND VIN <> ''
        UNION ALL SELECT h64, h44 FROM heartbeat_raw WHERE h64 <> '' AND h44 <> ''""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, v in edges:
        for n in (("esn", e), ("vin", v)):
            parent.setdefault(n, n)
        a, b = find(("esn", e)), find(("vin", v))
        if a != b:
            parent[a] = b
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = set()
    for members in groups.values():
        esns = [m[1] for m in members if m[0] == "esn"]
        label = min(esns)
        for m in members:
            out.add((m[0], m[1], label, len(esns), len(members) - len(esns)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    got = {tuple(r) for r in J.esn_vin_components(spark, root).collect()}
    assert got == _components_brute_force(root)


SQL_CASES = [
    (J.decode_vins, J.DECODE_VINS_SQL),
    (J.build_engine_master, J.BUILD_ENGINE_MASTER_SQL),
    (J.vin_decode_coverage, J.VIN_DECODE_COVERAGE_SQL),
    (J.engine_master_with_trim, J.ENGINE_MASTER_WITH_TRIM_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_master_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_components_match_reference_sql(spark, odd):
    assert_same(J.esn_vin_components(spark, odd), odd, J.ESN_VIN_COMPONENTS_SQL)
