import pytest

from fleetlabel.plans import quality_jobs as J
from fleetlabel.sources import tables as t
from tests.compare import assert_same, normalised_rows

CASES = [
    (J.grid_key_coverage, J.GRID_KEY_COVERAGE_SQL),
    (J.duplicate_grid_keys, J.DUPLICATE_GRID_KEYS_SQL),
    (J.duplicate_heartbeats, J.DUPLICATE_HEARTBEATS_SQL),
    (J.late_heartbeats_profile, J.LATE_HEARTBEATS_PROFILE_SQL),
    (J.unknown_engine_heartbeats, J.UNKNOWN_ENGINE_HEARTBEATS_SQL),
    (J.signal_key_coverage, J.SIGNAL_KEY_COVERAGE_SQL),
    (J.undeclared_signal_keys, J.UNDECLARED_SIGNAL_KEYS_SQL),
    (J.signal_numeric_quality, J.SIGNAL_NUMERIC_QUALITY_SQL),
    (J.provider_day_inventory, J.PROVIDER_DAY_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_is_sub_multiset_of_right_size(spark, request, which):
    from collections import Counter
    root = request.getfixturevalue(which)
    raw = t.read_table(spark, root, t.HEARTBEATS)
    sample = J.sample_heartbeats_per_provider_day(spark, root, k=5, seed=3)
    assert sample.columns == raw.columns
    sizes = {(r[0], r[1]): min(5, r[2]) for r in raw.groupBy("folder_provider", "folder_day").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample.groupBy("folder_provider", "folder_day").count().collect()}
    assert got == sizes
    whole = Counter(normalised_rows(raw.collect()))
    part = Counter(normalised_rows(sample.collect()))
    assert all(whole[r] >= n for r, n in part.items())
    again = J.sample_heartbeats_per_provider_day(spark, root, k=5, seed=3)
    assert normalised_rows(again.collect()) == normalised_rows(sample.collect())
