import random
from statistics import median

import pytest

from fleetlabel.operators.medians import group_medians
from fleetlabel.operators.ranking import top_k_with_ties
from fleetlabel.plans import period_jobs as J
from tests.compare import assert_same, duck

EXACT = """
WITH days AS (SELECT strftime(d, '%Y%m%d') AS day FROM range(DATE '2020-08-18', DATE '2020-09-15', INTERVAL 1 DAY) r(d)),
active AS (SELECT DISTINCT folder_provider, strftime(h6 + INTERVAL 8 HOUR, '%Y%m%d') AS day, h64 FROM heartbeat_raw WHERE h64 <> '')
SELECT p.folder_provider, a.day, b.day, count(DISTINCT h64)
FROM (SELECT DISTINCT folder_provider FROM heartbeat_raw) p JOIN days a ON true JOIN days b ON a.day <= b.day
LEFT JOIN active x ON x.folder_provider = p.folder_provider AND x.day BETWEEN a.day AND b.day GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_are_close_for_every_period(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {r[:3]: r[3] for r in duck(root).execute(EXACT).fetchall()}
    found = {tuple(r)[:3]: r[3] for r in J.active_engines_any_period(spark, root).collect()}
    assert found.keys() == exact.keys() and len(exact) == 7 * 406
    assert all(abs(found[k] - n) <= (2 if n < 40 else n / 20) for k, n in exact.items())


def test_days_added_one_by_one_and_twice(spark, odd, tmp_path):
    answers = lambda path: sorted((*tuple(r)[:3], round(r[3])) for r in J.active_engines(spark, path, "20200820", "20200901").collect())
    J.add_active_engines(spark, odd, f"{tmp_path}/all")
    days = [r[0] for r in spark.read.parquet(f"{odd}/heartbeat_raw.parquet").select("folder_day").distinct().collect()]
    for part in (days[:9], days[9:], days[5:12]):
        J.add_active_engines(spark, odd, f"{tmp_path}/parts", part)
    # Merging in another order may move an estimate by rounding, never by an engine counted twice.
    assert all(a[:3] == b[:3] and abs(a[3] - b[3]) <= 1 for a, b in zip(answers(f"{tmp_path}/all"), answers(f"{tmp_path}/parts"), strict=True))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fuel_use_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(J.fuel_use_against_peers(spark, root), root, J.FUEL_USE_AGAINST_PEERS_SQL)


def test_medians_of_groups(spark):
    """Even and odd sizes, single rows, ties, negative values and a gap around the middle."""
    draw = random.Random(5)
    groups = {"one": [3.5], "two": [-1.25, 8.0], "gap": [1.0, 1.5, 90.0, 91.0], "ties": [2.0] * 7 + [5.0] * 7,
              **{f"r{n}": [round(draw.uniform(-4, 4), 1) for _ in range(n)] for n in range(3, 40)}}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {g: (n, m) for g, n, m in group_medians(rows, "g", "v").collect()}
    assert found == {g: (len(v), median(v)) for g, v in groups.items()}


def test_ties_at_the_cut_all_stay(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 7, 5, 5, 5, 1])], "i int, v long")
    ranks = lambda k: sorted((r["i"], r["rank"]) for r in top_k_with_ties(rows, "v", k).collect())
    assert ranks(1) == ranks(2) == [(0, 1), (1, 1)]
    assert ranks(4) == ranks(6) == [(0, 1), (1, 1), (2, 3), (3, 4), (4, 4), (5, 4)]
    assert len(ranks(7)) == 7
