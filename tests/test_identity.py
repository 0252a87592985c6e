"""Whole-row identity on small made-up rows, odd cases included."""

from fleetlabel.operators.identity import distinct_rows, duplicate_counts

SCHEMA = "g string, a string, b string, m map<string,string>, l array<int>"


def test_identity_rules(spark):
    rows = [
        ("x", "1", None, {"k1": "v1", "k2": "v2"}, [1, 2]),
        ("x", "1", None, {"k2": "v2", "k1": "v1"}, [1, 2]),   # same map, other key order: a copy
        ("x", None, "1", {"k1": "v1", "k2": "v2"}, [1, 2]),   # the NULL moved to another column
        ("x", "1", None, {}, [1, 2]),                         # empty map
        ("x", "1", None, None, [1, 2]),                       # NULL map
        ("x", "1", None, {"k1": "v1", "k2": "v2"}, [2, 1]),   # list order matters
        ("x", "1", None, {"k1": None, "k2": "v2"}, [1, 2]),   # NULL map value
        ("y", None, None, None, None),
        ("y", None, None, None, None),                        # all-NULL copy
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.g: (r.rows, r.distinct_rows, r.repeated_rows) for r in duplicate_counts(df, ["g"]).collect()}
    assert got == {"x": (7, 6, 1), "y": (2, 1, 1)}
    assert distinct_rows(df).count() == 7
