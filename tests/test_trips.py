"""Trip segmentation against a direct sort-and-scan version, on made-up engine time series."""

import datetime as dt
import random

from fleetlabel.operators.trips import segment_trips, summarize_trips

GAPS = [dt.timedelta(0), dt.timedelta(seconds=1), dt.timedelta(minutes=29, seconds=59),
        dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(hours=2),
        dt.timedelta(days=3)]


def brute_force(points, gap):
    out = []
    by_key = {}
    for k, t in set(points):
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        trip, start, prev, n = 0, None, None, 0
        for t in ts:
            if prev is None or t - prev > gap:
                if prev is not None:
                    out.append((k, trip, start, prev, n))
                trip, start, n = trip + 1, t, 0
            prev, n = t, n + 1
        out.append((k, trip, start, prev, n))
    return sorted(out)


def test_trips_match_brute_force(spark):
    rng = random.Random(7)
    points = []
    # One hot engine with most of the rows, several small ones; times start on a bucket
    # boundary and cross many boundaries.
    for key, n in (("hot", 3000), ("a", 40), ("b", 25), ("c", 1)):
        t = dt.datetime(2020, 8, 25, 0, 0, 0)
        for _ in range(n):
            points.append((key, t))
            if rng.random() < 0.05:
                points.append((key, t))  # a repeated time counts once
            t += rng.choice(GAPS)
    df = spark.createDataFrame(points, "esn string, h6 timestamp_ntz")
    got = summarize_trips(segment_trips(df, "esn", "h6", 30), "esn", "h6").collect()
    got = sorted((r.esn, r.trip_no, r.start_time, r.end_time, r.points) for r in got)
    assert got == brute_force(points, dt.timedelta(minutes=30))
