"""Frequent paths, nearest streets and exact ranks against direct versions on small tables made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mobilog.operators.nearest import nearest_streets
from mobilog.operators.paths import frequent_paths
from mobilog.operators.quality import heavy_keys
from mobilog.operators.ranks import exact_ranks

DAY = dt.date(2026, 3, 1)


def test_frequent_paths_equal_a_search_of_every_journey(spark):
    rnd = random.Random(4)
    rows = [(DAY, f"d{i % 40}", rnd.choices("abcdefg", [9, 8, 7, 5, 3, 1, 1])[0], rnd.randrange(0, 300_000, 500)) for i in range(400)]
    rows += [(DAY, "crawler", rnd.choice("abc"), rnd.randrange(0, 86_400_000)) for _ in range(3000)]
    rows += rows[:30]
    events = spark.createDataFrame(rows, "dt date, deviceid string, eventid string, timestamp long")
    journeys = defaultdict(list)
    for day, device, event, at in rows:
        journeys[day, device].append((at, event))
    counts = Counter()
    for journey in journeys.values():
        order = [event for _, event in sorted(journey)]
        ends = {(): -1}
        for length in range(4):
            longer = {}
            for path, end in ends.items():
                for event in set(order[end + 1:]):
                    longer[*path, event] = order.index(event, end + 1)
            ends = longer
            if length:
                counts.update(ends.keys())
    expected = {path: n for path, n in counts.items() if 100 * n >= 20 * len(journeys)}
    found = {tuple(r.path): r.journeys for r in frequent_paths(events, percent=20).collect()}
    assert found == expected
    assert max(map(len, found)) == 4
    assert frequent_paths(events.limit(0)).count() == 0


def test_nearest_street_at_poles_cell_edges_and_the_180th_meridian(spark):
    rnd = random.Random(6)
    places = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (45.0, 179.999), (45.001, -179.999), (0.0, 0.0), (31.2, 121.4), (31.2, 121.4), (math.nan, 5.0), (5.0, None)]
    places += [(31 + rnd.random(), 121 + rnd.random()) for _ in range(30)]
    streets = [("p", "c", "r" if i % 2 else None, f"street {50 - i}", lat, lon) for i, (lat, lon) in enumerate(places)]
    points = [(89.9999, 170.0), (-89.0, -100.0), (0.001, -179.9999), (44.9, 180.0), (0.0, 90.0), (31.2, 121.4), (-20.0, -60.0), *((30.5 + 2 * rnd.random(), 120.5 + 2 * rnd.random()) for _ in range(60))]

    def away(a, b):
        (la, lo), (lb, mo) = ([math.radians(v) for v in p] for p in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2)))

    usable = [s for s in streets if s[5] is not None and not math.isnan(s[4])]
    dimension = spark.createDataFrame(streets, "province string, city string, region string, street string, latitude double, longitude double")
    found = {(r.latitude, r.longitude): r for r in nearest_streets(spark.createDataFrame(points, "latitude double, longitude double"), dimension).collect()}
    assert len(found) == len(points)
    for point in points:
        best = min(away(point, s[4:]) for s in usable)
        same = [s for s in usable if away(point, s[4:]) <= best + 1e-9]
        assert found[point].distance_km == pytest.approx(best, abs=1e-6)
        assert found[point].street in [s[3] for s in same]
    both = [s for s in streets if s[4:] == (31.2, 121.4)]
    assert found[31.2, 121.4].street == min(both, key=lambda s: (s[2] is None, s[2], s[3]))[3]
    none = nearest_streets(spark.createDataFrame(points, "latitude double, longitude double"), dimension.limit(0))
    assert none.where("street is null and distance_km is null").count() == len(points)


def test_ranks_equal_sorted_values(spark):
    rnd = random.Random(8)
    rows = [(key, rnd.choice([rnd.randint(0, 20), rnd.randint(0, 5_000_000)])) for key in ("a", "b", "b", None) for _ in range(101)]
    found = exact_ranks(spark.createDataFrame(rows, "key string, ms long").where("key is not null"), ["key"], "ms", {"half": 50, "most": 90}, width=1000)
    for r in found.collect():
        values = sorted(v for key, v in rows if key == r.key)
        n = len(values)
        assert (r.n, r.low, r.high, r.half, r.most) == (n, values[0], values[-1], values[math.ceil(n / 2) - 1], values[math.ceil(n * 0.9) - 1])


def test_an_id_with_exactly_the_limit_is_no_heavy_key(spark):
    rows = spark.range(1000).select(
        F.lit(DAY).alias("dt"), F.when(F.col("id") < 50, "at the limit").when(F.col("id") < 101, "above it").otherwise(F.concat(F.lit("s"), "id")).alias("sessionid"),
        F.concat(F.lit("d"), F.col("id") % 30).alias("deviceid"))
    assert [(r.key_type, r.key_value, r.row_count) for r in heavy_keys(rows).collect()] == [("session", "above it", 51)]
