"""Users behind devices, the history of devices' attributes, and segments of behaviour."""

import datetime as dt
import math
import random

import numpy as np

from mobilog.operators.history import HISTORY, advance_history, daily_states
from mobilog.operators.identity import users_of_devices
from mobilog.operators.segments import MEASURES, behaviour_segments
from mobilog.plans import jobs
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_users_equal_a_direct_search(spark):
    rng = random.Random(5)
    rows = [(f"d{rng.randrange(300)}", f"a{rng.randrange(260)}" if rng.random() < 0.5 else None) for _ in range(500)]
    rows += [(f"chain{i + j}", f"link{i}") for i in range(40) for j in (0, 1)]  # one long chain
    rows += [(f"hub{i}", "shared") for i in range(200)] + [("tab\t", " \t\r\n"), ("\t", "shared"), ("d1 ", "a1"), ("d1", "A1")]
    links = [(d, a) for d, a in rows if a and a.strip(" \t\r\n") and d.strip(" \t\r\n")]
    user = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        first = {}
        for d, a in links:
            first[a] = min(first.get(a, user[d]), user[d])
        for d, a in links:
            if first[a] < user[d]:
                user[d], changed = first[a], True
    want = {(d, u, sum(v == u for v in user.values()), len({a for e, a in links if user[e] == u})) for d, u in user.items()}
    got = users_of_devices(spark.createDataFrame(rows + rows[:50], "deviceid string, account string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_events_give_no_users_and_no_segments(spark):
    assert users_of_devices(spark.createDataFrame([], "deviceid string, account string")).count() == 0
    assert behaviour_segments(spark.createDataFrame([], "deviceid string, dt date, newsessionid string, eventid string")).count() == 0


def test_history_is_equal_in_steps_of_any_length_and_after_reruns(spark, tmp_path):
    rng = random.Random(3)
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [(f"d{rng.randrange(12)}", rng.choice(days), rng.randrange(3), rng.choice(["1", "2", None]), "os", None, rng.choice(["x", None]))
            for _ in range(150)]
    states = daily_states(spark.createDataFrame(
        rows, "deviceid string, dt date, timestamp long, appversion string, osname string, osversion string, carrier string"))

    def table(name):
        return spark_rows(spark.read.schema(HISTORY).parquet(f"{tmp_path}/{name}"))

    advance_history(states, f"{tmp_path}/once", days)
    for day in days:
        advance_history(states, f"{tmp_path}/daily", [day])
    assert table("daily") == table("once")
    advance_history(states, f"{tmp_path}/daily", days[-1:])
    assert table("daily") == table("once")
    closed = tmp_path / "daily" / f"valid_to={days[1]}"
    before = {f.name for f in closed.iterdir()}
    for day in days[3:]:  # back to an earlier day and on again
        advance_history(states, f"{tmp_path}/daily", [day])
    assert table("daily") == table("once") and {f.name for f in closed.iterdir()} == before


def test_a_rerun_of_the_history_job_changes_nothing(spark, tmp_path):
    first = spark_rows(jobs.device_attribute_history(spark, data_dir("sf0.001"), tables=str(tmp_path)))
    assert first and spark_rows(jobs.device_attribute_history(spark, data_dir("sf0.001"), tables=str(tmp_path))) == first


def lowest_cost(points, k=5, starts=40):
    """The lowest sum of squared distances that plain k-means reaches from many random starts."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            away = ((points[:, None] - centres) ** 2).sum(2)
            near = away.argmin(1)
            centres = np.array([points[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
        costs.append(away.min(1).sum())
    return min(costs)


def test_devices_lie_in_the_segment_whose_centre_is_nearest(spark):
    rows = jobs.device_behaviour_segments(spark, data_dir("sf0.01")).collect()
    assert len({r["deviceid"] for r in rows}) == len(rows)
    logs = [[math.log1p(r[c]) for c in MEASURES] for r in rows]
    mean = [sum(c) / len(rows) for c in zip(*logs)]
    width = [math.sqrt(sum((x - m) ** 2 for x in c) / len(rows)) or 1 for c, m in zip(zip(*logs), mean)]
    points = [[(x - m) / w for x, m, w in zip(p, mean, width)] for p in logs]
    groups = {s: [p for p, r in zip(points, rows) if r["segment"] == s] for s in range(1, 6)}
    centres = {s: [sum(c) / len(ps) for c in zip(*ps)] for s, ps in groups.items()}
    astray = sum(min(centres, key=lambda s: math.dist(p, centres[s])) != r["segment"] for p, r in zip(points, rows))
    assert astray <= len(rows) / 100
    cost = sum(math.dist(p, centres[r["segment"]]) ** 2 for p, r in zip(points, rows))
    assert cost <= 1.3 * lowest_cost(np.array(points))
    active = [sum(r["active_days"] for r in rows if r["segment"] == s) / len(groups[s]) for s in range(1, 6)]
    assert active == sorted(active, reverse=True)


def test_few_different_devices_give_few_segments(spark):
    day = dt.date(2026, 3, 1)
    rows = [("a", day, "s1", "pageView"), ("b", day, "s1", "pageView"), ("c", day, "s1", "click"), ("c", day, "s2", "提交订单")]
    got = behaviour_segments(spark.createDataFrame(rows, "deviceid string, dt date, newsessionid string, eventid string")).collect()
    segment = {r["deviceid"]: r["segment"] for r in got}
    assert segment["a"] == segment["b"] != segment["c"] and set(segment.values()) == {1, 2}
