"""Cleaning, session re-cutting and session summaries on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mobilog.operators.events import clean_events, rejected_events, split_sessions
from mobilog.operators.quality import duplicate_audit
from mobilog.operators.traffic import session_summary, traffic_cube, visit_stats
from mobilog.schemas import RAW_COLUMNS, RAW_EVENT

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC
DAY = dt.date(2024, 1, 1)


def raw_row(**kw):
    base = dict(account="acc", appid="app", appversion="1", carrier=None, deviceid="d1", devicetype="ios",
                eventid="click", ip="10.0.0.1", latitude=39.9042, longitude=116.4074, nettype=None,
                osname="ios", osversion=None, properties={"k": "v"}, releasechannel="store",
                resolution="1*1", sessionid="s1", timestamp=T0, dt=DAY)
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT)


def test_cleaning_rules(spark):
    cases = {
        "ok": (raw_row(), True),
        "null device": (raw_row(deviceid=None), False),
        "empty event": (raw_row(eventid=""), False),
        "space session": (raw_row(sessionid="   "), False),
        "tab device": (raw_row(deviceid="\t"), True),
        "null account": (raw_row(account=None), True),
        "null props": (raw_row(properties=None), False),
        "empty props": (raw_row(properties={}), False),
        "first ms": (raw_row(timestamp=T0), True),
        "last ms": (raw_row(timestamp=T0 + 86399999), True),
        "null ts": (raw_row(timestamp=None), False),
        "day before": (raw_row(timestamp=T0 - 1), False),
        "day after": (raw_row(timestamp=T0 + 86400000), False),
    }
    for label, (row, keep) in cases.items():
        df = frame(spark, [row])
        assert clean_events(df).count() == (1 if keep else 0), label
        assert rejected_events(df).count() == (0 if keep else 1), label
    twice = frame(spark, [raw_row(), raw_row()])
    assert clean_events(twice).count() == 2


def test_rejection_reason_takes_first_failing_check(spark):
    df = frame(spark, [raw_row(deviceid=None, eventid="", timestamp=None), raw_row(properties={}, timestamp=None)])
    reasons = sorted(r.reason for r in rejected_events(df).collect())
    assert reasons == ["bad_deviceid", "bad_properties"]


def test_session_parts_break_only_beyond_gap(spark):
    times = [0, 15000, 30001, 30001, 50000]
    df = frame(spark, [raw_row(timestamp=T0 + t) for t in times])
    out = sorted((r.timestamp - T0, r.newsessionid) for r in split_sessions(df).collect())
    assert [p for _, p in out] == ["s1-0", "s1-0", "s1-1", "s1-1", "s1-2"]


def _brute_parts(times, gap):
    distinct = sorted(set(times))
    part, parts, prev = -1, {}, None
    for t in distinct:
        if prev is None or t - prev > gap:
            part += 1
        parts[t] = part
        prev = t
    return parts


@pytest.mark.parametrize("gap", [0, 1, 1_000, 15_000, 1_800_000])
def test_session_split_matches_brute_force(spark, gap):
    rng = random.Random(7)
    rows, expect = [], {}
    for s in range(6):
        times = sorted(rng.choice([rng.randint(0, 3_600_000), rng.randint(0, 200_000)]) for _ in range(150))
        # equal timestamps, a gap of exactly the limit and one just over it
        times += [times[10], times[20] + gap, times[30] + gap + 1]
        parts = _brute_parts(times, gap)
        for t in times:
            rows.append(raw_row(sessionid=f"s{s}", timestamp=T0 + t))
            expect.setdefault((f"s{s}", t), f"s{s}-{parts[t]}")
    out = split_sessions(frame(spark, rows), gap_ms=gap).collect()
    assert {(r.sessionid, r.timestamp - T0): r.newsessionid for r in out} == expect
    assert len(out) == len(rows)


def _detail(spark, events):
    rows = []
    for sid, eventid, t, url in events:
        props = {"x": "1"} if url is None else {"url": url}
        rows.append(raw_row(sessionid=sid, eventid=eventid, timestamp=T0 + t, properties=props))
    return (split_sessions(frame(spark, rows), gap_ms=1_800_000)
            .withColumn("province", F.lit("P")).withColumn("city", F.lit("C")).withColumn("district", F.lit("D")))


def test_session_summary_entry_page_and_duration(spark):
    events = [("a", "click", 0, None), ("a", "pageView", 1000, None), ("a", "pageView", 2000, "/a_b"),
              ("a", "pageView", 5000, "/c"), ("b", "pageView", 0, None), ("c", "click", 0, None)]
    out = {r.newsessionid: (r.enter_url, r.session_time) for r in session_summary(_detail(spark, events)).collect()}
    assert out == {"a-0": ("/a_b", 5000), "b-0": (None, 0)}


def test_visit_stats_and_cube(spark):
    rows = [("d1", "P", "C1", "/a", "ios", 1000), ("d1", "P", "C2", "/a", "ios", 3000),
            ("d2", "P", "C1", None, "android", 0)]
    sessions = spark.createDataFrame(
        [(DAY, d, f"n{i}", p, c, None, t, u, s) for i, (d, p, c, u, t, s) in enumerate(rows)],
        "dt date, deviceid string, newsessionid string, province string, city string, district string, "
        "devicetype string, enter_url string, session_time bigint")
    assert [tuple(r)[1:] for r in visit_stats(sessions).collect()] == [("P", 3, 2, 1.5)]
    cube = traffic_cube(sessions).collect()
    assert len(cube) == 11
    prov = [r for r in cube if r.grouping_id == 7]
    assert [(r.total_session_time, r.total_session_cnt, r.device_cnt, r.avg_session_cnt, r.avg_session_time)
            for r in prov] == [(4000, 3, 2, 1.5, 2000.0)]
    assert sorted(r.grouping_id for r in cube if r.province == "P" and r.city is None
                  and r.enter_url is None and r.devicetype is None) == [5, 7]


def test_copies_are_told_by_value_and_whole_rows_are_never_exchanged(spark):
    rows = [raw_row(properties={"k": "v", "l": None}), raw_row(properties={"l": None, "k": "v"}), raw_row(properties={"k": "v", "l": ""}),
            raw_row(latitude=0.0), raw_row(latitude=-0.0), raw_row(latitude=float("nan")), raw_row(latitude=float("nan")),
            raw_row(latitude=None), raw_row(carrier=""), raw_row(), raw_row(properties={}), raw_row(properties=None)]
    found = duplicate_audit(frame(spark, rows))
    assert [tuple(r) for r in found.collect()] == [(DAY, 12, 9, 3, 3)]
    exchanged = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert exchanged and not any("account" in line for line in exchanged)
