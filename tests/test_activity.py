"""Activity ranges: the one-pass backfill equals day-by-day steps; streak and silence reports."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mobilog.operators.activity import (active_range_backfill, active_range_step, device_silence, max_streak,
                                        silent_devices, streak_buckets)
from mobilog.plans import jobs
from tests.conftest import data_dir

OPEN = dt.date(9999, 12, 31)


def _days(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def test_fixture_streaks_and_silence(spark):
    d = dt.date(2024, 2, 10)
    def jan(n):
        return dt.date(2024, 1, n)

    def feb(n):
        return dt.date(2024, 2, n)

    ranges = [("a", jan(1), jan(1), OPEN), ("b", jan(20), jan(20), jan(31)), ("b", jan(20), feb(5), feb(6)),
              ("c", feb(6), feb(6), feb(6)), ("d", jan(2), jan(2), jan(2)), ("e", feb(7), feb(7), feb(7)),
              ("f", jan(5), jan(5), jan(5)), ("f", jan(5), feb(10), OPEN)]
    df = spark.createDataFrame([(*r, d) for r in ranges],
                               "deviceid string, first_login date, start_dt date, end_dt date, dt date")
    streaks = {r.deviceid: r.active_max_day_cnt for r in max_streak(df).collect()}
    assert streaks == {"a": 31, "b": 12, "c": 1, "e": 1, "f": 1}
    silence = {r.deviceid: r.silent_days for r in device_silence(df).collect()}
    assert silence == {"a": 0, "b": 8, "c": 4, "d": 30, "e": 3, "f": 29}
    bands = streak_buckets(df).collect()[0]
    assert (bands.active_1day_10day, bands.active_10day_20day, bands.active_20day_plus) == (4, 1, 1)
    counts = silent_devices(df).collect()[0]
    assert (counts.silence_3, counts.silence_5) == (4, 3)


def _random_case(spark, seed):
    rng = random.Random(seed)
    snap_day = dt.date(2024, 3, 31)
    snap, active = [], []
    for i in range(40):
        dev = f"d{i}"
        kind = rng.random()
        if kind < 0.7:
            first = snap_day - dt.timedelta(days=rng.randint(30, 400))
            start = snap_day - dt.timedelta(days=rng.randint(0, 90))
            runs = []
            s = start
            while s <= snap_day and len(runs) < 4:
                e = min(s + dt.timedelta(days=rng.randint(0, 6)), snap_day)
                runs.append((s, e))
                s = e + dt.timedelta(days=rng.randint(2, 40))
            for j, (s, e) in enumerate(runs):
                open_ = j == len(runs) - 1 and e == snap_day and rng.random() < 0.8
                fl = first if rng.random() < 0.9 else first + dt.timedelta(days=3)  # made-up inconsistency
                snap.append((dev, fl, s, OPEN if open_ else e, snap_day))
                if rng.random() < 0.1:
                    snap.append((dev, fl, s, OPEN if open_ else e, snap_day))  # repeated row
        p = rng.choice([0.05, 0.3, 0.8])
        for d in _days(snap_day + dt.timedelta(days=1), snap_day + dt.timedelta(days=75)):
            if rng.random() < p:
                active.append((d, dev))
    s_df = spark.createDataFrame(snap, "deviceid string, first_login date, start_dt date, end_dt date, dt date")
    a_df = spark.createDataFrame(active, "dt date, deviceid string")
    return s_df, a_df, snap_day


def test_backfill_equals_daily_steps(spark):
    for seed in (1, 2):
        snap, active, snap_day = _random_case(spark, seed)
        prev = snap.collect()
        cols = "deviceid string, first_login date, start_dt date, end_dt date, dt date"
        for k, d in enumerate(_days(snap_day + dt.timedelta(days=1), snap_day + dt.timedelta(days=75))):
            step = active_range_step(spark.createDataFrame(prev, cols), active, d).collect()
            prev = step
            if k in (0, 1, 30, 31, 45, 74):
                one_pass = active_range_backfill(snap, active, d).collect()
                assert sorted(map(tuple, one_pass)) == sorted(map(tuple, step)), (seed, d)


def test_backfill_job_equals_rolling_snapshots(spark):
    root = data_dir("odd")
    rolled = jobs.active_range_rolling_snapshots(spark, root, "2026-03-01", "2026-03-05")
    for day in ("2026-03-01", "2026-03-05"):
        d = dt.date.fromisoformat(day)
        a = sorted(map(tuple, jobs.active_range_backfill(spark, root, day).collect()))
        b = sorted(map(tuple, rolled.where(F.col("dt") == F.lit(d)).collect()))
        assert a == b, day


def test_all_snapshots_in_one_job_equal_rolling(spark):
    from mobilog.operators.activity import active_range_snapshots

    root = data_dir("odd")
    rolled = jobs.active_range_rolling_snapshots(spark, root, "2026-03-01", "2026-04-30")
    snap = jobs._snapshot(spark, root)
    one_job = active_range_snapshots(snap, jobs._active(spark, root), "2026-03-01", "2026-04-30")
    assert sorted(map(tuple, one_job.collect())) == sorted(map(tuple, rolled.collect()))
