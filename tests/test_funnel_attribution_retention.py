"""Funnels, first-touch attribution and retention on small hand-built rows."""

import datetime as dt
import random
from mobilog.operators.attribution import first_touch_attribution
from mobilog.operators.retention import (new_device_counts, new_devices, registry, retained_devices,
                                         retention_counts, retention_rates)

DAY = dt.date(2024, 1, 1)
T0 = 1704067200000


def _events(spark, rows):
    return spark.createDataFrame([(d, e, T0 + t, DAY) for d, e, t in rows],
                                 "deviceid string, eventid string, timestamp long, dt date")


def test_attribution_fixture(spark):
    ev = [("d1", "activate", 1), ("d1", "impression", 2), ("d1", "order", 3), ("d1", "impression", 4),
          ("d1", "order", 5), ("d1", "order", 6), ("d1", "activate", 7), ("d2", "order", 1),
          ("d3", "impression", 5), ("d3", "order", 5), ("d3", "order", 5), ("d3", "activate", 5)]
    df = _events(spark, ev)
    out = first_touch_attribution(df, target="order", touches=("activate", "impression"), bucket_ms=2)
    got = sorted((r.deviceid, r.attributed_event) for r in out.collect())
    assert got == [("d1", "activate"), ("d1", "impression"), ("d3", "activate")]


def test_retention_fixture(spark):
    jan = [("a", [1, 2, 4]), ("b", [1, 3]), ("c", [1]), ("d", [2, 3])]
    active = spark.createDataFrame([(dt.date(2024, 1, n), d) for d, days in jan for n in days],
                                   "dt date, deviceid string")
    known = spark.createDataFrame([], "deviceid string, create_date date")
    new = new_devices(active, known)
    reg = registry(known, new)
    rates = retention_rates(retention_counts(retained_devices(reg, active)), new_device_counts(reg))
    got = sorted((r.stat_date.day, r.create_date.day, r.retention_day, r.retention_count, r.new_mid_count,
                  round(r.retention_ratio, 2)) for r in rates.collect())
    assert got == [(2, 1, 1, 1, 3, 33.33), (3, 1, 2, 1, 3, 33.33), (3, 2, 1, 1, 1, 100.0), (4, 1, 3, 1, 3, 33.33)]
