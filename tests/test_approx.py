"""Approximate reports stay within their stated error of the exact ones."""

import math

import pytest

from mobilog.plans import jobs
from tests.conftest import data_dir


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, scale):
    root = data_dir(scale)
    exact = {r.dt: r.n for r in jobs.daily_active_devices(spark, root).groupBy("dt").count()
             .withColumnRenamed("count", "n").collect()}
    est = {r.dt: r.approx_devices for r in jobs.approx_daily_active_devices(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d]) for d in exact)
    visits = {(r.dt, r.province): r for r in jobs.visit_count_by_province(spark, root).collect()}
    approx = {(r.dt, r.province): r for r in jobs.approx_visit_count_by_province(spark, root).collect()}
    assert set(visits) == set(approx)
    assert all(approx[k].session_cnt == v.session_cnt and _within(approx[k].device_cnt, v.device_cnt)
               for k, v in visits.items())
    cube = {(r.dt, r.grouping_id, r.province, r.city, r.enter_url, r.devicetype): r
            for r in jobs.session_traffic_cube(spark, root).collect()}
    acube = {(r.dt, r.grouping_id, r.province, r.city, r.enter_url, r.devicetype): r
             for r in jobs.approx_traffic_cube_devices(spark, root).collect()}
    assert set(cube) == set(acube)
    assert all(_within(acube[k].device_cnt, v.device_cnt) and acube[k].total_session_time == v.total_session_time
               for k, v in cube.items())


def test_cell_estimates(spark):
    root = data_dir("sf0.01")
    exact = {r.geohash5: r for r in jobs.geohash_cell_activity(spark, root).groupBy("geohash5")
             .agg({"events": "sum"}).withColumnRenamed("sum(events)", "events").collect()}
    from pyspark.sql import functions as F

    devices = {r.geohash5: r.n for r in jobs._cells(spark, root).groupBy("geohash5")
               .agg(F.count_distinct("deviceid").alias("n")).collect()}
    est = {r.geohash5: r for r in jobs.approx_cell_distinct_devices(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(est[c].events == exact[c].events for c in exact)
    assert all(_within(est[c].approx_devices, devices[c]) for c in devices)


def test_quantile_ranks(spark):
    root = data_dir("sf0.01")
    sessions = jobs.session_aggregation_daily(spark, root)
    groups = {}
    for r in sessions.select("dt", "devicetype", "session_time").collect():
        groups.setdefault((r.dt, r.devicetype), []).append(r.session_time)
    for r in jobs.approx_session_time_quantiles(spark, root).collect():
        values = sorted(groups[(r.dt, r.devicetype)])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r, q)
