"""Geohash cells, the area dimension and place enrichment."""

import datetime as dt

from pyspark.sql import functions as F

from mobilog.functions.columns import geohash5, ratio_half_up
from mobilog.operators.geo import build_geo_dimension, enrich_geo, grow_geo_dimension, resolve_geo_misses
from mobilog.schemas import AREA_NODE, GEO_REPLY, RAW_COLUMNS, RAW_EVENT


def test_geohash_vectors(spark):
    cases = [(42.6, -5.6, "ezs42"), (57.64911, 10.40744, "u4pru"), (39.9042, 116.4074, "wx4g0"),
             (0.0, 0.0, "s0000"), (-90.0, -180.0, "00000"), (90.0, 180.0, "zzzzz"),
             (None, 1.0, None), (float("nan"), 1.0, None), (91.0, 1.0, None), (1.0, 180.5, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "latitude double, longitude double")
    got = [r[0] for r in df.select(geohash5()).collect()]
    assert got == [c for _, _, c in cases]


def test_ratio_half_up_rounds_true_ties_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (3, 2), (5, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    assert got == [1.01, 0.13, 1.5, None, 0.67]
    pct = [r[0] for r in df.select(ratio_half_up("n", "d", percent=True)).collect()]
    assert pct == [100.5, 12.5, 150.0, None, 66.67]


def _areas(spark):
    rows = [(1, 0, "P", None, None), (2, 1, "C", None, None), (3, 2, "D1", None, None), (4, 2, "D2", None, None),
            (5, 2, "D3", None, None), (6, 3, "S1", 116.4074, 39.9042), (7, 4, "S2", 116.4074, 39.9042),
            (8, 99, "orphan street", 1.0, 1.0)]
    return spark.createDataFrame(rows, AREA_NODE)


def _events(spark, points):
    base = dict(account=None, appid="a", appversion="1", carrier=None, deviceid="d", devicetype="ios",
                eventid="click", ip=None, nettype=None, osname=None, osversion=None, properties={"k": "v"},
                releasechannel=None, resolution=None, sessionid="s", timestamp=0, dt=dt.date(2024, 1, 1))
    rows = []
    for lat, lon in points:
        r = dict(base, latitude=lat, longitude=lon)
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_EVENT).withColumn("newsessionid", F.lit("s-0"))


def test_dimension_and_enrichment(spark):
    dim = build_geo_dimension(_areas(spark))
    assert dim.count() == 2
    replies = spark.createDataFrame([(42.6, -5.6, "X", "Y", "Z"), (0.0, 0.0, None, None, None)], GEO_REPLY)
    ev = _events(spark, [(39.9042, 116.4074), (42.6, -5.6), (42.6, -5.6), (0.0, 0.0), (None, 1.0)])
    out = [(r.latitude, r.province, r.city, r.district) for r in enrich_geo(ev, dim, replies).collect()]
    assert sorted(out, key=str) == sorted([(39.9042, "P", "C", "D1"), (42.6, "X", "Y", "Z"), (42.6, "X", "Y", "Z"),
                                           (0.0, "未知", "未知", "未知"), (None, None, None, None)], key=str)
    misses = resolve_geo_misses(ev, dim, replies)
    grown = grow_geo_dimension(dim, misses)
    added = grown.subtract(dim).collect()
    assert [(r.province, r.street, r.latitude) for r in added] == [("X", None, 42.6)]
    assert grow_geo_dimension(grown, misses).count() == grown.count()


def test_points_without_a_reply_are_left_out_first(spark):
    replies = spark.createDataFrame([(42.6, -5.6, "X", "Y", "Z"), (39.9042, 116.4074, "P", "C", "D1"), (0.0, 0.0, None, None, None)], GEO_REPLY)
    ev = _events(spark, [(39.9042, 116.4074), (42.6, -5.6), (42.6000001, -5.6), (0.0, 0.0), (7.0, 8.0), (None, 1.0)])
    dim = build_geo_dimension(_areas(spark))
    few = resolve_geo_misses(ev, dim, replies, resolved_only=True)
    assert few.collect() == resolve_geo_misses(ev, dim, replies).where("resolved").collect()
    assert [r.latitude for r in few.collect()] == [42.6]


def test_large_reply_tables_take_the_shuffle_path(spark, monkeypatch):
    from mobilog.operators import joins
    from mobilog.plans import jobs
    from tests.conftest import data_dir

    from tests.compare import spark_rows

    root = data_dir("odd")
    fast = spark_rows(jobs.geo_miss_daily_report(spark, root))
    detail_fast = spark_rows(jobs.enrich_event_detail(spark, root))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert spark_rows(jobs.geo_miss_daily_report(spark, root)) == fast
    assert spark_rows(jobs.enrich_event_detail(spark, root)) == detail_fast
