"""Traffic: per-session summaries and the visit reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilog.functions.columns import floor_div, ratio_half_up

SESSION_KEYS = ["dt", "deviceid", "newsessionid", "province", "city", "district", "devicetype"]

# The six groupings of the daily traffic cube (every set also carries dt).
CUBE_SETS = [
    ("province",),
    ("province", "city"),
    ("province", "devicetype"),
    ("enter_url",),
    ("devicetype",),
    ("province", "enter_url"),
]
CUBE_DIMENSIONS = ["province", "city", "enter_url", "devicetype"]


def session_summary(detail: DataFrame, page_event: str = "pageView", url_key: str = "url",
                    keys: list[str] | None = None) -> DataFrame:
    """Entry page and duration of each session group that has a page view.

    Groups by (dt, deviceid, newsessionid, province, city, district,
    devicetype), nulls grouping together.  ``enter_url`` is the url of the
    earliest page view whose properties hold a non-null url (ties to the
    smallest url); ``session_time`` is last minus first timestamp over all of
    the group's rows.

    Event rows are first summed up per page of a group, which needs numbers
    only and so aggregates by hash; the entry page is chosen among those rows.
    A huge session combines before each shuffle.
    """
    keys = keys or SESSION_KEYS
    is_page = F.coalesce(F.col("eventid") == F.lit(page_event), F.lit(False))
    url = F.when(is_page, F.try_element_at(F.col("properties"), F.lit(url_key)))
    pages = (detail.select(*keys, "timestamp", is_page.alias("_is_page"), url.alias("_url"))
             .groupBy(*keys, "_url")
             .agg(F.max("_is_page").alias("_has_page"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    return (pages.groupBy(*keys)
            .agg(F.max("_has_page").alias("_has_page"),
                 F.min(F.when(F.col("_url").isNotNull(), F.struct("_first", "_url"))).alias("_entry"),
                 (F.max("_last") - F.min("_first")).alias("session_time"))
            .where(F.col("_has_page"))
            .select(*keys, F.col("_entry._url").alias("enter_url"), F.col("session_time").cast("long")))


def daily_session_totals(detail: DataFrame, page_event: str = "pageView") -> DataFrame:
    """Per day: distinct devices and sessions, and number and total time of the session groups with a page view."""
    is_page = F.coalesce(F.col("eventid") == F.lit(page_event), F.lit(False))
    groups = (detail.groupBy(*SESSION_KEYS)
              .agg(F.max(is_page).alias("_has_page"), (F.max("timestamp") - F.min("timestamp")).alias("_time")))
    return (groups.groupBy("dt")
            .agg(F.count_distinct("deviceid").alias("active_devices"), F.count_distinct("newsessionid").alias("sessions"),
                 F.count_if("_has_page").alias("page_view_sessions"),
                 F.sum(F.when(F.col("_has_page"), F.col("_time"))).alias("total_session_time")))


def visit_stats(sessions: DataFrame, by: tuple[str, ...] = ("province",)) -> DataFrame:
    """Sessions, exact distinct devices and sessions per device, per day and ``by`` group."""
    return (sessions.groupBy("dt", *by)
            .agg(F.count(F.lit(1)).alias("session_cnt"), F.count_distinct("deviceid").alias("device_cnt"))
            .withColumn("avg_session_cnt", ratio_half_up("session_cnt", "device_cnt")))


def traffic_cube(sessions: DataFrame, sets=CUBE_SETS, distinct_devices=None) -> DataFrame:
    """Five session measures over fixed grouping sets, per day, with no grand total.

    ``grouping_id`` has one bit per dimension (province, city, enter_url,
    devicetype; first most significant) set when the column is rolled up, so a
    rolled-up column and a null value stay apart.  Both averages divide by
    devices.  ``distinct_devices`` may replace the exact distinct count by an
    estimator column.
    """
    device_count = distinct_devices if distinct_devices is not None else F.count_distinct("deviceid")
    grouping_sets = [["dt", *s] for s in sets]
    out = (sessions.groupingSets(grouping_sets, "dt", *CUBE_DIMENSIONS)
           .agg(F.grouping_id().alias("grouping_id"),
                F.sum("session_time").cast("long").alias("total_session_time"),
                F.count(F.lit(1)).alias("total_session_cnt"),
                device_count.alias("device_cnt")))
    return (out.withColumn("avg_session_cnt", ratio_half_up("total_session_cnt", "device_cnt"))
            .withColumn("avg_session_time", ratio_half_up("total_session_time", "device_cnt"))
            .select("dt", *CUBE_DIMENSIONS, F.col("grouping_id").cast("long"), "total_session_time",
                    "total_session_cnt", F.col("device_cnt").cast("long"), "avg_session_cnt", "avg_session_time"))


def top_entry_pages(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent entry pages of each day (ties by url, binary order)."""
    counts = (sessions.where(F.col("enter_url").isNotNull())
              .groupBy("dt", "enter_url").agg(F.count(F.lit(1)).alias("session_cnt")))
    w = Window.partitionBy("dt").orderBy(F.col("session_cnt").desc(), F.col("enter_url").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("dt", F.col("rank").cast("int"), "enter_url", "session_cnt"))


def device_daily_profile(split: DataFrame, page_event: str = "pageView") -> DataFrame:
    """Per device and day: events, distinct re-cut sessions, page views and active span."""
    is_page = F.coalesce(F.col("eventid") == F.lit(page_event), F.lit(False))
    return (split.groupBy("dt", "deviceid")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("newsessionid").alias("sessions"),
                 F.count_if(is_page).alias("page_views"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .withColumn("active_span_ms", F.col("last_ts") - F.col("first_ts")))


def page_flow(split: DataFrame, page_event: str = "pageView", url_key: str = "url", bucket_ms: int = 600_000) -> DataFrame:
    """Moves between pages within re-cut sessions: (dt, from_url, to_url, moves, devices, time_ms).

    A session's views are its distinct (timestamp, url) pairs in this order.  Each
    view leads to the next one; the first also comes from null and the last
    leads to null, so as many moves lead into a page as out of it.

    A huge session is never ordered whole: views are ordered in buckets of
    ``bucket_ms``, and a bucket's last view finds its successor in a list of
    the buckets' first views.
    """
    session = ["dt", "deviceid", "newsessionid"]
    url = F.try_element_at(F.col("properties"), F.lit(url_key))
    views = (split.where(F.col("eventid") == page_event).select(*session, "timestamp", url.alias("url"), floor_div("timestamp", bucket_ms).alias("bucket"))
             .where(F.col("url").isNotNull()).groupBy(*session, "bucket", "timestamp", "url").agg(F.lit(1).alias("one")))
    view = F.struct("timestamp", "url")
    buckets = views.groupBy(*session, "bucket").agg(F.min(view).alias("first"))
    across = Window.partitionBy(*session).orderBy("bucket")
    buckets = buckets.select(*session, "bucket", F.lead("first").over(across).alias("later"), F.lag("bucket").over(across).isNull().alias("opens"))
    inside = Window.partitionBy(*session, "bucket").orderBy("timestamp", "url")
    views = (views.withColumns({"next": F.lead(view).over(inside), "leads": F.row_number().over(inside) == 1})
             .join(buckets, [*session, "bucket"]).withColumn("next", F.coalesce("next", "later")))
    move = F.struct(F.col("url").alias("from_url"), F.col("next.url").alias("to_url"), (F.col("next.timestamp") - F.col("timestamp")).alias("ms"))
    entry = F.struct(F.lit(None).cast("string").alias("from_url"), F.col("url").alias("to_url"), F.lit(None).cast("long").alias("ms"))
    moves = views.select("dt", "deviceid", F.explode(F.when(F.col("opens") & F.col("leads"), F.array(entry, move)).otherwise(F.array(move))).alias("move"))
    per_device = moves.groupBy("dt", "move.from_url", "move.to_url", "deviceid").agg(F.count("*").alias("moves"), F.sum("move.ms").alias("ms"))
    return per_device.groupBy("dt", "from_url", "to_url").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("devices"), F.sum("ms").alias("time_ms"))
