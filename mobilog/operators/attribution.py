"""First-touch attribution of conversions.

Per device, events are ordered by time, touches before other events at the
same instant, then by event id.  Each target (conversion) event closes a
journey holding the device's events since its previous target; a journey
with at least one touch credits its first touch with weight 1.  Touches after
the last target are ignored, and copies of a target at the same instant close
empty journeys of their own, which give no row.

So every touch belongs to the journey of the first target at or after its
time, and each distinct target time with touches since the previous target
time yields exactly one row: its earliest (time, eventid) touch.  Finding
"the next target at or after" is an ordered scan that is done inside fixed
time buckets (bounded by the distinct times in a bucket) plus a tiny scan
over per-bucket summaries, so a crawler device holding a large share of all
rows is never scanned by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilog.functions.columns import floor_div

TARGET_EVENT = "提交订单"  # submit order
TOUCH_EVENTS = ("APP激活", "坑位曝光")  # app activation, slot impression
ANALYSIS_NAME = "提交订单事件归因分析"  # submit-order event attribution analysis
MODEL_NAME = "首次触点归因分析"  # first-touch attribution model
LAST_MODEL_NAME = "末次触点归因分析"  # last-touch attribution model


def first_touch_attribution(events: DataFrame, target: str = TARGET_EVENT, touches=TOUCH_EVENTS,
                            analysis_name: str = ANALYSIS_NAME, model_name: str = MODEL_NAME,
                            ts_col: str = "timestamp", bucket_ms: int = 600_000, last: bool = False) -> DataFrame:
    """One row per journey with a touch: (analysis_name, model_name, deviceid,
    target_event, attributed_event, weight).  Identical rows are legitimate.

    With ``last`` a journey credits its last touch instead of its first.
    """
    chosen = F.max if last else F.min
    ev = events.select("deviceid", "eventid", F.col(ts_col).alias("_ts")).where(F.col("eventid").isNotNull())
    # One touch at each (device, instant): the first by event id, or the last.
    touch = (ev.where(F.col("eventid").isin(list(touches)))
             .groupBy("deviceid", "_ts").agg(chosen("eventid").alias("_touch")))
    target_times = ev.where(F.col("eventid") == F.lit(target)).select("deviceid", "_ts").distinct()
    both = (touch.withColumn("_kind", F.lit(0))
            .unionByName(target_times.withColumn("_touch", F.lit(None).cast("string")).withColumn("_kind", F.lit(1)))
            .withColumn("_b", floor_div("_ts", bucket_ms)))
    # Next target at or after each touch inside its bucket (touch sorts before
    # a target at the same instant).  Latest first, the frame only grows, so each row is added once.
    in_bucket = (Window.partitionBy("deviceid", "_b").orderBy(F.desc("_ts"), F.desc("_kind"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = both.withColumn("_next_in", F.min(F.when(F.col("_kind") == 1, F.col("_ts"))).over(in_bucket))
    # Otherwise the first target of a later bucket: one summary row per
    # (device, bucket), scanned in bucket order.
    per_bucket = both.groupBy("deviceid", "_b").agg(F.min(F.when(F.col("_kind") == 1, F.col("_ts"))).alias("_bt"))
    later = Window.partitionBy("deviceid").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_next_later", F.min("_bt").over(later)).select("deviceid", "_b", "_next_later")
    touches_next = (both.where(F.col("_kind") == 0)
                    .join(per_bucket, ["deviceid", "_b"])
                    .withColumn("_closer", F.coalesce(F.col("_next_in"), F.col("_next_later")))
                    .where(F.col("_closer").isNotNull()))
    journeys = (touches_next.groupBy("deviceid", "_closer")
                .agg(chosen(F.struct("_ts", "_touch")).alias("_credited")))
    return journeys.select(F.lit(analysis_name).alias("analysis_name"), F.lit(model_name).alias("model_name"),
                           "deviceid", F.lit(target).alias("target_event"),
                           F.col("_credited._touch").alias("attributed_event"), F.lit(1).alias("weight"))


def journey_marks(events: Column) -> Column:
    """Of a device's events in a stretch of time, those that first-touch credit depends on.

    ``events`` is an array of (ts, is_target, eventid).  Of touches without a target
    between them only the first can be credited, and of targets without a touch
    between them only the first closes a journey.  What is left gives the same
    credit together with that of other stretches.
    """
    ordered = F.sort_array(events)
    return F.filter(ordered, lambda e, i: (i == 0) | (F.get(ordered, i - 1)["is_target"] != e["is_target"]))


def last_touch_attribution(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """As ``first_touch_attribution``, with the credit for each journey's last touch."""
    return first_touch_attribution(events, model_name=LAST_MODEL_NAME, ts_col=ts_col, last=True)


def touch_summary(attributed: DataFrame) -> DataFrame:
    """Conversions, distinct devices and share of all conversions per credited touch."""
    w = Window.partitionBy()
    counts = (attributed.groupBy("attributed_event")
              .agg(F.count(F.lit(1)).alias("conversions"), F.count_distinct("deviceid").alias("devices")))
    return counts.withColumn("share", F.col("conversions") / F.sum("conversions").over(w) * F.lit(100.0))
