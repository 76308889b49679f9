"""Event preparation: cleaning, rejection reasons and session re-cutting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilog.functions.columns import blank, floor_div, on_day
from mobilog.schemas import RAW_COLUMNS

# Cleaning checks in the order a rejected row reports them: the first failing
# check names the reason.
REJECTION_REASONS = ["bad_deviceid", "bad_eventid", "bad_sessionid", "bad_properties", "bad_timestamp"]


def rejection_reason() -> Column:
    """The first cleaning check a raw row fails, or null for a clean row."""
    props = F.col("properties")
    ts = F.col("timestamp")
    return (F.when(blank("deviceid"), F.lit("bad_deviceid"))
            .when(blank("eventid"), F.lit("bad_eventid"))
            .when(blank("sessionid"), F.lit("bad_sessionid"))
            .when(props.isNull() | (F.size(props) < 1), F.lit("bad_properties"))
            .when(ts.isNull() | (~on_day(ts, "dt")), F.lit("bad_timestamp")))


def usable() -> Column:
    """True for a raw row that passes every cleaning check, whatever day it is filed under."""
    props = F.col("properties")
    return (~blank("deviceid") & ~blank("eventid") & ~blank("sessionid")
            & props.isNotNull() & (F.size(props) > 0) & F.col("timestamp").isNotNull())


def is_clean() -> Column:
    """True for a raw row that passes every cleaning check."""
    return usable() & on_day(F.col("timestamp"), "dt")


def clean_events(raw: DataFrame) -> DataFrame:
    """Keep raw events with usable ids, properties and an on-day timestamp.

    A row survives when deviceid, eventid and sessionid are non-blank (only
    spaces are stripped for the test), properties has an entry and the
    timestamp's UTC date equals its partition day.  Values are copied
    unchanged, repeated rows are all kept and late rows are dropped rather
    than moved, so one call over many days equals one call per day.
    """
    return raw.where(is_clean()).select(*RAW_COLUMNS)


def rejected_events(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning rejects, with the first check it fails as ``reason``."""
    return (raw.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Rows rejected per day and reason."""
    return (rejected_events(raw).groupBy("dt", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def split_sessions(events: DataFrame, gap_ms: int = 15_000, session_col: str = "sessionid",
                   ts_col: str = "timestamp", out_col: str = "newsessionid") -> DataFrame:
    """Re-cut client sessions at inactivity gaps longer than ``gap_ms``.

    Within each (dt, session) rows are ordered by time; a row whose time
    exceeds the previous distinct time by more than ``gap_ms`` starts a new
    part, and rows with equal times always share one.  The new id is
    ``<session>-<n>`` with n counted from 0 per day.

    A single session may hold a large share of a day's rows (a crawler), so a
    session's rows are never ordered in one task.  Time is cut into buckets as wide
    as the gap: no break can fall inside one, so each bucket's first and last time
    say where parts begin.  These summaries combine before their shuffle, a session
    has at most 86,400,000 / gap_ms of them a day, and only they are ordered.

    Whole events are shuffled once, in the order of days, and the summaries of
    later parts travel with them.  The result therefore lies together by day and can
    be written by day as it is.
    """
    keys = ["dt", session_col, "_bucket"]
    rows = events.withColumn("_bucket", gap_bucket(ts_col, gap_ms)).dropna(subset=keys)
    buckets = rows.groupBy(*keys).agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"))
    later = number_parts(buckets, session_col, gap_ms).where(F.col("_part") > 0)
    placed = (rows.withColumn("_event", F.lit(True)).unionByName(later, allowMissingColumns=True)
              .repartitionByRange(*keys))
    part = F.coalesce(F.max("_part").over(Window.partitionBy(*keys)), F.lit(0))
    return (placed.withColumn("_part", part).where("_event")
            .withColumn(out_col, F.concat(F.col(session_col), F.lit("-"), F.col("_part").cast("string")))
            .select(*events.columns, out_col))


def gap_bucket(ts_col: str, gap_ms: int) -> Column:
    """The number of a time's bucket; buckets are as wide as the gap."""
    return floor_div(F.col(ts_col), max(1, gap_ms))


def number_parts(buckets: DataFrame, session_col: str = "sessionid", gap_ms: int = 15_000) -> DataFrame:
    """The part of its session that each bucket belongs to, from the first and last time in every bucket."""
    across = Window.partitionBy("dt", session_col).orderBy("_bucket")
    opens = F.coalesce((F.col("_first") - F.lag("_last").over(across)) > gap_ms, F.lit(False)).cast("long")
    return buckets.withColumn("_opens", opens).select("dt", session_col, "_bucket", F.sum("_opens").over(across).alias("_part"))
