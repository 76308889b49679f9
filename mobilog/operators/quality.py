"""Data-quality audits of the raw event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.functions.columns import utc_date
from mobilog.schemas import RAW_COLUMNS


def late_events(raw: DataFrame) -> DataFrame:
    """Rows filed under a day other than their UTC event day, per (dt, event_day).

    ``lag_days`` is dt minus event_day, negative for rows filed early.  A
    timestamp that no date can name gives a null event_day and lag.
    """
    day = utc_date("timestamp")
    return (raw.where(F.col("timestamp").isNotNull())
            .select("dt", day.alias("event_day"))
            .where(~F.col("event_day").eqNullSafe(F.col("dt")))
            .groupBy("dt", "event_day")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("dt", "event_day", F.datediff("dt", "event_day").cast("int").alias("lag_days"), "rows"))


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, extra copies and values repeated more than once.

    Rows are equal when all columns are equal, nulls and NaNs equal to
    themselves, and properties equal as sets of key-value pairs (the map is
    compared as its sorted entries).  Rows are told apart by a SHA-256 digest of
    all their values, so tasks hold and exchange digests instead of whole rows.
    """
    def value(c: str) -> Column:
        if c == "properties":
            return F.array_sort(F.map_entries(c)).alias(c)
        # Adding zero makes -0.0 equal to 0.0.
        return (F.col(c) + F.lit(0.0)).alias(c) if c in ("latitude", "longitude") else F.col(c)

    row = F.to_json(F.struct(*(value(c) for c in RAW_COLUMNS if c != "dt")))
    groups = raw.groupBy("dt", F.unhex(F.sha2(row, 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy("dt")
            .agg(F.sum("_n").cast("long").alias("total_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("_n") > 1).alias("repeated_groups"))
            .select("dt", "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"), "repeated_groups"))


def heavy_keys(clean: DataFrame, percent: int = 5) -> DataFrame:
    """Client sessions and devices with more than ``percent`` of a day's events: (dt, key_type, key_value, row_count, day_rows, share).

    A sketch of each day's frequent ids, merged from small ones of every task, names
    at most 40 * 5 / ``percent`` candidates.  Only their events are counted, so the
    ids of all other events are never shuffled.
    """
    most = 200 // percent
    keys = {"session": "sessionid", "device": "deviceid"}
    sketches = clean.groupBy("dt").agg(F.count("*").alias("day_rows"), *(
        F.expr(f"transform(approx_top_k({column}, {most}, {256 * most}), t -> struct('{name}' as key_type, t.item as key_value))").alias(name)
        for name, column in keys.items()))
    likely = sketches.select("dt", "day_rows", F.explode(F.concat(*keys)).alias("key")).select("dt", "day_rows", "key.*")
    ids = clean.select("dt", F.explode(F.array(*(F.struct(F.lit(name).alias("key_type"), F.col(column).alias("key_value")) for name, column in keys.items()))).alias("key"))
    # A few rows for each day.
    counted = (ids.select("dt", "key.*").join(F.broadcast(likely), ["dt", "key_type", "key_value"])
               .groupBy("dt", "key_type", "key_value", "day_rows").agg(F.count("*").alias("row_count")))
    return counted.where(100 * F.col("row_count") > percent * F.col("day_rows")).select(
        "dt", "key_type", "key_value", "row_count", "day_rows", (F.col("row_count") / F.col("day_rows") * 100).alias("share"))
