"""Activity: daily active devices, runs of consecutive active days and reports on them.

A range snapshot holds, per device, inclusive runs [start_dt, end_dt] of
consecutive active days; end_dt 9999-12-31 marks the run still open.  The
snapshot of day D follows from snapshot D-1 and the devices active on D:

* an open run stays open if its device is active on D, else it ends on D-1;
* a closed run is carried while end_dt >= D-30, and each device's run with
  the latest start_dt is always carried, so a device is never forgotten;
* an active device without an open run gains one starting on D, with
  first_login its smallest previous first_login (D for an unknown device).

``active_range_step`` applies that rule once; ``active_range_backfill`` gives
the same final snapshot in one pass over any number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilog.schemas import OPEN_END
from mobilog.sources.tables import parse_day

CARRY_DAYS = 30


def _open() -> Column:
    return F.lit(OPEN_END).cast("date")


def daily_active(events: DataFrame) -> DataFrame:
    """One row per distinct (dt, deviceid) among clean events."""
    return events.select("dt", "deviceid").distinct()


def active_range_step(previous: DataFrame, active: DataFrame, day) -> DataFrame:
    """Snapshot ``day`` from snapshot ``day``-1 (identical rows once) and that day's active devices.

    The previous rows and one marker row per active device are hash-partitioned
    by device once; de-duplication and every per-device window then run on
    that partitioning, so a daily step costs a single shuffle.  Ranges per
    device are few (at most ~16 within the carry window plus the latest), so
    each window is bounded.
    """
    d = F.lit(parse_day(day))
    prev = previous.select("deviceid", "first_login", "start_dt", "end_dt", F.lit(False).alias("_marker"))
    marks = (active.where(F.col("dt") == d)
             .select("deviceid", F.lit(None).cast("date").alias("first_login"), F.lit(None).cast("date").alias("start_dt"),
                     F.lit(None).cast("date").alias("end_dt"), F.lit(True).alias("_marker")))
    rows = prev.unionByName(marks).repartition("deviceid").dropDuplicates()
    dev = Window.partitionBy("deviceid")
    rows = rows.withColumn("_active", F.max(F.col("_marker").cast("int")).over(dev) == 1)
    rows = rows.withColumn("end_dt", F.when(~F.col("_marker") & (F.col("end_dt") == _open()) & ~F.col("_active"),
                                            F.date_sub(d, 1)).otherwise(F.col("end_dt")))
    rows = (rows.withColumn("_latest", F.max("start_dt").over(dev))
            .withColumn("_has_open", F.max(F.coalesce((F.col("end_dt") == _open()).cast("int"), F.lit(0))).over(dev))
            .withColumn("_first", F.min("first_login").over(dev)))
    carried = rows.where(~F.col("_marker") & ((F.col("end_dt") >= F.date_sub(d, CARRY_DAYS))
                                              | (F.col("start_dt") == F.col("_latest"))))
    new = (rows.where(F.col("_marker") & (F.col("_has_open") == 0))
           .select("deviceid", F.coalesce(F.col("_first"), d).alias("first_login"), d.alias("start_dt"),
                   _open().alias("end_dt")))
    return (carried.select("deviceid", "first_login", "start_dt", "end_dt").unionByName(new)
            .withColumn("dt", d))


def activity_islands(active: DataFrame) -> DataFrame:
    """Runs of consecutive active days per device: (deviceid, start_dt, end_dt).

    Classic gaps-and-islands: within a device, day minus its row number is
    constant along a run.  A device has at most one row per day, so each
    per-device window is bounded by the number of days.
    """
    days = active.select("deviceid", "dt").distinct()
    w = Window.partitionBy("deviceid").orderBy("dt")
    return (days.withColumn("_grp", F.date_sub("dt", F.row_number().over(w).cast("int")))
            .groupBy("deviceid", "_grp").agg(F.min("dt").alias("start_dt"), F.max("dt").alias("end_dt"))
            .drop("_grp"))


def active_range_backfill(start: DataFrame, active: DataFrame, as_of, start_day=None) -> DataFrame:
    """Snapshot ``as_of`` from a start snapshot and all daily activity, in one pass.

    Equals applying ``active_range_step`` for every day after the start
    snapshot's day up to ``as_of`` in order (see ``active_range_snapshots``).
    """
    return active_range_snapshots(start, active, as_of, as_of, start_day)


def active_range_snapshots(start: DataFrame, active: DataFrame, first_day, last_day, start_day=None) -> DataFrame:
    """Every daily snapshot from ``first_day`` to ``last_day``, in one job.

    Equals rolling ``active_range_step`` forward one day at a time from the
    start snapshot.  Candidate ranges are the start snapshot's rows and the
    runs of consecutive active days; as of a day D, an open start range is
    extended by the run that begins on the first day (or closed on the start
    snapshot's day), runs not absorbed that way are new ranges (open while
    they reach D), and a range is present when it ends within the carry
    window or is the device's latest range begun before D.  New ranges take
    the smallest first_login among the device's start rows still present the
    day before its first new range, which does not depend on D.  Each
    candidate fans out only to the days from its start to ``last_day``.
    """
    first, last = parse_day(first_day), parse_day(last_day)
    s0 = start.select("deviceid", "first_login", "start_dt", "end_dt", "dt").distinct()
    if start_day is None:
        start_day = s0.agg(F.max("dt")).first()[0]
    w0 = F.date_add(F.lit(parse_day(start_day)), 1)
    # A table of daily snapshots holds later days too; only the start day's rows begin the roll.
    s0 = s0.where(F.col("dt") == F.lit(parse_day(start_day))).drop("dt")
    last_lit = F.lit(last)
    islands = activity_islands(active.where((F.col("dt") >= w0) & (F.col("dt") <= last_lit)))
    first_island = (islands.where(F.col("start_dt") == w0)
                    .select("deviceid", F.col("end_dt").alias("_ext_end")))
    dev0 = s0.groupBy("deviceid").agg(
        F.max((F.col("end_dt") == _open()).cast("int")).alias("_open0"),
        F.max("start_dt").alias("_latest0"))
    start_rows = s0.join(first_island, "deviceid", "left").join(dev0, "deviceid")
    runs = (islands.join(dev0.select("deviceid", "_open0"), "deviceid", "left")
            .where(~((F.col("start_dt") == w0) & (F.coalesce(F.col("_open0"), F.lit(0)) == 1))))
    t1 = runs.groupBy("deviceid").agg(F.min("start_dt").alias("_t1"))
    # Start rows' end once closed (open rows close on the day before the first
    # inactive day, which precedes any new range).
    closed_end = (F.when(F.col("end_dt") != _open(), F.col("end_dt"))
                  .when(F.col("_ext_end").isNull(), F.date_sub(w0, 1)).otherwise(F.col("_ext_end")))
    present = (start_rows.join(t1, "deviceid")
               .where((F.col("_t1") == w0)
                      | (closed_end >= F.date_sub(F.col("_t1"), CARRY_DAYS + 1))
                      | (F.col("start_dt") == F.col("_latest0")))
               .groupBy("deviceid").agg(F.min("first_login").alias("_fl")))
    days = F.sequence(F.lit(first), last_lit)
    d = F.col("_D")
    old = (start_rows.withColumn("_D", F.explode(days))
           .withColumn("end_dt", F.when(F.col("end_dt") != _open(), F.col("end_dt"))
                       .when(F.col("_ext_end").isNull(), F.date_sub(w0, 1))
                       .when(F.col("_ext_end") >= d, _open())
                       .otherwise(F.col("_ext_end")))
           .select("deviceid", "first_login", "start_dt", "end_dt", "_D"))
    new = (runs.join(t1, "deviceid").join(present, "deviceid", "left")
           .withColumn("_D", F.explode(F.sequence(F.greatest(F.col("start_dt"), F.lit(first)), last_lit)))
           .select("deviceid", F.coalesce(F.col("_fl"), F.col("_t1")).alias("first_login"), "start_dt",
                   F.when(F.col("end_dt") >= d, _open()).otherwise(F.col("end_dt")).alias("end_dt"), "_D"))
    cand = old.unionByName(new)
    # Candidates of one device on one day are few, so this window is bounded.
    per_day = Window.partitionBy("deviceid", "_D")
    latest = F.max(F.when(F.col("start_dt") <= F.date_sub(d, 1), F.col("start_dt"))).over(per_day)
    return (cand.withColumn("_latest", latest)
            .where((F.col("end_dt") >= F.date_sub(d, CARRY_DAYS)) | (F.col("start_dt") == F.col("_latest")))
            .select("deviceid", "first_login", "start_dt", "end_dt", F.col("_D").alias("dt")))


def _pow2(n: Column) -> Column:
    """2**n as a bigint for 0 <= n <= 62 (exact: powers of two are exact doubles)."""
    return F.pow(F.lit(2.0), n).cast("long")


def _effective_end(day: Column) -> Column:
    return F.when(F.col("end_dt") == _open(), day).otherwise(F.col("end_dt"))


def clipped_runs(ranges: DataFrame, day: Column | None = None, window_days: int = 31) -> DataFrame:
    """Ranges ending within the last ``window_days`` up to D, clipped, with their lengths.

    D is ``day`` or, by default, each row's snapshot day ``dt``, so one call
    handles many snapshots.
    """
    d = day if day is not None else F.col("dt")
    lo = F.date_sub(d, window_days - 1)
    end = _effective_end(d)
    return (ranges.withColumn("_d", d).withColumn("_end", end)
            .where(F.col("_end") >= lo)
            .withColumn("_len", F.datediff(F.least(F.col("_end"), d), F.greatest(F.col("start_dt"), lo)) + 1))


def max_streak(ranges: DataFrame, day: Column | None = None) -> DataFrame:
    """Each device's longest clipped run in the last 31 days, per snapshot day."""
    return (clipped_runs(ranges, day).groupBy(F.col("_d").alias("dt"), "deviceid")
            .agg(F.max("_len").cast("int").alias("active_max_day_cnt")))


def streak_buckets(ranges: DataFrame, day: Column | None = None, edges=(1, 10, 20)) -> DataFrame:
    """Devices with a clipped run in each length band, per snapshot day.

    Reduced per device first (one flag per band), then counted per day; a
    device counts once in every band where it has a run.
    """
    lo, mid, hi = edges
    per_device = (clipped_runs(ranges, day).groupBy(F.col("_d").alias("dt"), "deviceid")
                  .agg(F.max(F.col("_len").between(lo, mid - 1)).alias("_b1"),
                       F.max(F.col("_len").between(mid, hi - 1)).alias("_b2"),
                       F.max(F.col("_len") >= hi).alias("_b3")))
    return (per_device.groupBy("dt")
            .agg(F.count_if("_b1").alias("active_1day_10day"),
                 F.count_if("_b2").alias("active_10day_20day"),
                 F.count_if("_b3").alias("active_20day_plus")))


def device_silence(ranges: DataFrame, day: Column | None = None, window_days: int = CARRY_DAYS) -> DataFrame:
    """Total inactive days of each device over the last ``window_days`` days.

    L is the later of the device's first_login and D-30; silence counts the
    days in (L, D] no range covers.  Coverage is a bit mask over those 30 days
    per range, OR-ed per device, so overlapping ranges count once and the
    aggregation combines map-side with no window.  Also returns the last
    active day and first_login.
    """
    d = day if day is not None else F.col("dt")
    base = F.date_sub(d, window_days - 1)  # bit 0
    end = F.least(_effective_end(d), d)
    s = F.greatest(F.col("start_dt"), base)
    n_bits = F.datediff(end, s) + 1
    mask = F.when(n_bits > 0, (_pow2(n_bits) - F.lit(1)) * _pow2(F.datediff(s, base))).otherwise(F.lit(0).cast("long"))
    per_device = (ranges.withColumn("_d", d)
                  .groupBy(F.col("_d").alias("dt"), "deviceid")
                  .agg(F.bit_or(mask).alias("_mask"), F.min("first_login").alias("first_login"),
                       F.max(_effective_end(d)).alias("last_active_day")))
    lval = F.greatest(F.col("first_login"), F.date_sub(F.col("dt"), window_days))
    skip = F.datediff(lval, F.date_sub(F.col("dt"), window_days))  # bits below L+1
    after_l = F.col("_mask").bitwiseAND(F.bitwise_not(_pow2(skip) - F.lit(1)))
    silence = F.datediff(F.col("dt"), lval) - F.bit_count(after_l)
    return per_device.select("dt", "deviceid", "first_login", silence.cast("int").alias("silent_days"),
                             "last_active_day")


def silent_devices(ranges: DataFrame, day: Column | None = None, thresholds=(3, 5)) -> DataFrame:
    """Per snapshot day, devices whose silence exceeds each threshold (strictly)."""
    a, b = thresholds
    return (device_silence(ranges, day).groupBy("dt")
            .agg(F.count_if(F.col("silent_days") > a).alias("silence_3"),
                 F.count_if(F.col("silent_days") > b).alias("silence_5")))


def streak_histogram(streaks: DataFrame) -> DataFrame:
    """Devices per longest-run length."""
    return streaks.groupBy("active_max_day_cnt").agg(F.count(F.lit(1)).alias("devices"))


def merged_ranges(ranges: DataFrame, reach: int = 1) -> DataFrame:
    """(deviceid, start_dt, end_dt) ranges with each end moved ``reach`` - 1 days on, and those that touch made one."""
    ranges = ranges.select("deviceid", "start_dt", F.date_add("end_dt", reach - 1).alias("end_dt"))
    earlier = Window.partitionBy("deviceid").orderBy("start_dt", "end_dt").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.datediff("start_dt", F.max("end_dt").over(earlier)) > 1, F.lit(True)).cast("int")
    so_far = Window.partitionBy("deviceid").orderBy("start_dt", "end_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.withColumn("opens", opens).withColumn("part", F.sum("opens").over(so_far))
            .groupBy("deviceid", "part").agg(F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt")).drop("part"))


def growth_accounting(history: DataFrame, active: DataFrame, new: DataFrame, first_day, last_day) -> DataFrame:
    """Each day's active devices as new, continuing and returning ones, with devices lost and active within 7 and 30 days.

    ``history`` has ranges of active days before ``first_day``, ``active`` the
    devices active on each day since, and ``new`` the first day of devices that
    register in the period.  A device counts as active within 7 days on every day
    that its ranges reach when they are made 6 days longer.  So days are counted
    by where ranges begin and end, and no row is copied once for each day.
    """
    first, last = F.lit(parse_day(first_day)), F.lit(parse_day(last_day))
    before = F.date_sub(first, 1)
    known = history.where(F.col("start_dt") <= before).select("deviceid", "start_dt", F.least("end_dt", before).alias("end_dt"))
    ranges = merged_ranges(known.unionByName(activity_islands(active.where(F.col("dt").between(first, last)))))
    parts = []
    for name, reach in (("active_devices", 1), ("active_7d", 7), ("active_30d", 30)):
        reached = (ranges if reach == 1 else merged_ranges(ranges, reach)).where(F.col("end_dt") >= first)
        ends = F.array(F.struct(F.greatest("start_dt", first).alias("dt"), F.lit(1).alias("n")), F.struct(F.date_add("end_dt", 1).alias("dt"), F.lit(-1).alias("n")))
        parts.append(reached.select(F.explode(ends).alias("e")).groupBy("e.dt").agg(F.sum("e.n").alias(name)))
    started = ranges.select("deviceid", F.col("start_dt").alias("dt"))
    parts += [
        started.groupBy("dt").agg(F.count("*").alias("started")),
        ranges.groupBy(F.date_add("end_dt", 1).alias("dt")).agg(F.count("*").alias("lost_devices")),
        new.groupBy(F.col("create_date").alias("dt")).agg(F.count("*").alias("new_devices")),
        new.join(started, (new["deviceid"] == started["deviceid"]) & (new["create_date"] == started["dt"])).groupBy("dt").agg(F.count("*").alias("new_started")),
    ]
    days = active.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("dt"))
    for part in parts:
        days = days.join(part, "dt", "left")
    days = days.fillna(0)
    # One row for each day of the period.
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({name: F.sum(name).over(so_far) for name in ("active_devices", "active_7d", "active_30d")})
    returning = F.col("started") - F.col("new_started")
    columns = ["dt", "active_devices", "new_devices", (F.col("active_devices") - F.col("new_devices") - returning).alias("continuing_devices"),
               returning.alias("returning_devices"), "lost_devices", "active_7d", "active_30d"]
    return days.select(*columns)
