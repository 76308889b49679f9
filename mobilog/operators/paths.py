"""Frequent ordered event paths of daily device journeys.

A journey is one device's events of one day in (timestamp, eventid) order.  It
contains a path if the path's events occur in that order among its own, with any
others between.  The search for frequent paths goes by length: a path is only
looked for if what it is without its first and without its last event is
frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.functions.columns import floor_div
from mobilog.session import stored

_MINUTE_MS = 60_000


def shortened(events: Column, kinds: int, longest: int) -> Column:
    """The journey without the events that no path of up to ``longest`` events needs.

    ``events`` is an array of numbers from 0 to ``kinds`` - 1.  Looking for a path
    from the left uses, after each event found, the next one of the kind wanted.
    So an event's depth is one more than the lowest depth since the last event of
    its kind, and events deeper than ``longest`` are never used.  What is left
    contains the same paths, also as a piece of a longer journey, and stops growing
    once all kinds have come up often enough.
    """
    start = F.struct(F.array().cast("array<int>").alias("kept"), F.array_repeat(F.lit(0), kinds).alias("depths"))

    def step(state: Column, event: Column) -> Column:
        depth = F.get(state["depths"], event) + 1
        depths = F.transform(state["depths"], lambda d, i: F.when((i == event) | (d > depth), depth).otherwise(d))
        return F.when(depth > longest, state).otherwise(
            F.struct(F.array_append(state["kept"], event).alias("kept"), depths.alias("depths")))

    return F.aggregate(events, start, step, lambda state: state["kept"])


def journeys(events: DataFrame, kinds: list[str], longest: int) -> DataFrame:
    """(dt, deviceid, events): the shortened journeys as arrays of places in ``kinds``; other events are left out.

    A device may hold a large share of all rows, so journeys are shortened minute
    by minute and then put together; copies of an event at one instant are counted,
    not listed.
    """
    kind = F.array_position(F.lit(kinds), F.col("eventid")).cast("int") - 1
    rows = events.where(F.col("eventid").isin(kinds)).select("dt", "deviceid", "timestamp", "eventid", kind.alias("kind"))
    copies = rows.groupBy("dt", "deviceid", "timestamp", "eventid", "kind").agg(F.least(F.count("*"), F.lit(longest)).cast("int").alias("n"))
    listed = F.sort_array(F.collect_list(F.struct("timestamp", "eventid", "kind", "n")))
    minutes = (copies.groupBy("dt", "deviceid", floor_div("timestamp", _MINUTE_MS).alias("minute")).agg(listed.alias("rows"))
               .select("dt", "deviceid", "minute", F.flatten(F.transform("rows", lambda r: F.array_repeat(r["kind"], r["n"]))).alias("events")))
    minutes = minutes.withColumn("events", shortened(F.col("events"), len(kinds), longest))
    days = minutes.groupBy("dt", "deviceid").agg(F.sort_array(F.collect_list(F.struct("minute", "events"))).alias("minutes"))
    return days.select("dt", "deviceid", shortened(F.flatten("minutes.events"), len(kinds), longest).alias("events"))


def frequent_paths(events: DataFrame, percent: int = 5, longest: int = 4) -> DataFrame:
    """(path, journeys, share) of every path of 2 to ``longest`` events in at least ``percent`` of all journeys.

    path is an array of event ids and share the percentage of journeys that
    contain it, once each.  Events in fewer journeys than that cannot be part of
    such a path, so a journey with d different events on average leaves at most
    100 * d / ``percent`` kinds to look at, and only these are kept on the driver.
    """
    spark = events.sparkSession
    per_event = events.groupBy("dt", "deviceid", "eventid").agg(F.lit(1).alias("one"))
    total = events.select("dt", "deviceid").distinct().count()
    enough = 100 * F.col("journeys") >= percent * F.lit(total)
    kinds = sorted(r[0] for r in per_event.groupBy("eventid").agg(F.count("*").alias("journeys")).where(enough).select("eventid").collect())
    schema = "path array<string>, journeys long, share double"
    if not kinds:
        return spark.createDataFrame([], schema)

    held = stored(journeys(events, kinds, longest).select("events"), "journeys")
    # For every path found in a journey, ``at`` is where its earliest occurrence ends.
    found = held.select("events", F.explode(F.array_distinct("events")).alias("event"))
    found = found.select("events", F.array("event").alias("path"), F.array_position("events", F.col("event")).cast("int").alias("at"))
    frequent = {(i,) for i in range(len(kinds))}
    result = []
    for _ in range(2, longest + 1):
        following = [(list(path), [i for i in range(len(kinds)) if (*path[1:], i) in frequent]) for path in sorted(frequent)]
        # As few rows as there are frequent paths.
        following = F.broadcast(spark.createDataFrame(following, "path array<int>, next array<int>"))
        found = found.join(following, "path").select("events", "path", "at", F.explode("next").alias("event"))
        step = F.array_position(F.slice("events", F.col("at") + 1, F.size("events")), F.col("event")).cast("int")
        found = found.withColumn("step", step).where("step > 0").select(
            "events", F.array_append("path", F.col("event")).alias("path"), (F.col("at") + F.col("step")).alias("at"))
        counted = found.groupBy("path").agg(F.count("*").alias("journeys")).where(enough).collect()
        frequent = {tuple(r["path"]) for r in counted}
        result += [([kinds[i] for i in r["path"]], r["journeys"], r["journeys"] / total * 100) for r in counted]
        if not frequent:
            break
    return spark.createDataFrame(result, schema)
