"""Pages that share their audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilog.operators.joins import measured
from mobilog.session import stored


def related_pages(events: DataFrame, k: int = 10, least_shared: int = 3, page_event: str = "pageView", url_key: str = "url") -> DataFrame:
    """(url, rank, related_url, both_devices, similarity): the ``k`` pages whose audience overlaps each page's own most.

    A page's audience are the devices that viewed it.  Similarity is the number of
    devices that viewed both pages, at least ``least_shared``, divided by that of
    devices that viewed either.

    A crawler views nearly every page, and listing all pairs of its pages would take
    the square of their number.  So the ``least_shared`` - 1 devices with the most
    pages are set aside: pages with enough devices in common share at least one
    other, which finds the pair, and those set aside are added to its count.
    """
    url = F.try_element_at(F.col("properties"), F.lit(url_key))
    views = stored(events.where(F.col("eventid") == page_event).select("deviceid", url.alias("url")).where(F.col("url") != "").distinct(), "views")
    widest = [r[0] for r in views.groupBy("deviceid").count().orderBy(F.desc("count"), "deviceid").limit(least_shared - 1).collect()]
    aside = F.col("deviceid").isin(widest)
    audiences = views.groupBy("url").agg(F.count("*").alias("viewers"), F.collect_list(F.when(aside, F.col("deviceid"))).alias("wide"))
    # Numbers stand for the urls, which may be long, until pairs are counted.
    audiences = stored(audiences.withColumn("page", F.monotonically_increasing_id()), "audiences")
    seen = stored(views.where(~aside).join(audiences.select("url", "page"), "url").select("deviceid", "page"), "seen")
    shared = (seen.withColumnRenamed("page", "a").join(seen.withColumnRenamed("page", "b"), "deviceid").where("a < b")
              .groupBy("a", "b").agg(F.count("*").alias("shared")))
    pages, _ = measured(audiences)
    for side in "ab":
        shared = shared.join(pages.select(F.col("page").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("url", "viewers", "wide"))), side)
    both = F.col("shared") + F.size(F.array_intersect("wide_a", "wide_b"))
    pairs = shared.withColumn("both_devices", both).where(F.col("both_devices") >= least_shared)
    pairs = pairs.withColumn("similarity", F.col("both_devices") / (F.col("viewers_a") + F.col("viewers_b") - F.col("both_devices")))
    sides = F.array(*(F.struct(F.col(f"url_{x}").alias("url"), F.col(f"url_{y}").alias("related_url")) for x, y in ("ab", "ba")))
    ranked = pairs.select(F.inline(sides), "both_devices", "similarity")
    best = Window.partitionBy("url").orderBy(F.desc("similarity"), "related_url")
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("url", "rank", "related_url", "both_devices", "similarity"))
