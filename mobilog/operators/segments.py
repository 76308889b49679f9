"""Groups devices by how they behave."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.session import stored

MEASURES = ("active_days", "sessions", "page_views", "orders")


def behaviour(split: DataFrame) -> DataFrame:
    """Active days, sessions, page views and orders of every device.

    Events are counted by session first, so a device with very many is summed in many tasks.
    """
    sessions = split.groupBy("deviceid", "dt", "newsessionid").agg(
        F.count_if(F.col("eventid") == "pageView").alias("page_views"), F.count_if(F.col("eventid") == "提交订单").alias("orders"))
    days = sessions.groupBy("deviceid", "dt").agg(F.count("*").alias("sessions"), *(F.sum(c).alias(c) for c in MEASURES[2:]))
    return days.groupBy("deviceid").agg(F.count("*").alias("active_days"), *(F.sum(c).alias(c) for c in MEASURES[1:]))


def behaviour_segments(split: DataFrame, k: int = 5, starts: int = 8) -> DataFrame:
    """(deviceid, measures, segment): ``k`` segments of devices with similar measures, the most active first.

    Measures are compared by the logarithm of one more, in standard deviations.
    Devices with equal measures are one weighted point, so the clustering works on
    far fewer rows than devices.  It is fitted from ``starts`` starting points, and the closest fit counts.
    With fewer than ``k`` different points there are fewer segments; without events the result is empty.
    """
    devices = stored(behaviour(split), "behaviour")
    logs = [F.log1p(F.col(c)) for c in MEASURES]
    spread = devices.agg(F.count("*"), *(f(x) for x in logs for f in (F.avg, F.stddev_pop))).head()
    if not spread[0]:
        return devices.select("deviceid", *MEASURES, F.lit(1).alias("segment"))
    scaled = [(x - spread[2 * i + 1]) / spread[2 * i + 2] if spread[2 * i + 2] > 1e-9 else F.lit(0.0) for i, x in enumerate(logs)]
    points = stored(devices.groupBy(*MEASURES).agg(F.count("*").cast("double").alias("weight"))
                    .select("active_days", "weight", F.array(*scaled).alias("profile")), "profiles")
    few = points.select("profile").limit(k + 1).collect()
    if len(few) <= k:
        centres = [row["profile"] for row in few]
    else:
        vectors = points.select(array_to_vector("profile").alias("features"), "weight").cache()
        # Random starts always take k different points; the other kind may find fewer, which fails with weights.
        fits = [KMeans(k=k, seed=seed, initMode="random", maxIter=100, tol=1e-5, weightCol="weight").fit(vectors)
                for seed in range(1, starts + 1)]
        centres = [c.tolist() for c in min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters()]
        vectors.unpersist()

    def nearest(profile: list[Column]) -> Column:
        away = [reduce(Column.__add__, ((x - c) * (x - c) for x, c in zip(profile, centre, strict=True))) for centre in centres]
        return F.array_position(F.array(*away), F.array_min(F.array(*away))).cast("int")

    active = (points.groupBy(nearest([F.get("profile", i) for i in range(len(MEASURES))]).alias("found"))
              .agg((F.sum(F.col("active_days") * F.col("weight")) / F.sum("weight")).alias("days")).collect())
    ranked = sorted(active, key=lambda row: (-row["days"], row["found"]))
    number = F.create_map(*(F.lit(x) for i, row in enumerate(ranked, 1) for x in (row["found"], i)))
    return devices.select("deviceid", *MEASURES, number[nearest(scaled)].alias("segment"))
