"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id that has an edge to another; component is the smallest id reachable.

    ``edges`` has two columns of ids.  Rounds of large-star and small-star steps
    tie every id to the smallest neighbour known so far until nothing changes,
    which takes a number of rounds that grows with the logarithm of the longest
    path.  The smallest neighbours are written out before they are joined, so
    both sides of a join are plain shuffles and Spark can split an id that has
    very many neighbours.
    """
    a, b = edges.columns
    stars = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("near")).distinct(), "links")
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("id", "near").cast("decimal(20)"))).head())) != before:
        if not now[0]:
            break
        before = now
        both = stars.unionByName(stars.select(F.col("near").alias("id"), F.col("id").alias("near")))
        lowest = stored(both.groupBy("id").agg(F.min("near").alias("low"))
                         .select("id", F.least("id", "low").alias("low")), "lowest")
        larger = stored(both.where("near > id").join(lowest, "id")
                         .select(F.col("near").alias("id"), F.col("low").alias("near")).distinct(), "larger")
        lowest = stored(larger.groupBy("id").agg(F.min("near").alias("low")), "lowest")
        moved = larger.join(lowest, "id").where("near > low").select(F.col("near").alias("id"), F.col("low").alias("near"))
        stars = stored(moved.unionByName(lowest.withColumnRenamed("low", "near")).distinct(), "stars")
    return stars.select("id", F.col("near").alias("component"))
