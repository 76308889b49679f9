"""Exact values at given ranks of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilog.functions.columns import floor_div


def exact_ranks(values: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int = 1 << 20) -> DataFrame:
    """Per group: ``n``, ``low``, ``high`` and for each of ``percents`` the value at rank ceil(percent * n / 100).

    ``value`` is a bigint column.  A group is never sorted whole: values are first
    counted in ranges of ``width``, and only the range that holds a wanted rank is
    looked at value by value.
    """
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("c")).withColumn("range", floor_div(value, width))
    ranges = counts.groupBy(*keys, "range").agg(F.sum("c").alias("in_range"), F.min(value).alias("low"), F.max(value).alias("high"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumns({"until": F.sum("in_range").over(so_far), "n": F.sum("in_range").over(group)})
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), floor_div(F.col("n") * p + 99, 100).alias("rank")) for name, p in percents.items())))
    hit = (ranges.select(*keys, "range", "until", "in_range", wanted.alias("w"))
           .where((F.col("w.rank") <= F.col("until")) & (F.col("w.rank") > F.col("until") - F.col("in_range")))
           .select(*keys, "range", "w.name", (F.col("w.rank") - F.col("until") + F.col("in_range")).alias("rank")))
    inside = Window.partitionBy(*keys, "name").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = (counts.join(hit, [*keys, "range"]).withColumn("reached", F.sum("c").over(inside))
          .where((F.col("reached") >= F.col("rank")) & (F.col("reached") - F.col("c") < F.col("rank"))))
    at = at.groupBy(*keys).agg(*(F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents))
    return ranges.groupBy(*keys).agg(F.max("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).join(at, keys)
