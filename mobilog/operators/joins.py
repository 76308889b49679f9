"""Join helpers with a size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.session import stored

# Parquet files of this size take about ten times as much memory at worst.
BROADCAST_BYTES = 16 << 20


def measured(small: DataFrame) -> tuple[DataFrame, bool]:
    """The small side of a join as a stored table, and whether it is small enough to be sent to every task.

    The side is computed once, and its files say how large it is.  If it is small,
    it is marked for broadcast; otherwise the join shuffles both sides, and
    adaptive execution splits skewed keys.
    """
    small = stored(small, "small-side")
    size = small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (F.broadcast(small), True) if size <= BROADCAST_BYTES else (small, False)
