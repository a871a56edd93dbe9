"""Plan helpers that keep joins and windows safe at any data size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every executor.  A cell or site
# row is under 200 bytes, so this bound keeps a broadcast well under 1 GiB.
DIMENSION_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so it stops
    early on a large input.  Above the bound the frame is returned unmarked
    and the planner picks a shuffle join, with AQE free to split skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def time_bucket(ts_col: str, seconds: int):
    """Integer bucket of a timestamp: whole ``seconds``-wide slices since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("bigint")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an under-partitioned scan over the cluster's task slots.

    A feed delivered as one large Parquet row group is read by one task;
    the per-row work after it (JSON parsing, typing) would then run on one
    core.  Only when the scan has fewer partitions than the default
    parallelism is it redistributed; a scan of many files is left as is, so
    at scale no extra shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
