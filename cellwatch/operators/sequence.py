"""Skew-safe per-key sequence operators: previous value and interval matching.

A window partitioned only by cell would send a cell's whole history to one
task; one busy cell can hold a large share of all rows.  These operators
partition by (key, time bucket) instead, so a task holds at most one
bucket of one key, and stitch bucket boundaries with small per-bucket
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.strategy import time_bucket
from ..session import stored

DEFAULT_BUCKET_S = 3600


def previous_values(df: DataFrame, key: str, order: str, columns, prefix: str = "prev_",
                    bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Attach the previous row's ``columns`` per ``key`` by ``order``, however old.

    Within a bucket, ``lag`` gives the previous row.  The first row of a
    bucket takes the last row of the key's nearest earlier non-empty bucket:
    one row per (key, bucket) is aggregated, lagged over buckets (a table
    with one row per key and bucket, not per sample) and joined back on
    (key, bucket), which matches the window's partitioning.
    """
    columns = list(columns)
    b = "_bucket"
    framed = df.withColumn(b, time_bucket(order, bucket_s))
    w = Window.partitionBy(key, b).orderBy(order)
    lagged = framed.withColumns({f"_in_{c}": F.lag(c).over(w) for c in columns}) \
                   .withColumn("_first", F.lag(order).over(w).isNull())
    # Aggregating the windowed frame reuses its (key, bucket) partitioning:
    # no second shuffle and no second pass over the input.
    last = lagged.groupBy(key, b).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_last"))
    wb = Window.partitionBy(key).orderBy(b)
    carry = last.select(key, b, F.lag("_last").over(wb).alias("_carry"))
    joined = lagged.join(carry, [key, b], "left")
    out = joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
        for c in columns})
    return out.drop(b, "_first", "_carry", *[f"_in_{c}" for c in columns])


def running_count(df: DataFrame, key: str, order: str, flag: Column, name: str,
                  bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Add ``name``: how many rows of the ``key`` up to this one, by ``order``, have ``flag`` set.

    Rows that tie on ``order`` count each other.  Each bucket is counted on
    its own; the counts of the key's buckets before it are added.
    """
    b = "_bucket"
    so_far = Window.partitionBy(key, b).orderBy(order)
    counted = df.withColumn(b, time_bucket(order, bucket_s)).withColumn(name, F.count(F.when(flag, 1)).over(so_far))
    buckets = counted.groupBy(key, b).agg(F.max(name).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(key, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return counted.join(before, [key, b]).withColumn(name, F.col(name) + F.col("_before")).drop(b, "_before")


def running_totals(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_so_far``: the sum over the rows of ``key`` up to this one, by ``order``.

    Each ``order`` value occurs once per key, and no key is null.  Rows are
    ranged over tasks by key and order, and each range is summed on its own, so
    a key with most rows is spread.  What lies before a range comes from a table
    with one row per range and key.
    """
    ranged = stored(df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()))
    so_far = Window.partitionBy("_part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({f"{c}_so_far": F.sum(c).over(so_far) for c in columns})
    parts = ranged.groupBy("_part", key).agg(*(F.sum(c).alias(c) for c in columns))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", key, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns))
    return (summed.join(before, ["_part", key])
            .withColumns({f"{c}_so_far": F.col(f"{c}_so_far") + F.col(f"_before_{c}") for c in columns})
            .select(*df.columns, *(f"{c}_so_far" for c in columns)))


def _closed_buckets(intervals: DataFrame, start: str, end: str, bucket_s: int) -> DataFrame:
    """Explode each closed interval into the time buckets it touches."""
    return intervals.filter(F.col(end).isNotNull()).withColumn(
        "_bucket", F.explode(F.sequence(time_bucket(start, bucket_s),
                                        F.greatest(time_bucket(start, bucket_s), time_bucket(end, bucket_s)))))


def interval_matches(facts: DataFrame, intervals: DataFrame, key: str, ts: str,
                     start: str = "start_ts", end: str = "end_ts",
                     bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Pairs of (fact, interval) with the same key and start <= ts <= end (end NULL = open).

    Closed intervals are exploded into the buckets they touch, open ones into
    the later buckets that hold facts of their key.  All are joined on
    (key, bucket) with a residual range test: an equi-join that spreads a
    busy key over its buckets.  A fact lies in exactly one bucket, so no pair
    repeats.  Interval columns keep their names.
    """
    f = facts.withColumn("_bucket", time_bucket(ts, bucket_s))
    closed = _closed_buckets(intervals, start, end, bucket_s)
    icols = [c for c in intervals.columns if c != key]
    held = f.select(key, "_bucket").distinct()
    opened = (intervals.filter(F.col(end).isNull()).join(held, key)
              .filter(F.col("_bucket") >= time_bucket(start, bucket_s)))
    inside = (F.col(ts) >= F.col(start)) & (F.col(end).isNull() | (F.col(ts) <= F.col(end)))
    matches = f.join(closed.unionByName(opened), [key, "_bucket"]).filter(inside)
    return matches.select(key, *[c for c in facts.columns if c != key], *icols)


def outside_intervals(facts: DataFrame, intervals: DataFrame, key: str, ts: str,
                      start: str = "start_ts", end: str = "end_ts",
                      bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Facts inside no interval of their key (both ends inclusive, NULL end open)."""
    f = facts.withColumn("_bucket", time_bucket(ts, bucket_s))
    closed = _closed_buckets(intervals.select(key, start, end), start, end, bucket_s)
    kept = f.join(closed, (f[key] == closed[key]) & (f["_bucket"] == closed["_bucket"])
                  & (f[ts] >= closed[start]) & (f[ts] <= closed[end]), "left_anti")
    opened = intervals.filter(F.col(end).isNull()).groupBy(key).agg(F.min(start).alias("_open_from"))
    kept = kept.join(opened, (kept[key] == opened[key]) & (kept[ts] >= opened["_open_from"]), "left_anti")
    return kept.drop("_bucket")
