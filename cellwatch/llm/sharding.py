"""Byte-balanced sharding of indivisible groups by largest differencing.

The differencing method starts with one partial partition per item (its size
in one shard, nothing in the others) and repeatedly combines the two with the
largest spread, the fullest shard of one with the emptiest of the other.
Groups that weigh a noticeable part of a shard are items of their own; the
many light ones are first gathered in bundles, so there are never more than
``ITEMS`` + ``BUNDLES`` items however many groups the corpus has.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load, rank_within, text_or_empty

SHARDS = 16
ITEMS = 8192
BUNDLES = 8192


def difference(sizes: np.ndarray, shards: int = SHARDS) -> np.ndarray:
    """The shard of each item, sums near equal (Karmarkar-Karp).

    Equal spreads are taken in the order in which the partitions arose, so the
    result depends on ``sizes`` alone.
    """
    parts: list[tuple[np.ndarray, list]] = []
    heap = []
    for k, size in enumerate(sizes.tolist()):
        sums = np.zeros(shards, dtype=np.int64)
        sums[0] = size
        parts.append((sums, [k, *[None] * (shards - 1)]))
        heap.append((-size, k))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        (full, held), (other, more) = parts[a], parts[b]
        sums = full + other[::-1]  # both are in falling order
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        joined = [x if y is None else y if x is None else (x, y) for x, y in zip(held, reversed(more))]
        parts.append((sums, [joined[i] for i in order.tolist()]))
        parts[a] = parts[b] = None
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(parts) - 1))
    shard = np.zeros(len(sizes), dtype=np.int32)
    for s, tree in enumerate(parts[heap[0][1]][1] if heap else []):
        todo = [tree]
        while todo:
            x = todo.pop()
            if isinstance(x, tuple):
                todo.extend(x)
            elif x is not None:
                shard[x] = s
    return shard


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard and slot to stored ``rows`` (doc_id, size, group, ...).

    Rows of one ``group`` go to one shard; shards differ in bytes by as little
    as the differencing method finds.  ``slot`` counts the rows of a shard from
    0 without gaps.  A group larger than a shard's fair share fills its shard
    alone.  An empty table stays empty.
    """
    spark = rows.sparkSession
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("int")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")))
    # At most ITEMS groups can reach this part of the total.
    heavy = groups.where(F.col("size") * ITEMS >= F.lit(total))
    light = groups.where(F.col("size") * ITEMS < F.lit(total))
    alone = heavy.orderBy("group").collect()
    bundled = light.groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).orderBy("bundle").collect()
    shard = difference(np.array([r["size"] for r in [*alone, *bundled]], dtype=np.int64), shards).tolist()
    of_group = spark.createDataFrame([(r["group"], s) for r, s in zip(alone, shard)], "group binary, _alone int")
    of_bundle = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundled, shard[len(alone):])],
                                      "_bundle int, _bundled int")
    placed = (rows.withColumn("_bundle", bundle)
              .join(F.broadcast(of_group), "group", "left")
              .join(F.broadcast(of_bundle), "_bundle", "left")
              .withColumn("shard", F.coalesce("_alone", "_bundled"))
              .select(*rows.columns, "shard"))
    return rank_within(stored(placed), "shard", ["doc_id", "text_crc32"], "slot")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts kept together."""
    text = F.encode(text_or_empty(), "UTF-8")
    rows = load(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"))
    return assign_shards(stored(rows)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
