"""Approximate nearest neighbours by windows on shifted Hilbert curves.

Vectors are projected at random, shifted and put in the order of a Hilbert
curve, several times over.  Each order is cut into blocks of near equal size,
and a query is compared with the blocks around its own place.  What the curves
find is merged and ranked by the exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .common import load

CURVES, DIMENSIONS, BITS = 8, 8, 4
# Share of a curve that a query sees on either side of its own block.
WINDOW = 0.15
BLOCK_ROWS = 2048


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (coordinates below 2**bits)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            on = (axis >> bit & 1).astype(bool)
            swap = np.where(on, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(on, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit ``vectors`` on one of the curves, each with its own projection and shift."""
    random = np.random.default_rng(curve)
    size = vectors.shape[1]
    onto = np.linalg.qr(random.normal(size=(size, size)))[0][:, :DIMENSIONS]
    # A coordinate of a random unit vector has a standard deviation of 1 / sqrt(size).
    place = vectors @ onto * np.sqrt(size) / 6 + 0.5 + random.uniform(-0.1, 0.1, onto.shape[1])
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: of the most frequent length, finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0))
    size = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (size["size"] if size else 0))


def distinct_vectors(vectors: DataFrame, keep: int, every: int) -> DataFrame:
    """One row per distinct vector: node (its least vec_id), its ``keep`` least ids, whether a query has it.

    No more copies of a vector can be among the neighbours of any query.  Copies
    are thinned in slices first, so a very common vector is not gathered whole.
    """
    least = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, keep)
    sliced = vectors.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("slice")).agg(
        least(F.collect_list("vec_id")).alias("ids"), F.max(F.col("vec_id") % every == 0).alias("asked"))
    return (sliced.groupBy("embedding").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("asked").alias("asked"))
            .select(F.col("ids")[0].alias("node"), "ids", "asked", "embedding"))


def nearest_neighbours(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each whose vec_id ``every`` divides.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.  A query finds all other vectors
    if there are fewer than ``k``, never itself, and its copies first.  Vectors
    that are null, empty, zero or not finite take no part.
    """
    spark = vectors.sparkSession
    good = stored(usable(vectors))
    nodes = stored(distinct_vectors(good, k + 1, every))

    @F.pandas_udf("array<bigint>")
    def keys(rows: pd.Series) -> pd.Series:
        unit = _unit(rows)
        return pd.Series(list(np.stack([curve_keys(unit, c) for c in range(CURVES)], axis=1)))

    keyed = stored(nodes.withColumn("keys", keys("embedding")))
    total, asked = keyed.agg(F.count("*"), F.count_if("asked")).first()
    if not asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    blocks = -(-total // BLOCK_ROWS)
    reach = -(-blocks * WINDOW // 1)
    columns = [f"k{c}" for c in range(CURVES)]
    cuts = [[]] * CURVES if blocks == 1 else keyed.select(
        *[F.col("keys")[c].alias(n) for c, n in enumerate(columns)]).approxQuantile(
        columns, [b / blocks for b in range(1, blocks)], 1 / (4 * blocks))

    @F.pandas_udf("array<int>")
    def block_of(rows: pd.Series) -> pd.Series:
        found = np.stack(rows.to_numpy())
        return pd.Series(list(np.stack([np.searchsorted(c, found[:, k], side="right") for k, c in enumerate(cuts)], axis=1)))

    placed = keyed.select("node", "embedding", "asked", F.posexplode(block_of("keys")).alias("curve", "block"))
    # Queries of a block are compared in slices, so their number doesn't matter to a task.
    slices = max(1, round(asked / total * (2 * reach + 1)))
    base = placed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).drop("asked")
    queries = (placed.where("asked").drop("asked")
               .withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(slices)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), F.col("block") - int(reach)),
                                                         F.least(F.lit(blocks - 1), F.col("block") + int(reach))))))

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        there, ids, found = _unit(rows["embedding"]), rows["node"].to_numpy(), []
        for at in range(0, len(asking), 512):
            part = asking.iloc[at:at + 512]
            unit = _unit(part["embedding"])
            cosine = unit @ there.T
            n = min(k + 1, len(ids))
            best = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
            # Summed per pair, a score doesn't depend on the block that it was found in.
            score = np.einsum("qd,qnd->qn", unit, there[best])
            found.append(pd.DataFrame({"query": np.repeat(part["node"].to_numpy(), n), "node": ids[best].ravel(),
                                       "score": score.ravel()}))
        return pd.concat(found)

    place = ["curve", "block", "slice"]
    found = base.groupBy(*place).cogroup(queries.groupBy(*place)).applyInPandas(
        compare, "query bigint, node bigint, score double")
    merged = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (merged.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
              .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found")))
    asking = good.where(F.col("vec_id") % every == 0).join(
        nodes.where("asked").select("embedding", F.col("node").alias("query")), "embedding").select("vec_id", "query")
    own = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asking.withColumnRenamed("vec_id", "query_id").join(ranked, "query")
            .select("query_id", F.posexplode(own).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_neighbours(load(spark, base_dir, "embeddings"))
