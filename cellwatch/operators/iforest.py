"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting: one pool of at most ``n_trees * max_samples`` training rows is
drawn in hash order (a bounded top-k, so no step holds more than the pool),
dealt to trees, and each tree is grown in its own ``applyInPandas`` group of
at most ``max_samples`` rows.  A split picks a uniformly random non-constant
feature and a uniform threshold between its minimum and maximum in the node;
randomness comes from a generator seeded by (seed, tree, node), so the model
does not depend on partitioning.  Trees grow to depth ceil(log2(psi)).

Scoring: the node table is small (at most ``n_trees`` x 511 rows), so it is
broadcast as arrays and rows are scored in Arrow batches with NumPy, one
tree level at a time.  The raw score is ``-2^(-E[h] / c(psi))``; the stored
score subtracts the ``contamination`` quantile of the training scores, so
lower is worse and below zero is anomalous.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import has_files

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType()),
])


def c_factor(n):
    """Average path length of an unsuccessful BST search over ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


_MASK = (1 << 64) - 1


def _mix64(z: int) -> int:
    """SplitMix64 finaliser: a well-mixed 64-bit value from a 64-bit input."""
    z = (z + 0x9E3779B97F4A7C15) & _MASK
    z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
    return z ^ (z >> 31)


def _uniforms(seed: int, tree_id: int, node_id: int) -> tuple[float, float]:
    """Two uniforms in [0, 1) determined only by (seed, tree, node)."""
    a = _mix64(_mix64(_mix64(seed) ^ tree_id) ^ node_id)
    b = _mix64(a)
    return (a >> 11) / float(1 << 53), (b >> 11) / float(1 << 53)


def _grow(x: np.ndarray, tree_id: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one tree breadth-first; returns node rows."""
    nodes: list[tuple] = []
    # (node_id, row indices, depth)
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node_id, idx, depth = stack.pop()
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append((tree_id, node_id, -1, 0.0, -1, -1, len(idx), depth))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes.append((tree_id, node_id, -1, 0.0, -1, -1, len(idx), depth))
            continue
        u1, u2 = _uniforms(seed, tree_id, node_id)
        f = int(usable[min(int(u1 * usable.size), usable.size - 1)])
        thr = float(lo[f] + u2 * (hi[f] - lo[f]))
        go_left = sub[:, f] < thr
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        nodes.append((tree_id, node_id, f, thr, left_id, right_id, len(idx), depth))
        stack.append((right_id, idx[~go_left], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    return nodes


@dataclass
class Forest:
    """Fitted forest: node arrays plus the sample size and score offset."""

    nodes: pd.DataFrame
    psi: int
    offset: float
    features: tuple
    n_trees: int

    def arrays(self) -> ForestArrays:
        """The trees laid out for :func:`raw_scores`."""
        n = self.nodes.sort_values(["tree_id", "node_id"])
        t, i = n["tree_id"].to_numpy(), n["node_id"].to_numpy()
        shape = (self.n_trees, int(i.max()) + 1)

        def table(values, fill, dtype) -> np.ndarray:
            out = np.full(shape, fill, dtype=dtype)
            out[t, i] = values
            return out

        feature, threshold = table(n["feature"], -1, np.int64), table(n["threshold"], 0.0, float)
        left, right = table(n["left"], -1, np.int64), table(n["right"], -1, np.int64)
        length = table(n["depth"].to_numpy() + c_factor(n["size"].to_numpy()), 0.0, float)

        # Children of place k lie at 2k and 2k + 1.  What lies below a leaf stands for that leaf.
        tree, at = np.arange(self.n_trees)[:, None], np.zeros((self.n_trees, 1), dtype=np.int64)
        features, thresholds = [np.zeros_like(at)], [np.full(at.shape, np.inf)]
        for _ in range(int(n["depth"].max())):
            leaf = feature[tree, at] < 0
            features.append(np.where(leaf, 0, feature[tree, at]))
            thresholds.append(np.where(leaf, np.inf, threshold[tree, at]))
            at = np.stack([np.where(leaf, at, left[tree, at]), np.where(leaf, at, right[tree, at])], axis=2)
            at = at.reshape(self.n_trees, -1)
        features, thresholds = np.hstack(features), np.hstack(thresholds)

        cuts = [np.unique(thresholds[features == f]) for f in range(len(self.features))]
        ranks = np.zeros(features.shape, dtype=np.min_scalar_type(max(map(len, cuts)) + 1))
        for f, values in enumerate(cuts):
            ranks[features == f] = np.searchsorted(values, thresholds[features == f]) + 1
        return ForestArrays(features, ranks, length[tree, at], cuts)


class ForestArrays(NamedTuple):
    """Trees as complete binary trees: row t holds tree t, its root at place 1.

    A value is compared by its rank among all ``cuts`` (thresholds) of its
    feature: it goes left where fewer than ``ranks`` of them are at most as large.
    """

    features: np.ndarray
    ranks: np.ndarray
    lengths: np.ndarray  # path length of each place on the lowest level
    cuts: list[np.ndarray]


def raw_scores(x: np.ndarray, arrays: ForestArrays, psi: int, block: int = 10_000) -> np.ndarray:
    """``-2^(-mean path length / c(psi))`` for each row of ``x``."""
    n_trees, lowest = arrays.lengths.shape
    total = np.zeros(len(x))
    for start in range(0, len(x), block):  # blocks whose ranks stay in the processor's cache
        part = x[start:start + block]
        ranks = np.concatenate([np.searchsorted(cuts, part[:, f], side="right").astype(arrays.ranks.dtype)
                                for f, cuts in enumerate(arrays.cuts)])
        rows, columns = np.arange(len(part)), arrays.features * len(part)
        for column, rank, length in zip(columns, arrays.ranks, arrays.lengths):
            place = np.ones(len(part), dtype=np.int64)
            for _ in range(lowest.bit_length() - 1):  # all rows go down one level; mode="clip" skips a check
                value = column.take(place, mode="clip")
                value += rows
                right = ranks.take(value, mode="clip") >= rank.take(place, mode="clip")
                place += place
                place += right
            total[start:start + block] += length.take(place - lowest, mode="clip")
    return -np.power(2.0, -(total / n_trees) / float(c_factor([psi])[0]))


def training_pool(rows: DataFrame, key_cols, n_trees: int, max_samples: int, seed: int) -> tuple[DataFrame, int]:
    """Deal a hash-ordered pool of rows to trees.

    The pool is the ``n_trees * max_samples`` rows with the smallest hash of
    (seed, key): a bounded top-k.  With ``n`` pool rows and
    ``psi = min(max_samples, n)``, tree t takes the rows at positions
    t*psi .. t*psi+psi-1 modulo n, so trees share rows only when the pool
    is smaller than ``n_trees * max_samples``.
    """
    cap = n_trees * max_samples
    h = F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in key_cols])
    hashed = rows.withColumn("_h", h)
    share = (1.1 * cap + 1000) / max(rows.count(), 1)
    if share < 1:
        # The smallest ``cap`` hashes lie far below this bound.  Without it every
        # input partition would send up to ``cap`` rows to the task that sorts.
        hashed = hashed.filter(F.col("_h") < F.lit(int(share * (1 << 64)) - (1 << 63)))
    pool = hashed.orderBy("_h", *key_cols).limit(cap)
    pool = pool.checkpoint(eager=True)
    n = pool.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = min(max_samples, n)
    # The pool is bounded by n_trees * max_samples rows, so one ordered
    # window over it is a bounded step.
    w = F.row_number().over(Window.orderBy("_h", *key_cols)) - 1
    pool = pool.withColumn("_pos", w)
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda t: F.pmod(F.col("_pos") - t * F.lit(psi), F.lit(n)) < F.lit(psi))
    return pool.withColumn("tree_id", F.explode(trees)).drop("_h", "_pos"), psi


def dealt_to_tasks(dealt: DataFrame) -> DataFrame:
    """Spread the trees: the pool is small, so without a number of partitions one task would grow them all."""
    return dealt.repartition(dealt.sparkSession.sparkContext.defaultParallelism, "tree_id")


def fit(rows: DataFrame, features, key_cols=("cell_id", "event_ts"), n_trees: int = 200,
        max_samples: int = 256, contamination: float = 0.02, seed: int = 42,
        offset_accuracy: int = 10_000) -> Forest:
    """Fit the forest on ``rows`` (feature columns ``features``) and set the score offset."""
    features = tuple(features)
    dealt, psi = training_pool(rows.select(*key_cols, *features), key_cols, n_trees, max_samples, seed)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(list(key_cols))
        x = pdf[list(features)].to_numpy(dtype=float)
        return pd.DataFrame(_grow(x, tree_id, seed, max_depth), columns=NODE_SCHEMA.fieldNames())

    nodes = dealt_to_tasks(dealt).groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
    forest = Forest(nodes=nodes, psi=psi, offset=0.0, features=features, n_trees=n_trees)
    scored = score_raw(rows, forest)
    q = scored.agg(F.percentile_approx("_raw", contamination, offset_accuracy)).first()[0]
    forest.offset = float(q)
    return forest


def score_raw(df: DataFrame, forest: Forest, out: str = "_raw") -> DataFrame:
    """Append the raw (unshifted) isolation score in Arrow batches."""
    spark = df.sparkSession
    arrays = spark.sparkContext.broadcast(forest.arrays())
    features, psi = list(forest.features), forest.psi

    @F.pandas_udf(T.DoubleType())
    def _score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(raw_scores(x, arrays.value, psi))

    return df.withColumn(out, _score(*[F.col(f).cast("double") for f in features]))


def score(df: DataFrame, forest: Forest, out: str = "anomaly_score") -> DataFrame:
    """Append ``anomaly_score`` = raw score - offset (below 0 is anomalous)."""
    return score_raw(df, forest, "_raw").withColumn(out, F.col("_raw") - F.lit(forest.offset)).drop("_raw")


# ---- model store --------------------------------------------------------

def save(spark, forest: Forest, path: str, version: str, training_rows: int,
         baselines: DataFrame | None = None, global_baseline: DataFrame | None = None) -> str:
    """Save trees, baselines and metadata as Parquet tables under ``path/model_version=...``."""
    base = f"{path}/model_version={version}"
    spark.createDataFrame(forest.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{base}/trees")
    meta = spark.createDataFrame(
        [(version, int(training_rows), int(forest.psi), float(forest.offset), int(forest.n_trees),
          ",".join(forest.features))],
        "model_version string, training_rows long, psi int, offset double, n_trees int, features string")
    meta.write.mode("overwrite").parquet(f"{base}/meta")
    if baselines is not None:
        baselines.write.mode("overwrite").parquet(f"{base}/baselines")
    if global_baseline is not None:
        global_baseline.write.mode("overwrite").parquet(f"{base}/global_baseline")
    return base


def load(spark, path: str, version: str):
    """Reload (forest, meta row, baselines, global baseline) saved by :func:`save`."""
    base = f"{path}/model_version={version}"
    meta = spark.read.parquet(f"{base}/meta").first()
    nodes = spark.read.parquet(f"{base}/trees").toPandas()
    forest = Forest(nodes=nodes, psi=int(meta["psi"]), offset=float(meta["offset"]),
                    features=tuple(meta["features"].split(",")), n_trees=int(meta["n_trees"]))
    baselines = spark.read.parquet(f"{base}/baselines") if has_files(spark, f"{base}/baselines") else None
    glob = spark.read.parquet(f"{base}/global_baseline") if has_files(spark, f"{base}/global_baseline") else None
    return forest, meta, baselines, glob
