"""Isolation forest: deterministic under partitioning, calibrated offset, outliers lowest."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cellwatch.operators import iforest


def _data(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:10] += 8.0    # planted outliers
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf["id"] = [f"r{i:05d}" for i in range(n)]
    return spark.createDataFrame(pdf)


def test_forest_properties(spark):
    df = _data(spark)
    f1 = iforest.fit(df, ["a", "b", "c"], key_cols=("id",), n_trees=50)
    f2 = iforest.fit(df.repartition(7), ["a", "b", "c"], key_cols=("id",), n_trees=50)
    pd.testing.assert_frame_equal(f1.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
                                  f2.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True))
    scored = iforest.score(df, f1).toPandas().set_index("id")
    frac = (scored["anomaly_score"] < 0).mean()
    assert 0.01 <= frac <= 0.03
    lowest = set(scored["anomaly_score"].nsmallest(10).index)
    assert len(lowest & {f"r{i:05d}" for i in range(10)}) >= 8
    again = iforest.score(df.repartition(3), f1).toPandas().set_index("id")
    assert np.allclose(scored.sort_index()["anomaly_score"], again.sort_index()["anomaly_score"])


def test_tree_depth_and_sample_bound(spark):
    df = _data(spark, n=600)
    f = iforest.fit(df, ["a", "b", "c"], key_cols=("id",), n_trees=20, max_samples=64)
    assert f.psi == 64
    assert f.nodes["depth"].max() <= 6
    assert f.nodes.groupby("tree_id")["size"].max().max() == 64


def test_scores_follow_each_tree_from_node_to_node(spark):
    """Leaves at different depths, values equal to a threshold and infinite ones."""
    f = iforest.fit(_data(spark, n=400), ["a", "b", "c"], key_cols=("id",), n_trees=12, max_samples=32)
    x = np.random.default_rng(5).normal(size=(50, 3))
    splits = f.nodes[f.nodes["feature"] >= 0].head(40)
    x[np.arange(40), splits["feature"]] = splits["threshold"]
    x[40], x[41] = np.inf, -np.inf
    nodes = {(n.tree_id, n.node_id): n for n in f.nodes.itertuples()}

    def length(row, tree):
        n = nodes[tree, 0]
        while n.feature >= 0:
            n = nodes[tree, n.left if row[n.feature] < n.threshold else n.right]
        return n.depth + float(iforest.c_factor([n.size])[0])

    mean = np.array([sum(length(row, t) for t in range(12)) / 12 for row in x])
    expected = -np.power(2.0, -mean / float(iforest.c_factor([32])[0]))
    assert np.allclose(iforest.raw_scores(x, f.arrays(), 32, block=7), expected, rtol=0, atol=1e-12)


def test_trees_grow_in_several_tasks(spark):
    """The small training pool is not gathered in one task."""
    grouped = iforest.dealt_to_tasks(spark.range(600).selectExpr("id % 20 AS tree_id"))
    tasks = grouped.selectExpr("spark_partition_id() AS task", "tree_id").distinct().collect()
    assert len({r["task"] for r in tasks}) > 1
    assert len(tasks) == 20
