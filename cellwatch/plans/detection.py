"""Detector jobs: features, training, scoring, blending and evaluation."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import detector, drift, features, iforest
from ..plans.strategy import checked_broadcast
from ..session import has_files, scratch_dir
from ..sources.tables import write_table
from .common import baselines_from, clean, current_cells, incidents, materialize, scores

MODEL_VERSION = "iforest_spark_v1"
MIN_TRAINING_ROWS = 40_000


def lag_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.lag_metrics(clean(spark, base_dir)).select(
        "cell_id", "event_ts", "prev_latency_ms", "prev_throughput_mbps")


def normal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.normal_rows(clean(spark, base_dir), current_cells(spark, base_dir),
                                incidents(spark, base_dir))


def cell_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inputs(spark, base_dir)[2]


def load_features(spark: SparkSession, base_dir: str) -> DataFrame:
    lagged = features.lag_metrics(clean(spark, base_dir))
    return features.load_features(lagged, current_cells(spark, base_dir)).select(
        "cell_id", "event_ts", "utilization", "d_latency_ms", "d_throughput_mbps")


def _inputs(spark, base_dir):
    rows = clean(spark, base_dir, reuse=True)
    cells = current_cells(spark, base_dir)
    return rows, cells, baselines_from(rows, cells, incidents(spark, base_dir))


def zscore_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, cells, base = _inputs(spark, base_dir)
    return scoring_features(rows, cells, base)


def force_anomaly_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector.force_anomaly_rule(clean(spark, base_dir))


def blend_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector.blend_scores(scores(spark, base_dir), clean(spark, base_dir))


def classify_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector.classify_severity(scores(spark, base_dir), clean(spark, base_dir))


def label_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector.label_scores(scores(spark, base_dir), incidents(spark, base_dir))


def evaluate_detector(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Evaluation per model version; the report is also saved as JSON."""
    report = materialize(detector.evaluate_detector(detector.label_scores(
        scores(spark, base_dir), incidents(spark, base_dir))))
    path = report_path or scratch_dir(spark, f"evaluation-{uuid.uuid4().hex[:12]}")
    detector.save_report(report, path)
    return report


def unscored_rows(spark: SparkSession, base_dir: str, model_version: str = "iforest_v2") -> DataFrame:
    lagged = features.lag_metrics(clean(spark, base_dir))
    return detector.unscored_rows(lagged, scores(spark, base_dir), model_version)


def explained(rows: DataFrame, cells: DataFrame, baselines: DataFrame) -> DataFrame:
    """Clean rows of current cells with cause, evidence, action and source."""
    cap = checked_broadcast(cells.select("cell_id", "max_capacity_users"))
    b = checked_broadcast(baselines.select("cell_id", F.col("mean_throughput_mbps").alias("_base_thr")))
    df = rows.join(cap, "cell_id", "inner").join(b, "cell_id", "left")
    ex = rules.explanation(F.col("_base_thr"))
    return df.select("cell_id", "event_ts", *[e.alias(k) for k, e in ex.items()])


def explain_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, cells, base = _inputs(spark, base_dir)
    return explained(rows, cells, base).select("cell_id", "event_ts", "possible_cause")


def explain_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, cells, base = _inputs(spark, base_dir)
    return explained(rows, cells, base)


# ---- isolation forest -------------------------------------------------------

def training_features(rows: DataFrame, cells: DataFrame, incident_rows: DataFrame):
    """(feature rows of normal samples, per-cell baselines, global baseline)."""
    normal = materialize(features.normal_rows(rows, cells, incident_rows))
    base = materialize(features.cell_baselines(normal))
    loaded = features.load_features(normal, cells)
    glob = normal.agg(*features.baseline_aggs())
    feats = materialize(features.zscore_features(loaded, base, glob))
    return feats, base, glob


def fit_detector(spark, base_dir, min_rows: int = MIN_TRAINING_ROWS, seed: int = 42):
    rows, cells = clean(spark, base_dir, reuse=True), current_cells(spark, base_dir)
    feats, base, glob = training_features(rows, cells, incidents(spark, base_dir))
    n = feats.count()
    if n < min_rows:
        raise ValueError(f"only {n} normal rows; at least {min_rows} are needed to train")
    forest = iforest.fit(feats, features.FEATURE_COLUMNS, seed=seed)
    return forest, rows, cells, base, glob, n


def iforest_fit(spark: SparkSession, base_dir: str, min_rows: int = 1000) -> DataFrame:
    """The fitted forest's node table (trees of normal samples' feature rows)."""
    forest, *_ = fit_detector(spark, base_dir, min_rows)
    return spark.createDataFrame(forest.nodes, iforest.NODE_SCHEMA)


def scoring_features(rows: DataFrame, cells: DataFrame, base: DataFrame) -> DataFrame:
    """Feature rows of every clean sample: lag over all rows, training baselines."""
    loaded = features.load_features(features.lag_metrics(rows), cells)
    # Means and deviations need no lag, so they come from the plain rows.
    overall = features.with_capacity(rows, cells).agg(*features.baseline_aggs())
    return features.zscore_features(loaded, base, overall)


def iforest_score(spark: SparkSession, base_dir: str, min_rows: int = 1000) -> DataFrame:
    """Forest scores of every clean sample's feature row (before the forced rule)."""
    forest, rows, cells, base, _, _ = fit_detector(spark, base_dir, min_rows)
    return iforest.score(scoring_features(rows, cells, base), forest).select(
        "cell_id", "event_ts", "anomaly_score")


def score_metrics(spark: SparkSession, base_dir: str, min_rows: int = 1000,
                  model_version: str = MODEL_VERSION, work_dir: str | None = None) -> DataFrame:
    """The scoring job over all clean rows: train once, store the bundle, score, append.

    Returns the stored score table of the job's folder (one row per clean
    sample of a current cell).
    """
    from ..streaming.scoring import ScoringJob
    job = ScoringJob(work_dir or scratch_dir(spark, f"scoring-{uuid.uuid4().hex[:12]}"),
                     model_version, min_rows)
    rows = clean(spark, base_dir)
    job.run(spark, rows, current_cells(spark, base_dir), incidents(spark, base_dir), run_id=0)
    return job.score_table(spark)


def train_detector(spark: SparkSession, base_dir: str, min_rows: int = 1000,
                   model_dir: str | None = None, model_version: str = MODEL_VERSION) -> DataFrame:
    """Fit once enough normal rows exist and store the bundle; returns its metadata."""
    forest, _, _, base, glob, n = fit_detector(spark, base_dir, min_rows)
    path = model_dir or scratch_dir(spark, f"models-{uuid.uuid4().hex[:12]}")
    iforest.save(spark, forest, path, model_version, n, base, glob)
    return spark.read.parquet(f"{path}/model_version={model_version}/meta")


def model_store(spark: SparkSession, base_dir: str, min_rows: int = 1000,
                model_version: str = MODEL_VERSION) -> DataFrame:
    """Save a bundle and reload it: trees, baselines, version and training row count."""
    path = scratch_dir(spark, f"models-{uuid.uuid4().hex[:12]}")
    forest, _, _, base, glob, n = fit_detector(spark, base_dir, min_rows)
    iforest.save(spark, forest, path, model_version, n, base, glob)
    loaded, meta, lbase, _ = iforest.load(spark, path, model_version)
    return spark.createDataFrame(
        [(meta["model_version"], int(meta["training_rows"]), len(loaded.nodes),
          int(loaded.nodes["tree_id"].nunique()), float(meta["offset"]), lbase.count())],
        "model_version string, training_rows long, nodes long, trees long, offset double, "
        "baseline_cells long")


def append_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append scores to the stored score table, which keeps the first of each cell, time and version.

    The feed is appended first, then sent again with other values, as after a
    restart of the detector: the second batch changes nothing.
    """
    out_dir = out_dir or scratch_dir(spark, f"scores-{uuid.uuid4().hex[:12]}")
    target = scores(spark, base_dir)
    store_scores(target, out_dir)
    batch = target.select("cell_id", "event_ts", "model_version",
                          (-F.col("anomaly_score")).alias("anomaly_score"),
                          (~F.col("is_anomaly")).alias("is_anomaly"), "detected_ts")
    return store_scores(batch, out_dir).select(*target.columns)


def store_scores(batch: DataFrame, out_dir: str) -> DataFrame:
    """Append the rows of ``batch`` whose keys the score table in ``out_dir`` lacks; return that table."""
    spark, folder = batch.sparkSession, os.path.join(out_dir, "scores")
    stored = spark.read.parquet(folder) if has_files(spark, folder) else batch.limit(0)
    write_table(detector.append_first_wins(stored, batch), out_dir, "scores", mode="append")
    return spark.read.parquet(folder)


def tune_detector(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best alarm threshold of each detector version; counts at all thresholds are stored in ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, f"tuning-{uuid.uuid4().hex[:12]}")
    labelled = detector.label_scores(scores(spark, base_dir), incidents(spark, base_dir), ("anomaly_score",))
    write_table(detector.threshold_counts(labelled), out_dir, "thresholds")
    return detector.best_thresholds(spark.read.parquet(os.path.join(out_dir, "thresholds")))


def kpi_drift(spark: SparkSession, base_dir: str, trained_until="2026-03-02T06:00:00Z") -> DataFrame:
    """How far each hour's normal KPI values have moved from those before ``trained_until``."""
    return drift.kpi_drift(materialize(features.normal_samples(
        clean(spark, base_dir), current_cells(spark, base_dir), incidents(spark, base_dir))), trained_until)


def evaluate_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each cause was named for alerts within each true type of incident."""
    rows, cells, base = _inputs(spark, base_dir)
    causes = explained(rows, cells, base).select("cell_id", "event_ts", "possible_cause")
    flagged = scores(spark, base_dir).where("is_anomaly").select("cell_id", "event_ts")
    return detector.evaluate_causes(causes.join(flagged, ["cell_id", "event_ts"], "left_semi"), incidents(spark, base_dir))
