"""The scoring job: train once, then score new clean rows each run.

State lives in two places under the job's folder: the model bundle
(``models/model_version=V``) and the score table (``scores/run=N``).  A
run loads the bundle, or trains and stores it once enough normal rows
exist; it never retrains.  It then scores the clean rows that have no
score of this version yet.  Their previous sample may be a row scored in an
earlier run, so each touched cell carries its latest clean row older than
its new rows; the lag runs over those rows, the cell's rows from its first
new row on (late rows may fall between scored ones) and nothing else.
Scores are appended first-wins per (cell, event time, version), so a
rerun over the same input adds nothing.

As a stream (``start_scoring``) the job reads only new rows: the previous
samples are streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..session import has_files, stored
from ..operators import detector, features, iforest
from ..plans.strategy import checked_broadcast
from ..schemas import KPI_FIELDS, SCORES
from .previous import with_previous

# What training and scoring read of a clean row.
SCORED_FIELDS = ("cell_id", "event_ts", *KPI_FIELDS, "network_status")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ScoringJob:
    def __init__(self, work_dir: str, model_version: str, min_rows: int = 40_000, seed: int = 42):
        self.work_dir = work_dir
        self.version = model_version
        self.min_rows = min_rows
        self.seed = seed
        self.model_dir = os.path.join(work_dir, "models")
        self.scores_dir = os.path.join(work_dir, "scores")

    def model(self, spark, clean: DataFrame, cells: DataFrame, incidents: DataFrame):
        """(forest, baselines, global baseline) as stored, else trained on ``clean`` if it has enough normal rows."""
        path = os.path.join(self.model_dir, f"model_version={self.version}")
        if has_files(spark, os.path.join(path, "meta")):
            forest, _, base, glob = iforest.load(spark, self.model_dir, self.version)
            return forest, base, glob
        from ..plans.detection import training_features
        feats, base, glob = training_features(clean, cells, incidents)
        n = feats.count()
        if n < self.min_rows:
            return None, None, None
        forest = iforest.fit(feats, features.FEATURE_COLUMNS, seed=self.seed)
        iforest.save(spark, forest, self.model_dir, self.version, n, base, glob)
        return (forest, spark.read.parquet(os.path.join(path, "baselines")),
                spark.read.parquet(os.path.join(path, "global_baseline")))

    def stored_scores(self, spark: SparkSession, but_run: int | None = None) -> DataFrame | None:
        """The score table without the rows of run ``but_run``, or None before the first scored run."""
        if not has_files(spark, self.scores_dir):
            return None
        rows = spark.read.parquet(self.scores_dir)
        return (rows if but_run is None else rows.filter(F.col("run") != but_run)).drop("run")

    def score_table(self, spark: SparkSession) -> DataFrame:
        """The score table; empty (with its schema) until a model exists."""
        rows = self.stored_scores(spark)
        return rows if rows is not None else spark.createDataFrame([], SCORES)

    def new_rows(self, spark, clean: DataFrame, but_run: int | None = None) -> DataFrame:
        """Rows of ``clean`` without a score of this version; ``clean`` itself if no row has one."""
        scores = self.stored_scores(spark, but_run)
        if scores is None:
            return clean
        done = scores.filter(F.col("model_version") == self.version).select("cell_id", "event_ts")
        return clean if done.isEmpty() else clean.join(done, ["cell_id", "event_ts"], "left_anti")

    def _lagged_new(self, clean: DataFrame, new: DataFrame) -> DataFrame:
        if new is clean:
            return features.lag_metrics(clean)
        first_new = new.groupBy("cell_id").agg(F.min("event_ts").alias("_first_new"))
        fn = checked_broadcast(first_new)
        touched = clean.join(fn, "cell_id", "inner")
        window = touched.filter(F.col("event_ts") >= F.col("_first_new")).drop("_first_new")
        carry = (touched.filter(F.col("event_ts") < F.col("_first_new"))
                 .groupBy("cell_id").agg(F.max_by(F.struct(*[c for c in clean.columns if c != "cell_id"]),
                                                  F.col("event_ts")).alias("_r"))
                 .select("cell_id", "_r.*"))
        rows = window.unionByName(carry.select(*window.columns))
        lagged = features.lag_metrics(rows)
        return lagged.join(new.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "left_semi")

    def scored(self, lagged: DataFrame, cells: DataFrame, forest, base: DataFrame, glob: DataFrame) -> DataFrame:
        """Score rows for ``lagged`` samples (with their cell's previous latency and throughput)."""
        # Cells without a baseline use the training-time global statistics,
        # so a score never depends on which rows share its run.
        loaded = features.load_features(lagged, cells).withColumn("forced", rules.forced_anomaly())
        feats = features.zscore_features(loaded, base, glob, keep=("cell_id", "event_ts", "forced"))
        score, flag = detector.blend("_model", "forced")
        return iforest.score(feats, forest, "_model").select(
            "cell_id", "event_ts", F.lit(self.version).alias("model_version"),
            score.alias("anomaly_score"), flag.alias("is_anomaly"),
            F.current_timestamp().alias("detected_ts"))

    def run_batch(self, new: DataFrame, cells: DataFrame, incidents: DataFrame, run_id: int) -> None:
        """Score ``new`` samples of the stream (see ``with_previous``) without reading earlier ones.

        Until enough normal rows for a model have arrived, samples wait in
        ``waiting/run=N``; the run that trains scores them all.  A repeated run
        finds its own folder there and does the same again.
        """
        spark = new.sparkSession
        waiting = os.path.join(self.work_dir, "waiting")
        own = os.path.join(waiting, f"run={run_id}")
        has_model = has_files(spark, os.path.join(self.model_dir, f"model_version={self.version}", "meta"))
        if has_model and not has_files(spark, own):
            rows = stored(new)
            model = self.model(spark, rows, cells, incidents)
            self.scored(rows, cells, *model).write.mode("overwrite").parquet(
                os.path.join(self.scores_dir, f"run={run_id}"))
            return
        new.drop("prev_latency_ms", "prev_throughput_mbps").write.mode("overwrite").parquet(own)
        self.run(spark, spark.read.parquet(waiting).drop("run"), cells, incidents, run_id)

    def run(self, spark: SparkSession, clean: DataFrame, cells: DataFrame, incidents: DataFrame,
            run_id: int) -> int:
        """Score the unscored rows; returns how many score rows were appended."""
        forest, base, glob = self.model(spark, clean, cells, incidents)
        if forest is None:
            return 0
        lagged = self._lagged_new(clean, self.new_rows(spark, clean, run_id))
        batch = self.scored(lagged, cells, forest, base, glob)
        earlier = self.stored_scores(spark, run_id)
        if earlier is not None:
            batch = detector.append_first_wins(earlier, batch)
        out = os.path.join(self.scores_dir, f"run={run_id}")
        batch.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out).count()


def start_scoring(spark: SparkSession, job: ScoringJob, clean_dir: str, cells: DataFrame, incidents: DataFrame,
                  checkpoint: str, every: str | None = None, max_files_per_trigger: int | None = None):
    """Score the rows that join the stored clean table ``clean_dir``; returns the ``StreamingQuery``.

    A trigger reads only new files.  What it needs of earlier samples is
    streaming state, kept in RocksDB.  Without ``every`` the query stops when all
    present files are read.
    """
    files = spark.readStream.schema(spark.read.parquet(clean_dir).schema)
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings it was started with
        return (with_previous(files.parquet(clean_dir).select(*SCORED_FIELDS)).writeStream
                .foreachBatch(lambda new, run_id: job.run_batch(new, cells, incidents, run_id))
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
