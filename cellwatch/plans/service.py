"""Service jobs: silences, outages, how incidents were noticed, one ticket per site episode."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import detector, service
from ..session import has_files, scratch_dir
from .common import DEFAULT_AS_OF, clean, current_cells, incidents, materialize, scores


def silent_cells(spark: SparkSession, base_dir: str, t0="2026-03-02T00:00:00Z", as_of=DEFAULT_AS_OF,
                 max_gap_s: float = 120) -> DataFrame:
    return service.silent_cells(clean(spark, base_dir, event_from=t0, event_to=as_of),
                                current_cells(spark, base_dir), t0, as_of, max_gap_s)


def outage_episodes(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return service.outage_episodes(clean(spark, base_dir, event_to=as_of), as_of)


def incident_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return service.incident_detection(scores(spark, base_dir), incidents(spark, base_dir))


def site_tickets(spark: SparkSession, base_dir: str, gap_min: float = 15, prior: int = 0,
                 tickets_dir: str | None = None) -> DataFrame:
    """One ticket per site episode of severe samples, kept in the ticket table ``tickets_dir``.

    An episode that has a ticket there keeps its number and gets its present
    end, cells, samples and severity; of episodes that have grown together the
    lowest number stays.  New numbers go on after ``prior`` and the highest
    stored one.  Returns the ticket table.
    """
    rows = clean(spark, base_dir)
    severe = (detector.classify_severity(scores(spark, base_dir), rows).where(F.col("severity").isin(*service.SEVERE))
              .groupBy("cell_id", "event_ts").agg(F.min("severity").alias("severity"))
              .join(rows.select("cell_id", "event_ts", "site_id"), ["cell_id", "event_ts"]))
    episodes = service.site_episodes(severe, gap_min)
    folder = tickets_dir or scratch_dir(spark, f"site-tickets-{uuid.uuid4().hex[:12]}")
    numbered = None
    if has_files(spark, folder):
        tickets = spark.read.parquet(folder)
        prior = max(prior, tickets.agg(F.max(F.substring("number", 4, 20).cast("bigint"))).first()[0] or 0)
        numbered = materialize(service.keep_numbers(materialize(episodes), tickets))
        episodes = numbered.where("number IS NULL").drop("number")
    tickets = service.number_episodes(episodes, prior)
    if numbered is not None:
        tickets = numbered.where("number IS NOT NULL").select(tickets.columns).unionByName(tickets)
    materialize(tickets).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def retrain_detector(spark: SparkSession, base_dir: str, early_until="2026-03-02T06:00:00Z",
                     work_dir: str | None = None) -> DataFrame:
    """Compare by hour a detector trained on all normal samples with one that saw the early hours only.

    Both are stored under their own model version and score every clean
    sample; the comparison is saved as a report beside them.
    """
    from ..operators.analytics import ts
    from ..streaming.scoring import ScoringJob
    work = work_dir or scratch_dir(spark, f"retraining-{uuid.uuid4().hex[:12]}")
    rows, cells, known = clean(spark, base_dir), current_cells(spark, base_dir), incidents(spark, base_dir)
    for run, (model, seen) in enumerate({"early": rows.where(F.col("event_ts") < ts(early_until)),
                                         "full_day": rows}.items()):
        job = ScoringJob(work, model, min_rows=1)
        job.model(spark, seen, cells, known)
        job.run(spark, rows, cells, known, run)
    labelled = detector.label_scores(job.score_table(spark), known).select(
        "*", F.col("model_version").alias("model"), F.hour("event_ts").alias("hour"))
    path = os.path.join(work, "comparison")
    detector.save_report(detector.evaluate_detector(labelled, ("model", "hour")), path)
    report = spark.read.schema("model string, hour int, samples bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
                               "precision double, recall double, f1 double, fpr double").json(path)
    return report.orderBy("model", "hour")


def score_stream(spark: SparkSession, base_dir: str, min_rows: int = 100) -> DataFrame:
    """Run the scoring stream over the stored clean table until it is read; return the score table."""
    from ..streaming.scoring import ScoringJob, start_scoring
    work = scratch_dir(spark, f"score-stream-{uuid.uuid4().hex[:12]}")
    table = os.path.join(work, "clean")
    clean(spark, base_dir).write.parquet(table)
    job = ScoringJob(work, "iforest_v1", min_rows)
    start_scoring(spark, job, table, current_cells(spark, base_dir), incidents(spark, base_dir),
                  os.path.join(work, "checkpoint")).awaitTermination()
    return job.score_table(spark)
