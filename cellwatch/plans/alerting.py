"""Alerting jobs: alerts over flagged scores, tickets, lists and cell analysis."""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as AL
from ..operators import analytics as A
from ..session import has_files, scratch_dir
from ..sources.tables import write_table
from ..streaming.alerting import AlertJob
from .common import (DEFAULT_AS_OF, baselines_from, clean, current_cells, incidents, materialize, scores,
                     within)
from .detection import explained


def _alerts(spark, base_dir, rows=None):
    rows = rows if rows is not None else clean(spark, base_dir, reuse=True)
    cells = current_cells(spark, base_dir)
    base = baselines_from(rows, cells, incidents(spark, base_dir))
    return AL.build_alerts(scores(spark, base_dir), rows, cells, base)


def build_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per flagged sample over the whole history."""
    return _alerts(spark, base_dir)


def alert_candidates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     limit: int | None = 40) -> DataFrame:
    since = A.parse_instant(as_of) - timedelta(minutes=AL.LOOKBACK_MIN)
    rows = clean(spark, base_dir, event_from=since)
    flagged = AL.flagged_samples(scores(spark, base_dir), rows, current_cells(spark, base_dir))
    return AL.alert_candidates(flagged, as_of, None, limit=limit)


def alert_cooldown(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, since_pass_min: int = 10) -> DataFrame:
    """Candidates at ``as_of`` whose cells the alerting job did not alert ``since_pass_min`` minutes before.

    The earlier pass of the job is run first and its alerts are stored.  Their
    cells are still cooling down, so only candidates of other cells are left.
    """
    end = A.parse_instant(as_of)
    job = _alert_job(spark)
    rows = clean(spark, base_dir, event_from=end - timedelta(minutes=job.lookback_min + since_pass_min))
    cells = current_cells(spark, base_dir)
    job.run_once(spark, scores(spark, base_dir), rows, cells, None, end - timedelta(minutes=since_pass_min), 0)
    return job.candidates(spark, scores(spark, base_dir), rows, cells, end)


def escalate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.escalate_alerts(_alerts(spark, base_dir))


def ticket_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.ticket_payload(_alerts(spark, base_dir)).drop("event_ts", "cell_id")


def open_tickets(alerts: DataFrame, out_dir: str, prior: int = 0) -> DataFrame:
    """Store a ticket for each escalated alert that has none yet; return the ticket table.

    Numbers go on from the ``prior`` tickets of another system and the stored ones.
    """
    spark, folder = alerts.sparkSession, os.path.join(out_dir, "tickets")
    due = AL.ticket_payload(alerts)
    if has_files(spark, folder):
        tickets = spark.read.parquet(folder)
        prior += tickets.count()
        due = due.join(tickets.select("alert_id"), "alert_id", "left_anti")
    write_table(AL.number_tickets(due, prior), out_dir, "tickets", mode="append")
    return spark.read.parquet(folder)


def store_linked(alerts: DataFrame, tickets: DataFrame, out_dir: str) -> DataFrame:
    """Store new alerts and write tickets' numbers, ids and sinks on all of them; return the alert table.

    The table lies by event date.  Only dates with a new alert or a new link
    are written again; a stored alert keeps its other values.
    """
    spark, folder, day = alerts.sparkSession, os.path.join(out_dir, "alerts"), "event_date"
    links = tickets.select("alert_id", F.col("number").alias("ticket_number"),
                           F.col("sys_id").alias("ticket_sys_id"), "sink")
    rows = alerts.withColumn(day, F.to_date("event_ts"))
    if has_files(spark, folder):
        first, last = rows.agg(F.min(day), F.max(day)).first()
        stored = spark.read.parquet(folder).where(F.col(day).between(F.lit(first), F.lit(last)))
        body = stored.drop("ticket_number", "ticket_sys_id", "sink")
        linked = body.unionByName(rows.join(body.select("alert_id"), "alert_id", "left_anti")) \
            .join(links, "alert_id", "left")
        same = stored.select("alert_id", F.coalesce("ticket_number", F.lit("")).alias("_link"))
        changed = linked.withColumn("_link", F.coalesce("ticket_number", F.lit(""))) \
            .join(same, ["alert_id", "_link"], "left_anti").select(day).distinct()
        rows = materialize(linked.join(changed, day, "left_semi"))
    else:
        rows = rows.join(links, "alert_id", "left")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(folder)
    return spark.read.parquet(folder)


def _ticket_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, f"tickets-{uuid.uuid4().hex[:12]}")


def number_tickets(spark: SparkSession, base_dir: str, prior: int = 0, out_dir: str | None = None) -> DataFrame:
    """Open the tickets that ``out_dir`` (default: a fresh folder) lacks; return all stored ones."""
    tickets = open_tickets(materialize(_alerts(spark, base_dir)), out_dir or _ticket_dir(spark), prior)
    return tickets.select("sys_id", "number", "alert_id", "short_description", "sink", "created_ts")


def link_tickets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store alerts, open their tickets and link both; return each stored alert's link."""
    alerts, out_dir = materialize(_alerts(spark, base_dir)), out_dir or _ticket_dir(spark)
    return store_linked(alerts, open_tickets(alerts, out_dir), out_dir).select(
        "alert_id", "cell_id", "event_ts", "ticket_number", "ticket_sys_id", "sink")


def recent_alerts(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    return AL.recent_alerts(_alerts(spark, base_dir), limit)


def recent_tickets(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    tickets = AL.number_tickets(AL.ticket_payload(_alerts(spark, base_dir)))
    return AL.recent_tickets(tickets, limit)


def cell_latest_alert(spark: SparkSession, base_dir: str, cell_ids=None) -> DataFrame:
    return AL.cell_latest_alert(_alerts(spark, base_dir), cell_ids)


def network_health(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, minutes: int = 15) -> DataFrame:
    """Health of the last minutes; every flagged sample is one alert, so they are counted unexplained."""
    rows = clean(spark, base_dir, event_from=A.parse_instant(as_of) - timedelta(minutes=minutes))
    flagged = AL.flagged_samples(scores(spark, base_dir), rows, current_cells(spark, base_dir))
    return A.network_health(rows, flagged, as_of, minutes)


def event_time_alert_suppression(spark: SparkSession, base_dir: str, quiet_min: int = 15) -> DataFrame:
    pairs = materialize(_alerts(spark, base_dir).select("cell_id", "event_ts", "severity"))
    return AL.event_time_alert_suppression(pairs, quiet_min)


def cell_analysis(spark: SparkSession, base_dir: str, cell_ids=None) -> DataFrame:
    """Per cell: newest sample with its explanation, newest score, newest alert, history size."""
    rows = clean(spark, base_dir, reuse=True)
    cells = current_cells(spark, base_dir)
    base = baselines_from(rows, cells, incidents(spark, base_dir))
    latest = A.cell_latest_metrics(rows, cells, cell_ids)
    ex = explained(latest.drop("max_capacity_users"), cells, base).select(
        "cell_id", "possible_cause", "evidence")
    sc = A.cell_latest_score(scores(spark, base_dir), cell_ids).select(
        "cell_id", F.col("event_ts").alias("score_event_ts"), F.col("is_anomaly").alias("latest_anomaly"))
    al = AL.cell_latest_alert(AL.build_alerts(scores(spark, base_dir), rows, cells, base), cell_ids) \
        .select("cell_id", "alert_id", F.col("severity").alias("alert_severity"))
    hist = A.cell_recent_history(rows, 30, cell_ids).groupBy("cell_id") \
        .agg(F.count(F.lit(1)).cast("int").alias("history_samples"))
    out = (latest.select("cell_id", F.col("event_ts").alias("latest_event_ts"))
           .join(ex, "cell_id", "left").join(sc, "cell_id", "left")
           .join(al, "cell_id", "left").join(hist, "cell_id", "left"))
    return out.select("cell_id", "latest_event_ts", "possible_cause", "evidence", "score_event_ts",
                      "latest_anomaly", "alert_id", "alert_severity", "history_samples")


def _alert_job(spark: SparkSession) -> AlertJob:
    return AlertJob(scratch_dir(spark, f"alerts-{uuid.uuid4().hex[:12]}"))


def alert_stream(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, passes: int = 3,
                 every_min: int = 20) -> DataFrame:
    """Replay the alerting job's passes ending at ``as_of``; return the stored alerts.

    Each pass sees the samples and scores known by its time and applies the
    cooldown against alerts of the earlier passes, so a cell alerted in one
    pass is quiet for the next ``cooldown`` minutes.  The baselines come from
    the samples before the first pass.
    """
    rows = clean(spark, base_dir)
    cells = current_cells(spark, base_dir)
    end = A.parse_instant(as_of)
    times = [end - timedelta(minutes=every_min * k) for k in reversed(range(passes))]
    base = baselines_from(within(rows, "event_ts", end=times[0]), cells, incidents(spark, base_dir))
    job = _alert_job(spark)
    for k, at in enumerate(times):
        job.run_once(spark, scores(spark, base_dir), rows, cells, base, at, k)
    return job.alerts(spark).select(
        "alert_id", "cell_id", "site_id", "event_ts", "severity", "alert_type", "anomaly_score",
        "created_ts", "possible_cause", "ticket_number", "ticket_sys_id", "sink")
