"""Alerts, cooldowns and tickets built from flagged scores.

An alert exists per flagged (cell, event time) that has a clean sample: the
sample's metrics, its severity, its explanation and a stable id derived from
the key, so replays produce the same alert.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..plans.strategy import checked_broadcast
from ..duckdb_sql import with_ctes
from ..session import checkpoint_dir
from .analytics import parse_instant, ts
from .sequence import previous_values, running_count

SAMPLE_METRICS = ("cell_id", "site_id", "region", "technology", "active_users", "throughput_mbps",
                  "latency_ms", "packet_loss_pct", "signal_strength_dbm", "cpu_usage_pct",
                  "memory_usage_pct", "network_status", "max_capacity_users")
# Ticket constants of this deployment.
TICKET_CATEGORY, TICKET_SUBCATEGORY, TICKET_CALLER = "Network", "Radio cell", "cellwatch"
TICKET_SINK = "table"
LOOKBACK_MIN, COOLDOWN_MIN = 45, 15


def alert_id(cell: Column, event_ts: Column) -> Column:
    """``ALT-`` plus the upper-case hex digits of md5(cell | event time)."""
    key = F.concat_ws("|", cell, F.date_format(event_ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return F.concat(F.lit("ALT-"), F.upper(F.md5(key)))


def flagged_samples(scores: DataFrame, clean: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per flagged (cell, event time) with a clean sample and a current cell.

    Scores are reduced to one row per key (lowest flagged score) before the
    join, so two flagged versions never duplicate a sample.
    """
    flagged = (scores.filter("is_anomaly").groupBy("cell_id", "event_ts")
               .agg(F.min("anomaly_score").alias("anomaly_score")))
    joined = flagged.join(clean.drop("is_duplicate", "processed_ts"), ["cell_id", "event_ts"], "inner")
    cap = checked_broadcast(cells.select("cell_id", "max_capacity_users"))
    return joined.join(cap, "cell_id", "inner")


def build_alerts(scores: DataFrame, clean: DataFrame, cells: DataFrame,
                 baselines: DataFrame | None = None, created_ts: Column | None = None) -> DataFrame:
    """Alerts for all flagged samples: severity, cause, evidence, action and metrics.

    ``baselines`` (per-cell ``mean_throughput_mbps``) feeds the congestion
    rule; without it congestion cannot be concluded.
    """
    df = flagged_samples(scores, clean, cells)
    base_col = None
    if baselines is not None:
        b = checked_broadcast(baselines.select("cell_id", F.col("mean_throughput_mbps").alias("_base_thr")))
        df = df.join(b, "cell_id", "left")
        base_col = F.col("_base_thr")
    ex = rules.explanation(base_col)
    sev = rules.severity(F.lit(True))
    return df.select(
        alert_id(F.col("cell_id"), F.col("event_ts")).alias("alert_id"),
        "event_ts", "site_id", "cell_id",
        sev.alias("severity"),
        ex["possible_cause"].alias("alert_type"),
        F.struct(*SAMPLE_METRICS).alias("metrics"),
        "anomaly_score",
        (created_ts if created_ts is not None else F.current_timestamp()).alias("created_ts"),
        ex["possible_cause"].alias("possible_cause"),
        ex["evidence"].alias("evidence"),
        ex["recommended_action"].alias("recommended_action"),
        ex["source"].alias("source"),
    )


def alert_candidates(flagged: DataFrame, as_of, prior_alerts: DataFrame | None = None,
                     lookback_min: int = LOOKBACK_MIN, cooldown_min: int = COOLDOWN_MIN,
                     limit: int | None = 40) -> DataFrame:
    """Flagged samples of the lookback window not yet alerted, newest first.

    Cooldown: cells with an alert created after ``as_of - cooldown`` are
    left out for this pass.  ``limit=None`` keeps every candidate.
    """
    at = parse_instant(as_of)
    c = flagged.filter(F.col("event_ts") > ts(at - timedelta(minutes=lookback_min)))
    if prior_alerts is not None:
        c = c.join(prior_alerts.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "left_anti")
        c = alert_cooldown(c, prior_alerts, at, cooldown_min)
    c = c.orderBy(F.desc("event_ts"), "cell_id")
    if limit is not None:
        c = c.limit(limit)
    return c.select("cell_id", "event_ts", "anomaly_score", "network_status", "throughput_mbps",
                    "latency_ms", "packet_loss_pct", "max_capacity_users")


def alert_cooldown(candidates: DataFrame, alerts: DataFrame, as_of, cooldown_min: int = COOLDOWN_MIN) -> DataFrame:
    """Drop candidates of cells with an alert created after ``as_of - cooldown``."""
    since = ts(parse_instant(as_of) - timedelta(minutes=cooldown_min))
    hot = alerts.filter(F.col("created_ts") > since).select("cell_id").distinct()
    return candidates.join(hot, "cell_id", "left_anti")


def escalate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select("alert_id", "cell_id", "event_ts", "severity",
                         rules.opens_ticket(F.col("severity")).alias("opens_ticket"))


def ticket_payload(alerts: DataFrame) -> DataFrame:
    """Ticket body for alerts that open a ticket (HIGH and CRITICAL)."""
    a = alerts.filter(rules.opens_ticket(F.col("severity")))
    bullets = F.array_join(F.transform("evidence", lambda e: F.concat(F.lit("- "), e)), "\n")
    desc = F.concat(
        F.lit("Cell: "), F.col("cell_id"), F.lit("\nSite: "), F.coalesce("site_id", F.lit("None")),
        F.lit("\nSeverity: "), F.col("severity"), F.lit("\nCause: "), F.col("possible_cause"),
        F.lit("\nAnomaly score: "), F.col("anomaly_score").cast("string"),
        F.lit("\n\nEvidence:\n"), bullets,
        F.lit("\n\nRecommended action:\n"), F.col("recommended_action"))
    level = F.when(F.col("severity") == "CRITICAL", "1").otherwise("2")
    return a.select(
        "alert_id", "event_ts", "cell_id",
        F.concat(F.col("possible_cause"), F.lit(" on "), F.col("cell_id")).alias("short_description"),
        desc.alias("description"), level.alias("urgency"), level.alias("impact"),
        F.lit(TICKET_CATEGORY).alias("category"), F.lit(TICKET_SUBCATEGORY).alias("subcategory"),
        F.lit(TICKET_CALLER).alias("caller_id"))


def ticket_number(n: Column) -> Column:
    """``INC`` and the number zero-padded to 7 digits, wider when needed."""
    return F.concat(F.lit("INC"), F.format_string("%07d", n))


def number_tickets(payloads: DataFrame, prior: int = 0) -> DataFrame:
    """Gapless ticket numbers from ``prior + 1`` in (event_ts, cell_id) order.

    Numbers are assigned with a range-partitioned sort: each partition's
    rank plus the counts of all earlier partitions, so no step gathers the
    tickets into one task.  ``sys_id`` is a hash of the alert id.
    """
    ordered = global_rank(payloads, ["event_ts", "cell_id", "alert_id"])
    body = F.struct("short_description", "description", "urgency", "impact", "category",
                    "subcategory", "caller_id")
    return ordered.select(
        F.sha2(F.concat(F.lit("ticket|"), F.col("alert_id")), 256).substr(1, 32).alias("sys_id"),
        ticket_number(F.col("_seq") + F.lit(prior)).alias("number"),
        "alert_id", "short_description", body.alias("payload"),
        F.lit(TICKET_SINK).alias("sink"), F.current_timestamp().alias("created_ts"))


def global_rank(df: DataFrame, order: list[str], name: str = "_seq") -> DataFrame:
    """1-based position of each row in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on ``order``; a row's position is
    its index inside its partition plus the row counts of all earlier
    partitions (a table of one row per partition).
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_pid = ranged.withColumn("_pid", F.spark_partition_id()) \
                     .withColumn("_mid", F.monotonically_increasing_id())
    # Partition ids and row ids must come from one computation: materialise
    # them, so a recomputation after a lost executor cannot shift a boundary.
    checkpoint_dir(df.sparkSession)
    with_pid = with_pid.checkpoint(eager=True)
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return (with_pid.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + (F.col("_mid") - F.col("_m0")) + 1)
            .drop("_pid", "_mid", "_m0", "_start"))


def link_tickets(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    t = tickets.select("alert_id", F.col("number").alias("ticket_number"),
                       F.col("sys_id").alias("ticket_sys_id"), "sink")
    return alerts.select("alert_id", "cell_id", "event_ts").join(t, "alert_id", "left") \
                 .select("alert_id", "cell_id", "event_ts", "ticket_number", "ticket_sys_id", "sink")


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    return (alerts.orderBy(F.desc("event_ts"), "cell_id").limit(min(limit, 200))
            .select("alert_id", "cell_id", "site_id", "event_ts", "severity", "alert_type", "anomaly_score"))


def recent_tickets(tickets: DataFrame, limit: int = 50) -> DataFrame:
    """Newest tickets: the greatest numbers first (numbers sort by length, then text)."""
    return (tickets.orderBy(F.desc(F.length("number")), F.desc("number")).limit(min(limit, 200))
            .select("number", "alert_id", "short_description"))


def cell_latest_alert(alerts: DataFrame, cell_ids=None) -> DataFrame:
    a = alerts if cell_ids is None else alerts.filter(F.col("cell_id").isin(list(cell_ids)))
    fields = ("alert_id", "event_ts", "severity", "possible_cause", "anomaly_score")
    return (a.groupBy("cell_id").agg(F.max_by(F.struct(*fields), F.col("event_ts")).alias("_r"))
            .select("cell_id", "_r.*"))


def _suppress_group(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    pdf = pdf.sort_values("_t")
    keep, last = [], None
    for t in pdf["_t"].to_numpy():
        ok = last is None or t - last >= gap_us
        keep.append(ok)
        if ok:
            last = t
    return pdf.loc[keep, ["cell_id", "event_ts", "severity"]]


def event_time_alert_suppression(pairs: DataFrame, quiet_min: int = 15) -> DataFrame:
    """Per cell, keep an alert only if it is at least ``quiet_min`` after the last kept one.

    The fold is sequential, but only within an episode: a pair that comes
    ``quiet_min`` or more after the previous pair of its cell is always
    kept and starts a new episode.  Episodes are found with a bucketed lag
    (no per-cell window over all history) and folded independently with
    ``applyInPandas``, so a cell's history is split at every quiet gap.
    """
    gap_us = quiet_min * 60 * 1_000_000
    p = pairs.select("cell_id", "event_ts", "severity").withColumn("_t", F.unix_micros("event_ts"))
    p = previous_values(p, "cell_id", "event_ts", ["_t"], prefix="_prev")
    starts = F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= gap_us)
    marked = running_count(p, "cell_id", "event_ts", starts, "_episode")
    schema = "cell_id string, event_ts timestamp, severity string"
    return marked.groupBy("cell_id", "_episode").applyInPandas(
        lambda pdf: _suppress_group(pdf, gap_us), schema)


# ---- SQL restatements (DuckDB), used by the tests ----------------------------
_ALERT_CTES = ("clean", "scores", "cur_cells", "incidents", "alerts")
ESCALATE_ALERTS_SQL = with_ctes("""
SELECT alert_id, cell_id, event_ts, severity, severity IN ('HIGH', 'CRITICAL') AS opens_ticket
FROM alerts""", *_ALERT_CTES)
RECENT_ALERTS_SQL = with_ctes("""
SELECT alert_id, cell_id, site_id, event_ts, severity, possible_cause AS alert_type, anomaly_score
FROM alerts ORDER BY event_ts DESC, cell_id LIMIT 50""", *_ALERT_CTES)
CELL_LATEST_ALERT_SQL = with_ctes("""
SELECT cell_id, alert_id, event_ts, severity, possible_cause, anomaly_score FROM alerts
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC) = 1""", *_ALERT_CTES)
