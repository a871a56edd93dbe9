"""What customers notice: silences, outages, detection of incidents, site episodes, daily service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..duckdb_sql import with_ctes
from ..plans.strategy import checked_broadcast
from .alerts import global_rank, ticket_number
from .analytics import parse_instant, ts
from .sequence import interval_matches, previous_values, running_count

SEVERE = ("HIGH", "CRITICAL")


def seconds_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def silent_cells(clean: DataFrame, cells: DataFrame, t0, as_of, max_gap_s: float = 120) -> DataFrame:
    """Every time a current cell sent nothing for more than ``max_gap_s`` between ``t0`` and ``as_of``.

    Both ends of the range count as times of every cell, so a cell without
    samples is silent throughout.  ``ongoing``: still silent at ``as_of``.
    """
    known = cells.select("cell_id", "site_id")
    reports = clean.where(F.col("event_ts").between(ts(t0), ts(as_of))).select(
        "cell_id", "event_ts", F.lit(False).alias("ongoing"))
    begin = known.select("cell_id", ts(t0).alias("event_ts"), F.lit(False).alias("ongoing"))
    end = (known.join(reports.where(F.col("event_ts") == ts(as_of)), "cell_id", "left_anti")
           .select("cell_id", ts(as_of).alias("event_ts"), F.lit(True).alias("ongoing")))
    times = previous_values(reports.unionByName(begin).unionByName(end), "cell_id", "event_ts", ["event_ts"])
    silences = times.withColumn("seconds", seconds_between("prev_event_ts", "event_ts")).where(
        F.col("seconds") > max_gap_s)
    return silences.join(checked_broadcast(known), "cell_id").select(
        "cell_id", "site_id", F.col("prev_event_ts").alias("silent_from"), F.col("event_ts").alias("silent_to"),
        "seconds", "ongoing")


def outage_episodes(clean: DataFrame, as_of) -> DataFrame:
    """Longest runs of DOWN samples per cell up to ``as_of``, each until the cell's next UP sample.

    The UP samples before a sample number its run; an UP sample closes the
    run before it.  An outage without one is open: ``end_ts`` is NULL and its
    minutes run to ``as_of``.
    """
    down = F.col("network_status") == "DOWN"
    rows = clean.where(F.col("event_ts") <= ts(as_of)).select("cell_id", "event_ts", down.alias("down"))
    runs = running_count(rows, "cell_id", "event_ts", ~F.col("down"), "ups").groupBy(
        "cell_id", (F.col("ups") - (~F.col("down")).cast("int")).alias("run")).agg(
        F.min(F.when(F.col("down"), F.col("event_ts"))).alias("start_ts"),
        F.max(F.when(~F.col("down"), F.col("event_ts"))).alias("end_ts"),
        F.count_if("down").alias("down_samples")).where("down_samples > 0")
    until = runs.withColumn("until", F.coalesce("end_ts", ts(as_of)))
    return until.select("cell_id", "start_ts", "end_ts",
                        (seconds_between("start_ts", "until") / 60).alias("minutes"), "down_samples")


def incident_detection(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident and model version: its scored and flagged samples and how long the alarm took."""
    # One short text per deployed model, not per row.
    versions = [r[0] for r in scores.select("model_version").distinct().collect()]
    asked = incidents.select("incident_id", "cell_id", "incident_type", "start_ts").withColumn(
        "model_version", F.explode(F.array(*map(F.lit, versions)).cast("array<string>")))
    flagged = F.col("is_anomaly")
    seen = interval_matches(scores.select("cell_id", "event_ts", "model_version", "is_anomaly", "detected_ts"),
                            incidents.select("incident_id", "cell_id", "start_ts", "end_ts"), "cell_id", "event_ts")
    seen = seen.groupBy("incident_id", "model_version").agg(
        F.count(F.lit(1)).alias("scored_samples"), F.count_if(flagged).alias("flagged_samples"),
        F.min(F.when(flagged, F.col("event_ts"))).alias("first_flag_ts"),
        F.min(F.when(flagged, F.col("detected_ts"))).alias("alarm_ts"))
    out = asked.join(seen, ["incident_id", "model_version"], "left").fillna(0, ["scored_samples", "flagged_samples"])
    return out.select("incident_id", "model_version", "cell_id", "incident_type", "start_ts", "scored_samples",
                      "flagged_samples", (F.col("flagged_samples") > 0).alias("detected"), "first_flag_ts",
                      seconds_between("start_ts", "alarm_ts").alias("alarm_delay_seconds"))


def site_episodes(severe: DataFrame, gap_min: float = 15) -> DataFrame:
    """Join the severe samples (cell_id, site_id, event_ts, severity) of a site into episodes.

    A sample more than ``gap_min`` after the site's previous one opens the
    next episode.
    """
    seen = previous_values(severe, "site_id", "event_ts", ["event_ts"])
    opens = F.coalesce(seconds_between("prev_event_ts", "event_ts") > gap_min * 60, F.lit(True))
    return (running_count(seen, "site_id", "event_ts", opens, "episode").groupBy("site_id", "episode")
            .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                 F.array_sort(F.collect_set("cell_id")).alias("cells"), F.count(F.lit(1)).alias("samples"),
                 F.min("severity").alias("severity")).drop("episode"))  # CRITICAL sorts before HIGH


def keep_numbers(episodes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``number``: the lowest of the stored ``tickets`` that began within each episode, or NULL.

    Episodes of a site do not overlap, so a ticket belongs to the last one that
    begins no later than it does.
    """
    starts = episodes.select("site_id", F.col("first_ts").alias("at"), F.col("first_ts").alias("begins"),
                             F.col("last_ts").alias("ends"), F.lit(None).cast("string").alias("number"))
    seen = tickets.select("site_id", F.col("first_ts").alias("at"), F.lit(None).cast("timestamp").alias("begins"),
                          F.lit(None).cast("timestamp").alias("ends"), "number")
    order = Window.partitionBy("site_id").orderBy("at", F.col("number").isNotNull())
    found = (starts.unionByName(seen).withColumns({c: F.last(c, ignorenulls=True).over(order) for c in ("begins", "ends")})
             .where(F.col("number").isNotNull() & (F.col("at") <= F.col("ends")))
             .groupBy("site_id", F.col("begins").alias("first_ts"))
             .agg(F.min_by("number", F.struct(F.length("number"), "number")).alias("number")))
    return episodes.join(found, ["site_id", "first_ts"], "left")


def number_episodes(episodes: DataFrame, prior: int = 0) -> DataFrame:
    """One ticket per episode, numbered gaplessly by its start from ``prior + 1``."""
    ranked = global_rank(episodes, ["first_ts", "site_id"])
    return ranked.withColumn("number", ticket_number(F.col("_seq") + F.lit(prior))).drop("_seq")


def daily_service_report(clean: DataFrame, cells: DataFrame, sites: DataFrame, incidents: DataFrame,
                         day: str) -> DataFrame:
    """One row per site: who reported on ``day`` (UTC), availability, outages, silence and incidents.

    Samples count for the current site of their cell.  Before the day only
    the last sample of each cell matters: it tells whether an outage of the
    day had begun earlier.
    """
    start = parse_instant(f"{day}T00:00:00Z")
    end = start + timedelta(days=1)

    def on_day(column: str) -> Column:
        return (F.col(column) >= ts(start)) & (F.col(column) < ts(end))

    rows = clean.select("cell_id", "event_ts", "network_status")
    around = rows.where(F.col("event_ts").between(ts(start), ts(end)))
    carried = (rows.where(F.col("event_ts") < ts(start)).groupBy("cell_id")
               .agg(F.max_by(F.struct("event_ts", "network_status"), "event_ts").alias("last"))
               .select("cell_id", "last.*"))
    outages = outage_episodes(around.unionByName(carried), end).where(on_day("start_ts"))
    parts = [
        around.where(on_day("event_ts")).groupBy("cell_id").agg(
            F.count(F.lit(1)).alias("samples"), F.count_if(F.col("network_status") == "UP").alias("up")),
        outages.groupBy("cell_id").agg(F.count(F.lit(1)).alias("outages"), F.sum("minutes").alias("outage_minutes")),
        silent_cells(around, cells, start, end).groupBy("cell_id").agg((F.sum("seconds") / 60).alias("silent_minutes")),
        incidents.where(on_day("start_ts")).groupBy("cell_id").agg(F.count(F.lit(1)).alias("incidents")),
    ]
    per_cell = cells.select("cell_id", "site_id")
    for part in parts:
        per_cell = per_cell.join(part, "cell_id", "left")
    sums = ("samples", "up", "outages", "outage_minutes", "silent_minutes", "incidents")
    per_site = per_cell.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("cells"), F.count("samples").alias("reporting_cells"), *[F.sum(c).alias(c) for c in sums])
    out = sites.select("site_id", "region").join(per_site, "site_id", "full").fillna(
        0, ["cells", "reporting_cells", *sums])
    return out.select("site_id", F.lit(day).cast("date").alias("day"), "region", "cells", "reporting_cells", "samples",
                      F.try_divide(100.0 * F.col("up"), F.col("samples")).alias("availability_pct"),
                      "outages", "outage_minutes", "silent_minutes", "incidents")


# ---- SQL restatements (DuckDB), used by the tests ----------------------------
SILENT_CELLS_SQL = with_ctes("""
, times AS (
    SELECT cell_id, event_ts, false AS ongoing FROM clean
    WHERE event_ts BETWEEN TIMESTAMP '2026-03-02' AND TIMESTAMP '2026-03-03'
    UNION ALL SELECT cell_id, TIMESTAMP '2026-03-02', false FROM cur_cells
    UNION ALL SELECT cell_id, TIMESTAMP '2026-03-03', true FROM cur_cells
    WHERE cell_id NOT IN (SELECT cell_id FROM clean WHERE event_ts = TIMESTAMP '2026-03-03')),
gaps AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY cell_id ORDER BY event_ts) AS silent_from FROM times)
SELECT cell_id, site_id, silent_from, event_ts AS silent_to,
       (epoch_us(event_ts) - epoch_us(silent_from)) / 1e6 AS seconds, ongoing
FROM gaps JOIN cur_cells USING (cell_id) WHERE event_ts - silent_from > INTERVAL 120 SECONDS
""", "clean", "cur_cells")
OUTAGE_EPISODES_SQL = with_ctes("""
, seen AS (
    SELECT cell_id, event_ts, network_status, min(CASE WHEN network_status = 'UP' THEN event_ts END) OVER (
        PARTITION BY cell_id ORDER BY event_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_ts
    FROM clean WHERE event_ts <= TIMESTAMP '2026-03-03')
SELECT cell_id, min(event_ts) AS start_ts, end_ts,
       (epoch_us(coalesce(end_ts, TIMESTAMP '2026-03-03')) - epoch_us(min(event_ts))) / 6e7 AS minutes,
       count(*) AS down_samples
FROM seen WHERE network_status = 'DOWN' GROUP BY cell_id, end_ts
""", "clean")
INCIDENT_DETECTION_SQL = with_ctes("""
SELECT incident_id, v.model_version, i.cell_id, incident_type, start_ts,
       count(s.event_ts) AS scored_samples, count(s.event_ts) FILTER (is_anomaly) AS flagged_samples,
       count(s.event_ts) FILTER (is_anomaly) > 0 AS detected, min(event_ts) FILTER (is_anomaly) AS first_flag_ts,
       (epoch_us(min(detected_ts) FILTER (is_anomaly)) - epoch_us(start_ts)) / 1e6 AS alarm_delay_seconds
FROM incidents i JOIN (SELECT DISTINCT model_version FROM scores) v ON true
LEFT JOIN scores s ON s.model_version = v.model_version AND s.cell_id = i.cell_id AND s.event_ts >= start_ts
                      AND (end_ts IS NULL OR s.event_ts <= end_ts)
GROUP BY incident_id, v.model_version, i.cell_id, incident_type, start_ts
""", "scores", "incidents")
SITE_TICKETS_SQL = with_ctes("""
, severe AS (
    SELECT c.site_id, c.cell_id, c.event_ts,
           CASE WHEN network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct >= 50
                THEN 'CRITICAL' ELSE 'HIGH' END AS severity
    FROM clean c SEMI JOIN (SELECT * FROM scores WHERE is_anomaly) USING (cell_id, event_ts)
    WHERE network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct >= 50
          OR (packet_loss_pct >= 10 AND latency_ms >= 150)),
opened AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY site_id ORDER BY event_ts, cell_id)
                       > INTERVAL 15 MINUTES, true) AS opens FROM severe),
episodes AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY event_ts, cell_id) AS episode FROM opened)
SELECT site_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, list_sort(list(DISTINCT cell_id)) AS cells,
       count(*) AS samples, min(severity) AS severity,
       'INC' || lpad(CAST(row_number() OVER (ORDER BY min(event_ts), site_id) AS VARCHAR), 7, '0') AS number
FROM episodes GROUP BY site_id, episode
""", "clean", "scores")
