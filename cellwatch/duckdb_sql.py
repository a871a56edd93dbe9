"""DuckDB restatements of the queries: shared CTEs over the raw tables.

SQL restatements express a query in plain SQL over the raw tables
(``sites``, ``cells``, ``metric_messages``, ``incident_log``,
``model_scores``) so tests can compare each Spark plan with an independent
formulation.  Timestamps are naive UTC in every CTE.
"""

from __future__ import annotations

import pkgutil


def read_sql(relative: str) -> str:
    """A statement shipped with the package, without its comment lines.

    Read as package data, so it also works when the package is imported
    from a zip on the executors.
    """
    text = pkgutil.get_data("cellwatch", relative).decode("utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines)


CTES = {
    "accepted": lambda: read_sql("operators/accepted_messages.sql"),
    # The lowest (kafka_partition, kafka_offset) wins per (cell_id, event_ts).
    "clean": lambda: f"""
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY cell_id, event_ts
                                         ORDER BY kafka_partition, kafka_offset) AS rn
            FROM ({read_sql("operators/accepted_messages.sql")}))
        WHERE rn = 1""",
    "cur_cells": lambda: """
        SELECT cell_id, site_id, technology, band, max_capacity_users, is_repeat_offender,
               timezone('UTC', seeded_ts) AS seeded_ts
        FROM cells QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY seeded_ts DESC) = 1""",
    "cur_sites": lambda: """
        SELECT site_id, region, latitude, longitude, site_type, timezone('UTC', seeded_ts) AS seeded_ts
        FROM sites QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY seeded_ts DESC) = 1""",
    "incidents": lambda: """
        SELECT s.incident_id, s.cell_id, s.incident_type, s.start_ts, e.end_ts, s.severity, s.created_ts
        FROM (SELECT incident_id, cell_id, incident_type, severity,
                     timezone('UTC', phase_ts) AS start_ts, timezone('UTC', logged_ts) AS created_ts
              FROM incident_log WHERE phase = 'started'
              QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY logged_ts, phase_ts) = 1) s
        LEFT JOIN (SELECT incident_id, timezone('UTC', phase_ts) AS end_ts
                   FROM incident_log WHERE phase = 'ended'
                   QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY logged_ts DESC, phase_ts DESC) = 1) e
        USING (incident_id)""",
    # One alert per flagged (cell, event time) with a clean sample of a current
    # cell; needs the clean, scores, cur_cells and incidents CTEs before it.
    "alerts": lambda: """
        SELECT 'ALT-' || upper(md5(f.cell_id || '|' || strftime(f.event_ts, '%Y-%m-%dT%H:%M:%S.%f')))
                   AS alert_id,
               f.cell_id, f.event_ts, c.site_id, f.anomaly_score,
               CASE WHEN c.network_status = 'DOWN' OR c.throughput_mbps < 1 OR c.packet_loss_pct >= 50 THEN 'CRITICAL'
                    WHEN c.packet_loss_pct >= 10 AND c.latency_ms >= 150 THEN 'HIGH'
                    WHEN c.packet_loss_pct >= 3 OR c.latency_ms >= 80 THEN 'MEDIUM'
                    ELSE 'LOW' END AS severity,
               CASE WHEN c.network_status = 'DOWN' OR c.throughput_mbps < 1 OR c.packet_loss_pct >= 50 THEN 'OUTAGE'
                    WHEN c.cpu_usage_pct >= 80 AND c.memory_usage_pct >= 70 THEN 'HARDWARE'
                    WHEN coalesce(nullif(c.signal_strength_dbm, 0), -80) <= -100 AND c.packet_loss_pct >= 3
                        THEN 'INTERFERENCE'
                    WHEN c.active_users / greatest(coalesce(nullif(k.max_capacity_users, 0), 1), 1) >= 0.75
                         AND c.throughput_mbps < 0.75 * coalesce(nullif(b.base, 0), greatest(c.throughput_mbps, 1))
                         AND c.latency_ms >= 50 THEN 'CONGESTION'
                    ELSE 'MULTIVARIATE_ANOMALY' END AS possible_cause
        FROM (SELECT cell_id, event_ts, min(anomaly_score) AS anomaly_score FROM scores
              WHERE is_anomaly GROUP BY ALL) f
        JOIN clean c USING (cell_id, event_ts)
        JOIN cur_cells k USING (cell_id)
        LEFT JOIN (SELECT n.cell_id, avg(n.throughput_mbps) AS base
                   FROM clean n JOIN cur_cells USING (cell_id)
                   WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.cell_id = n.cell_id
                                     AND i.start_ts <= n.event_ts AND (i.end_ts IS NULL OR n.event_ts <= i.end_ts))
                   GROUP BY n.cell_id) b USING (cell_id)""",
    "scores": lambda: """
        SELECT cell_id, timezone('UTC', event_ts) AS event_ts, model_version, anomaly_score, is_anomaly,
               timezone('UTC', detected_ts) AS detected_ts
        FROM model_scores""",
}


def with_ctes(body: str, *names: str) -> str:
    """Prefix ``body`` with the named CTEs (in the given order)."""
    parts = [f"{n} AS (\n{CTES[n]()}\n)" for n in names]
    return "WITH " + ",\n".join(parts) + "\n" + body
