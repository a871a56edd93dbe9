"""Declared schemas of the source feeds and the stored tables.

Nothing is inferred: every read passes one of these, so a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS, BIN, DT = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
    T.BooleanType(), T.TimestampType(), T.BinaryType(), T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 fields of a metric message, in their declared order.  The order is
# part of the message format: "missing fields: a, b" lists them in this order.
WIRE_FIELDS = (
    "timestamp", "site_id", "cell_id", "region", "technology", "active_users",
    "throughput_mbps", "latency_ms", "packet_loss_pct", "signal_strength_dbm",
    "cpu_usage_pct", "memory_usage_pct", "network_status",
)
TEXT_FIELDS = ("site_id", "cell_id", "region", "technology", "network_status")
MEASURE_FIELDS = (
    "throughput_mbps", "latency_ms", "packet_loss_pct", "signal_strength_dbm",
    "cpu_usage_pct", "memory_usage_pct",
)
# The seven KPIs the detector standardises per cell.
KPI_FIELDS = (
    "latency_ms", "packet_loss_pct", "throughput_mbps", "active_users",
    "signal_strength_dbm", "cpu_usage_pct", "memory_usage_pct",
)

# ---- source feeds -------------------------------------------------------
SITES_FEED = _struct(("site_id", S), ("region", S), ("latitude", D), ("longitude", D),
                     ("site_type", S), ("seeded_ts", TS))
CELLS_FEED = _struct(("cell_id", S), ("site_id", S), ("technology", S), ("band", S),
                     ("max_capacity_users", I), ("is_repeat_offender", B), ("seeded_ts", TS))
METRIC_MESSAGES = _struct(("kafka_partition", I), ("kafka_offset", L), ("kafka_key", BIN),
                          ("kafka_ts", TS), ("payload", BIN))
INCIDENT_LOG = _struct(("incident_id", S), ("phase", S), ("cell_id", S), ("incident_type", S),
                       ("severity", S), ("phase_ts", TS), ("logged_ts", TS))
MODEL_SCORES = _struct(("cell_id", S), ("event_ts", TS), ("model_version", S),
                       ("anomaly_score", D), ("is_anomaly", B), ("detected_ts", TS))
DLQ_MESSAGES = _struct(("kafka_partition", I), ("kafka_offset", L), ("kafka_key", BIN),
                       ("kafka_ts", TS), ("envelope", BIN))

SOURCES = {
    "sites": SITES_FEED,
    "cells": CELLS_FEED,
    "metric_messages": METRIC_MESSAGES,
    "incident_log": INCIDENT_LOG,
    "model_scores": MODEL_SCORES,
    "dlq_messages": DLQ_MESSAGES,
}

# ---- stored tables -------------------------------------------------------
CLEAN = _struct(
    ("cell_id", S), ("event_ts", TS), ("site_id", S), ("region", S), ("technology", S),
    ("active_users", I), ("throughput_mbps", D), ("latency_ms", D), ("packet_loss_pct", D),
    ("signal_strength_dbm", D), ("cpu_usage_pct", D), ("memory_usage_pct", D),
    ("network_status", S), ("is_duplicate", B), ("processed_ts", TS),
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN.fields)

RAW_AUDIT = _struct(("id", L), ("ingest_ts", TS), ("kafka_partition", I), ("kafka_offset", L),
                    ("payload", S))
QUARANTINE = _struct(("kafka_partition", I), ("kafka_offset", L), ("ingest_ts", TS),
                     ("error_class", S), ("error_reason", S), ("payload", S), ("raw_bytes", BIN))
HOURLY = _struct(
    ("cell_id", S), ("hour_ts", TS), ("site_id", S), ("region", S), ("technology", S),
    ("avg_latency_ms", D), ("p95_latency_ms", D), ("avg_throughput_mbps", D),
    ("avg_packet_loss_pct", D), ("max_active_users", I), ("avg_cpu_usage_pct", D),
    ("sample_count", I), ("anomaly_count", I),
)
DAILY = _struct(
    ("site_id", S), ("day_ts", DT), ("region", S), ("avg_latency_ms", D),
    ("avg_throughput_mbps", D), ("avg_packet_loss_pct", D), ("max_active_users", I),
    ("outage_minutes", D), ("anomaly_count", I),
)
INCIDENTS = _struct(("incident_id", S), ("cell_id", S), ("incident_type", S), ("start_ts", TS),
                    ("end_ts", TS), ("severity", S), ("created_ts", TS))
QUALITY = _struct(
    ("snapshot_ts", TS), ("records_received", L), ("records_valid", L), ("records_invalid", L),
    ("records_duplicate", L), ("missing_field", L), ("schema_fail", L), ("range_fail", L),
    ("db_error", L), ("consumer_lag", L), ("freshness_seconds", D), ("records_per_sec", D),
    ("processing_latency_ms", D),
)
SCORES = MODEL_SCORES

TABLES = {
    "clean": CLEAN,
    "raw_audit": RAW_AUDIT,
    "quarantine": QUARANTINE,
    "hourly": HOURLY,
    "daily": DAILY,
    "incidents": INCIDENTS,
    "quality": QUALITY,
    "scores": SCORES,
}
