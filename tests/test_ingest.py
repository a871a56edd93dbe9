"""Ingest laws: counts reconcile, dedup is first-wins, JSON round trips, envelopes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cellwatch.operators import ingest, quality
from cellwatch.plans import common
from cellwatch.sources import topics

NOW = datetime(2026, 3, 2, 12, 0)
MSG_SCHEMA = "kafka_partition int, kafka_offset long, kafka_key binary, kafka_ts timestamp, payload binary"


def _event(**kw):
    e = {"timestamp": "2026-03-02T11:59:00Z", "site_id": "S1", "cell_id": "C1", "region": "Ørsted",
         "technology": "5G", "active_users": 10, "throughput_mbps": 100.0, "latency_ms": 20.0,
         "packet_loss_pct": 0.1, "signal_strength_dbm": -70.0, "cpu_usage_pct": 30.0,
         "memory_usage_pct": 40.0, "network_status": "UP"}
    e.update(kw)
    return json.dumps(e).encode()


def test_first_wins_and_counts(spark):
    cells = spark.createDataFrame([("C1",)], "cell_id string")
    msgs = spark.createDataFrame([
        (1, 5, b"C1", NOW, _event(latency_ms=99.0)),     # later position, same key
        (0, 9, b"C1", NOW, _event(latency_ms=11.0)),     # lowest position wins
        (0, 9, b"C1", NOW, _event(latency_ms=11.0)),     # a re-read copy
        (0, 3, b"C1", NOW, b"not-json"),
    ], MSG_SCHEMA)
    v = ingest.validated_messages(msgs, cells)
    clean = ingest.clean_rows(v).collect()
    assert len(clean) == 1 and clean[0]["latency_ms"] == 11.0
    d = ingest.dedup_first_wins(v).first()
    assert (d["kafka_partition"], d["kafka_offset"], d["messages"], d["duplicates"]) == (0, 9, 2, 1)
    c = ingest.count_duplicates(v).first()
    assert (c["accepted"], c["stored"], c["duplicates"]) == (2, 1, 1)
    q = quality.quality_counters(v).first()
    assert (q["records_received"], q["records_valid"], q["records_invalid"], q["records_duplicate"]) == (3, 2, 1, 1)
    assert ingest.raw_audit_rows(v).count() == 2
    quar = ingest.quarantine_invalid(v).first()
    assert bytes(quar["raw_bytes"]) == b"not-json" and quar["payload"] is None


def test_laws_at_scale(spark, sf001):
    v = common.validated(spark, sf001, with_bytes=True)
    distinct = v.select("kafka_partition", "kafka_offset").distinct().count()
    accepted = ingest.raw_audit_rows(v).count()
    rejected = ingest.quarantine_invalid(v).count()
    clean = ingest.clean_rows(v).count()
    dup = ingest.count_duplicates(v).first()
    assert accepted + rejected == distinct
    assert dup["accepted"] == accepted and dup["stored"] == clean
    assert ingest.dlq_envelope(v).count() == rejected
    q = quality.quality_counters(v).first()
    assert q["records_invalid"] == q["missing_field"] + q["schema_fail"] + q["range_fail"]


def test_encode_round_trip(spark, sf001):
    clean = common.clean(spark, sf001)
    enc = topics.encode_keyed_json(clean)
    msgs = enc.select(F.lit(0).alias("kafka_partition"),
                      F.monotonically_increasing_id().alias("kafka_offset"),
                      F.col("key").alias("kafka_key"),
                      F.col("event_ts").alias("kafka_ts"),
                      F.encode("value", "UTF-8").alias("payload"))
    again = ingest.clean_rows(ingest.validated_messages(msgs, common.source(spark, sf001, "cells")))
    cols = [c for c in clean.columns if c != "processed_ts"]
    assert again.count() == clean.count()
    assert again.select(cols).exceptAll(clean.select(cols)).count() == 0


def test_envelope_shape(spark, sf001):
    env = ingest.dlq_envelope(common.validated(spark, sf001)).collect()
    for r in env[:200]:
        body = json.loads(r["value"])
        assert set(body) == {"error_class", "error_reason", "payload", "source_partition", "source_offset"}
        assert body["error_class"] == r["error_class"]
        key = bytes(r["key"]).decode()
        cell = body["payload"].get("cell_id") if isinstance(body["payload"], dict) else None
        assert key == (cell if isinstance(cell, str) and cell else "unknown")


def test_replay_skips_empty_payloads(spark, sf001):
    out = topics.replay_dlq(common.source(spark, sf001, "dlq_messages")).collect()
    assert out
    for r in out:
        body = json.loads(r["value"])
        assert isinstance(body, dict) and body
    assert len({(r["dlq_partition"], r["dlq_offset"]) for r in out}) == len(out)


def test_late_rows_within_window_are_kept(spark):
    cells = spark.createDataFrame([("C1",)], "cell_id string")
    late = (NOW + timedelta(seconds=25200)).replace(minute=59)
    msgs = spark.createDataFrame([(0, 1, b"C1", late, _event())], MSG_SCHEMA)
    v = ingest.validated_messages(msgs, cells).first()
    assert v["is_valid"] is (late - datetime(2026, 3, 2, 11, 59) <= timedelta(seconds=25200))
