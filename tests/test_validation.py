"""Validation: worked cases, boundary cases and a brute-force comparison."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cellwatch.operators import ingest
from cellwatch.sources.tables import read_table
from tests import brute

NOW = datetime(2026, 6, 16, 14, 17, tzinfo=timezone.utc)
VALID = {
    "timestamp": "2026-06-16T14:16:00+00:00", "site_id": "SITE_0407", "cell_id": "CELL_0407_03",
    "region": "Nordhöhe", "technology": "4G", "active_users": 63, "throughput_mbps": 37.25,
    "latency_ms": 44.5, "packet_loss_pct": 1.75, "signal_strength_dbm": -96.5,
    "cpu_usage_pct": 22.0, "memory_usage_pct": 71.5, "network_status": "UP",
}


def with_(**kw):
    d = dict(VALID)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d).encode()


CASES = [
    ("two objects", json.dumps(VALID).encode() * 2, "schema_fail", None),
    ("object and comma", json.dumps(VALID).encode() + b",{}", "schema_fail", None),
    ("text between braces", json.dumps(VALID).encode() + b" junk }", "schema_fail", None),
    ("nested extra key", with_(extra={"a": {"b": 1}}), None, None),
    ("time without seconds", with_(timestamp="2026-06-16T14:10Z"), None, None),
    ("no separators", with_(timestamp="20260616T121600Z"), None, None),
    ("no separators, no seconds", with_(timestamp="20260616T1216+0000"), None, None),
    ("decimal comma", with_(timestamp="2026-06-16T12:16:00,250"), None, None),
    ("zone without colon", with_(timestamp="2026-06-16T14:16:00.5+0200"), None, None),
    ("zone west without colon", with_(timestamp="2026-06-16T07:16:00-0500"), None, None),
    ("a date alone", with_(timestamp="2026-06-16"), "schema_fail", None),
    ("half a time", with_(timestamp="20260616T12"), "schema_fail", None),
    ("zone without minutes", with_(timestamp="2026-06-16T16:10:00+02"), None, None),
    ("integer with many zeros", with_(active_users="0" * 60 + "7"), None, None),
    ("valid", json.dumps(VALID).encode(), None, None),
    ("negative latency", with_(latency_ms=-0.25), "range_fail", "latency_ms must be >= 0"),
    ("loss over 100", with_(packet_loss_pct=100.5), "range_fail", None),
    ("no cell id", with_(cell_id=...), "missing_field", "missing fields: cell_id"),
    ("not json", b"cell is fine", "schema_fail", None),
    ("future", with_(timestamp="2026-06-16T20:17:00Z"), "range_fail", "timestamp is in the future"),
    ("array", b"[1]", "schema_fail", "payload is not an object"),
    ("json null", b"null", "schema_fail", "payload is not an object"),
    ("bad utf8", b'{"a": "\xff\xfe"}', "schema_fail", None),
    ("bare NaN", with_(latency_ms=1).replace(b"1,", b"NaN,", 1), "schema_fail", None),
    ("region null and bad latency", with_(region=None, latency_ms=-1), "missing_field", "missing fields: region"),
    ("two missing in order", with_(latency_ms=..., throughput_mbps=None), "missing_field",
     "missing fields: throughput_mbps, latency_ms"),
    ("unparseable time", with_(timestamp="around noon"), "schema_fail", None),
    ("impossible date", with_(timestamp="2026-02-30T25:61:00Z"), "schema_fail", None),
    ("empty cell id", with_(cell_id=""), "schema_fail", None),
    ("3G", with_(technology="3G"), "range_fail", None),
    ("lower-case status", with_(network_status="up"), "range_fail", None),
    ("signal as text", with_(signal_strength_dbm="abc"), "range_fail", None),
    ("loss 0 and 100", with_(packet_loss_pct=100, cpu_usage_pct=0), None, None),
    ("signal bounds", with_(signal_strength_dbm=-140), None, None),
    ("signal zero", with_(signal_strength_dbm=0), None, None),
    ("exactly 300 s ahead", with_(timestamp="2026-06-16T14:22:00Z"), None, None),
    ("301 s ahead", with_(timestamp="2026-06-16T14:22:01Z"), "range_fail", "timestamp is in the future"),
    ("exactly 25200 s old", with_(timestamp="2026-06-16T07:17:00Z"), None, None),
    ("25201 s old", with_(timestamp="2026-06-16T07:16:59Z"), "range_fail", "timestamp too old (25201s)"),
    ("naive is UTC", with_(timestamp="2026-06-16T14:16:00"), None, None),
    ("offset zone", with_(timestamp="2026-06-16T17:16:00+03:00"), None, None),
    ("unix seconds", with_(timestamp=1781619360), None, None),
    ("users as text", with_(active_users="120"), None, None),
    ("users 120.0", with_(active_users=120.0), None, None),
    ("users 120.5", with_(active_users=120.5), "schema_fail", None),
    ("users over int range", with_(active_users=2**31), "schema_fail", None),
    ("latency as text", with_(latency_ms="24.2"), None, None),
    ("latency 1d", with_(latency_ms="1d"), "schema_fail", None),
    ("site id a number", with_(site_id=5), "schema_fail", None),
    ("unknown cell", with_(cell_id="CELL_999"), "schema_fail", "unknown cell_id: CELL_999"),
    ("padded cell", with_(cell_id=" CELL_0407_03"), "schema_fail", "unknown cell_id:  CELL_0407_03"),
    ("extra keys", with_(firmware="x" * 5000), None, None),
    ("trailing text", json.dumps(VALID).encode() + b" x", "schema_fail", None),
    ("cut off", json.dumps(VALID).encode()[:40], "schema_fail", None),
]


@pytest.fixture(scope="module")
def case_verdicts(spark):
    rows = [(0, i, b"k", NOW, p) for i, (_, p, _, _) in enumerate(CASES)]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_key binary, "
                                       "kafka_ts timestamp, payload binary")
    cells = spark.createDataFrame([("CELL_0407_03",)], "cell_id string")
    out = ingest.validate_messages(msgs, cells).collect()
    return {r["kafka_offset"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(case_verdicts, i):
    _, _, cls, reason = CASES[i]
    r = case_verdicts[i]
    assert r["error_class"] == cls
    assert r["is_valid"] == (cls is None)
    if reason is not None:
        assert r["error_reason"] == reason


def test_valid_case_typed(spark):
    msgs = spark.createDataFrame([(0, 1, b"k", NOW, json.dumps(VALID).encode())],
                                 "kafka_partition int, kafka_offset long, kafka_key binary, "
                                 "kafka_ts timestamp, payload binary")
    cells = spark.createDataFrame([("CELL_0407_03",)], "cell_id string")
    r = ingest.clean_rows(ingest.validated_messages(msgs, cells)).first()
    assert r["event_ts"] == datetime(2026, 6, 16, 14, 16)
    assert (r["active_users"], r["latency_ms"], r["signal_strength_dbm"]) == (63, 44.5, -96.5)
    assert r["is_duplicate"] is False


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_brute_force(spark, which):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    d = os.path.join(root, which)
    msgs = read_table(spark, d, "metric_messages")
    cells = read_table(spark, d, "cells")
    known = {r[0] for r in cells.select("cell_id").distinct().collect()}
    got = {(r["kafka_partition"], r["kafka_offset"]): r
           for r in ingest.validate_messages(msgs, cells).collect()}
    raw = msgs.select("kafka_partition", "kafka_offset", "kafka_ts", "payload").collect()
    seen = set()
    mismatches = []
    for m in raw:
        key = (m["kafka_partition"], m["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        now = m["kafka_ts"].replace(tzinfo=timezone.utc)
        cls, reason, typed = brute.validate(bytes(m["payload"]), now, known)
        g = got[key]
        ok = g["error_class"] == cls
        if ok and reason and reason.startswith(("missing fields", "timestamp", "unknown", "payload")):
            ok = g["error_reason"] == reason
        if ok and typed is not None:
            ok = (g["cell_id"] == typed["cell_id"]
                  and g["event_ts"] == typed["event_ts"].astimezone(timezone.utc).replace(tzinfo=None))
        if not ok:
            mismatches.append((key, cls, reason, g["error_class"], g["error_reason"]))
    assert len(seen) == len(got)
    assert not mismatches, mismatches[:10]
