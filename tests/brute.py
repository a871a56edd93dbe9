"""Brute-force, row-at-a-time versions of the rules, used only to check the Spark operators."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

FIELDS = ("timestamp", "site_id", "cell_id", "region", "technology", "active_users",
          "throughput_mbps", "latency_ms", "packet_loss_pct", "signal_strength_dbm",
          "cpu_usage_pct", "memory_usage_pct", "network_status")
MEASURES = FIELDS[6:12]
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
NUM_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise _Dup(k)
        d[k] = v
    return d


def _reject_constant(name):
    raise ValueError(name)


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ts(v):
    if isinstance(v, str):
        # A date with a time of at least hours and minutes; seconds, fraction and zone may follow.
        date, _, time = v.upper().replace(" ", "T").partition("T")
        if "W" in date or sum(c.isdigit() for c in time.split("+")[0].split("-")[0]) < 4:
            return None
        try:
            d = datetime.fromisoformat(f"{date}T{time}")
        except ValueError:
            return None
        return d if d.tzinfo else d.replace(tzinfo=timezone.utc)
    if _number(v) and math.isfinite(v) and abs(v) < 2.5e11:
        micros = round(v * 1_000_000) if isinstance(v, float) else v * 1_000_000
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
    return None


def _users(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v) or v != math.floor(v):
            return None
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v) and len(v) <= 20:
        n = int(v)
    else:
        return None
    return n if -(2**31) <= n <= 2**31 - 1 else None


def _measure(v):
    if _number(v):
        x = float(v)
    elif isinstance(v, str) and NUM_TEXT.match(v):
        x = float(v.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def validate(payload: bytes, now: datetime, known: set[str]):
    """(error_class, error_reason, typed dict or None) for one message."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "schema_fail", "invalid json", None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except (ValueError, _Dup):
        return "schema_fail", "invalid json", None
    if not isinstance(obj, dict):
        return "schema_fail", "payload is not an object", None
    missing = [f for f in FIELDS if obj.get(f) is None]
    if missing:
        return "missing_field", "missing fields: " + ", ".join(missing), None
    typed = {"event_ts": _ts(obj["timestamp"]), "active_users": _users(obj["active_users"])}
    for f in ("site_id", "cell_id", "region", "technology", "network_status"):
        v = obj[f]
        typed[f] = v if isinstance(v, str) else None
    for f in MEASURES:
        typed[f] = _measure(obj[f])
    bad = [f for f in FIELDS
           if typed["event_ts" if f == "timestamp" else f] is None
           or (f in ("site_id", "cell_id", "region") and typed[f] == "")]
    if bad:
        return ("range_fail" if "signal_strength_dbm" in bad else "schema_fail"), "type", None
    t = typed
    if (t["technology"] not in ("4G", "5G") or t["active_users"] < 0 or t["throughput_mbps"] < 0
            or t["latency_ms"] < 0 or not 0 <= t["packet_loss_pct"] <= 100
            or not -140 <= t["signal_strength_dbm"] <= 0 or not 0 <= t["cpu_usage_pct"] <= 100
            or not 0 <= t["memory_usage_pct"] <= 100 or t["network_status"] not in ("UP", "DOWN")):
        return "range_fail", "range", None
    age = (now - t["event_ts"]).total_seconds()
    if t["event_ts"] > now + timedelta(seconds=300):
        return "range_fail", "timestamp is in the future", None
    if age > 25200:
        return "range_fail", f"timestamp too old ({age:.0f}s)", None
    if t["cell_id"] not in known:
        return "schema_fail", f"unknown cell_id: {t['cell_id']}", None
    return None, None, t
