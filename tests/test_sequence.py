"""Bucketed previous-value and interval operators against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cellwatch.operators.sequence import interval_matches, outside_intervals, previous_values

T0 = datetime(2026, 3, 2)


def _facts(seed=7, n=400):
    rnd = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n):
        cell = rnd.choice(["a", "b", "c"])
        # Gaps of minutes to days, so previous rows lie in far earlier buckets.
        t = T0 + timedelta(seconds=rnd.choice([rnd.randint(0, 7200), rnd.randint(0, 400000)]))
        if (cell, t) in seen:
            continue
        seen.add((cell, t))
        rows.append((cell, t, rnd.random()))
    return rows


def test_previous_values_match_brute_force(spark):
    rows = _facts()
    df = spark.createDataFrame(rows, "cell_id string, event_ts timestamp, x double")
    got = {(r["cell_id"], r["event_ts"]): r["prev_x"]
           for r in previous_values(df, "cell_id", "event_ts", ["x"], bucket_s=600).collect()}
    want = {}
    for cell in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == cell), key=lambda r: r[1])
        for i, r in enumerate(seq):
            want[(cell, r[1])] = seq[i - 1][2] if i else None
    assert got == want


def test_intervals_match_brute_force(spark):
    rows = _facts(seed=3)
    rnd = random.Random(5)
    incs = []
    for i in range(40):
        start = T0 + timedelta(seconds=rnd.randint(0, 400000))
        end = None if i % 9 == 0 else start + timedelta(seconds=rnd.randint(0, 9000))
        incs.append((f"I{i}", rnd.choice(["a", "b", "c"]), start, end))
    # Facts exactly on both ends of an interval are inside.
    rows += [("a", incs[1][2], 0.0)] if incs[1][1] == "a" else []
    facts = spark.createDataFrame(rows, "cell_id string, event_ts timestamp, x double").dropDuplicates(
        ["cell_id", "event_ts"])
    intervals = spark.createDataFrame(incs, "incident_id string, cell_id string, start_ts timestamp, end_ts timestamp")
    rows = [(r[0], r[1]) for r in facts.select("cell_id", "event_ts").collect()]

    def inside(cell, t, inc):
        return inc[1] == cell and inc[2] <= t and (inc[3] is None or t <= inc[3])

    want_pairs = sorted((c, t, inc[0]) for c, t in rows for inc in incs if inside(c, t, inc))
    got_pairs = sorted((r["cell_id"], r["event_ts"], r["incident_id"]) for r in
                       interval_matches(facts, intervals, "cell_id", "event_ts", bucket_s=1800).collect())
    assert got_pairs == want_pairs
    want_out = sorted((c, t) for c, t in rows if not any(inside(c, t, inc) for inc in incs))
    got_out = sorted((r["cell_id"], r["event_ts"]) for r in
                     outside_intervals(facts, intervals, "cell_id", "event_ts", bucket_s=1800).collect())
    assert got_out == want_out
