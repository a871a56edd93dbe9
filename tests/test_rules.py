"""Severity, cause, evidence and forced-anomaly rules on worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cellwatch.operators import analytics, detector, rollups

COLS = ("network_status string, throughput_mbps double, packet_loss_pct double, latency_ms double, "
        "active_users int, signal_strength_dbm double, cpu_usage_pct double, memory_usage_pct double, "
        "max_capacity_users int, base double, is_anomaly boolean")


def row(status="UP", thr=61.5, loss=0.7, lat=33.0, users=310, signal=-84.5, cpu=37.5, mem=44.0,
        cap=1250, base=None, anomalous=True):
    """An unremarkable sample but for what a case changes."""
    return (status, thr, loss, lat, users, signal, cpu, mem, cap, base, anomalous)


def test_load_buckets(spark):
    df = spark.createDataFrame([(0,), (149,), (150,), (1199,), (1200,), (5000,)], "u int")
    got = [r[0] for r in df.select(analytics.load_bucket(F.col("u"))).collect()]
    assert got == [1, 1, 2, 8, 9, 9]


def test_p95_interpolates(spark):
    df = spark.createDataFrame([("c", "2026-03-02 10:0%d:00" % i, v) for i, v in enumerate([1.0, 2.0, 10.0])],
                               "cell_id string, t string, latency_ms double") \
        .withColumn("event_ts", F.to_timestamp("t"))
    for col in ("site_id", "region", "technology", "network_status"):
        df = df.withColumn(col, F.lit("x"))
    df = df.withColumns({"throughput_mbps": F.lit(1.0), "packet_loss_pct": F.lit(0.0),
                         "active_users": F.lit(1), "cpu_usage_pct": F.lit(1.0)})
    h = rollups.hourly_metrics(df).first()
    assert h["p95_latency_ms"] == pytest.approx(9.2)
    assert h["sample_count"] == 3


def test_outage_minutes_are_cell_minutes(spark):
    rows = [(c, f"2026-03-02 10:0{i}:00", "DOWN") for c in ("a", "b") for i in range(3)]
    df = spark.createDataFrame(rows, "cell_id string, t string, network_status string") \
        .withColumn("event_ts", F.to_timestamp("t")).withColumn("site_id", F.lit("s")) \
        .withColumns({"region": F.lit("r"), "latency_ms": F.lit(1.0), "throughput_mbps": F.lit(1.0),
                      "packet_loss_pct": F.lit(1.0), "active_users": F.lit(1)})
    assert rollups.daily_metrics(df).first()["outage_minutes"] == pytest.approx(1.0)


def test_blend(spark):
    df = spark.createDataFrame([(0.1, True), (-0.4, True), (0.3, False), (-0.1, False)],
                               "anomaly_score double, forced boolean")
    score, flag = detector.blend()
    got = [(r[0], r[1]) for r in df.select(score, flag).collect()]
    assert got == [(-0.25, True), (-0.4, True), (0.3, False), (-0.1, True)]
    again = df.select(score.alias("anomaly_score"), F.col("forced")).select(*detector.blend())
    assert [r[0] for r in again.collect()] == [-0.25, -0.4, 0.3, -0.1]


def test_active_cells_are_exact_when_few_and_close_when_many(spark):
    sizes = [*range(1, 100), 20_000, 60_000]
    df = (spark.createDataFrame([(f"r{n}", n) for n in sizes], "region string, n int")
          .select("region", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
          .select("region", F.concat_ws("_", F.lit("CELL"), "region", "i").alias("cell_id"),
                  F.lit("2026-03-02 10:20:00").cast("timestamp").alias("event_ts")))
    got = {int(r["region"][1:]): r["active_cells"] for r in rollups.approx_active_cells(df.union(df)).collect()}
    assert [n for n in range(1, 100) if got[n] != n] == []
    assert all(got[n] == pytest.approx(n, rel=0.05) for n in sizes)
