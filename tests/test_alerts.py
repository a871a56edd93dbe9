"""Alert suppression, ticket numbering and alert ids."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cellwatch.operators import alerts

T0 = datetime(2026, 3, 2)


def test_event_time_suppression_matches_fold(spark):
    rnd = random.Random(11)
    rows = sorted({(rnd.choice("xyz"), T0 + timedelta(minutes=rnd.randint(0, 600))) for _ in range(300)})
    df = spark.createDataFrame([(c, t, "LOW") for c, t in rows], "cell_id string, event_ts timestamp, severity string")
    got = sorted((r["cell_id"], r["event_ts"]) for r in alerts.event_time_alert_suppression(df, 15).collect())
    want = []
    for cell in "xyz":
        last = None
        for c, t in rows:
            if c == cell and (last is None or t - last >= timedelta(minutes=15)):
                want.append((c, t))
                last = t
    assert got == sorted(want)


def test_ticket_numbers_are_gapless(spark):
    rows = [(f"ALT-{i:04d}", f"C{i % 7}", T0 + timedelta(minutes=i % 50), f"s{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "alert_id string, cell_id string, event_ts timestamp, short_description string") \
        .withColumns({c: F.lit("x") for c in ("description", "urgency", "impact", "category", "subcategory",
                                               "caller_id")}).repartition(9)
    t = alerts.number_tickets(df, prior=41).toPandas()
    nums = sorted(int(n[3:]) for n in t["number"])
    assert nums == list(range(42, 542))
    order = t.sort_values("number")
    keys = list(zip(order["alert_id"]))
    want = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    assert keys == [(r[0],) for r in want]
    assert t["sys_id"].is_unique


def test_alert_id_is_stable(spark):
    df = spark.createDataFrame([("CELL_1", T0)], "cell_id string, event_ts timestamp")
    a = df.select(alerts.alert_id(F.col("cell_id"), F.col("event_ts"))).first()[0]
    b = df.select(alerts.alert_id(F.col("cell_id"), F.col("event_ts"))).first()[0]
    assert a == b and a.startswith("ALT-") and len(a) == 36


def test_alert_passes(spark, sf001):
    import os
    import tempfile

    from cellwatch.operators import features
    from cellwatch.plans import common
    from cellwatch.streaming.alerting import AlertJob

    rows = common.clean(spark, sf001)
    cells = common.current_cells(spark, sf001)
    base = features.cell_baselines(features.normal_rows(rows, cells, common.incidents(spark, sf001)))
    scores = common.scores(spark, sf001)
    job = AlertJob(os.path.join(tempfile.mkdtemp(prefix="cellwatch-alerts-"), "job"))
    at = datetime(2026, 3, 2, 23, 40)
    n1 = job.run_once(spark, scores, rows, cells, base, at, 0)
    assert 0 < n1 <= 40
    first_cells = {r["cell_id"] for r in job.alerts(spark).collect()}
    # Five minutes later every alerted cell is still cooling down.
    job.run_once(spark, scores, rows, cells, base, at + timedelta(minutes=5), 1)
    second = job.alerts(spark).filter(F.col("created_ts") > at).collect()
    assert not ({r["cell_id"] for r in second} & first_cells)
    # Repeating a pass rewrites only its own output.
    before = job.alerts(spark).count()
    job.run_once(spark, scores, rows, cells, base, at + timedelta(minutes=5), 1)
    assert job.alerts(spark).count() == before
    t = job.tickets(spark).toPandas()
    nums = sorted(int(x[3:]) for x in t["number"])
    assert nums == list(range(1, len(nums) + 1))
    alerts = job.alerts(spark)
    assert alerts.count() == alerts.select("cell_id", "event_ts").distinct().count()
    linked = alerts.filter(F.col("ticket_number").isNotNull()).count()
    assert linked == len(nums)
    assert alerts.filter(F.col("severity").isin("HIGH", "CRITICAL")).count() == linked


def test_cooldown_drops_cells_of_the_pass_before(spark, tmp_path):
    from cellwatch.streaming.alerting import AlertJob

    at = T0 + timedelta(hours=3)
    minute = lambda m: at + timedelta(minutes=m)
    # Cell a is alerted by the first pass; b turns up later; c is scored only after the second.
    rows = [("a", minute(-5), minute(-4)), ("a", minute(6), minute(7)), ("b", minute(6), minute(7)),
            ("c", minute(5), minute(11))]
    scores = spark.createDataFrame([(c, e, d, -0.3, True) for c, e, d in rows],
                                   "cell_id string, event_ts timestamp, detected_ts timestamp, "
                                   "anomaly_score double, is_anomaly boolean")
    clean = scores.select("cell_id", "event_ts", F.lit("s").alias("site_id"), F.lit("r").alias("region"),
                          F.lit("4G").alias("technology"), F.lit(10).alias("active_users"),
                          *[F.lit(1.5).alias(k) for k in ("throughput_mbps", "latency_ms", "packet_loss_pct",
                                                          "signal_strength_dbm", "cpu_usage_pct", "memory_usage_pct")],
                          F.lit("UP").alias("network_status"))
    cells = scores.select("cell_id", F.lit(100).alias("max_capacity_users")).distinct()
    job = AlertJob(f"{tmp_path}/job")
    assert job.run_once(spark, scores, clean, cells, None, at, 0) == 1
    due = lambda m: {r["cell_id"] for r in job.candidates(spark, scores, clean, cells, minute(m)).collect()}
    assert due(10) == {"b"}
    assert due(16) == {"a", "b", "c"}
