"""Jobs that write: a second run goes on from what the first one stored."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellwatch.operators import quality
from cellwatch.operators.sequence import running_totals
from cellwatch.plans import alerting, common, detection, ingest


def test_snapshots_go_on_across_runs(spark, sf0001, tmp_path):
    out = str(tmp_path)
    want = quality.quality_snapshots(common.validated(spark, sf0001)).orderBy("snapshot_ts").collect()
    halves = [ingest.quality_snapshots(spark, sf0001, out, until).count()
              for until in ("2026-03-02T12:00:10Z", None, None)]
    assert 0 < halves[0] < halves[1] == halves[2] == len(want)
    got = spark.read.parquet(f"{out}/quality_snapshots").orderBy("snapshot_ts").collect()
    assert [r.asDict() for r in got] == [r.asDict() for r in want]


def test_tickets_and_links_go_on_across_runs(spark, sf0001, tmp_path):
    out, alerts = str(tmp_path), common.materialize(alerting.build_alerts(spark, sf0001))
    early = alerts.where("event_ts < '2026-03-02 12:00:00'")
    first = {r["alert_id"]: r["number"] for r in alerting.open_tickets(early, out).collect()}
    # Alerts that are stored before their tickets exist get their links later.
    alerting.store_linked(alerts, spark.read.parquet(f"{out}/tickets"), out)
    for _ in range(2):
        linked = alerting.store_linked(alerts, alerting.open_tickets(alerts, out), out).collect()
        number = {r["alert_id"]: r["ticket_number"] for r in linked}
        escalated = {r["alert_id"] for r in alerts.where("severity IN ('HIGH', 'CRITICAL')").collect()}
        assert len(linked) == len(number) == alerts.count()
        assert {a for a, n in number.items() if n} == escalated and 0 < len(first) < len(escalated)
        assert {a: number[a] for a in first} == first
        assert sorted(number[a] for a in escalated) == [f"INC{k:07d}" for k in range(1, len(escalated) + 1)]


def test_a_later_run_appends_only_new_scores(spark, sf0001, tmp_path):
    out, scores = str(tmp_path), common.scores(spark, sf0001)
    detection.store_scores(scores.where("model_version = 'iforest_v1'"), out)
    changed = scores.withColumn("anomaly_score", F.when(F.col("model_version") == "iforest_v1", 9.0).otherwise(F.col("anomaly_score")))
    stored = detection.store_scores(changed, out)
    assert stored.count() == scores.count() and stored.select(scores.columns).exceptAll(scores).isEmpty()


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(4)
    rows = [("busy" if k % 5 else "calm", x, rnd.randint(0, 9)) for k, x in enumerate(rnd.sample(range(9999), 600))]
    df = spark.createDataFrame(rows, "name string, x int, n int")
    got = {(r["name"], r["x"]): r["n_so_far"] for r in running_totals(df, "name", "x", ["n"]).collect()}
    assert got == {(a, x): sum(n for b, y, n in rows if a == b and y <= x) for a, x, _ in rows}
