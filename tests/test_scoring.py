"""The scoring job: trains once, scores new rows per run, appends first-wins."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from cellwatch.plans import common
from cellwatch.streaming.previous import PreviousSample
from cellwatch.streaming.scoring import ScoringJob, start_scoring


def test_incremental_runs_equal_one_run(spark, sf001):
    rows = common.clean(spark, sf001)
    cells, inc = common.current_cells(spark, sf001), common.incidents(spark, sf001)
    work = tempfile.mkdtemp(prefix="cellwatch-score-")
    one = ScoringJob(os.path.join(work, "one"), "v_test", min_rows=1000)
    one.run(spark, rows, cells, inc, run_id=0)
    full = one.stored_scores(spark)

    inc_job = ScoringJob(os.path.join(work, "inc"), "v_test", min_rows=1000)
    # The same bundle: copy the trained model so both jobs score with one forest.
    os.makedirs(inc_job.model_dir)
    os.symlink(os.path.join(one.model_dir, "model_version=v_test"),
               os.path.join(inc_job.model_dir, "model_version=v_test"))
    cut = rows.agg(F.percentile_approx(F.unix_micros("event_ts"), 0.5)).first()[0]
    first = rows.filter(F.unix_micros("event_ts") <= cut)
    assert inc_job.run(spark, first, cells, inc, run_id=0) > 0
    inc_job.run(spark, rows, cells, inc, run_id=1)
    assert inc_job.run(spark, rows, cells, inc, run_id=2) == 0     # nothing new

    got = inc_job.stored_scores(spark)
    assert got.count() == full.count() == got.select("cell_id", "event_ts").distinct().count()
    j = got.alias("a").join(full.alias("b"), ["cell_id", "event_ts"])
    assert j.count() == full.count()
    assert j.filter(F.abs(F.col("a.anomaly_score") - F.col("b.anomaly_score")) > 1e-9).count() == 0
    forced = full.join(rows, ["cell_id", "event_ts"]).filter(
        (F.col("network_status") == "DOWN") | (F.col("throughput_mbps") < 1) | (F.col("packet_loss_pct") > 50))
    assert forced.filter(~F.col("is_anomaly") | (F.col("anomaly_score") > -0.25)).count() == 0


def test_stream_scores_equal_runs_over_all_rows(spark, sf0001, tmp_path):
    """Rows in three deliveries, one of them late and one row repeated, with a stop after each."""
    rows = common.clean(spark, sf0001).where("latency_ms IS NOT NULL")
    cells, inc = common.current_cells(spark, sf0001), common.incidents(spark, sf0001)
    late = F.hour("event_ts").between(8, 13) & (F.pmod(F.xxhash64("cell_id", "event_ts"), F.lit(9)) == 0)
    early = ~late & (F.hour("event_ts") < 14)
    deliveries = [rows.where(early), rows.where(late | early & (F.minute("event_ts") == 0)), rows.where(~late & ~early)]

    streamed = ScoringJob(str(tmp_path / "stream"), "v", min_rows=100)
    plain = ScoringJob(str(tmp_path / "plain"), "v", min_rows=100)
    table, seen = str(tmp_path / "clean"), None
    for run, part in enumerate(deliveries):
        part.write.mode("append").parquet(table)
        start_scoring(spark, streamed, table, cells, inc, str(tmp_path / "checkpoint")).awaitTermination()
        if run == 0:
            os.makedirs(plain.model_dir)
            os.symlink(os.path.join(streamed.model_dir, "model_version=v"), os.path.join(plain.model_dir, "model_version=v"))
        seen = part if seen is None else seen.unionByName(part).dropDuplicates(["cell_id", "event_ts"])
        plain.run(spark, seen, cells, inc, run)
    of = lambda job: {(r["cell_id"], r["event_ts"]): (round(r["anomaly_score"], 9), r["is_anomaly"])
                      for r in job.score_table(spark).collect()}
    assert streamed.score_table(spark).count() == rows.count()
    assert of(streamed) == of(plain)


def test_samples_wait_for_a_model(spark, sf0001, tmp_path):
    rows, table = common.clean(spark, sf0001), str(tmp_path / "clean")
    cells, inc = common.current_cells(spark, sf0001), common.incidents(spark, sf0001)
    job = ScoringJob(str(tmp_path / "job"), "v", min_rows=rows.count() // 2)
    for part, scored in ((rows.where(F.hour("event_ts") < 3), False), (rows.where(F.hour("event_ts") >= 3), True)):
        part.write.mode("append").parquet(table)
        start_scoring(spark, job, table, cells, inc, str(tmp_path / "checkpoint")).awaitTermination()
        assert job.score_table(spark).count() == (rows.count() if scored else 0)


def test_each_cell_passes_on_one_frame():
    """Two deliveries made up for the test: several hours of one cell, then late, repeated and newer samples."""
    state: dict = {}
    hours = SimpleNamespace(keys=lambda: list(state), getValue=state.get, removeKey=state.pop, updateValue=state.__setitem__)
    processor = PreviousSample(["event_ts", "latency_ms", "throughput_mbps"])
    processor.init(SimpleNamespace(getMapState=lambda *_: hours))

    def deliver(minutes):
        rows = pd.DataFrame({"event_ts": pd.Timestamp("2026-03-02") + pd.to_timedelta(minutes, unit="min"),
                             "latency_ms": [float(m) for m in minutes], "throughput_mbps": [m / 2 for m in minutes]})
        frame, = processor.handleInputRows(("c",), iter([rows]), None)
        return dict(zip(frame["latency_ms"], frame["prev_latency_ms"]))

    assert deliver([200, 10, 70, 20]) == {10: None, 20: 10, 70: 20, 200: 70}
    assert deliver([15, 20, 130, 210]) == {15: 10, 130: 70, 210: 200}


def test_hours_too_old_for_late_samples_are_never_stored():
    """Samples of one cell made up for the test, one an hour over two days."""
    written: dict = {}
    hours = SimpleNamespace(keys=lambda: [], getValue=lambda key: None, updateValue=written.__setitem__)
    processor = PreviousSample(["event_ts", "latency_ms", "throughput_mbps"], keep_s=3 * 3600)
    processor.init(SimpleNamespace(getMapState=lambda *_: hours))
    rows = pd.DataFrame({"event_ts": pd.date_range("2026-03-01", periods=48, freq="h"),
                         "latency_ms": [float(n) for n in range(48)], "throughput_mbps": 1.0})
    frame, = processor.handleInputRows(("c",), iter([rows]), None)
    assert list(frame["prev_latency_ms"]) == [None, *range(47)]
    newest = int(rows["event_ts"].iloc[-1].timestamp()) // 3600
    assert sorted(hour for hour, in written) == [newest - n for n in (4, 3, 2, 1, 0)]


def test_a_new_version_scores_the_stored_rows_as_they_are(spark, tmp_path):
    """Scores of another version do not make the run look for scored rows."""
    rows = spark.sql("SELECT 'c' AS cell_id, timestamp'2026-03-02 00:00:00' AS event_ts")
    job = ScoringJob(str(tmp_path), "new")
    rows.selectExpr("*", "'old' AS model_version", "0.1D AS anomaly_score").write.parquet(f"{job.scores_dir}/run=0")
    assert job.new_rows(spark, rows) is rows
    assert ScoringJob(str(tmp_path), "old").new_rows(spark, rows).count() == 0
