"""The ingest stream equals the batch ingest across splits, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellwatch.operators import ingest, rollups
from cellwatch.plans import common
from cellwatch.streaming import ingest as S
from cellwatch.streaming import rollups as SR


def _split(spark, src: str, folder: str, parts: int) -> list[str]:
    """Write the messages as ``parts`` files in arrival (kafka_ts) order."""
    msgs = common.source(spark, src, "metric_messages")
    ranked = msgs.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("kafka_ts", "kafka_partition", "kafka_offset")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_and_replay_equal_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="cellwatch-stream-")
    staged = os.path.join(work, "staged")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    parts = _split(spark, sf001, staged, 4)
    cells = common.source(spark, sf001, "cells")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    hook = SR.RollupRefresh(common.source(spark, sf001, "model_scores"), common.current_cells(spark, sf001))

    def deliver(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(src, f"{i}-{f}"))

    def run():
        S.start_ingest(spark, out, ckpt, cells, source_path=src, max_files_per_trigger=1,
                       hooks=[hook]).awaitTermination()

    deliver(0)
    deliver(1)
    run()                      # first run, then a stop
    deliver(2)
    run()                      # restart from the checkpoint
    commits = os.path.join(ckpt, "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    # Forget the last commit (and its checksum file): that batch is delivered again.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    deliver(3)
    run()

    batch = common.clean(spark, sf001)
    stream = S.clean_table(spark, out)
    cols = [c for c in batch.columns if c != "processed_ts"]
    assert stream.count() == batch.count()
    assert stream.select(cols).exceptAll(batch.select(cols)).count() == 0

    v = common.validated(spark, sf001)
    raw = spark.read.parquet(os.path.join(out, "raw_audit"))
    assert raw.count() == raw.select("kafka_partition", "kafka_offset").distinct().count()
    assert raw.count() == ingest.raw_audit_rows(v).count()
    quar = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quar.count() == ingest.quarantine_invalid(v).count()

    snaps = S.quality_snapshots(spark, out).collect()
    assert [s["records_received"] for s in snaps] == sorted(s["records_received"] for s in snaps)
    final = snaps[-1]
    assert final["records_received"] == final["records_valid"] + final["records_invalid"]
    assert final["records_valid"] - final["records_duplicate"] == batch.count()

    want = rollups.hourly_cell_metrics(batch, common.scores(spark, sf001))
    got = SR.hourly_table(spark, out)
    hcols = [c for c in want.columns]
    assert got.count() == want.count()
    diff = got.select(hcols).exceptAll(want.select(hcols))
    if diff.count():
        # Means may differ in the last bits with another summation order.
        joined = got.alias("g").join(want.alias("w"), ["cell_id", "hour_ts"])
        bad = joined.filter(F.abs(F.col("g.avg_latency_ms") - F.col("w.avg_latency_ms")) > 1e-9)
        assert bad.count() == 0
        assert joined.filter(F.col("g.sample_count") != F.col("w.sample_count")).count() == 0


def test_minute_partials_equal_batch(spark, sf001):
    from cellwatch.operators import analytics as A
    clean = common.clean(spark, sf001)
    partials = SR.minute_partials(clean)
    t0, t1 = "2026-03-02T12:00:00Z", "2026-03-03T00:00:00Z"
    got = SR.kpi_timeseries_from_partials(partials, clean, t0, t1, regions=None).collect()
    want = A.kpi_timeseries(A.scope_filter(clean, t0, t1)).collect()
    assert [r["minute_ts"] for r in got] == [r["minute_ts"] for r in want]
    for g, w in zip(got, want):
        assert g["samples"] == w["samples"]
        assert abs(g["avg_latency_ms"] - w["avg_latency_ms"]) < 1e-9


def test_minutes_keep_all_labels_and_exact_edges(spark, tmp_path):
    rows = spark.createDataFrame(
        [("c", "2026-03-02 10:00:20", "s1", 10.0), ("c", "2026-03-02 10:00:40", "s2", 30.0),
         ("c", "2026-03-02 10:01:10", "s1", 50.0), ("c", "2026-03-02 10:02:00", "s1", 70.0),
         ("c", "2026-03-02 10:02:01", "s1", 90.0)],
        "cell_id string, t string, site_id string, latency_ms double").withColumns(
        {"event_ts": F.col("t").cast("timestamp"), "region": F.lit("r"), "technology": F.lit("5G"),
         "throughput_mbps": F.lit(1.0), "packet_loss_pct": F.lit(0.0), "active_users": F.lit(1)})
    for batch, part in enumerate([rows.filter("site_id = 's1'"), rows]):
        SR.minute_partials(part).write.parquet(f"{tmp_path}/minutes/batch_id={batch}")
    table = SR.minute_table(spark, str(tmp_path))
    means = lambda t0, t1, **scope: [
        (r["minute_ts"].minute, r["avg_latency_ms"]) for r in SR.kpi_timeseries_from_partials(
            table, rows, f"2026-03-02T10:{t0}Z", f"2026-03-02T10:{t1}Z", **scope).collect()]
    assert means("00:00", "02:00") == [(0, 20.0), (1, 50.0), (2, 70.0)]
    assert means("00:30", "02:30") == [(0, 30.0), (1, 50.0), (2, 80.0)]
    assert means("00:10", "00:30") == [(0, 10.0)]
    assert means("00:00", "01:00", site_ids=["s2"]) == [(0, 30.0)]


def test_daily_table_follows_a_winner_that_changes_site(spark, sf0001, tmp_path):
    out, key = str(tmp_path), ["cell_id", "event_ts"]
    sample = common.clean(spark, sf0001).orderBy(*key).limit(1).drop("is_duplicate")
    hook = SR.RollupRefresh(common.scores(spark, sf0001), common.current_cells(spark, sf0001))
    # The second message arrives later with a lower position, so it replaces the first.
    for batch, (site, offset) in enumerate([("s1", 5), ("s2", 1)]):
        rows = sample.withColumns({"site_id": F.lit(site), "kafka_partition": F.lit(0),
                                   "kafka_offset": F.lit(offset).cast("bigint")})
        S.write_dated(rows, out, "clean", batch)
        hook(spark, out, batch, rows)
        assert [r["site_id"] for r in SR.daily_table(spark, out).collect()] == [site]


def test_a_batch_opens_only_its_own_dates(spark, sf0001, tmp_path):
    """History of other dates is unreadable here, and the batch does not notice."""
    out, cells = str(tmp_path), common.source(spark, sf0001, "cells")
    messages = common.source(spark, sf0001, "metric_messages")
    for name in S.DATED:
        folder = tmp_path / name / "date=2026-01-01" / "batch_id=0"
        folder.mkdir(parents=True)
        (folder / "part-0.parquet").write_text("not a Parquet file")
    hooks = [SR.RollupRefresh(common.scores(spark, sf0001), common.current_cells(spark, sf0001)), SR.MinuteRefresh()]
    batch = S.IngestBatch(out, cells, hooks)
    for number in (1, 2):  # the second finds all its messages stored
        batch(messages, number)
    got = S.clean_table(spark, out, batch.event_dates)
    assert got.count() == common.clean(spark, sf0001).count()
    raw = S.read_dated(spark, out, "raw_audit", batch.arrival_dates)
    assert {r["batch_id"] for r in raw.select("batch_id").distinct().collect()} == {1}


def test_a_batch_without_valid_messages(spark, sf0001, tmp_path):
    messages = common.source(spark, sf0001, "metric_messages").limit(20).withColumn("payload", F.lit("no JSON").cast("binary"))
    S.IngestBatch(str(tmp_path), common.source(spark, sf0001, "cells"), [SR.MinuteRefresh()])(messages, 0)
    assert S.read_dated(spark, str(tmp_path), "clean", []) is None
    assert S.quality_snapshots(spark, str(tmp_path)).first()["records_valid"] == 0


def test_a_batch_is_read_in_splits_of_bounded_size(spark, sf0001, tmp_path, monkeypatch):
    """More data gives more tasks, not larger ones, and a batch leaves no working files behind."""
    splits = []

    def process(self, spark, v, batch_id):
        splits.append((v.rdd.getNumPartitions(), v.count(), v.inputFiles()))
        self.event_dates = []

    monkeypatch.setattr(S.IngestBatch, "_process", process)
    sizes = {"spark.sql.files.maxPartitionBytes": "16kb", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in sizes}
    messages = common.source(spark, sf0001, "metric_messages").coalesce(1)
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        S.IngestBatch(str(tmp_path), common.source(spark, sf0001, "cells"))(messages, 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    (parts, rows, files), = splits
    assert parts > spark.sparkContext.defaultParallelism
    assert rows == messages.count()
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
