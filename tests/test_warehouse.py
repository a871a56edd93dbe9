"""Stored tables: what they hold, what a second run changes, what dead letters add, daily reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwatch.operators import service
from cellwatch.plans import common, ingest, service as service_jobs, warehouse
from tests.compare import assert_same, rows_of


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return folder, warehouse.build_warehouse(spark, sf001, folder).toPandas()


def _counts(report) -> dict:
    return dict(zip(report["table_name"], report["row_count"]))


def test_tables_account_for_every_message(spark, sf001, built):
    folder, report = built
    n = _counts(report)
    assert set(n) == set(warehouse.TABLES)
    messages = common.source(spark, sf001, "metric_messages").select("kafka_partition", "kafka_offset").distinct()
    assert n["raw.network_metrics"] + n["ops.invalid_records"] == messages.count()
    assert n["clean.network_metrics"] == common.clean(spark, sf001).count()
    ends = {r[0]: r[1] for r in messages.groupBy("kafka_partition").agg(F.max("kafka_offset") + 1).collect()}
    assert {r[0]: r[1] for r in warehouse.table(spark, folder, "positions").collect()} == ends


def test_dead_letters_join_the_clean_table_once(spark, sf001, built):
    folder, report = built
    before = _counts(report)["clean.network_metrics"]
    first = warehouse.recover_dead_letters(spark, sf001, warehouse=folder).toPandas()
    recovered = int((first["outcome"] == "recovered").sum())
    assert recovered > 0 and first.duplicated(["dlq_partition", "dlq_offset"]).sum() == 0
    assert first["error_class"].notna().equals(first["outcome"] == "rejected")
    clean = warehouse.table(spark, folder, "clean")
    assert clean.count() == clean.select("cell_id", "event_ts").distinct().count() == before + recovered
    again = warehouse.recover_dead_letters(spark, sf001, warehouse=folder).groupBy("outcome").count().collect()
    assert "recovered" not in {r["outcome"] for r in again}
    published = spark.read.parquet(f"{folder}/published").count()
    assert published == (first["outcome"] != "skipped").sum()
    # The same feeds stored again keep what was recovered, in the rollups too.
    report = _counts(warehouse.build_warehouse(spark, sf001, folder).toPandas())
    assert report["clean.network_metrics"] == before + recovered
    assert warehouse.table(spark, folder, "hourly").agg(F.sum("sample_count")).first()[0] == before + recovered


def test_daily_report_adds_up(spark, sf001, built):
    folder, _ = built
    report = warehouse.daily_service_report(spark, sf001, warehouse=folder).toPandas()
    # The stored table also holds samples recovered from dead letters, which end silences early.
    stored, cells = warehouse.table(spark, folder, "clean"), common.current_cells(spark, sf001)
    clean = stored.where("event_date = '2026-03-02'")
    outages = service.outage_episodes(stored, common.DEFAULT_AS_OF).where("start_ts >= '2026-03-02'").toPandas()
    silences = service.silent_cells(stored, cells, "2026-03-02T00:00:00Z", common.DEFAULT_AS_OF).toPandas()
    assert report["samples"].sum() == clean.count()
    assert report["outages"].sum() == len(outages)
    assert report["outage_minutes"].sum() == pytest.approx(outages["minutes"].sum())
    assert report["silent_minutes"].sum() == pytest.approx(silences["seconds"].sum() / 60)
    assert report["cells"].sum() == cells.count()
    assert report["site_id"].is_unique


def test_an_outage_begun_the_day_before_is_not_counted(spark):
    rows = spark.createDataFrame(
        [("a", "2026-03-01 23:50:00", "DOWN"), ("a", "2026-03-02 00:10:00", "DOWN"), ("a", "2026-03-02 00:20:00", "UP"),
         ("b", "2026-03-01 23:50:00", "UP"), ("b", "2026-03-02 00:10:00", "DOWN"), ("b", "2026-03-03 00:00:00", "UP")],
        "cell_id string, t string, network_status string").withColumn("event_ts", F.col("t").cast("timestamp"))
    cells = spark.createDataFrame([("a", "s1"), ("b", "s2"), ("c", "s2")], "cell_id string, site_id string")
    sites = spark.createDataFrame([("s1", "north"), ("s3", "south")], "site_id string, region string")
    none = spark.createDataFrame([], "cell_id string, start_ts timestamp")
    got = {r["site_id"]: r for r in
           service.daily_service_report(rows, cells, sites, none, "2026-03-02").collect()}
    assert (got["s1"]["outages"], got["s1"]["samples"], got["s1"]["availability_pct"]) == (0, 2, 50.0)
    assert (got["s2"]["outages"], got["s2"]["outage_minutes"], got["s2"]["region"]) == (1, 1430.0, None)
    assert (got["s2"]["cells"], got["s2"]["reporting_cells"], got["s2"]["silent_minutes"]) == (2, 1, 2880.0)
    assert (got["s3"]["cells"], got["s3"]["samples"], got["s3"]["availability_pct"]) == (0, 0, None)


def test_site_tickets_continue(spark, sf001, tmp_path):
    folder = str(tmp_path / "tickets")
    first = service_jobs.site_tickets(spark, sf001, tickets_dir=folder).toPandas()
    again = service_jobs.site_tickets(spark, sf001, tickets_dir=folder).toPandas()
    assert_same(rows_of(first, first.columns), rows_of(again, first.columns))


def test_dead_letters_are_published_once(spark, sf0001, tmp_path):
    letters = common.source(spark, sf0001, "dlq_messages")
    cut = letters.approxQuantile("kafka_offset", [0.5], 0)[0]
    letters.where(F.col("kafka_offset") <= cut).write.parquet(str(tmp_path / "early" / "dlq_messages"))
    out, positions = str(tmp_path / "out"), ["dlq_partition", "dlq_offset"]
    runs = [ingest.replay_dlq(spark, folder, out) for folder in (str(tmp_path / "early"), sf0001, sf0001)]
    whole = ingest.replay_dlq(spark, sf0001)
    assert runs[0].count() > 0 and runs[1].count() > 0 and runs[2].count() == 0
    assert_same(rows_of(runs[0].unionByName(runs[1]).toPandas(), positions), rows_of(whole.toPandas(), positions))
    assert spark.read.parquet(f"{out}/published").count() == whole.count()


def test_tickets_follow_their_episodes(spark):
    """An episode that grew at its end, one at its start, two that met, and a new one."""
    def episodes(*rows):
        return spark.createDataFrame(rows, "site_id string, a string, b string").select(
            "site_id", F.col("a").cast("timestamp").alias("first_ts"), F.col("b").cast("timestamp").alias("last_ts"))

    at = "2026-03-02 {}:00".format
    tickets = spark.createDataFrame(
        [("s1", at("10:00"), "INC0000002"), ("s1", at("12:00"), "INC0000001"), ("s2", at("10:00"), "INC10000000"),
         ("s2", at("11:00"), "INC0000003")], "site_id string, t string, number string").select(
        "site_id", F.col("t").cast("timestamp").alias("first_ts"), "number")
    now = episodes(("s1", at("10:00"), at("10:30")), ("s1", at("11:50"), at("12:10")), ("s1", at("15:00"), at("15:00")),
                   ("s2", at("10:00"), at("11:05")), ("s3", at("10:00"), at("10:00")))
    got = {(r["site_id"], r["first_ts"].hour): r["number"] for r in service.keep_numbers(now, tickets).collect()}
    assert got == {("s1", 10): "INC0000002", ("s1", 11): "INC0000001", ("s1", 15): None,
                   ("s2", 10): "INC0000003", ("s3", 10): None}


def test_partitions_are_accounted_for(spark, sf0001):
    got = ingest.ingest_positions_stream(spark, sf0001).toPandas()
    verdicts = ingest.validate_messages(spark, sf0001)
    assert got["accepted"].sum() == verdicts.where("is_valid").count()
    assert (got["dead_letters"] == got["rejected"]).all() and (got["lag"] == 0).all()


def test_score_stream_scores_each_sample_once(spark, sf0001):
    scored = service_jobs.score_stream(spark, sf0001)
    samples = common.clean(spark, sf0001).count()
    assert scored.count() == scored.select("cell_id", "event_ts").distinct().count() == samples
