"""The stored telemetry tables: build them from the feeds, read them, recover dead letters into them.

A warehouse is one folder with a Parquet table per name in ``TABLES``.  Fact
tables are partitioned by UTC date, so a report about a day reads that day.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, ingest, quality, rollups, service
from ..operators.analytics import ts
from ..session import has_files, scratch_dir
from ..sources import topics
from ..sources.tables import write_table
from .common import DEFAULT_AS_OF, incidents, materialize, scores, source, validated
from .ingest import append_clean, append_snapshots, commit_positions, last_snapshot, not_committed, store_ingest

# Published table name -> (folder, its time column).
TABLES = {
    "ops.sites": ("sites", "seeded_ts"),
    "ops.cells": ("cells", "seeded_ts"),
    "ops.injected_incidents": ("incidents", "start_ts"),
    "raw.network_metrics": ("raw_audit", "ingest_ts"),
    "clean.network_metrics": ("clean", "event_ts"),
    "ops.invalid_records": ("quarantine", "ingest_ts"),
    "ml.anomalies": ("scores", "event_ts"),
    "analytics.hourly_cell_metrics": ("hourly", "hour_ts"),
    "analytics.daily_site_metrics": ("daily", "day_ts"),
    "ops.data_quality_snapshots": ("quality_snapshots", "snapshot_ts"),
}


def _new_warehouse(spark: SparkSession) -> str:
    return scratch_dir(spark, f"warehouse-{uuid.uuid4().hex[:12]}")


def table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table by its folder name."""
    return spark.read.parquet(os.path.join(warehouse, name))


def _replace_by_key(spark: SparkSession, warehouse: str, name: str, feed: DataFrame, upsert) -> None:
    """Store a dimension: rows of ``feed`` replace older stored rows of their key."""
    current = table(spark, warehouse, name) if has_files(spark, os.path.join(warehouse, name)) else None
    write_table(materialize(upsert(feed, current)), warehouse, name)


def store_dimensions(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    _replace_by_key(spark, warehouse, "sites", source(spark, base_dir, "sites"), dimensions.upsert_sites)
    _replace_by_key(spark, warehouse, "cells", source(spark, base_dir, "cells"), dimensions.upsert_cells)


def store_all(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """Write every table from the feeds; source positions are committed after all of them.

    Stored again from the same feeds, all rows stay as they are, those that
    were recovered from dead letters included.
    """
    store_dimensions(spark, base_dir, warehouse)
    write_table(incidents(spark, base_dir), warehouse, "incidents")
    write_table(scores(spark, base_dir), warehouse, "scores")
    v = validated(spark, base_dir, with_bytes=True)
    store_ingest(v, warehouse)
    append_snapshots(v, warehouse, last_snapshot(spark, warehouse))
    clean, cells = table(spark, warehouse, "clean"), table(spark, warehouse, "cells")
    flagged = table(spark, warehouse, "scores")
    write_table(rollups.hourly_cell_metrics(clean, flagged), warehouse, "hourly")
    write_table(rollups.daily_site_metrics(clean, cells, flagged), warehouse, "daily")
    commit_positions(v, warehouse)


def build_warehouse(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store all tables, then read each back: its row count and time range."""
    warehouse = warehouse or _new_warehouse(spark)
    store_all(spark, base_dir, warehouse)
    held = None
    for name, (folder, time) in TABLES.items():
        row = table(spark, warehouse, folder).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(time).cast("timestamp").alias("first_ts"),
            F.max(time).cast("timestamp").alias("last_ts")).select(F.lit(name).alias("table_name"), "*")
        held = row if held is None else held.unionByName(row)
    return held


def daily_service_report(spark: SparkSession, base_dir: str, day: str = "2026-03-02",
                         warehouse: str | None = None) -> DataFrame:
    """The service report of one UTC day from the stored clean table, itself stored by day.

    Without a ``warehouse`` the tables that the report needs are stored first.
    """
    if warehouse is None:
        warehouse = _new_warehouse(spark)
        store_dimensions(spark, base_dir, warehouse)
        write_table(incidents(spark, base_dir), warehouse, "incidents")
        store_ingest(validated(spark, base_dir, with_bytes=True), warehouse)
    clean = table(spark, warehouse, "clean").where(
        F.col("event_date") <= F.date_add(F.lit(date.fromisoformat(day)), 1))
    report = service.daily_service_report(clean, table(spark, warehouse, "cells"), table(spark, warehouse, "sites"),
                                          table(spark, warehouse, "incidents"), day)
    folder = os.path.join(warehouse, "service_report", f"day={day}")
    report.drop("day").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).withColumn("day", F.lit(day).cast("date")).select(report.columns)


def recover_dead_letters(spark: SparkSession, base_dir: str, replay_ts=DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Replay dead letters through the ingest at ``replay_ts`` and report what became of each.

    Their payloads are published to the metrics topic (``published`` in the
    warehouse), but only beyond the dead-letter positions that an earlier run
    committed.  Those that pass validation and bring a new (cell, event time)
    join the clean table and the rollups; of several the lowest dead-letter
    position wins.
    Dead-letter positions are committed last, and a repeated run finds every
    recovered row stored, so it recovers nothing.
    """
    if warehouse is None:
        warehouse = _new_warehouse(spark)
        store_ingest(validated(spark, base_dir, with_bytes=True), warehouse)
    position = ["kafka_partition", "kafka_offset"]
    letters = source(spark, base_dir, "dlq_messages")
    payloads = materialize(topics.replay_dlq(letters))
    topics.publish(not_committed(payloads, warehouse), path=os.path.join(warehouse, "published"))
    replayed = payloads.select(
        F.col("dlq_partition").alias("kafka_partition"), F.col("dlq_offset").alias("kafka_offset"),
        F.col("key").alias("kafka_key"), ts(replay_ts).alias("kafka_ts"), F.encode("value", "UTF-8").alias("payload"))
    v = materialize(ingest.validated_messages(replayed, source(spark, base_dir, "cells")))

    clean = table(spark, warehouse, "clean")
    key = ["cell_id", "event_ts"]
    first = ingest.first_wins(ingest.accepted_messages(v), values=(*position, *ingest.SAMPLE_FIELDS))
    new = materialize(first.join(clean.select(key), key, "left_anti"))
    outcome = (F.when(F.col("is_valid").isNull(), "skipped").when(~F.col("is_valid"), "rejected")
               .when(F.col("new"), "recovered").otherwise("duplicate"))
    passed = F.col("is_valid")
    report = materialize(
        letters.select(position).distinct()
        .join(v.select(*position, "is_valid", "error_class", *key), position, "left")
        .join(new.select(*position, F.lit(True).alias("new")), position, "left")
        .select(F.col("kafka_partition").alias("dlq_partition"), F.col("kafka_offset").alias("dlq_offset"),
                outcome.alias("outcome"), "error_class",
                *[F.when(passed, F.col(c)).alias(c) for c in key]))

    append_clean(new.drop(*position).withColumns({
        "is_duplicate": F.lit(False), "processed_ts": F.current_timestamp()}).select(clean.drop("event_date").columns),
        warehouse)
    if has_files(spark, os.path.join(warehouse, "hourly")):
        fresh = rollups.refresh_rollups(table(spark, warehouse, "hourly"), table(spark, warehouse, "daily"),
                                        table(spark, warehouse, "clean").drop("event_date"), new,
                                        table(spark, warehouse, "scores"), table(spark, warehouse, "cells"))
        for name, rows in zip(("hourly", "daily"), fresh):
            write_table(materialize(rows), warehouse, name)
    write_table(ingest.quarantine_invalid(v), warehouse, "quarantine_replayed")
    write_table(quality.next_offsets(letters), warehouse, "dead_letter_positions")
    return report
