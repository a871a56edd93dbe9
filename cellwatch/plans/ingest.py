"""Ingest jobs: validation verdicts, the clean table and its side outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.validation import MAX_AGE_SECONDS, MAX_FUTURE_SECONDS
from ..operators import dimensions, ingest, quality
from ..operators.analytics import parse_instant
from ..sources import topics
from ..sources.tables import write_table
from ..session import has_files, scratch_dir
from .common import clean, materialize, source, validated

SAME_SAMPLE_SECONDS = MAX_AGE_SECONDS + MAX_FUTURE_SECONDS


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per distinct message: accepted, or class and reason of the first failure."""
    return ingest.validate_messages(source(spark, base_dir, "metric_messages"),
                                    source(spark, base_dir, "cells"))


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated clean telemetry table."""
    return clean(spark, base_dir)


def dedup_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.dedup_first_wins(validated(spark, base_dir))


def count_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.count_duplicates(validated(spark, base_dir))


def raw_audit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.raw_audit_rows(validated(spark, base_dir))


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.quarantine_invalid(validated(spark, base_dir, with_bytes=True))


def dlq_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.dlq_envelope(validated(spark, base_dir))


def quality_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_counters(validated(spark, base_dir))


def last_snapshot(spark: SparkSession, out_dir: str) -> Row | None:
    folder = os.path.join(out_dir, "quality_snapshots")
    return quality.last_snapshot(spark.read.parquet(folder)) if has_files(spark, folder) else None


def append_snapshots(v: DataFrame, out_dir: str, last: Row | None) -> None:
    """Add the snapshots after ``last``, the newest stored one, to the quality table."""
    write_table(quality.quality_snapshots(v, last=last), out_dir, "quality_snapshots", mode="append")


def quality_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None, until=None) -> DataFrame:
    """Append the snapshots that ``out_dir`` (default: a fresh folder) lacks; return the stored quality table.

    Totals go on from the last stored snapshot.  Only messages since then are
    read, and those shortly before that may hold the same samples: two accepted
    messages of one sample never arrive further apart than ``SAME_SAMPLE_SECONDS``.
    Windows that end after ``until`` are left to a later run; without it, the
    newest window counts as complete.
    """
    out_dir = out_dir or scratch_dir(spark, f"quality-{uuid.uuid4().hex[:12]}")
    messages, arrived = source(spark, base_dir, "metric_messages"), F.col("kafka_ts")
    last = last_snapshot(spark, out_dir)
    if last is not None:
        messages = messages.where(arrived >= F.timestamp_micros(F.lit(last["end_us"] - SAME_SAMPLE_SECONDS * 1_000_000)))
    if until is not None:
        closed = int(parse_instant(until).timestamp()) // quality.SNAPSHOT_SECONDS * quality.SNAPSHOT_SECONDS
        messages = messages.where(arrived < F.timestamp_seconds(F.lit(closed)))
    v = materialize(ingest.validated_messages(messages, source(spark, base_dir, "cells")).drop("payload"))
    append_snapshots(v, out_dir, last)
    return spark.read.parquet(os.path.join(out_dir, "quality_snapshots"))


def encode_keyed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.encode_keyed_json(clean(spark, base_dir))


def not_committed(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Dead-letter ``payloads`` from the positions on that an earlier run committed in ``out_dir``."""
    spark, folder = payloads.sparkSession, os.path.join(out_dir, "dead_letter_positions")
    if not has_files(spark, folder):
        return payloads
    committed = spark.read.parquet(folder).withColumnRenamed("kafka_partition", "dlq_partition")
    return (payloads.join(F.broadcast(committed), "dlq_partition", "left")  # one row for each topic partition
            .where(F.col("next_offset").isNull() | (F.col("dlq_offset") >= F.col("next_offset"))).select(payloads.columns))


def replay_dlq(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the payloads of all dead letters that no earlier run handled, then commit their positions.

    ``out_dir`` (default: a fresh folder under the checkpoint folder) holds the
    published records and the positions.  Returns what this run published.
    """
    out_dir = out_dir or scratch_dir(spark, f"replay-{uuid.uuid4().hex[:12]}")
    letters = materialize(source(spark, base_dir, "dlq_messages"))
    payloads = materialize(not_committed(topics.replay_dlq(letters), out_dir))
    topics.publish(payloads, path=os.path.join(out_dir, "published"))
    write_table(quality.next_offsets(letters), out_dir, "dead_letter_positions")
    return payloads


def append_clean(rows: DataFrame, out_dir: str) -> None:
    """Add clean ``rows`` to the stored clean table; a stored (cell, event time) stays as it is.

    Only the dates that ``rows`` can touch are read.
    """
    key = ["cell_id", "event_ts"]
    rows, spark = rows.withColumn("event_date", F.to_date("event_ts")), rows.sparkSession
    if has_files(spark, os.path.join(out_dir, "clean")):
        rows = materialize(rows)
        first, last = rows.agg(F.min("event_date"), F.max("event_date")).first()
        if first is None:
            return
        stored = spark.read.parquet(os.path.join(out_dir, "clean")).where(F.col("event_date").between(first, last))
        rows = rows.join(stored.select(key), key, "left_anti")
    # Range partitioning keeps files balanced and sorted by cell and time,
    # so later scans prune by date and push cell and time filters to Parquet.
    write_table(rows.repartitionByRange("event_date", *key).sortWithinPartitions("event_date", *key),
                out_dir, "clean", mode="append", partition_by=["event_date"])


def store_ingest(v: DataFrame, out_dir: str) -> None:
    """Write what the ingest makes of materialised verdicts ``v``: raw audit, quarantine, dead letters,
    new rows of the clean table by event date and the quality counters."""
    write_table(ingest.raw_audit_rows(v), out_dir, "raw_audit")
    write_table(ingest.quarantine_invalid(v), out_dir, "quarantine")
    write_table(ingest.dlq_envelope(v), out_dir, "dead_letter")
    append_clean(ingest.clean_rows(v), out_dir)
    write_table(quality.quality_counters(v), out_dir, "quality_counters")


def commit_positions(v: DataFrame, out_dir: str) -> None:
    """Record the next position to read per partition; called after all other writes."""
    write_table(quality.next_offsets(v), out_dir, "positions")


def ingest_metrics_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch ingest job: store all outputs, then the source positions; return the stored clean table.

    Outputs go to ``out_dir`` (default: a fresh folder under the checkpoint folder).
    """
    v = validated(spark, base_dir, with_bytes=True)
    if out_dir is None:
        out_dir = scratch_dir(spark, f"ingest-{uuid.uuid4().hex[:12]}")
    store_ingest(v, out_dir)
    commit_positions(v, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "clean")).drop("event_date")


def _stream_run(spark: SparkSession, base_dir: str, hooks=()) -> str:
    from ..streaming import ingest as stream_ingest
    work = scratch_dir(spark, f"stream-{uuid.uuid4().hex[:12]}")
    q = stream_ingest.start_ingest(
        spark, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
        source(spark, base_dir, "cells"),
        source_path=os.path.join(base_dir, "metric_messages.parquet"), hooks=hooks)
    q.awaitTermination()
    return os.path.join(work, "out")


def ingest_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the checkpointed ingest stream over the metrics records; return the clean table."""
    from ..streaming import ingest as stream_ingest
    return stream_ingest.clean_table(spark, _stream_run(spark, base_dir))


def ingest_positions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest stream to the end of the topic and account for every partition's messages."""
    from ..streaming import ingest as stream_ingest
    return stream_ingest.partition_accounts(spark, _stream_run(spark, base_dir),
                                            source(spark, base_dir, "metric_messages"))


def refresh_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest as a stream with the rollup refresh after each batch; return the hourly table."""
    from ..streaming import rollups as stream_rollups
    hook = stream_rollups.RollupRefresh(source(spark, base_dir, "model_scores"),
                                        dimensions.upsert_cells(source(spark, base_dir, "cells")))
    out = _stream_run(spark, base_dir, hooks=[hook])
    return stream_rollups.hourly_table(spark, out)


def kpi_timeseries_stream(spark: SparkSession, base_dir: str, as_of: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """Per-minute KPI means of the last 12 hours, maintained by the ingest stream."""
    from datetime import timedelta

    from ..operators.analytics import parse_instant
    from ..streaming import rollups as stream_rollups
    from ..streaming.ingest import clean_table
    out = _stream_run(spark, base_dir, hooks=[stream_rollups.MinuteRefresh()])
    end = parse_instant(as_of)
    return stream_rollups.kpi_timeseries_from_partials(
        stream_rollups.minute_table(spark, out), clean_table(spark, out), end - timedelta(hours=12), end)
