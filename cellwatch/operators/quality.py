"""Data-quality counters, snapshots and consumer lag of the ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

ERROR_CLASSES = ("missing_field", "schema_fail", "range_fail")
SNAPSHOT_SECONDS = 30


def _per_message(validated: DataFrame) -> DataFrame:
    """One row per distinct source position with its verdict (re-read copies collapse)."""
    return validated.select("kafka_partition", "kafka_offset", "kafka_ts", "is_valid", "error_class",
                            "cell_id", "event_ts").dropDuplicates(["kafka_partition", "kafka_offset"])


def quality_counters(validated: DataFrame) -> DataFrame:
    """Totals over all messages: received, valid, invalid, duplicate, per class."""
    msgs = _per_message(validated)
    accepted_key = F.when(F.col("is_valid"), F.struct("cell_id", "event_ts"))
    counts = msgs.agg(
        F.count(F.lit(1)).alias("records_received"),
        F.count_if("is_valid").alias("records_valid"),
        F.count_if(~F.col("is_valid")).alias("records_invalid"),
        *[F.count_if(F.col("error_class") == c).alias(c) for c in ERROR_CLASSES],
        F.count_distinct(accepted_key).alias("_stored"))
    return counts.select(
        "records_received", "records_valid", "records_invalid",
        (F.col("records_valid") - F.col("_stored")).alias("records_duplicate"),
        *ERROR_CLASSES, F.lit(0).cast("bigint").alias("db_error"))


def last_snapshot(snapshots: DataFrame) -> Row | None:
    """The newest stored snapshot, with its time and that of the newest sample it knew as microseconds."""
    end = F.unix_micros("snapshot_ts")
    age = F.round(F.col("freshness_seconds") * 1e6).cast("bigint")
    return (snapshots.select("*", end.alias("end_us"), (end - age).alias("newest_us"))
            .orderBy(F.desc("snapshot_ts")).limit(1).first())


def quality_snapshots(validated: DataFrame, seconds: int = SNAPSHOT_SECONDS, last: Row | None = None) -> DataFrame:
    """Cumulative quality counters at the end of each ``seconds`` window of ingest time.

    Each window contributes its own increments (messages, classes, first
    sightings of accepted keys, newest event time); running sums over the
    per-window table give the cumulative values.  That table has one row per
    window, so its ordered window is small whatever the message volume.

    With ``last`` (see ``last_snapshot``) only windows after it are returned, and
    their totals go on from its own.  ``validated`` then still needs the messages
    before it that can hold the first sighting of a key.
    """
    msgs = _per_message(validated)
    after = F.lit(True) if last is None else F.col("snapshot_ts") > F.timestamp_micros(F.lit(last["end_us"]))
    win = F.window("kafka_ts", f"{seconds} seconds").end.alias("snapshot_ts")
    per_window = msgs.groupBy(win).agg(
        F.count(F.lit(1)).alias("_received"),
        F.count_if("is_valid").alias("_valid"),
        F.count_if(~F.col("is_valid")).alias("_invalid"),
        *[F.count_if(F.col("error_class") == c).alias(f"_{c}") for c in ERROR_CLASSES],
        F.max(F.when(F.col("is_valid"), F.col("event_ts"))).alias("_newest")).where(after)
    first_seen = (msgs.filter("is_valid").groupBy("cell_id", "event_ts")
                  .agg(F.min("kafka_ts").alias("kafka_ts"))
                  .groupBy(F.window("kafka_ts", f"{seconds} seconds").end.alias("snapshot_ts"))
                  .agg(F.count(F.lit(1)).alias("_new_keys")))
    j = per_window.join(first_seen, "snapshot_ts", "left").fillna(0, ["_new_keys"]) \
        .withColumn("_duplicate", F.col("_valid") - F.col("_new_keys"))
    run = Window.orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str, stored: str):
        return (F.sum(column).over(run) + F.lit(last[stored] if last else 0)).cast("bigint").alias(stored)

    newest = F.max("_newest").over(run)
    if last is not None and last["newest_us"] is not None:
        newest = F.greatest(newest, F.timestamp_micros(F.lit(last["newest_us"])))
    return j.select(
        "snapshot_ts",
        *[total(f"_{c}", f"records_{c}") for c in ("received", "valid", "invalid")],
        total("_duplicate", "records_duplicate"),
        *[total(f"_{c}", c) for c in ERROR_CLASSES],
        F.lit(0).cast("bigint").alias("db_error"),
        F.lit(None).cast("bigint").alias("consumer_lag"),
        ((F.unix_micros("snapshot_ts") - F.unix_micros(newest)) / F.lit(1e6)).alias("freshness_seconds"),
        (F.col("_received") / F.lit(float(seconds))).alias("records_per_sec"),
        F.lit(None).cast("double").alias("processing_latency_ms"),
    )


def latest_quality(snapshots: DataFrame, n: int = 5) -> DataFrame:
    return (snapshots.orderBy(F.desc("snapshot_ts")).limit(n)
            .select("snapshot_ts", "records_received", "records_valid", "records_invalid",
                    "records_duplicate", "consumer_lag", "freshness_seconds"))


def quality_timeseries(snapshots: DataFrame, t0, t1) -> DataFrame:
    from .analytics import ts
    return (snapshots.filter(F.col("snapshot_ts").between(ts(t0), ts(t1))).orderBy("snapshot_ts")
            .select("snapshot_ts", "records_per_sec", "consumer_lag", "processing_latency_ms",
                    "records_invalid", "records_duplicate", *ERROR_CLASSES))


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Messages still to read: sum over partitions of max(high - committed, 0).

    ``offsets`` has one row per partition with ``low``, ``high`` and
    ``committed`` (NULL when the group has committed nothing, in which case
    reading starts at ``low``).  NULL when there are no partitions.
    """
    start = F.coalesce(F.col("committed"), F.col("low"))
    return offsets.agg(F.sum(F.greatest(F.col("high") - start, F.lit(0))).cast("bigint").alias("consumer_lag"))


def next_offsets(validated: DataFrame) -> DataFrame:
    """The position after the last handled message of each partition."""
    return validated.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("next_offset"))


def topic_offsets(messages: DataFrame, committed: DataFrame | None = None) -> DataFrame:
    """Per-partition offsets of a topic as read from its records.

    ``low`` is the smallest offset, ``high`` one past the largest, and
    ``committed`` the next offset a consumer group would read (from
    ``committed``: partition, offset), NULL when none.
    """
    o = messages.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"),
                                                (F.max("kafka_offset") + 1).alias("high"))
    if committed is None:
        return o.withColumn("committed", F.lit(None).cast("bigint"))
    return o.join(committed.select("kafka_partition", F.col("offset").alias("committed")),
                  "kafka_partition", "left")
