"""Ingest: validate raw metric messages, route them, and deduplicate samples.

Messages are judged against their own ingest time (``kafka_ts``), so a
replay or a late micro-batch reaches the same verdict as the first pass.
A message read twice appears as identical rows with the same
``(kafka_partition, kafka_offset)``; every output counts such copies once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import validation as V
from ..duckdb_sql import with_ctes
from ..plans.strategy import checked_broadcast, spread
from ..schemas import WIRE_FIELDS

SOURCE_POSITION = ("kafka_partition", "kafka_offset")
TYPED_FIELDS = tuple("event_ts" if f == "timestamp" else f for f in WIRE_FIELDS)
SAMPLE_FIELDS = ("site_id", "region", "technology", "active_users", "throughput_mbps",
                 "latency_ms", "packet_loss_pct", "signal_strength_dbm", "cpu_usage_pct",
                 "memory_usage_pct", "network_status")


def known_cells(cells: DataFrame) -> DataFrame:
    """Distinct cell ids of the cell feed, broadcast when provably small."""
    ids = cells.select("cell_id").distinct().withColumn("_known", F.lit(True))
    return checked_broadcast(ids)


def validated_messages(
    messages: DataFrame,
    cells: DataFrame,
    max_future_s: int = V.MAX_FUTURE_SECONDS,
    max_age_s: int = V.MAX_AGE_SECONDS,
) -> DataFrame:
    """Every message row with its verdict, typed fields and parsed payload.

    Columns: source position, ``kafka_ts``, ``payload`` (the original bytes),
    ``is_valid``, ``error_class``, ``error_reason``, the 13 typed fields
    (``event_ts`` for the timestamp), ``payload_json`` (for rejected messages,
    the parsed object as JSON text; NULL when the bytes did not parse to an
    object) and
    ``payload_cell_id`` (the payload's cell id when it is text).  Copies of a
    re-read message stay as separate rows here.
    """
    df = V.parse_stage(spread(messages))
    df = V.typed_stage(df)
    df = V.classify(df, F.col("kafka_ts"), max_future_s, max_age_s)
    df = df.join(known_cells(cells), on="cell_id", how="left")
    unknown = F.col("_pre_class").isNull() & F.col("_known").isNull()
    error_class = F.coalesce(F.col("_pre_class"), F.when(unknown, F.lit("schema_fail")))
    error_reason = F.coalesce(
        F.col("_pre_reason"),
        F.when(unknown, F.concat(F.lit("unknown cell_id: "), F.col("cell_id"))))
    return df.select(
        "kafka_partition", "kafka_offset", "kafka_ts", "payload",
        error_class.isNull().alias("is_valid"),
        error_class.alias("error_class"),
        error_reason.alias("error_reason"),
        *TYPED_FIELDS,
        # Only rejected messages keep their parsed payload (for quarantine
        # and dead letters); serialising it for every message would be waste.
        F.when(error_class.isNotNull() & F.col("_is_object"), F.to_json(F.col("_v"))).alias("payload_json"),
        F.col("_payload_cell_id").alias("payload_cell_id"),
    )


def validate_messages(messages: DataFrame, cells: DataFrame, **limits) -> DataFrame:
    """One verdict per distinct source position: class and reason, cell and event time."""
    v = validated_messages(messages, cells, **limits)
    out = v.select("kafka_partition", "kafka_offset", "is_valid", "error_class", "error_reason",
                   "cell_id", "event_ts")
    return out.dropDuplicates(list(SOURCE_POSITION))


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Accepted rows: source position, ingest time and the typed event."""
    return validated.filter("is_valid").select(*SOURCE_POSITION, "kafka_ts", *TYPED_FIELDS)


def first_wins(accepted: DataFrame, keys=("cell_id", "event_ts"), order=SOURCE_POSITION,
               values=SAMPLE_FIELDS) -> DataFrame:
    """Keep, per key, the values of the row with the lowest ``order``.

    A single hash aggregate with ``min_by``: partial aggregation on the map
    side collapses repeats before the shuffle, so even a key holding a large
    share of the rows never gathers its rows in one task.
    """
    winner = F.min_by(F.struct(*values), F.struct(*order)).alias("_w")
    return accepted.groupBy(*keys).agg(winner).select(*keys, "_w.*")


def clean_rows(validated: DataFrame) -> DataFrame:
    """The clean telemetry table: one row per ``(cell_id, event_ts)``, first message wins."""
    rows = first_wins(accepted_messages(validated))
    return rows.select(
        "cell_id", "event_ts", *SAMPLE_FIELDS,
        F.lit(False).alias("is_duplicate"),
        F.current_timestamp().alias("processed_ts"),
    )


def dedup_first_wins(validated: DataFrame) -> DataFrame:
    """Per accepted key: the winning source position and how many messages share it.

    Two aggregates: the first collapses re-read copies of one message, the
    second counts distinct messages per key and keeps the lowest position.
    Both combine partially before their shuffle.
    """
    acc = validated.filter("is_valid").select("cell_id", "event_ts", *SOURCE_POSITION)
    distinct_msgs = acc.distinct()
    per_key = distinct_msgs.groupBy("cell_id", "event_ts").agg(
        F.min(F.struct(*SOURCE_POSITION)).alias("_w"),
        F.count(F.lit(1)).alias("messages"))
    return per_key.select(
        "cell_id", "event_ts",
        F.col("_w.kafka_partition").alias("kafka_partition"),
        F.col("_w.kafka_offset").alias("kafka_offset"),
        "messages",
        (F.col("messages") - 1).alias("duplicates"))


def count_duplicates(validated: DataFrame) -> DataFrame:
    """Accepted messages, stored keys and the duplicates between them, in one row."""
    per_key = dedup_first_wins(validated)
    return per_key.agg(
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("accepted"),
        F.count(F.lit(1)).alias("stored"),
    ).select("accepted", "stored", (F.col("accepted") - F.col("stored")).alias("duplicates"))


def _distinct_positions(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(SOURCE_POSITION))


def typed_payload_json(prefix: str = "") -> Column:
    """The typed event as normalised JSON: the 13 wire fields, timestamp as ISO UTC text."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    ts = F.date_format(c("event_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    fields = [ts.alias("timestamp")] + [c(f).alias(f) for f in WIRE_FIELDS[1:]]
    return F.to_json(F.struct(*fields))


def raw_audit_rows(validated: DataFrame) -> DataFrame:
    """One audit row per accepted message, repeated keys included.

    ``id`` packs the source position into one long (partition in the high
    bits), so it is unique and a replay rewrites the same id.
    """
    acc = _distinct_positions(accepted_messages(validated))
    return acc.select(
        (F.shiftleft(F.col("kafka_partition").cast("bigint"), 44) + F.col("kafka_offset")).alias("id"),
        F.col("kafka_ts").alias("ingest_ts"),
        "kafka_partition", "kafka_offset",
        typed_payload_json().alias("payload"),
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    return _distinct_positions(validated.filter(~F.col("is_valid")))


def quarantine_invalid(validated: DataFrame) -> DataFrame:
    """Every rejected message with class, reason, parsed payload and original bytes."""
    return rejected_messages(validated).select(
        "kafka_partition", "kafka_offset",
        F.col("kafka_ts").alias("ingest_ts"),
        "error_class", "error_reason",
        F.col("payload_json").alias("payload"),
        F.col("payload").alias("raw_bytes"),
    )


def message_key(cell_id: Column) -> Column:
    """Message key: the UTF-8 cell id when it is non-empty text, else ``unknown``."""
    return F.encode(F.coalesce(F.nullif(cell_id, F.lit("")), F.lit("unknown")), "UTF-8")


def dlq_envelope(validated: DataFrame) -> DataFrame:
    """The keyed dead-letter message of every rejected message.

    The value holds exactly ``error_class``, ``error_reason``, ``payload``
    (the parsed object, or null), ``source_partition`` and ``source_offset``,
    with nulls written out.
    """
    rej = rejected_messages(validated)
    value = F.to_json(
        F.struct(
            F.col("error_class"), F.col("error_reason"),
            F.parse_json(F.col("payload_json")).alias("payload"),
            F.col("kafka_partition").alias("source_partition"),
            F.col("kafka_offset").alias("source_offset"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rej.select(
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        message_key(F.col("payload_cell_id")).alias("key"),
        value.alias("value"),
        "error_class",
    )


# ---- SQL restatements (DuckDB), used by the tests ----------------------------
DEDUP_FIRST_WINS_SQL = with_ctes("""
SELECT cell_id, event_ts,
       first(kafka_partition ORDER BY kafka_partition, kafka_offset) AS kafka_partition,
       first(kafka_offset ORDER BY kafka_partition, kafka_offset) AS kafka_offset,
       count(*) AS messages, count(*) - 1 AS duplicates
FROM accepted GROUP BY cell_id, event_ts""", "accepted")
COUNT_DUPLICATES_SQL = with_ctes("""
SELECT count(*) AS accepted, count(DISTINCT (cell_id, event_ts)) AS stored,
       count(*) - count(DISTINCT (cell_id, event_ts)) AS duplicates
FROM accepted""", "accepted")
