"""Message topics: keyed JSON encoding, dead-letter replay and stream sources.

A topic is read either from Kafka (``format("kafka")``) or, offline, from
Parquet files holding the same record columns (partition, offset, key,
timestamp, value bytes).  Both give the same frame shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ingest import message_key

ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_keyed_json(clean: DataFrame) -> DataFrame:
    """Clean rows back into keyed JSON metric messages the validator accepts unchanged.

    The timestamp is ISO 8601 UTC with microseconds; measures are written
    as JSON numbers with the shortest text that reads back to the same
    double, so a round trip through ingest gives back the same rows.
    """
    fields = [F.date_format("event_ts", ISO_MICROS_UTC).alias("timestamp")]
    fields += [F.col(f) for f in schemas.WIRE_FIELDS[1:]]
    return clean.select("cell_id", "event_ts",
                        F.encode(F.col("cell_id"), "UTF-8").alias("key"),
                        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def as_messages(encoded: DataFrame, partitions: int = 48) -> DataFrame:
    """Encoded rows as metric-topic records (partition by key hash, offsets per partition)."""
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    df = encoded.withColumn("kafka_partition", part)
    return df.select(
        "kafka_partition",
        F.xxhash64("cell_id", "event_ts").alias("kafka_offset"),
        F.col("key").alias("kafka_key"),
        F.col("event_ts").alias("kafka_ts"),
        F.encode("value", "UTF-8").alias("payload"))


def replay_dlq(dlq: DataFrame) -> DataFrame:
    """Original payloads of dead-letter records, ready to republish.

    Records whose envelope payload is missing, JSON null, not an object or
    the empty object are skipped; re-read records count once.
    """
    env = F.try_parse_json(F.col("envelope").cast("string"))
    d = dlq.dropDuplicates(["kafka_partition", "kafka_offset"]).withColumn("_env", env)
    payload = F.expr("variant_get(_env, '$.payload')")
    d = d.withColumn("_p", payload).withColumn("_pt", F.schema_of_variant("_p"))
    keep = F.col("_pt").startswith("OBJECT<") & (F.col("_pt") != "OBJECT<>")
    cell = F.when(F.expr("schema_of_variant(variant_get(_p, '$.cell_id'))") == "STRING",
                  F.expr("variant_get(_p, '$.cell_id', 'string')"))
    return d.filter(keep).select(
        F.col("kafka_partition").alias("dlq_partition"),
        F.col("kafka_offset").alias("dlq_offset"),
        message_key(cell).alias("key"),
        F.to_json("_p").alias("value"))


def read_topic_stream(spark: SparkSession, *, path: str | None = None,
                      kafka_options: dict | None = None, max_files_per_trigger: int | None = None,
                      value_col: str = "payload") -> DataFrame:
    """A streaming frame of topic records.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets``, ``maxOffsetsPerTrigger`` ...) it reads Kafka and
    renames its columns; otherwise it reads Parquet record files from
    ``path``.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("key").alias("kafka_key"),
                          F.col("timestamp").alias("kafka_ts"),
                          F.col("value").alias(value_col))
    reader = spark.readStream.schema(schemas.METRIC_MESSAGES if value_col == "payload"
                                     else schemas.DLQ_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A file stream source watches folders or glob patterns; a single
        # record file is watched through a pattern that matches only it.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def publish(records: DataFrame, *, kafka_options: dict | None = None, path: str | None = None) -> None:
    """Append (key, value) records to a Kafka topic (``topic`` among the options) or to Parquet record files."""
    out = records.select("key", F.col("value").cast("binary").alias("value"))
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).save()
    else:
        out.write.mode("append").parquet(path)
