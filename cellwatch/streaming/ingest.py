"""Checkpointed streaming ingest of the metrics topic.

Each micro-batch is validated once and written under its own
``batch_id=N`` folder in every output (raw audit, accepted samples, clean
candidates, quarantine, dead letters, quality counts).  A replayed batch
overwrites its own folders, so output is idempotent; Spark commits the
source positions in the checkpoint only after the batch function returns,
so a stop at any point loses nothing.

Rows lie in folders by date: clean candidates by event time, the others by
arrival.  A message that is read again has the same arrival time, and a sample
that is sent again the same event time, so a batch opens only the folders of its
own dates, however long the stored history is.

Cross-batch rules:

* a source position already stored by another batch is not stored again
  (re-read messages appear once in raw audit and quarantine);
* a clean candidate is written only if no stored row of its key has a lower
  source position; the clean table is read with first-wins per key, so the
  result is the same for any batch split or arrival order.

Verdicts use each message's own ``kafka_ts``, never the processing time,
and no watermark drops late rows: a sample up to 25,200 s old is stored.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, quality
from ..session import has_files, stored_meanwhile
from ..sources.topics import publish, read_topic_stream

OUTPUTS = ("raw_audit", "accepted", "clean", "quarantine", "dead_letter", "quality_batches", "positions")
POSITION = ["kafka_partition", "kafka_offset"]


# The dated outputs and the column that gives their rows' date.
DATED = {"clean": "event_ts", "accepted": "kafka_ts", "raw_audit": "ingest_ts", "quarantine": "ingest_ts"}


def _write(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))


def write_dated(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Write a batch's rows of a dated output under ``date=D/batch_id=N``, over what the batch left there before."""
    (df.withColumns({"date": F.to_date(DATED[name]), "batch_id": F.lit(batch_id).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id")
     .parquet(os.path.join(out_dir, name)))


def read_dated(spark: SparkSession, out_dir: str, name: str, dates: list[date]) -> DataFrame | None:
    """Rows of a dated output at ``dates``, with batch_id; None if there are none.  Other dates are not even listed."""
    root = os.path.join(out_dir, name)
    there = [path for path in (os.path.join(root, f"date={d}") for d in dates) if has_files(spark, path)]
    return spark.read.option("basePath", root).parquet(*there).drop("date") if there else None


def dates_of(df: DataFrame, *columns: str) -> list[list[date]]:
    """The distinct UTC dates in each of some timestamp columns."""
    return [sorted(found) for found in df.agg(*(F.collect_set(F.to_date(c)) for c in columns)).first()]


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, out_dir: str, cells: DataFrame, hooks=(), dead_letter_topic: dict | None = None):
        """``dead_letter_topic``: Kafka options with ``topic``, to also publish rejected messages there."""
        self.out_dir = out_dir
        self.dead_letter_topic = dead_letter_topic
        self.cells = cells
        self.hooks = tuple(hooks)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with stored_meanwhile(ingest.validated_messages(batch, self.cells)) as v:
            self._process(spark, v, batch_id)
        new_rows = read_dated(spark, self.out_dir, "clean", self.event_dates)
        if new_rows is not None:
            new_rows = new_rows.where(F.col("batch_id") == batch_id).drop("batch_id")
            for hook in () if new_rows.isEmpty() else self.hooks:
                hook(spark, self.out_dir, batch_id, new_rows)

    def _others(self, spark: SparkSession, name: str, dates: list[date], batch_id: int) -> DataFrame | None:
        """What other batches have stored at ``dates``."""
        rows = read_dated(spark, self.out_dir, name, dates)
        return None if rows is None else rows.where(F.col("batch_id") != batch_id)

    def _store_new(self, spark: SparkSession, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write the rows of source positions that no other batch has stored."""
        df = df.dropDuplicates(POSITION)
        old = self._others(spark, name, self.arrival_dates, batch_id)
        if old is not None:
            df = df.join(old.select(*POSITION), POSITION, "left_anti")
        write_dated(df, self.out_dir, name, batch_id)
        return df

    def _process(self, spark: SparkSession, v: DataFrame, batch_id: int) -> None:
        out = self.out_dir
        self.arrival_dates, self.event_dates = dates_of(v.select("kafka_ts", F.expr("if(is_valid, event_ts, NULL) AS event_ts")),
                                                        "kafka_ts", "event_ts")
        self._store_new(spark, ingest.raw_audit_rows(v), "raw_audit", batch_id)
        accepted = self._store_new(spark, ingest.accepted_messages(v), "accepted", batch_id)
        rejected = self._store_new(spark, ingest.quarantine_invalid(v), "quarantine", batch_id)
        dead = ingest.dlq_envelope(v).join(
            rejected.select(F.col("kafka_partition").alias("source_partition"),
                            F.col("kafka_offset").alias("source_offset")),
            ["source_partition", "source_offset"], "left_semi")
        _write(dead, out, "dead_letter", batch_id)
        if self.dead_letter_topic:
            publish(spark.read.parquet(os.path.join(out, "dead_letter", f"batch_id={batch_id}")),
                    kafka_options=self.dead_letter_topic)

        cand = ingest.first_wins(ingest.accepted_messages(v),
                                 values=(*ingest.SAMPLE_FIELDS, *POSITION))
        old = self._others(spark, "clean", self.event_dates, batch_id)
        new_keys = accepted.select("cell_id", "event_ts").distinct()
        if old is not None:
            new_keys = new_keys.join(old.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "left_anti")
            o = old.select("cell_id", "event_ts", F.struct(*POSITION).alias("_old"))
            cand = cand.join(o, ["cell_id", "event_ts"], "left") \
                       .filter(F.col("_old").isNull() | (F.struct(*POSITION) < F.col("_old"))) \
                       .drop("_old")
        write_dated(cand.withColumn("processed_ts", F.current_timestamp()), out, "clean", batch_id)

        counts = quality.quality_counters(v.join(
            rejected.select(*POSITION).unionByName(accepted.select(*POSITION)), POSITION, "left_semi"))
        n_new = new_keys.count()
        newest = accepted.agg(F.max("event_ts").alias("newest_event_ts"),
                              F.max("kafka_ts").alias("last_ingest_ts")).first()
        row = (counts.withColumn("new_keys", F.lit(n_new).cast("bigint"))
               .withColumn("newest_event_ts", F.lit(newest["newest_event_ts"]).cast("timestamp"))
               .withColumn("last_ingest_ts", F.lit(newest["last_ingest_ts"]).cast("timestamp"))
               .withColumn("batch_ts", F.current_timestamp()))
        _write(row.coalesce(1), out, "quality_batches", batch_id)
        # Last of all writes: what the batch has taken care of.
        _write(quality.next_offsets(v).coalesce(1), out, "positions", batch_id)


def clean_table(spark: SparkSession, out_dir: str, dates: list[date] | None = None) -> DataFrame:
    """The stored clean table, or its rows at some event ``dates``: first wins per key over all stored batches."""
    stored = (spark.read.parquet(os.path.join(out_dir, "clean")) if dates is None
              else read_dated(spark, out_dir, "clean", dates))
    rows = ingest.first_wins(stored, values=(*ingest.SAMPLE_FIELDS, "processed_ts"))
    return rows.select("cell_id", "event_ts", *ingest.SAMPLE_FIELDS,
                       F.lit(False).alias("is_duplicate"), "processed_ts")


def partition_accounts(spark: SparkSession, out_dir: str, messages: DataFrame) -> DataFrame:
    """Per topic partition: messages by verdict, dead letters, committed position and what is left to read.

    ``messages`` is the topic as it is now; a partition without a committed
    position counts from its lowest offset.
    """
    def per_partition(name: str, partition: str, offset: str, count: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        rows = (spark.read.parquet(path) if has_files(spark, path)  # a stream without rejects has no such folder
                else spark.createDataFrame([], f"{partition} int, {offset} bigint"))
        return rows.groupBy(F.col(partition).alias("kafka_partition")).agg(F.count_distinct(offset).alias(count))

    committed = (spark.read.parquet(os.path.join(out_dir, "positions")).groupBy("kafka_partition")
                 .agg(F.max("next_offset").alias("offset")))
    df = quality.topic_offsets(messages, committed)
    for part in (per_partition("accepted", "kafka_partition", "kafka_offset", "accepted"),
                 per_partition("quarantine", "kafka_partition", "kafka_offset", "rejected"),
                 per_partition("dead_letter", "source_partition", "source_offset", "dead_letters")):
        df = df.join(part, "kafka_partition", "left")
    df = df.fillna(0, ["accepted", "rejected", "dead_letters"])
    return df.select("kafka_partition", (F.col("accepted") + F.col("rejected")).alias("received"), "accepted",
                     "rejected", "dead_letters", F.col("committed").alias("next_offset"),
                     F.greatest(F.col("high") - F.coalesce("committed", "low"), F.lit(0)).alias("lag"))


def quality_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """One cumulative snapshot per processed batch; counters survive restarts."""
    from pyspark.sql import Window
    b = spark.read.parquet(os.path.join(out_dir, "quality_batches"))
    run = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    cols = ("records_received", "records_valid", "records_invalid", "missing_field", "schema_fail",
            "range_fail", "db_error")
    newest = F.max("newest_event_ts").over(run)
    return b.select(
        F.col("batch_ts").alias("snapshot_ts"), "batch_id",
        *[F.sum(c).over(run).cast("bigint").alias(c) for c in cols],
        (F.sum("records_valid").over(run) - F.sum("new_keys").over(run)).cast("bigint").alias("records_duplicate"),
        ((F.unix_micros("batch_ts") - F.unix_micros(newest)) / F.lit(1e6)).alias("freshness_seconds"),
    ).orderBy("batch_id")


def start_ingest(spark: SparkSession, out_dir: str, checkpoint: str, cells: DataFrame, *, hooks=(),
                 source_path: str | None = None, kafka_options: dict | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None, dead_letter_topic: dict | None = None):
    """Start the ingest stream; returns the ``StreamingQuery``."""
    stream = read_topic_stream(spark, path=source_path, kafka_options=kafka_options,
                               max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(IngestBatch(out_dir, cells, hooks, dead_letter_topic)) \
                   .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
