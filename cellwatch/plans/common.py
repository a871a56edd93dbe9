"""Shared inputs of the jobs: sources, clean rows, current dimensions, incidents.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per feed (``metric_messages``, ``cells``, ``sites``, ``incident_log``,
``model_scores``, ``dlq_messages``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.validation import MAX_AGE_SECONDS, MAX_FUTURE_SECONDS
from ..operators import dimensions, features, ingest
from ..operators.analytics import parse_instant, ts
from ..session import checkpoint_dir, prepare
from ..sources.tables import read_table

# End of the reporting day of the telemetry feeds: the default "now" of the
# time-window queries, so their results do not depend on the wall clock.
DEFAULT_AS_OF = "2026-03-03T00:00:00Z"


# The largest method, in bytes, that the JVM compiles.  Validation generates a larger
# one, which would be interpreted; above this limit Spark generates smaller methods.
COMPILED_METHOD_BYTES = 8000


def source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark).conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)
    return read_table(spark, base_dir, name)


def within(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows whose timestamp ``column`` lies in [start, end]; ``None`` leaves that side open."""
    if start is not None:
        df = df.filter(F.col(column) >= ts(start))
    if end is not None:
        df = df.filter(F.col(column) <= ts(end))
    return df


def messages_about(messages: DataFrame, event_from=None, event_to=None) -> DataFrame:
    """Messages that can hold an accepted sample with event time in [event_from, event_to].

    An accepted sample is ingested at most ``MAX_FUTURE_SECONDS`` before and
    ``MAX_AGE_SECONDS`` after its event time, and so are its repeats.  The
    filter on ``kafka_ts`` therefore loses none of them, and it reaches the scan.
    """
    start = None if event_from is None else parse_instant(event_from) - timedelta(seconds=MAX_FUTURE_SECONDS)
    end = None if event_to is None else parse_instant(event_to) + timedelta(seconds=MAX_AGE_SECONDS)
    return within(messages, "kafka_ts", start, end)


def validated(spark: SparkSession, base_dir: str, with_bytes: bool = False,
              event_from=None, event_to=None) -> DataFrame:
    """Verdicts and typed fields of all messages (or those about a time range), materialised once.

    Materialising keeps later filters (``is_valid``, time ranges) from being
    pushed into the validator's projections, where they would evaluate the
    typing expressions a second time.  The original payload bytes are kept
    only when asked for (quarantine needs them).
    """
    messages = messages_about(source(spark, base_dir, "metric_messages"), event_from, event_to)
    v = ingest.validated_messages(messages, source(spark, base_dir, "cells"))
    return materialize(v if with_bytes else v.drop("payload"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where one result feeds several branches of a plan, so the input is
    parsed once; a lost executor re-reads the checkpoint instead of
    recomputing from the raw messages.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def clean(spark: SparkSession, base_dir: str, reuse: bool = True, event_from=None, event_to=None) -> DataFrame:
    """Clean rows of the metric messages, materialised as a table would be stored.

    With ``event_from`` or ``event_to``, exactly the clean rows of that range
    of event time; only messages that can belong to it are parsed.
    """
    rows = within(ingest.clean_rows(validated(spark, base_dir, event_from=event_from, event_to=event_to)),
                  "event_ts", event_from, event_to)
    return materialize(rows) if reuse else rows


def newest_rows(times: Column, table: DataFrame, since: Callable[[datetime | None], DataFrame], enough: int) -> DataFrame:
    """Rows that hold the ``enough`` newest ones, without reading the whole history.

    ``since(start)`` returns all rows from ``start`` on (``None``: all there
    are).  Where to start is chosen by how many rows ``table`` has in each of its
    ``times``, such as hours or dates; if too few rows of the wanted kind turn up,
    the start moves back until four times as many have been read.
    """
    slices = (table.groupBy(F.unix_seconds(times).alias("at")).count().orderBy(F.desc("at"))).collect()
    wanted, seen = 2 * enough, 0
    for at, count in slices[:-1]:
        seen += count
        if seen >= wanted:
            rows = since(datetime.fromtimestamp(at, timezone.utc))
            if rows.limit(enough).count() >= enough:
                return rows
            wanted = 4 * seen
    return since(None)


def newest_clean(spark: SparkSession, base_dir: str, enough: int, stored: str | None = None) -> DataFrame:
    """Clean rows that hold the ``enough`` newest samples, from the messages or a folder of ``stored`` tables by date."""
    if stored is None:
        return newest_rows(F.date_trunc("hour", "kafka_ts"), source(spark, base_dir, "metric_messages"),
                           lambda start: clean(spark, base_dir, event_from=start), enough)
    rows, day = prepare(spark).read.parquet(f"{stored}/clean"), F.col("event_date")
    return newest_rows(day.cast("timestamp"), rows,
                       lambda start: rows if start is None else rows.where(day >= F.lit(start.date())), enough)


def current_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.upsert_cells(source(spark, base_dir, "cells"))


def current_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.upsert_sites(source(spark, base_dir, "sites"))


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.incidents_table(source(spark, base_dir, "incident_log"))


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return source(spark, base_dir, "model_scores")


def baselines_from(clean_rows: DataFrame, cells: DataFrame, incident_rows: DataFrame) -> DataFrame:
    """Baselines of every cell, computed once: their size check and their joins read the stored rows."""
    return materialize(features.cell_baselines(features.normal_samples(clean_rows, cells, incident_rows)))
