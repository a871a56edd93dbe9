"""Rollup refresh after each ingest batch: recompute touched buckets, upsert.

The hourly and daily tables are kept as upsert logs: each batch writes the
recomputed rows of the buckets its new samples touched under
``batch_id=N``; reading a table keeps, per bucket, the row of the latest
batch.  A recomputed bucket therefore replaces all non-key values of the
stored one, late rows simply touch old buckets again, and a replayed batch
overwrites its own folder.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollups
from ..operators.analytics import parse_instant, ts
from .ingest import clean_table, dates_of, read_dated


class RollupRefresh:
    """Ingest hook: refresh hourly and daily rollups for the touched buckets."""

    def __init__(self, scores: DataFrame, cells: DataFrame, interval_s: int = rollups.DEFAULT_INTERVAL_S):
        self.scores = scores
        self.cells = cells
        self.interval_s = interval_s

    def __call__(self, spark: SparkSession, out_dir: str, batch_id: int, new_rows: DataFrame) -> None:
        # All that a touched bucket needs lies at the event dates of the new rows.
        dates, = dates_of(new_rows, "event_ts")
        # A late message can replace a stored sample that named another site:
        # all stored versions of a new row's key count as touched.
        touched = read_dated(spark, out_dir, "clean", dates).join(
            new_rows.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "left_semi")
        scores = self.scores.where((F.col("event_ts") >= F.lit(dates[0]).cast("timestamp"))
                                   & (F.col("event_ts") < F.lit(dates[-1] + timedelta(days=1)).cast("timestamp")))
        hourly, daily = rollups.refresh_rollups(None, None, clean_table(spark, out_dir, dates), touched, scores,
                                                self.cells, self.interval_s)
        days = touched.select("site_id", F.to_date("event_ts").alias("day_ts")).distinct()
        # A site-day that lost its last sample is written without values.
        daily = days.join(daily, ["site_id", "day_ts"], "left")
        hourly.write.mode("overwrite").parquet(os.path.join(out_dir, "hourly", f"batch_id={batch_id}"))
        daily.write.mode("overwrite").parquet(os.path.join(out_dir, "daily", f"batch_id={batch_id}"))


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "hourly"), ["cell_id", "hour_ts"])


def daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "daily"), ["site_id", "day_ts"]).where("anomaly_count IS NOT NULL")


def minute_partials(clean: DataFrame) -> DataFrame:
    """Additive per-(minute, cell) sums and counts of the dashboard KPIs."""
    return clean.groupBy(F.date_trunc("minute", "event_ts").alias("minute_ts"),
                         "cell_id", "site_id", "region", "technology").agg(
        F.sum("latency_ms").alias("sum_latency_ms"),
        F.sum("throughput_mbps").alias("sum_throughput_mbps"),
        F.sum("packet_loss_pct").alias("sum_packet_loss_pct"),
        F.sum(F.col("active_users").cast("double")).alias("sum_active_users"),
        F.count(F.lit(1)).alias("samples"))


class MinuteRefresh:
    """Ingest hook: recompute the per-(minute, cell) partials of touched minutes."""

    def __call__(self, spark: SparkSession, out_dir: str, batch_id: int, new_rows: DataFrame) -> None:
        touched = new_rows.select("cell_id", F.date_trunc("minute", "event_ts").alias("minute_ts")).distinct()
        dates, = dates_of(new_rows, "event_ts")
        clean = clean_table(spark, out_dir, dates).withColumn("minute_ts", F.date_trunc("minute", "event_ts"))
        rows = clean.join(touched, ["cell_id", "minute_ts"], "left_semi").drop("minute_ts")
        minute_partials(rows).write.mode("overwrite").parquet(
            os.path.join(out_dir, "minutes", f"batch_id={batch_id}"))


def kpi_timeseries_from_partials(partials: DataFrame, clean: DataFrame, t0, t1, regions=None,
                                 technologies=None, site_ids=None, cell_ids=None) -> DataFrame:
    """Per-minute means in scope from the partial sums (exact: sums and counts add).

    Minutes that lie only partly in [t0, t1] are summed from their samples in ``clean``.
    """
    start, end = parse_instant(t0), parse_instant(t1)
    whole_to = end.replace(second=0, microsecond=0)
    whole_from = start.replace(second=0, microsecond=0)
    if whole_from < start:
        whole_from += timedelta(minutes=1)
    at = F.col("event_ts")
    edges = clean.filter(at.between(ts(start), ts(end)) & ((at < ts(whole_from)) | (at >= ts(whole_to))))
    inside = (F.col("minute_ts") >= ts(whole_from)) & (F.col("minute_ts") < ts(whole_to))
    partials = partials.filter(inside).unionByName(minute_partials(edges))
    cond = F.lit(True)
    for col, values in (("region", regions), ("technology", technologies),
                        ("site_id", site_ids), ("cell_id", cell_ids)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    g = partials.filter(cond).groupBy("minute_ts").agg(
        *[F.sum(f"sum_{k}").alias(f"_s_{k}") for k in
          ("latency_ms", "throughput_mbps", "packet_loss_pct", "active_users")],
        F.sum("samples").alias("samples"))
    return g.select("minute_ts", *[(F.col(f"_s_{k}") / F.col("samples")).alias(f"avg_{k}") for k in
                                   ("latency_ms", "throughput_mbps", "packet_loss_pct", "active_users")],
                    F.col("samples").cast("bigint").alias("samples")).orderBy("minute_ts")


def minute_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Partials of each (minute, cell) from the batch that touched it last, all its label sets included."""
    log = spark.read.parquet(os.path.join(out_dir, "minutes"))
    last = log.groupBy("minute_ts", "cell_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["minute_ts", "cell_id", "batch_id"], "left_semi").drop("batch_id")
