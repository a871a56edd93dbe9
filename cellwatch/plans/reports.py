"""Rollup, dashboard, read-API and example-report jobs over the stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import dimensions, ingest, quality, rollups
from .common import (DEFAULT_AS_OF, clean, current_cells, current_sites, incidents, materialize,
                     newest_clean, newest_rows, scores, source, validated, within)
from .ingest import quality_snapshots


# ---- dimensions ----------------------------------------------------------

def upsert_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_sites(spark, base_dir)


def upsert_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_cells(spark, base_dir)


def merge_incident_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return incidents(spark, base_dir)


def list_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.list_sites(current_sites(spark, base_dir))


def list_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.list_cells(current_cells(spark, base_dir), current_sites(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str, regions=None, site_ids=None) -> DataFrame:
    return dimensions.filter_options(current_cells(spark, base_dir), current_sites(spark, base_dir),
                                     regions, site_ids)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.check_constraints(current_sites(spark, base_dir), current_cells(spark, base_dir),
                                        incidents(spark, base_dir), clean(spark, base_dir))


# ---- rollups ---------------------------------------------------------------

def hourly_cell_metrics(spark: SparkSession, base_dir: str, model_version: str | None = None) -> DataFrame:
    return rollups.hourly_cell_metrics(clean(spark, base_dir), scores(spark, base_dir), model_version)


def hourly_anomaly_counts(spark: SparkSession, base_dir: str, model_version: str | None = None) -> DataFrame:
    groups = rollups.hourly_metrics(clean(spark, base_dir)).select("cell_id", "hour_ts")
    return rollups.hourly_anomaly_counts(groups, scores(spark, base_dir), model_version)


def daily_site_metrics(spark: SparkSession, base_dir: str, interval_s: int = rollups.DEFAULT_INTERVAL_S,
                       model_version: str | None = None) -> DataFrame:
    return rollups.daily_site_metrics(clean(spark, base_dir), current_cells(spark, base_dir),
                                      scores(spark, base_dir), interval_s, model_version)


def daily_anomaly_counts(spark: SparkSession, base_dir: str, model_version: str | None = None) -> DataFrame:
    groups = clean(spark, base_dir).select("site_id", F.to_date("event_ts").alias("day_ts")).distinct()
    return rollups.daily_anomaly_counts(groups, scores(spark, base_dir), current_cells(spark, base_dir),
                                        model_version)


def approx_hourly_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_hourly_p95(clean(spark, base_dir))


def approx_active_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_active_cells(clean(spark, base_dir))


# ---- dashboard ---------------------------------------------------------------

def _scope(spark, base_dir, as_of, t0, t1, hours=12, regions=None, technologies=None,
           site_ids=None, cell_ids=None):
    start, end = A.default_window(as_of, hours, t0, t1)
    rows = clean(spark, base_dir, event_from=start, event_to=end)
    return A.scope_filter(rows, start, end, regions, technologies, site_ids, cell_ids)


def scope_filter(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                 regions=None, technologies=None, site_ids=None, cell_ids=None) -> DataFrame:
    return _scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies, site_ids, cell_ids)


def active_cells(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                 regions=None, technologies=None, site_ids=None) -> DataFrame:
    return A.active_cells(_scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies, site_ids))


def availability_pct(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                     regions=None, technologies=None, site_ids=None, cell_ids=None) -> DataFrame:
    return A.availability_pct(_scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies,
                                     site_ids, cell_ids))


def kpi_averages(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                 regions=None, technologies=None, site_ids=None, cell_ids=None) -> DataFrame:
    return A.kpi_averages(_scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies,
                                 site_ids, cell_ids))


def anomaly_count(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                  regions=None, technologies=None) -> DataFrame:
    return A.anomaly_count(scores(spark, base_dir),
                           _scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies))


def kpi_timeseries(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                   regions=None, technologies=None, site_ids=None, cell_ids=None) -> DataFrame:
    return A.kpi_timeseries(_scope(spark, base_dir, as_of, t0, t1, 12, regions, technologies,
                                   site_ids, cell_ids))


def anomaly_timeseries(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None,
                       t1=None) -> DataFrame:
    start, end = A.default_window(as_of, 12, t0, t1)
    return A.anomaly_timeseries(scores(spark, base_dir), start, end)


def worst_cells_p95(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None, t1=None,
                    regions=None, technologies=None, limit: int = 20) -> DataFrame:
    start, end = A.default_window(as_of, 12, t0, t1)
    # The last hour of the range counts whole.
    rows = clean(spark, base_dir, event_from=start, event_to=end + timedelta(hours=1))
    hourly = rollups.hourly_cell_metrics(rows, scores(spark, base_dir))
    return A.worst_cells_p95(hourly, start, end, regions, technologies, limit)


def active_incidents(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.active_incidents(incidents(spark, base_dir), as_of)


def freshness(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Age of the newest sample, from the stored clean table if a ``warehouse`` folder is given."""
    return A.freshness(newest_clean(spark, base_dir, 1, warehouse), as_of)


def kpi_status_bands(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Band of each headline tile; consumer lag has no live value in a batch run."""
    v = validated(spark, base_dir)
    clean_rows = ingest.clean_rows(v)
    values = {
        "availability": A.availability_pct(_scope_of(clean_rows, as_of)).first()[0],
        "active_incidents": A.active_incidents(incidents(spark, base_dir), as_of).first()[0],
        "invalid_records": quality.quality_counters(v).first()["records_invalid"],
        "freshness": A.freshness(clean_rows, as_of).first()[0],
        "consumer_lag": None,
    }
    row = spark.createDataFrame([tuple(None if x is None else float(x) for x in values.values())],
                                ", ".join(f"{k} double" for k in values))
    return A.kpi_status_bands(row)


def _scope_of(clean_rows, as_of, hours=12):
    start, end = A.default_window(as_of, hours)
    return A.scope_filter(clean_rows, start, end)


def latest_quality(spark: SparkSession, base_dir: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """The newest quality snapshots; a quality table in ``out_dir`` is first brought up to date."""
    return quality.latest_quality(quality_snapshots(spark, base_dir, out_dir), n)


def quality_timeseries(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t0=None,
                       t1=None) -> DataFrame:
    start, end = A.default_window(as_of, 3, t0, t1)
    return quality.quality_timeseries(quality.quality_snapshots(validated(spark, base_dir)), start, end)


def recent_invalid(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """The newest rejected messages; only messages since the oldest of them are checked."""
    def since(start) -> DataFrame:
        rejected = ingest.quarantine_invalid(validated(spark, base_dir, with_bytes=True, event_from=start))
        return within(rejected, "ingest_ts", start)

    messages = source(spark, base_dir, "metric_messages")
    return A.recent_invalid(newest_rows(F.date_trunc("hour", "kafka_ts"), messages, since, limit), limit)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of a consumer group that has committed nothing on the metrics topic."""
    return quality.consumer_lag(quality.topic_offsets(source(spark, base_dir, "metric_messages")))


# ---- read API -------------------------------------------------------------------

def recent_metrics(spark: SparkSession, base_dir: str, limit: int = 50, warehouse: str | None = None) -> DataFrame:
    """The newest samples, from the stored clean table if a ``warehouse`` folder is given."""
    return A.recent_metrics(newest_clean(spark, base_dir, A.capped(limit), warehouse), limit)


def recent_anomalies(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    return A.recent_anomalies(scores(spark, base_dir), limit)


def cell_latest_metrics(spark: SparkSession, base_dir: str, cell_ids=None) -> DataFrame:
    return A.cell_latest_metrics(clean(spark, base_dir), current_cells(spark, base_dir), cell_ids)


def cell_recent_history(spark: SparkSession, base_dir: str, n: int = 30, cell_ids=None) -> DataFrame:
    return A.cell_recent_history(clean(spark, base_dir), n, cell_ids)


def cell_latest_score(spark: SparkSession, base_dir: str, cell_ids=None) -> DataFrame:
    return A.cell_latest_score(scores(spark, base_dir), cell_ids)


# ---- example reports ------------------------------------------------------------

def top_latency_cells(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: float = 6) -> DataFrame:
    since, _ = A.default_window(as_of, hours)
    return A.top_latency_cells(clean(spark, base_dir, event_from=since), as_of, hours)


def top_loss_sites(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: float = 6) -> DataFrame:
    since, _ = A.default_window(as_of, hours)
    return A.top_loss_sites(clean(spark, base_dir, event_from=since), as_of, hours)


def anomalies_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.anomalies_by_region(scores(spark, base_dir), clean(spark, base_dir))


def throughput_by_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.throughput_by_technology(clean(spark, base_dir))


def repeat_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.repeat_incidents(incidents(spark, base_dir))


def latency_by_load_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.latency_by_load_bucket(clean(spark, base_dir))
