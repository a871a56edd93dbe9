"""Hourly cell and daily site rollups, with anomaly counts attached.

Each rollup aggregates first and joins afterwards: both sides of the
anomaly join are already hash-partitioned on the group key by their own
aggregates, so the join adds no shuffle of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.strategy import checked_broadcast
from ..duckdb_sql import with_ctes

DEFAULT_INTERVAL_S = 10


def hour_of(col: str = "event_ts"):
    return F.date_trunc("hour", F.col(col))


def flagged_scores(scores: DataFrame, model_version: str | None = None) -> DataFrame:
    s = scores.filter(F.col("is_anomaly"))
    if model_version is not None:
        s = s.filter(F.col("model_version") == model_version)
    return s


def hourly_metrics(clean: DataFrame) -> DataFrame:
    """Per (cell, UTC hour): smallest labels, mean KPIs, exact p95 latency, peak users.

    ``percentile`` interpolates at rank 0.95(n-1) and keeps a value -> count
    map per group that combines on the map side, so a busy cell-hour costs
    memory in its distinct latencies, not its rows.
    """
    return clean.groupBy("cell_id", hour_of().alias("hour_ts")).agg(
        F.min("site_id").alias("site_id"),
        F.min("region").alias("region"),
        F.min("technology").alias("technology"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.percentile(F.col("latency_ms"), F.lit(0.95)).alias("p95_latency_ms"),
        F.avg("throughput_mbps").alias("avg_throughput_mbps"),
        F.avg("packet_loss_pct").alias("avg_packet_loss_pct"),
        F.max("active_users").alias("max_active_users"),
        F.avg("cpu_usage_pct").alias("avg_cpu_usage_pct"),
        F.count(F.lit(1)).cast("int").alias("sample_count"),
    )


def hourly_anomaly_counts(hourly_groups: DataFrame, scores: DataFrame,
                          model_version: str | None = None) -> DataFrame:
    """Flagged scores per cell-hour that has telemetry; 0 where none."""
    counts = (flagged_scores(scores, model_version)
              .groupBy("cell_id", hour_of().alias("hour_ts"))
              .agg(F.count(F.lit(1)).cast("int").alias("anomaly_count")))
    return (hourly_groups.select("cell_id", "hour_ts")
            .join(counts, ["cell_id", "hour_ts"], "left")
            .select("cell_id", "hour_ts", F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count")))


def hourly_cell_metrics(clean: DataFrame, scores: DataFrame,
                        model_version: str | None = None) -> DataFrame:
    """The hourly rollup with its anomaly count."""
    hourly = hourly_metrics(clean)
    counts = (flagged_scores(scores, model_version)
              .groupBy("cell_id", hour_of().alias("hour_ts"))
              .agg(F.count(F.lit(1)).cast("int").alias("anomaly_count")))
    out = hourly.join(counts, ["cell_id", "hour_ts"], "left")
    return out.select(*[c for c in hourly.columns],
                      F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"))


def daily_metrics(clean: DataFrame, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Per (site carried by the sample, UTC date): means, peak users, outage minutes.

    ``outage_minutes`` counts DOWN samples times ``interval_s`` / 60 in
    doubles: cell-minutes, not wall-clock minutes.
    """
    return clean.groupBy("site_id", F.to_date("event_ts").alias("day_ts")).agg(
        F.min("region").alias("region"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("throughput_mbps").alias("avg_throughput_mbps"),
        F.avg("packet_loss_pct").alias("avg_packet_loss_pct"),
        F.max("active_users").alias("max_active_users"),
        (F.count_if(F.col("network_status") == "DOWN").cast("double")
         * F.lit(float(interval_s)) / F.lit(60.0)).alias("outage_minutes"),
    )


def site_day_anomalies(scores: DataFrame, cells: DataFrame,
                       model_version: str | None = None) -> DataFrame:
    """Flagged scores per (current site of the cell, UTC date)."""
    dim = checked_broadcast(cells.select("cell_id", F.col("site_id").alias("_dim_site")))
    return (flagged_scores(scores, model_version).join(dim, "cell_id", "inner")
            .groupBy(F.col("_dim_site").alias("site_id"), F.to_date("event_ts").alias("day_ts"))
            .agg(F.count(F.lit(1)).cast("int").alias("anomaly_count")))


def daily_anomaly_counts(daily_groups: DataFrame, scores: DataFrame, cells: DataFrame,
                         model_version: str | None = None) -> DataFrame:
    """Flagged scores per site-day, counted through the cell dimension; 0 where none."""
    counts = site_day_anomalies(scores, cells, model_version)
    return (daily_groups.select("site_id", "day_ts").join(counts, ["site_id", "day_ts"], "left")
            .select("site_id", "day_ts", F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count")))


def daily_site_metrics(clean: DataFrame, cells: DataFrame, scores: DataFrame,
                       interval_s: int = DEFAULT_INTERVAL_S,
                       model_version: str | None = None) -> DataFrame:
    """The daily rollup with its anomaly count."""
    daily = daily_metrics(clean, interval_s)
    counts = site_day_anomalies(scores, cells, model_version)
    out = daily.join(counts, ["site_id", "day_ts"], "left")
    return out.select(*daily.columns, F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"))


def approx_hourly_p95(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p95 latency per cell-hour from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group whose rank error
    is at most 1/accuracy of the group size, and returns one of the group's
    values.  Use it where exact percentiles would hold too many distinct
    values per group.
    """
    return clean.groupBy("cell_id", hour_of().alias("hour_ts")).agg(
        F.percentile_approx("latency_ms", 0.95, accuracy).alias("p95_latency_ms"),
        F.count(F.lit(1)).cast("int").alias("sample_count"))


def approx_active_cells(clean: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct reporting cells per (region, UTC hour).

    A theta sketch per group combines on the map side.  It keeps up to
    2 ** ``log_entries`` hashes: fewer cells are counted exactly, more with a
    standard error of 2 ** (-``log_entries`` / 2), by default 0.8%.
    """
    return clean.groupBy("region", hour_of().alias("hour_ts")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("cell_id", log_entries)).cast("bigint").alias("active_cells"))


def refresh_rollups(stored_hourly: DataFrame | None, stored_daily: DataFrame | None,
                    clean: DataFrame, new_rows: DataFrame, scores: DataFrame,
                    cells: DataFrame, interval_s: int = DEFAULT_INTERVAL_S):
    """Recompute only the buckets touched by ``new_rows`` and upsert them.

    Touched buckets are the (cell, hour) and (site, day) keys of the new or
    late rows.  Each is recomputed from all clean rows of that bucket (a
    semi join keeps the recomputation proportional to the touched data) and
    replaces every non-key value of the stored bucket.
    """
    touched_h = new_rows.select("cell_id", hour_of().alias("hour_ts")).distinct()
    touched_d = new_rows.select("site_id", F.to_date("event_ts").alias("day_ts")).distinct()
    c_h = clean.withColumn("hour_ts", hour_of()).join(touched_h, ["cell_id", "hour_ts"], "left_semi")
    c_d = clean.withColumn("day_ts", F.to_date("event_ts")).join(touched_d, ["site_id", "day_ts"], "left_semi")
    fresh_h = hourly_cell_metrics(c_h.drop("hour_ts"), scores)
    fresh_d = daily_site_metrics(c_d.drop("day_ts"), cells, scores, interval_s)
    if stored_hourly is not None:
        fresh_h = stored_hourly.join(touched_h, ["cell_id", "hour_ts"], "left_anti") \
                               .select(*fresh_h.columns).unionByName(fresh_h)
    if stored_daily is not None:
        fresh_d = stored_daily.join(touched_d, ["site_id", "day_ts"], "left_anti") \
                              .select(*fresh_d.columns).unionByName(fresh_d)
    return fresh_h, fresh_d


# ---- SQL restatements (DuckDB), used by the tests ----------------------

HOURLY_SELECT = """
    SELECT cell_id, date_trunc('hour', event_ts) AS hour_ts, min(site_id) AS site_id,
           min(region) AS region, min(technology) AS technology,
           avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
           avg(throughput_mbps) AS avg_throughput_mbps, avg(packet_loss_pct) AS avg_packet_loss_pct,
           max(active_users) AS max_active_users, avg(cpu_usage_pct) AS avg_cpu_usage_pct,
           CAST(count(*) AS INTEGER) AS sample_count
    FROM clean GROUP BY ALL"""
HOURLY_FLAGS = """
    SELECT cell_id, date_trunc('hour', event_ts) AS hour_ts, CAST(count(*) AS INTEGER) AS n
    FROM scores WHERE is_anomaly GROUP BY ALL"""

HOURLY_CELL_METRICS_SQL = with_ctes(f"""
SELECT h.*, CAST(coalesce(a.n, 0) AS INTEGER) AS anomaly_count
FROM ({HOURLY_SELECT}) h LEFT JOIN ({HOURLY_FLAGS}) a USING (cell_id, hour_ts)
""", "clean", "scores")

HOURLY_ANOMALY_COUNTS_SQL = with_ctes(f"""
SELECT h.cell_id, h.hour_ts, CAST(coalesce(a.n, 0) AS INTEGER) AS anomaly_count
FROM (SELECT DISTINCT cell_id, date_trunc('hour', event_ts) AS hour_ts FROM clean) h
LEFT JOIN ({HOURLY_FLAGS}) a USING (cell_id, hour_ts)
""", "clean", "scores")

SITE_DAY_FLAGS = """
    SELECT c.site_id, CAST(s.event_ts AS DATE) AS day_ts, CAST(count(*) AS INTEGER) AS n
    FROM scores s JOIN cur_cells c USING (cell_id) WHERE s.is_anomaly GROUP BY ALL"""

DAILY_SITE_METRICS_SQL = with_ctes(f"""
SELECT d.*, CAST(coalesce(a.n, 0) AS INTEGER) AS anomaly_count
FROM (SELECT site_id, CAST(event_ts AS DATE) AS day_ts, min(region) AS region,
             avg(latency_ms) AS avg_latency_ms, avg(throughput_mbps) AS avg_throughput_mbps,
             avg(packet_loss_pct) AS avg_packet_loss_pct, max(active_users) AS max_active_users,
             CAST(count(*) FILTER (WHERE network_status = 'DOWN') AS DOUBLE) * 10.0 / 60.0 AS outage_minutes
      FROM clean GROUP BY ALL) d
LEFT JOIN ({SITE_DAY_FLAGS}) a USING (site_id, day_ts)
""", "clean", "scores", "cur_cells")

DAILY_ANOMALY_COUNTS_SQL = with_ctes(f"""
SELECT d.site_id, d.day_ts, CAST(coalesce(a.n, 0) AS INTEGER) AS anomaly_count
FROM (SELECT DISTINCT site_id, CAST(event_ts AS DATE) AS day_ts FROM clean) d
LEFT JOIN ({SITE_DAY_FLAGS}) a USING (site_id, day_ts)
""", "clean", "scores", "cur_cells")
