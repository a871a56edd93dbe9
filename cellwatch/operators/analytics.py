"""Operational KPI queries: dashboard panels, read-API lookups and reports.

Per-cell lookups answer for every cell at once (with an optional cell
filter) so one distributed job replaces a request per cell.  Top-k lists end
their ordering with the key, so ties never make results unstable.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.strategy import checked_broadcast
from ..duckdb_sql import with_ctes

LIST_LIMIT, LIST_LIMIT_CAP = 50, 200
SCOPE_COLUMNS = ("cell_id", "event_ts", "site_id", "region", "technology", "active_users",
                 "throughput_mbps", "latency_ms", "packet_loss_pct", "network_status")


def round_half_up(col, digits: int) -> Column:
    """Round to ``digits`` decimals, half away from zero on the value's decimal form.

    The double is first taken to 9 decimals, so float noise from a mean or
    an interpolation (237.64999999999998 for 237.65) does not decide a tie.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,9)"), digits).cast("double")


def ts(value) -> Column:
    """A timestamp column from a ``datetime`` or ISO text (``Z`` or an offset)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        value = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.to_timestamp(F.lit(value))


def parse_instant(value) -> datetime:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return datetime.fromisoformat(str(value).replace("Z", "+00:00")).astimezone(timezone.utc)


def capped(limit: int | None) -> int:
    return min(int(limit if limit is not None else LIST_LIMIT), LIST_LIMIT_CAP)


def default_window(as_of, hours: float, t0=None, t1=None):
    end = parse_instant(t1 if t1 is not None else as_of)
    start = parse_instant(t0) if t0 is not None else end - timedelta(hours=hours)
    return start, end


def scope_filter(clean: DataFrame, t0, t1, regions=None, technologies=None,
                 site_ids=None, cell_ids=None) -> DataFrame:
    """Clean samples with event_ts in [t0, t1] and in the given lists (``None`` = all).

    Plain column predicates: on a stored, date-partitioned clean table they
    prune partitions and push down to the Parquet scan.
    """
    cond = F.col("event_ts").between(ts(t0), ts(t1))
    for col, values in (("region", regions), ("technology", technologies),
                        ("site_id", site_ids), ("cell_id", cell_ids)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    return clean.filter(cond).select(*SCOPE_COLUMNS)


def active_cells(scoped: DataFrame) -> DataFrame:
    return scoped.agg(F.count_distinct("cell_id").alias("active_cells"))


def availability_pct(scoped: DataFrame) -> DataFrame:
    return scoped.agg(F.try_divide(100.0 * F.count_if(F.col("network_status") == "UP"),
                                   F.count(F.lit(1))).cast("double").alias("availability_pct"))


def kpi_averages(scoped: DataFrame) -> DataFrame:
    return scoped.agg(F.avg("latency_ms").alias("avg_latency_ms"),
                      F.avg("throughput_mbps").alias("avg_throughput_mbps"))


def anomaly_count(scores: DataFrame, scoped: DataFrame) -> DataFrame:
    """Flagged scores whose samples are in scope; two flagged versions count twice."""
    flagged = scores.filter("is_anomaly").select("cell_id", "event_ts")
    joined = flagged.join(scoped.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "inner")
    return joined.agg(F.count(F.lit(1)).alias("anomalies"))


def kpi_timeseries(scoped: DataFrame) -> DataFrame:
    """Per-minute means of latency, throughput, loss and users; empty minutes absent."""
    return (scoped.groupBy(F.date_trunc("minute", "event_ts").alias("minute_ts"))
            .agg(F.avg("latency_ms").alias("avg_latency_ms"),
                 F.avg("throughput_mbps").alias("avg_throughput_mbps"),
                 F.avg("packet_loss_pct").alias("avg_packet_loss_pct"),
                 F.avg("active_users").alias("avg_active_users"),
                 F.count(F.lit(1)).alias("samples"))
            .orderBy("minute_ts"))


def anomaly_timeseries(scores: DataFrame, t0, t1) -> DataFrame:
    return (scores.filter(F.col("is_anomaly") & F.col("event_ts").between(ts(t0), ts(t1)))
            .groupBy(F.date_trunc("minute", "event_ts").alias("minute_ts"))
            .agg(F.count(F.lit(1)).alias("anomalies")).orderBy("minute_ts"))


def worst_cells_p95(hourly: DataFrame, t0, t1, regions=None, technologies=None,
                    limit: int = 20) -> DataFrame:
    """Top cell-hours by p95 latency rounded to 1 decimal; a cell may repeat."""
    cond = F.col("hour_ts").between(ts(t0), ts(t1))
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if technologies is not None:
        cond = cond & F.col("technology").isin(list(technologies))
    return (hourly.filter(cond)
            .select("cell_id", "hour_ts", "region", "technology",
                    round_half_up("p95_latency_ms", 1).alias("p95_latency_ms"),
                    round_half_up("avg_packet_loss_pct", 2).alias("avg_packet_loss_pct"),
                    "max_active_users", "anomaly_count")
            .orderBy(F.desc_nulls_last("p95_latency_ms"), "cell_id", "hour_ts")
            .limit(limit))


def top_latency_cells(clean: DataFrame, as_of, hours: float = 6, limit: int = 10) -> DataFrame:
    since = parse_instant(as_of) - timedelta(hours=hours)
    g = (clean.filter(F.col("event_ts") > ts(since))
         .groupBy("cell_id", "region", "technology").agg(F.avg("latency_ms").alias("_m")))
    return (g.orderBy(F.desc("_m"), "cell_id", "region", "technology").limit(limit)
            .select("cell_id", "region", "technology", round_half_up("_m", 2).alias("avg_latency_ms")))


def top_loss_sites(clean: DataFrame, as_of, hours: float = 6, limit: int = 10) -> DataFrame:
    since = parse_instant(as_of) - timedelta(hours=hours)
    g = (clean.filter(F.col("event_ts") > ts(since))
         .groupBy("site_id", "region").agg(F.avg("packet_loss_pct").alias("_m")))
    return (g.orderBy(F.desc("_m"), "site_id", "region").limit(limit)
            .select("site_id", "region", round_half_up("_m", 3).alias("avg_packet_loss_pct")))


def anomalies_by_region(scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Flagged scores per region of their sample, most first.

    Scores are aggregated per sample before the join, so the join moves one
    row per flagged sample rather than one per score.
    """
    per_sample = (scores.filter("is_anomaly").groupBy("cell_id", "event_ts")
                  .agg(F.count(F.lit(1)).alias("_n")))
    joined = per_sample.join(clean.select("cell_id", "event_ts", "region"), ["cell_id", "event_ts"])
    return (joined.groupBy("region").agg(F.sum("_n").cast("bigint").alias("anomalies"))
            .orderBy(F.desc("anomalies"), "region"))


def throughput_by_technology(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("technology")
            .agg(round_half_up(F.avg("throughput_mbps"), 1).alias("avg_throughput_mbps"),
                 F.count(F.lit(1)).alias("samples"))
            .orderBy("technology"))


def repeat_incidents(incidents: DataFrame, limit: int = 15) -> DataFrame:
    return (incidents.groupBy("cell_id", "incident_type").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.desc("incidents"), "cell_id", "incident_type").limit(limit))


def load_bucket(users: Column, low: int = 0, high: int = 1200, buckets: int = 8) -> Column:
    """1 + floor(users / width) inside [low, high); ``buckets + 1`` at or above ``high``."""
    width = (high - low) // buckets
    return (F.when(users >= high, F.lit(buckets + 1))
             .when(users < low, F.lit(0))
             .otherwise(F.floor((users - low) / F.lit(width)).cast("int") + 1)).cast("int")


def latency_by_load_bucket(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(load_bucket(F.col("active_users")).alias("bucket"))
            .agg(round_half_up(F.avg("latency_ms"), 1).alias("avg_latency_ms"),
                 F.count(F.lit(1)).alias("samples"))
            .orderBy("bucket"))


def recent_metrics(clean: DataFrame, limit: int | None = LIST_LIMIT) -> DataFrame:
    return (clean.orderBy(F.desc("event_ts"), "cell_id").limit(capped(limit))
            .select("cell_id", "event_ts", "site_id", "region", "technology", "latency_ms",
                    "throughput_mbps", "packet_loss_pct", "network_status"))


def recent_anomalies(scores: DataFrame, limit: int | None = LIST_LIMIT) -> DataFrame:
    return (scores.filter("is_anomaly")
            .orderBy(F.desc("event_ts"), "cell_id", "model_version").limit(capped(limit))
            .select("cell_id", "event_ts", "model_version", "anomaly_score"))


def recent_invalid(quarantine: DataFrame, limit: int = 50) -> DataFrame:
    return (quarantine.orderBy(F.desc("ingest_ts"), "kafka_partition", "kafka_offset").limit(limit)
            .select("ingest_ts", "kafka_partition", "kafka_offset", "error_class", "error_reason"))


def _only(df: DataFrame, cell_ids) -> DataFrame:
    return df if cell_ids is None else df.filter(F.col("cell_id").isin(list(cell_ids)))


def cell_latest_metrics(clean: DataFrame, cells: DataFrame, cell_ids=None) -> DataFrame:
    """Newest sample of every cell (``max_by`` per cell, partially combined) with capacity."""
    fields = [c for c in ("event_ts", "site_id", "region", "technology", "active_users",
                          "throughput_mbps", "latency_ms", "packet_loss_pct", "signal_strength_dbm",
                          "cpu_usage_pct", "memory_usage_pct", "network_status")]
    latest = (_only(clean, cell_ids).groupBy("cell_id")
              .agg(F.max_by(F.struct(*fields), F.col("event_ts")).alias("_r"))
              .select("cell_id", "_r.*"))
    cap = checked_broadcast(cells.select("cell_id", "max_capacity_users"))
    return latest.join(cap, "cell_id", "left")


def cell_recent_history(clean: DataFrame, n: int = 30, cell_ids=None) -> DataFrame:
    """Each cell's newest ``n`` samples, numbered oldest first.

    The rank filter becomes a ``WindowGroupLimit`` that keeps at most ``n``
    rows per cell on the map side, so a busy cell ships only ``n`` rows per
    input partition to the final window.
    """
    w = Window.partitionBy("cell_id").orderBy(F.desc("event_ts"))
    top = _only(clean, cell_ids).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    cnt = Window.partitionBy("cell_id")
    return top.select(
        "cell_id", "event_ts",
        (F.count(F.lit(1)).over(cnt) - F.col("_rn") + 1).cast("int").alias("pos"),
        "latency_ms", "throughput_mbps", "packet_loss_pct", "active_users", "network_status")


def cell_latest_score(scores: DataFrame, cell_ids=None) -> DataFrame:
    fields = ("event_ts", "model_version", "anomaly_score", "is_anomaly")
    return (_only(scores, cell_ids).groupBy("cell_id")
            .agg(F.max_by(F.struct(*fields), F.struct("event_ts", "model_version")).alias("_r"))
            .select("cell_id", "_r.*"))


def active_incidents(incidents: DataFrame, as_of) -> DataFrame:
    at = ts(as_of)
    return incidents.agg(F.count_if((F.col("start_ts") <= at)
                                    & (F.col("end_ts").isNull() | (F.col("end_ts") >= at)))
                         .cast("bigint").alias("active_incidents"))


def freshness(clean: DataFrame, as_of) -> DataFrame:
    """Seconds from the newest stored sample to ``as_of``; NULL when empty."""
    newest = F.max("event_ts")
    secs = (F.unix_micros(ts(as_of)) - F.unix_micros(newest)) / F.lit(1_000_000.0)
    return clean.agg(secs.cast("double").alias("freshness_seconds"))


def band(value: Column, low: float, high: float, higher_is_better: bool = False) -> Column:
    """Traffic-light band with step thresholds; a value on a threshold takes the band above."""
    if higher_is_better:
        b = F.when(value < low, "red").when(value < high, "yellow").otherwise("green")
    else:
        b = F.when(value < low, "green").when(value < high, "yellow").otherwise("red")
    return F.when(value.isNotNull(), b)


# Tile thresholds: (tile, low, high, higher_is_better).
STATUS_BANDS = (
    ("availability", 90.0, 97.0, True),
    ("active_incidents", 1.0, 5.0, False),
    ("invalid_records", 1.0, 50.0, False),
    ("consumer_lag", 500.0, 5000.0, False),
    ("freshness", 30.0, 120.0, False),
)


def kpi_status_bands(values: DataFrame) -> DataFrame:
    """Band of each tile.  ``values`` has one row with a double column per tile."""
    parts = []
    for tile, low, high, better in STATUS_BANDS:
        v = F.col(tile).cast("double")
        parts.append(values.select(F.lit(tile).alias("tile"), v.alias("value"),
                                   band(v, low, high, better).alias("band")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




def network_health(clean: DataFrame, alerts: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Health of the last ``minutes``: cells, % up, mean KPIs and alerts raised."""
    since = ts(parse_instant(as_of) - timedelta(minutes=minutes))
    recent = clean.filter(F.col("event_ts") > since)
    n = F.count(F.lit(1))
    kpis = recent.agg(
        F.count_distinct("cell_id").alias("active_cells"),
        F.try_divide(100.0 * F.count_if(F.col("network_status") == "UP"), n).alias("_up"),
        F.avg("latency_ms").alias("_lat"), F.avg("throughput_mbps").alias("_thr"),
        F.avg("packet_loss_pct").alias("_loss"))
    kpis = kpis.select(
        "active_cells",
        round_half_up("_up", 1).alias("health_pct"),
        round_half_up("_lat", 1).alias("avg_latency_ms"),
        round_half_up("_thr", 1).alias("avg_throughput_mbps"),
        round_half_up("_loss", 2).alias("avg_packet_loss_pct"))
    n_alerts = alerts.filter(F.col("event_ts") > since).count()
    return kpis.withColumn("active_alerts", F.lit(n_alerts).cast("bigint"))


# ---- SQL restatements (DuckDB) at the default scope, used by the tests ----
_T0, _T1 = "TIMESTAMP '2026-03-02 12:00:00'", "TIMESTAMP '2026-03-03 00:00:00'"
_SCOPE = f"SELECT * FROM clean WHERE event_ts BETWEEN {_T0} AND {_T1}"


def _r(x: str, n: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 9)), {n}) AS DOUBLE)"


SCOPE_FILTER_SQL = with_ctes(f"""
SELECT cell_id, event_ts, site_id, region, technology, active_users, throughput_mbps, latency_ms,
       packet_loss_pct, network_status FROM ({_SCOPE})""", "clean")
ACTIVE_CELLS_SQL = with_ctes(f"SELECT count(DISTINCT cell_id) AS active_cells FROM ({_SCOPE})", "clean")
AVAILABILITY_PCT_SQL = with_ctes(f"""
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE network_status = 'UP') / count(*) END AS availability_pct
FROM ({_SCOPE})""", "clean")
KPI_AVERAGES_SQL = with_ctes(f"""
SELECT avg(latency_ms) AS avg_latency_ms, avg(throughput_mbps) AS avg_throughput_mbps FROM ({_SCOPE})""",
                             "clean")
ANOMALY_COUNT_SQL = with_ctes(f"""
SELECT count(*) AS anomalies FROM scores s JOIN ({_SCOPE}) c USING (cell_id, event_ts) WHERE s.is_anomaly""",
                              "clean", "scores")
KPI_TIMESERIES_SQL = with_ctes(f"""
SELECT date_trunc('minute', event_ts) AS minute_ts, avg(latency_ms) AS avg_latency_ms,
       avg(throughput_mbps) AS avg_throughput_mbps, avg(packet_loss_pct) AS avg_packet_loss_pct,
       avg(active_users) AS avg_active_users, count(*) AS samples
FROM ({_SCOPE}) GROUP BY ALL ORDER BY minute_ts""", "clean")
ANOMALY_TIMESERIES_SQL = with_ctes(f"""
SELECT date_trunc('minute', event_ts) AS minute_ts, count(*) AS anomalies FROM scores
WHERE is_anomaly AND event_ts BETWEEN {_T0} AND {_T1} GROUP BY ALL ORDER BY minute_ts""", "scores")
WORST_CELLS_P95_SQL = with_ctes(f"""
SELECT h.cell_id, h.hour_ts, h.region, h.technology, {_r('h.p95_latency_ms', 1)} AS p95_latency_ms,
       {_r('h.avg_packet_loss_pct', 2)} AS avg_packet_loss_pct, h.max_active_users,
       CAST(coalesce(a.n, 0) AS INTEGER) AS anomaly_count
FROM (SELECT cell_id, date_trunc('hour', event_ts) AS hour_ts, min(region) AS region,
             min(technology) AS technology, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
             avg(packet_loss_pct) AS avg_packet_loss_pct, max(active_users) AS max_active_users
      FROM clean GROUP BY ALL) h
LEFT JOIN (SELECT cell_id, date_trunc('hour', event_ts) AS hour_ts, count(*) AS n FROM scores
           WHERE is_anomaly GROUP BY ALL) a USING (cell_id, hour_ts)
WHERE h.hour_ts BETWEEN {_T0} AND {_T1}
ORDER BY p95_latency_ms DESC NULLS LAST, cell_id, hour_ts LIMIT 20""", "clean", "scores")
ACTIVE_INCIDENTS_SQL = with_ctes(f"""
SELECT count(*) FILTER (WHERE start_ts <= {_T1} AND (end_ts IS NULL OR end_ts >= {_T1})) AS active_incidents
FROM incidents""", "incidents")
FRESHNESS_SQL = with_ctes(f"""
SELECT (epoch_us({_T1}) - epoch_us(max(event_ts))) / 1e6 AS freshness_seconds FROM clean""", "clean")
TOP_LATENCY_CELLS_SQL = with_ctes(f"""
SELECT cell_id, region, technology, {_r('m', 2)} AS avg_latency_ms
FROM (SELECT cell_id, region, technology, avg(latency_ms) AS m FROM clean
      WHERE event_ts > {_T1} - INTERVAL 6 HOUR GROUP BY ALL)
ORDER BY m DESC, cell_id, region, technology LIMIT 10""", "clean")
TOP_LOSS_SITES_SQL = with_ctes(f"""
SELECT site_id, region, {_r('m', 3)} AS avg_packet_loss_pct
FROM (SELECT site_id, region, avg(packet_loss_pct) AS m FROM clean
      WHERE event_ts > {_T1} - INTERVAL 6 HOUR GROUP BY ALL)
ORDER BY m DESC, site_id, region LIMIT 10""", "clean")
ANOMALIES_BY_REGION_SQL = with_ctes("""
SELECT c.region, count(*) AS anomalies FROM scores s JOIN clean c USING (cell_id, event_ts)
WHERE s.is_anomaly GROUP BY ALL ORDER BY anomalies DESC, region""", "clean", "scores")
THROUGHPUT_BY_TECHNOLOGY_SQL = with_ctes(f"""
SELECT technology, {_r('avg(throughput_mbps)', 1)} AS avg_throughput_mbps, count(*) AS samples
FROM clean GROUP BY ALL ORDER BY technology""", "clean")
REPEAT_INCIDENTS_SQL = with_ctes("""
SELECT cell_id, incident_type, count(*) AS incidents FROM incidents GROUP BY ALL
ORDER BY incidents DESC, cell_id, incident_type LIMIT 15""", "incidents")
LATENCY_BY_LOAD_BUCKET_SQL = with_ctes(f"""
SELECT CAST(CASE WHEN active_users >= 1200 THEN 9 ELSE 1 + active_users // 150 END AS INTEGER) AS bucket,
       {_r('avg(latency_ms)', 1)} AS avg_latency_ms, count(*) AS samples
FROM clean GROUP BY ALL ORDER BY bucket""", "clean")
RECENT_METRICS_SQL = with_ctes("""
SELECT cell_id, event_ts, site_id, region, technology, latency_ms, throughput_mbps, packet_loss_pct,
       network_status FROM clean ORDER BY event_ts DESC, cell_id LIMIT 50""", "clean")
RECENT_ANOMALIES_SQL = with_ctes("""
SELECT cell_id, event_ts, model_version, anomaly_score FROM scores WHERE is_anomaly
ORDER BY event_ts DESC, cell_id, model_version LIMIT 50""", "scores")
CELL_LATEST_METRICS_SQL = with_ctes("""
SELECT c.cell_id, c.event_ts, c.site_id, c.region, c.technology, c.active_users, c.throughput_mbps,
       c.latency_ms, c.packet_loss_pct, c.signal_strength_dbm, c.cpu_usage_pct, c.memory_usage_pct,
       c.network_status, k.max_capacity_users
FROM clean c LEFT JOIN cur_cells k USING (cell_id)
QUALIFY row_number() OVER (PARTITION BY c.cell_id ORDER BY c.event_ts DESC) = 1""", "clean", "cur_cells")
CELL_RECENT_HISTORY_SQL = with_ctes("""
SELECT cell_id, event_ts, CAST(row_number() OVER (PARTITION BY cell_id ORDER BY event_ts) AS INTEGER) AS pos,
       latency_ms, throughput_mbps, packet_loss_pct, active_users, network_status
FROM (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC) <= 30)""",
                                    "clean")
NETWORK_HEALTH_SQL = with_ctes(f"""
SELECT count(DISTINCT cell_id) AS active_cells,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE {_r("100.0 * count(*) FILTER (WHERE network_status = 'UP') / count(*)", 1)} END AS health_pct,
       {_r('avg(latency_ms)', 1)} AS avg_latency_ms,
       {_r('avg(throughput_mbps)', 1)} AS avg_throughput_mbps,
       {_r('avg(packet_loss_pct)', 2)} AS avg_packet_loss_pct,
       (SELECT count(*) FROM (SELECT DISTINCT s.cell_id, s.event_ts FROM scores s
                              JOIN clean c USING (cell_id, event_ts) JOIN cur_cells k USING (cell_id)
                              WHERE s.is_anomaly AND s.event_ts > {_T1} - INTERVAL 15 MINUTE)) AS active_alerts
FROM clean WHERE event_ts > {_T1} - INTERVAL 15 MINUTE""", "clean", "scores", "cur_cells")
