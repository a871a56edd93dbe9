"""Detector inputs: normal rows, lags, per-cell baselines and the 17 features.

The feature row of a sample is its 7 KPIs, utilisation of its cell's
capacity, 7 z-scores against its cell's baseline and two deltas since the
cell's previous sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.strategy import checked_broadcast
from ..duckdb_sql import with_ctes
from ..schemas import KPI_FIELDS
from .sequence import outside_intervals, previous_values

FEATURE_COLUMNS = (*KPI_FIELDS, "utilization", *[f"z_{k}" for k in KPI_FIELDS],
                   "d_latency_ms", "d_throughput_mbps")


def lag_metrics(clean: DataFrame) -> DataFrame:
    """Each sample with its cell's previous latency and throughput (NULL for the first)."""
    lagged = previous_values(clean, "cell_id", "event_ts", ["latency_ms", "throughput_mbps"])
    return lagged


def with_capacity(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join to the current cells' capacity (size-checked broadcast)."""
    cap = checked_broadcast(cells.select("cell_id", "max_capacity_users"))
    return df.join(cap, "cell_id", "inner")


def normal_samples(clean: DataFrame, cells: DataFrame, incidents: DataFrame) -> DataFrame:
    """Samples of current cells outside every incident of their cell, with capacity."""
    base = clean.select("cell_id", "event_ts", *KPI_FIELDS, "network_status")
    return outside_intervals(with_capacity(base, cells), incidents.select("cell_id", "start_ts", "end_ts"),
                             "cell_id", "event_ts")


def normal_rows(clean: DataFrame, cells: DataFrame, incidents: DataFrame) -> DataFrame:
    """Normal samples with the previous kept sample's latency and throughput.

    The lag runs after removing incident rows, so a training row's delta
    never points into an incident.
    """
    kept = normal_samples(clean, cells, incidents)
    return previous_values(kept, "cell_id", "event_ts", ["latency_ms", "throughput_mbps"])


def _std(k: str) -> Column:
    # A metric constant within the group (min = max) gets deviation 1.
    return F.when(F.min(k) == F.max(k), F.lit(1.0)).otherwise(F.stddev_pop(F.col(k).cast("double")))


def baseline_aggs() -> list[Column]:
    aggs = []
    for k in KPI_FIELDS:
        aggs += [F.avg(F.col(k).cast("double")).alias(f"mean_{k}"), _std(k).alias(f"std_{k}")]
    return aggs


def cell_baselines(rows: DataFrame) -> DataFrame:
    """Per-cell mean and population deviation of the 7 KPIs."""
    return rows.groupBy("cell_id").agg(*baseline_aggs())


def load_features(lagged: DataFrame, cells: DataFrame) -> DataFrame:
    """Utilisation and deltas for samples of current cells.

    ``lagged`` carries ``prev_latency_ms`` / ``prev_throughput_mbps``; its
    capacity column is used when present, else the current cells'.
    """
    df = lagged if "max_capacity_users" in lagged.columns else with_capacity(lagged, cells)
    return df.withColumns({
        "utilization": F.col("active_users").cast("double")
                       / F.greatest(F.col("max_capacity_users"), F.lit(1)).cast("double"),
        "d_latency_ms": F.col("latency_ms") - F.coalesce("prev_latency_ms", "latency_ms"),
        "d_throughput_mbps": F.col("throughput_mbps") - F.coalesce("prev_throughput_mbps", "throughput_mbps"),
    })


def _finite_or_zero(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(0.0)).otherwise(x)


def zscore_features(loaded: DataFrame, baselines: DataFrame, global_baseline: DataFrame | None = None,
                    keep: tuple[str, ...] = ("cell_id", "event_ts")) -> DataFrame:
    """The 17-column feature row per sample, after those columns of ``keep`` that it has.

    A cell without a baseline is standardised with ``global_baseline`` (one
    row of ``mean_*``/``std_*``), by default the statistics of ``loaded``
    itself.  Per-cell baselines join on the cell with a size-checked
    broadcast.  NaN or infinite features become 0.
    """
    if global_baseline is None:
        global_baseline = loaded.agg(*baseline_aggs())
    # One row of 14 statistics: bounded, so it is read once and inlined as
    # literals rather than joined (a constant-key join plans as a cross join).
    g_row = global_baseline.first()
    g = {c: (g_row[c] if g_row is not None else None) for c in global_baseline.columns}
    b = checked_broadcast(baselines.select("cell_id", *[f"{p}_{k}" for k in KPI_FIELDS for p in ("mean", "std")]))
    df = loaded.join(b, "cell_id", "left")
    has = F.col(f"mean_{KPI_FIELDS[0]}").isNotNull()
    z = {}
    for k in KPI_FIELDS:
        mean = F.when(has, F.col(f"mean_{k}")).otherwise(F.lit(g[f"mean_{k}"]).cast("double"))
        std = F.when(has, F.col(f"std_{k}")).otherwise(F.lit(g[f"std_{k}"]).cast("double"))
        std = F.when(std == 0, F.lit(1.0)).otherwise(std)
        z[f"z_{k}"] = (F.col(k).cast("double") - mean) / std
    cols = {k: F.col(k).cast("double") for k in KPI_FIELDS}
    cols.update({"utilization": F.col("utilization")})
    cols.update(z)
    cols.update({"d_latency_ms": F.col("d_latency_ms"), "d_throughput_mbps": F.col("d_throughput_mbps")})
    return df.select(*[c for c in keep if c in loaded.columns], *[_finite_or_zero(cols[n]).alias(n) for n in FEATURE_COLUMNS])


# ---- SQL restatements (DuckDB), used by the tests ----------------------
LAG_METRICS_SQL = with_ctes("""
SELECT cell_id, event_ts, lag(latency_ms) OVER w AS prev_latency_ms,
       lag(throughput_mbps) OVER w AS prev_throughput_mbps
FROM clean WINDOW w AS (PARTITION BY cell_id ORDER BY event_ts)""", "clean")
NORMAL_ROWS_SQL = with_ctes("""
SELECT n.*, lag(latency_ms) OVER w AS prev_latency_ms, lag(throughput_mbps) OVER w AS prev_throughput_mbps
FROM (SELECT c.cell_id, c.event_ts, c.latency_ms, c.packet_loss_pct, c.throughput_mbps, c.active_users,
             c.signal_strength_dbm, c.cpu_usage_pct, c.memory_usage_pct, c.network_status, k.max_capacity_users
      FROM clean c JOIN cur_cells k USING (cell_id)
      WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.cell_id = c.cell_id AND i.start_ts <= c.event_ts
                        AND (i.end_ts IS NULL OR c.event_ts <= i.end_ts))) n
WINDOW w AS (PARTITION BY cell_id ORDER BY event_ts)""", "clean", "cur_cells", "incidents")
LOAD_FEATURES_SQL = with_ctes("""
SELECT c.cell_id, c.event_ts, c.active_users / greatest(k.max_capacity_users, 1) AS utilization,
       c.latency_ms - coalesce(lag(c.latency_ms) OVER w, c.latency_ms) AS d_latency_ms,
       c.throughput_mbps - coalesce(lag(c.throughput_mbps) OVER w, c.throughput_mbps) AS d_throughput_mbps
FROM clean c JOIN cur_cells k USING (cell_id)
WINDOW w AS (PARTITION BY c.cell_id ORDER BY c.event_ts)""", "clean", "cur_cells")
NORMAL_SAMPLES = """
    SELECT c.* FROM clean c JOIN cur_cells k USING (cell_id)
    WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.cell_id = c.cell_id AND i.start_ts <= c.event_ts
                      AND (i.end_ts IS NULL OR c.event_ts <= i.end_ts))"""
CELL_BASELINES_SQL = with_ctes("SELECT cell_id, " + ", ".join(
    f"avg({k}) AS mean_{k}, CASE WHEN min({k}) = max({k}) THEN 1.0 ELSE stddev_pop({k}) END AS std_{k}"
    for k in KPI_FIELDS) + f" FROM ({NORMAL_SAMPLES}) GROUP BY cell_id", "clean", "cur_cells", "incidents")
