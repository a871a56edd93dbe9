"""Drift of normal KPI values away from those that a detector was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..duckdb_sql import with_ctes
from ..schemas import KPI_FIELDS
from .analytics import ts
from .features import NORMAL_SAMPLES
from .sequence import running_totals


def kpi_drift(normal: DataFrame, trained_until) -> DataFrame:
    """Per KPI and hour after ``trained_until``: rows, means and the distance of the two distributions.

    The distance is the greatest difference between the share of training rows
    up to a value and that of the hour's rows, over all values (the
    two-sample Kolmogorov-Smirnov statistic), without bins.  Within an hour's
    values it can only be greatest at one of them or just before it, so each is
    looked up in the training counts.  Without training rows there is no result.
    """
    kpis = F.array(*(F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in KPI_FIELDS))
    hour = F.when(F.col("event_ts") >= ts(trained_until), F.date_trunc("hour", "event_ts"))
    counts = (normal.select(hour.alias("hour_ts"), F.explode(kpis).alias("k")).select("hour_ts", "k.*")
              .groupBy("hour_ts", "kpi", "value").agg(F.count(F.lit(1)).alias("n")))
    trained = counts.groupBy("kpi", "value").agg(F.sum(F.when(F.col("hour_ts").isNull(), F.col("n")).otherwise(0)).alias("t"))
    hours = counts.where("hour_ts IS NOT NULL").select(F.struct("kpi", "hour_ts").alias("hour"), "value", "n")
    values = (running_totals(hours, "hour", "value", ["n"]).select("hour.*", "value", "n", "n_so_far")
              .join(running_totals(trained, "kpi", "value", ["t"]), ["kpi", "value"]))

    def sizes(*by: str) -> DataFrame:
        rows = counts.where(F.col("hour_ts").isNull() == ("hour_ts" not in by))
        name = "hour" if "hour_ts" in by else "training"
        return rows.groupBy(*by).agg(F.sum("n").alias(f"{name}_rows"),
                                     (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias(f"{name}_mean"))

    def apart(trained_rows, hour_rows):
        return F.abs(trained_rows / F.col("training_rows") - hour_rows / F.col("hour_rows"))

    t, n = F.col("t_so_far"), F.col("n_so_far")
    # One row per KPI and one per KPI and hour.
    sized = sizes("kpi", "hour_ts").join(F.broadcast(sizes("kpi")), "kpi")
    keys = ["kpi", "hour_ts", "training_rows", "hour_rows", "training_mean", "hour_mean"]
    return values.join(sized, ["kpi", "hour_ts"]).groupBy(*keys).agg(
        F.max(F.greatest(apart(t, n), apart(t - F.col("t"), n - F.col("n")))).alias("distance"))


# ---- SQL restatement (DuckDB), used by the tests ------------------------------
KPI_DRIFT_SQL = with_ctes(f"""
, long AS (
  UNPIVOT (SELECT event_ts, {", ".join(f"CAST({k} AS DOUBLE) AS {k}" for k in KPI_FIELDS)} FROM ({NORMAL_SAMPLES}))
  ON {", ".join(KPI_FIELDS)} INTO NAME kpi VALUE x),
counts AS (
  SELECT kpi, CASE WHEN event_ts >= TIMESTAMP '2026-03-02 06:00:00' THEN date_trunc('hour', event_ts) END AS hour_ts,
         x, count(*) AS n FROM long GROUP BY ALL),
curves AS (  -- the share of each group's rows up to every value that any group has
  SELECT g.kpi, g.hour_ts, g.x, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.kpi, g.hour_ts ORDER BY g.x)
                                / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.kpi, g.hour_ts) AS share
  FROM (SELECT h.kpi, h.hour_ts, v.x FROM (SELECT DISTINCT kpi, hour_ts FROM counts) h
        JOIN (SELECT DISTINCT kpi, x FROM counts) v USING (kpi)) g
  LEFT JOIN counts c ON c.kpi = g.kpi AND c.x = g.x AND c.hour_ts IS NOT DISTINCT FROM g.hour_ts),
sizes AS (
  SELECT kpi, hour_ts, CAST(sum(n) AS BIGINT) AS size, sum(n * x) / sum(n) AS mean FROM counts GROUP BY ALL)
SELECT h.kpi, h.hour_ts, t.size AS training_rows, h.size AS hour_rows, t.mean AS training_mean, h.mean AS hour_mean,
       d.distance
FROM sizes h JOIN sizes t ON t.kpi = h.kpi AND t.hour_ts IS NULL
JOIN (SELECT a.kpi, a.hour_ts, max(abs(a.share - b.share)) AS distance
      FROM curves a JOIN curves b ON a.kpi = b.kpi AND a.x = b.x AND b.hour_ts IS NULL
      WHERE a.hour_ts IS NOT NULL GROUP BY ALL) d ON d.kpi = h.kpi AND d.hour_ts = h.hour_ts""",
                          "clean", "cur_cells", "incidents")
