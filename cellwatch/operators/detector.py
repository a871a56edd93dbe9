"""Scores: the forced-anomaly rule, blending, labelling and evaluation."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from .features import NORMAL_SAMPLES
from ..duckdb_sql import with_ctes
from .sequence import interval_matches, running_totals

FORCED_SCORE = -0.25


def force_anomaly_rule(clean: DataFrame) -> DataFrame:
    return clean.select("cell_id", "event_ts", rules.forced_anomaly().alias("forced"))


def blend(score: str = "anomaly_score", forced: str = "forced"):
    """(score, flag): a forced row takes min(score, -0.25) and is always flagged."""
    s = F.col(score)
    return (F.when(F.col(forced), F.least(s, F.lit(FORCED_SCORE))).otherwise(s),
            (s < 0) | F.col(forced))


def blend_scores(scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw model scores of clean samples blended with the forced-anomaly rule."""
    sample = clean.select("cell_id", "event_ts", rules.forced_anomaly().alias("forced"))
    joined = scores.select("cell_id", "event_ts", "model_version", "anomaly_score") \
                   .join(sample, ["cell_id", "event_ts"], "inner")
    score, flag = blend()
    return joined.select("cell_id", "event_ts", "model_version",
                         score.alias("anomaly_score"), flag.alias("is_anomaly"))


def classify_severity(scores: DataFrame, clean: DataFrame) -> DataFrame:
    joined = scores.select("cell_id", "event_ts", "model_version", "is_anomaly").join(
        clean.select("cell_id", "event_ts", "network_status", "throughput_mbps",
                     "packet_loss_pct", "latency_ms"), ["cell_id", "event_ts"], "inner")
    return joined.select("cell_id", "event_ts", "model_version", rules.severity().alias("severity"))


def label_scores(scores: DataFrame, incidents: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Each score with each incident of its cell containing it, or one row with NULL; ``more`` columns stay too."""
    s = scores.select("cell_id", "event_ts", "model_version", "is_anomaly", *more)
    inc = incidents.select("cell_id", "incident_id", "start_ts", "end_ts")
    inside = interval_matches(s, inc, "cell_id", "event_ts") \
        .select(*s.columns, "incident_id")
    outside = s.join(inside.select("cell_id", "event_ts", "model_version").distinct(),
                     ["cell_id", "event_ts", "model_version"], "left_anti") \
               .withColumn("incident_id", F.lit(None).cast("string"))
    out = inside.unionByName(outside)
    return out.withColumn("in_incident", F.col("incident_id").isNotNull())


def _ratio(num, den):
    return F.round(F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0)), 4)


def evaluate_detector(labelled: DataFrame, by: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Confusion counts and precision, recall, F1 and FPR per model version (or other columns ``by``)."""
    a, i = F.col("is_anomaly"), F.col("in_incident")
    counts = labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(a & i).alias("tp"), F.count_if(a & ~i).alias("fp"),
        F.count_if(~a & ~i).alias("tn"), F.count_if(~a & i).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return counts.select(
        *by, "samples", "tp", "fp", "tn", "fn",
        F.round(p, 4).alias("precision"), F.round(r, 4).alias("recall"),
        F.round(f1, 4).alias("f1"), _ratio(fp, fp + tn).alias("fpr")).orderBy(*by)


def threshold_counts(labelled: DataFrame) -> DataFrame:
    """Confusion counts per model version if every score up to ``threshold`` raised an alarm, at each distinct score.

    ``lower_pairs`` is twice the number of pairs of a row of this very score in
    an incident and a row outside with a higher score; equal scores count half.
    """
    here = labelled.groupBy("model_version", F.col("anomaly_score").alias("threshold")).agg(
        F.count_if("in_incident").alias("_in"), F.count_if(~F.col("in_incident")).alias("_out"))
    counts = running_totals(here, "model_version", "threshold", ["_in", "_out"])
    # A row per model version.
    totals = here.groupBy("model_version").agg(F.sum("_in").alias("_all_in"), F.sum("_out").alias("_all_out"))
    tp, fp = F.col("_in_so_far"), F.col("_out_so_far")
    higher = F.col("_all_out") - fp
    return counts.join(F.broadcast(totals), "model_version").select(
        "model_version", "threshold", tp.alias("tp"), fp.alias("fp"), higher.alias("tn"),
        (F.col("_all_in") - tp).alias("fn"),
        (F.col("_in").cast("decimal(18,0)") * (2 * higher + F.col("_out")).cast("decimal(19,0)")).alias("lower_pairs"))


def best_thresholds(counts: DataFrame) -> DataFrame:
    """Per model version the threshold with the greatest F1 (of equals the lowest), its figures and the area under the curve.

    ``auc`` is the chance that a row in an incident scores lower than one
    outside; NULL if there are none of either kind.
    """
    def ratio(part, whole):
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    figures = F.struct((-ratio(2 * tp, 2 * tp + fp + fn)).alias("worse"), "threshold", "tp", "fp", "fn", "tn")
    best = counts.groupBy("model_version").agg(F.min(figures).alias("b"), F.sum("lower_pairs").alias("pairs"))
    pairs = F.col("pairs").cast("double")
    return best.select("model_version", "pairs", "b.*").select(
        "model_version", "threshold", (tp + fp + tn + fn).alias("samples"), "tp", "fp", "tn", "fn",
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        (-F.col("worse")).alias("f1"), ratio(fp, fp + tn).alias("fpr"),
        F.try_divide(pairs, 2.0 * (tp + fn).cast("double") * (fp + tn).cast("double")).alias("auc"))


def evaluate_causes(causes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Alerts per true incident type and named cause, and their share of the type.

    ``causes`` has one row per alert (cell_id, event_ts, possible_cause).  It
    counts once for each incident around it, or once under ``NONE``.
    """
    inside = interval_matches(causes, incidents.select("cell_id", "incident_type", "start_ts", "end_ts"), "cell_id", "event_ts")
    outside = causes.join(inside.select("cell_id", "event_ts"), ["cell_id", "event_ts"], "left_anti")
    pair = ["incident_type", "possible_cause"]
    counts = inside.select(pair).unionByName(outside.withColumn("incident_type", F.lit("NONE")).select(pair)) \
        .groupBy(pair).agg(F.count(F.lit(1)).alias("alerts"))
    return counts.select(*pair, "alerts", (F.col("alerts") / F.sum("alerts").over(
        Window.partitionBy("incident_type"))).alias("share"), (F.col(pair[0]) == F.col(pair[1])).alias("correct"))


def save_report(report: DataFrame, path: str) -> str:
    """Write the evaluation report as JSON lines (one object per model version)."""
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


def report_dict(report: DataFrame) -> dict:
    """The report as a dict keyed by model version (bounded: one row per version)."""
    return {r["model_version"]: {k: r[k] for k in r.asDict() if k != "model_version"}
            for r in report.collect()}


def write_report_file(report: DataFrame, path: str) -> str:
    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    with open(path, "w") as fh:
        json.dump(report_dict(report), fh, indent=2, default=str)
    return path


def unscored_rows(lagged: DataFrame, scores: DataFrame, model_version: str) -> DataFrame:
    """Clean samples with no score of ``model_version``; the lag runs over all rows first."""
    have = scores.filter(F.col("model_version") == model_version).select("cell_id", "event_ts")
    return lagged.join(have, ["cell_id", "event_ts"], "left_anti").select(
        "cell_id", "event_ts", "latency_ms", "throughput_mbps", "network_status",
        "packet_loss_pct", "prev_latency_ms", "prev_throughput_mbps")


def append_first_wins(target: DataFrame, batch: DataFrame,
                      keys=("cell_id", "event_ts", "model_version"),
                      order: str = "detected_ts") -> DataFrame:
    """Rows to append so that each key keeps its first score.

    Keys already in the target are skipped; among new rows of one key the
    earliest ``order`` wins.  Appending the result is idempotent.
    """
    keys = list(keys)
    fresh = batch.join(target.select(*keys), keys, "left_anti")
    rest = [c for c in batch.columns if c not in keys]
    return (fresh.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(order, *[c for c in rest if c != order])).alias("_r"))
            .select(*keys, "_r.*"))


# ---- SQL restatements (DuckDB), used by the tests ----------------------
FORCE_ANOMALY_RULE_SQL = with_ctes("""
SELECT cell_id, event_ts,
       (network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct > 50) AS forced
FROM clean""", "clean")
BLEND_SCORES_SQL = with_ctes("""
SELECT s.cell_id, s.event_ts, s.model_version,
       CASE WHEN f.forced THEN least(s.anomaly_score, -0.25) ELSE s.anomaly_score END AS anomaly_score,
       (s.anomaly_score < 0 OR f.forced) AS is_anomaly
FROM scores s JOIN (SELECT cell_id, event_ts,
                           (network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct > 50) AS forced
                    FROM clean) f USING (cell_id, event_ts)""", "clean", "scores")
CLASSIFY_SEVERITY_SQL = with_ctes("""
SELECT s.cell_id, s.event_ts, s.model_version,
       CASE WHEN NOT s.is_anomaly THEN NULL
            WHEN c.network_status = 'DOWN' OR c.throughput_mbps < 1 OR c.packet_loss_pct >= 50 THEN 'CRITICAL'
            WHEN c.packet_loss_pct >= 10 AND c.latency_ms >= 150 THEN 'HIGH'
            WHEN c.packet_loss_pct >= 3 OR c.latency_ms >= 80 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity
FROM scores s JOIN clean c USING (cell_id, event_ts)""", "clean", "scores")
LABEL_SCORES_SQL = with_ctes("""
SELECT s.cell_id, s.event_ts, s.model_version, s.is_anomaly, i.incident_id,
       i.incident_id IS NOT NULL AS in_incident
FROM scores s LEFT JOIN incidents i
  ON i.cell_id = s.cell_id AND i.start_ts <= s.event_ts AND (i.end_ts IS NULL OR s.event_ts <= i.end_ts)""",
                             "scores", "incidents")
EVALUATE_DETECTOR_SQL = with_ctes("""
SELECT model_version, samples, tp, fp, tn, fn,
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END, 4) AS f1,
       round(CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END, 4) AS fpr
FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r
      FROM (SELECT model_version, count(*) AS samples,
                   count(*) FILTER (WHERE is_anomaly AND in_incident) AS tp,
                   count(*) FILTER (WHERE is_anomaly AND NOT in_incident) AS fp,
                   count(*) FILTER (WHERE NOT is_anomaly AND NOT in_incident) AS tn,
                   count(*) FILTER (WHERE NOT is_anomaly AND in_incident) AS fn
            FROM (SELECT s.model_version, s.is_anomaly, i.incident_id IS NOT NULL AS in_incident
                  FROM scores s LEFT JOIN incidents i
                    ON i.cell_id = s.cell_id AND i.start_ts <= s.event_ts
                   AND (i.end_ts IS NULL OR s.event_ts <= i.end_ts))
            GROUP BY model_version))
ORDER BY model_version""", "scores", "incidents")
UNSCORED_ROWS_SQL = with_ctes("""
SELECT c.cell_id, c.event_ts, c.latency_ms, c.throughput_mbps, c.network_status, c.packet_loss_pct,
       c.prev_latency_ms, c.prev_throughput_mbps
FROM (SELECT *, lag(latency_ms) OVER w AS prev_latency_ms, lag(throughput_mbps) OVER w AS prev_throughput_mbps
      FROM clean WINDOW w AS (PARTITION BY cell_id ORDER BY event_ts)) c
WHERE NOT EXISTS (SELECT 1 FROM scores s WHERE s.cell_id = c.cell_id AND s.event_ts = c.event_ts
                  AND s.model_version = 'iforest_v2')""", "clean", "scores")
APPEND_SCORES_SQL = with_ctes("SELECT * FROM scores", "scores")
EXPLAIN_CAUSE_SQL = with_ctes(f"""
SELECT cell_id, event_ts,
       CASE WHEN network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct >= 50 THEN 'OUTAGE'
            WHEN cpu_usage_pct >= 80 AND memory_usage_pct >= 70 THEN 'HARDWARE'
            WHEN coalesce(nullif(signal_strength_dbm, 0), -80) <= -100 AND packet_loss_pct >= 3 THEN 'INTERFERENCE'
            WHEN active_users / greatest(coalesce(nullif(max_capacity_users, 0), 1), 1) >= 0.75
                 AND throughput_mbps < 0.75 * coalesce(nullif(base, 0), greatest(throughput_mbps, 1))
                 AND latency_ms >= 50 THEN 'CONGESTION'
            ELSE 'MULTIVARIATE_ANOMALY' END AS possible_cause
FROM (SELECT c.*, k.max_capacity_users, b.base
      FROM clean c JOIN cur_cells k USING (cell_id)
      LEFT JOIN (SELECT cell_id, avg(throughput_mbps) AS base FROM ({NORMAL_SAMPLES}) GROUP BY cell_id) b
      USING (cell_id))""", "clean", "cur_cells", "incidents")
TUNE_DETECTOR_SQL = with_ctes("""
, labelled AS (
  SELECT s.model_version, s.anomaly_score, i.incident_id IS NOT NULL AS inside
  FROM scores s LEFT JOIN incidents i
    ON i.cell_id = s.cell_id AND i.start_ts <= s.event_ts AND (i.end_ts IS NULL OR s.event_ts <= i.end_ts)),
counts AS (
  SELECT DISTINCT model_version, anomaly_score AS threshold,
         count(*) OVER v AS samples, count(*) FILTER (WHERE inside) OVER upto AS tp,
         count(*) FILTER (WHERE NOT inside) OVER upto AS fp,
         count(*) FILTER (WHERE inside) OVER v AS p, count(*) FILTER (WHERE NOT inside) OVER v AS n
  FROM labelled WINDOW v AS (PARTITION BY model_version),
                       upto AS (PARTITION BY model_version ORDER BY anomaly_score)),
ranks AS (  -- the rank sum of the rows in incidents gives the area under the curve
  SELECT model_version, sum(r) FILTER (WHERE inside) AS rank_sum
  FROM (SELECT *, rank() OVER (PARTITION BY model_version ORDER BY anomaly_score)
                  + (count(*) OVER (PARTITION BY model_version, anomaly_score) - 1) / 2.0 AS r FROM labelled)
  GROUP BY model_version)
SELECT model_version, threshold, samples, tp, fp, n - fp AS tn, p - tp AS fn,
       tp / (tp + fp) AS precision, CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall,
       2 * tp / (tp + fp + p) AS f1, CASE WHEN n = 0 THEN 0 ELSE fp / n END AS fpr,
       CASE WHEN p * n > 0 THEN 1 - (rank_sum - p * (p + 1) / 2) / (p * n) END AS auc
FROM counts JOIN ranks USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY 2 * tp / (tp + fp + p) DESC, threshold) = 1""",
                              "scores", "incidents")
EVALUATE_CAUSES_SQL = with_ctes(f"""
SELECT incident_type, possible_cause, count(*) AS alerts,
       count(*) / sum(count(*)) OVER (PARTITION BY incident_type) AS share, incident_type = possible_cause AS correct
FROM (SELECT coalesce(i.incident_type, 'NONE') AS incident_type, c.possible_cause
      FROM ({EXPLAIN_CAUSE_SQL}) c
      SEMI JOIN (SELECT cell_id, event_ts FROM scores WHERE is_anomaly) s USING (cell_id, event_ts)
      LEFT JOIN incidents i
        ON i.cell_id = c.cell_id AND i.start_ts <= c.event_ts AND (i.end_ts IS NULL OR c.event_ts <= i.end_ts))
GROUP BY incident_type, possible_cause""", "scores", "incidents")
