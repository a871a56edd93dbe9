"""The alerting job: one pass selects candidates, cools down, alerts, tickets.

State is the stored alert and ticket tables under the job's folder
(``alerts/pass=N``, ``tickets/pass=N``).  A pass at time ``as_of``:

1. takes flagged samples of the last ``lookback`` minutes without an alert,
   as far as sample and score are known by then;
2. drops cells with an alert created after ``as_of - cooldown``;
3. keeps the newest ``limit`` candidates (``None`` keeps all);
4. builds their alerts (created at ``as_of``), numbers tickets for HIGH and
   CRITICAL ones after the stored tickets, and links them to the alerts.

A pass rewrites only its own folders, so a repeated pass is idempotent.
``start_alert_stream`` runs passes on a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import has_files
from ..operators import alerts as AL
from ..operators.analytics import parse_instant, ts


def known_scores(scores: DataFrame, as_of) -> DataFrame:
    """Scores stored by ``as_of`` whose samples lie no later than that."""
    at = ts(parse_instant(as_of))
    return scores.filter((F.col("detected_ts") <= at) & (F.col("event_ts") <= at))


class AlertJob:
    def __init__(self, work_dir: str, lookback_min: int = AL.LOOKBACK_MIN, cooldown_min: int = AL.COOLDOWN_MIN,
                 limit: int | None = None):
        self.work_dir = work_dir
        self.lookback_min = lookback_min
        self.cooldown_min = cooldown_min
        self.limit = limit

    def _stored(self, spark, name, exclude_pass=None):
        path = os.path.join(self.work_dir, name)
        if not has_files(spark, path):
            return None
        df = spark.read.parquet(path)
        if exclude_pass is not None:
            df = df.filter(F.col("pass") != exclude_pass)
        return df.drop("pass")

    def alerts(self, spark: SparkSession) -> DataFrame | None:
        return self._stored(spark, "alerts")

    def tickets(self, spark: SparkSession) -> DataFrame | None:
        return self._stored(spark, "tickets")

    def candidates(self, spark: SparkSession, scores: DataFrame, clean: DataFrame, cells: DataFrame,
                   as_of, pass_id: int | None = None) -> DataFrame:
        """Flagged samples that a pass at ``as_of`` has to alert (``pass_id``: the pass itself, if repeated)."""
        prior = self._stored(spark, "alerts", exclude_pass=pass_id)
        flagged = AL.flagged_samples(known_scores(scores, as_of), clean, cells)
        return AL.alert_candidates(flagged, as_of, prior, self.lookback_min, self.cooldown_min, self.limit)

    def run_once(self, spark: SparkSession, scores: DataFrame, clean: DataFrame, cells: DataFrame,
                 baselines: DataFrame | None, as_of, pass_id: int) -> int:
        prior_tickets = self._stored(spark, "tickets", exclude_pass=pass_id)
        keys = self.candidates(spark, scores, clean, cells, as_of, pass_id).select("cell_id", "event_ts")
        due = known_scores(scores, as_of).join(keys, ["cell_id", "event_ts"], "left_semi")
        new = AL.build_alerts(due, clean, cells, baselines, created_ts=ts(parse_instant(as_of)))
        new = new.checkpoint(eager=True)
        n_prior = prior_tickets.count() if prior_tickets is not None else 0
        tickets = AL.number_tickets(AL.ticket_payload(new), prior=n_prior)
        tickets = tickets.checkpoint(eager=True)
        linked = new.join(
            tickets.select("alert_id", F.col("number").alias("ticket_number"),
                           F.col("sys_id").alias("ticket_sys_id"), "sink"), "alert_id", "left")
        linked.write.mode("overwrite").parquet(os.path.join(self.work_dir, "alerts", f"pass={pass_id}"))
        tickets.write.mode("overwrite").parquet(os.path.join(self.work_dir, "tickets", f"pass={pass_id}"))
        return new.count()


def start_alert_stream(spark: SparkSession, job: AlertJob, inputs, checkpoint: str,
                       every: str = "20 seconds"):
    """Run a pass per trigger; ``inputs()`` returns (scores, clean, cells, baselines) fresh each time."""

    def one_pass(_batch: DataFrame, batch_id: int) -> None:
        scores, clean, cells, baselines = inputs()
        now = spark.sql("SELECT current_timestamp() AS t").first()["t"]
        job.run_once(spark, scores, clean, cells, baselines, now, batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(one_pass).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
