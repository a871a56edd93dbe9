"""Each query with a SQL restatement equals it at sf0.01."""

from __future__ import annotations

import pytest

from cellwatch.operators import alerts as L
from cellwatch.operators import analytics as A
from cellwatch.operators import detector as D
from cellwatch.operators import dimensions as M
from cellwatch.operators import features as X
from cellwatch.operators import ingest as G
from cellwatch.operators import rollups as R
from cellwatch.operators import service as V
from cellwatch.operators.drift import KPI_DRIFT_SQL
from cellwatch.plans import alerting, detection, ingest, reports, service
from tests.compare import assert_same, duck, rows_of

# (query function, SQL restatement, rows in a defined order)
CASES = {
    "hourly_cell_metrics": (reports.hourly_cell_metrics, R.HOURLY_CELL_METRICS_SQL, False),
    "hourly_anomaly_counts": (reports.hourly_anomaly_counts, R.HOURLY_ANOMALY_COUNTS_SQL, False),
    "daily_site_metrics": (reports.daily_site_metrics, R.DAILY_SITE_METRICS_SQL, False),
    "daily_anomaly_counts": (reports.daily_anomaly_counts, R.DAILY_ANOMALY_COUNTS_SQL, False),
    "scope_filter": (reports.scope_filter, A.SCOPE_FILTER_SQL, False),
    "active_cells": (reports.active_cells, A.ACTIVE_CELLS_SQL, False),
    "availability_pct": (reports.availability_pct, A.AVAILABILITY_PCT_SQL, False),
    "kpi_averages": (reports.kpi_averages, A.KPI_AVERAGES_SQL, False),
    "anomaly_count": (reports.anomaly_count, A.ANOMALY_COUNT_SQL, False),
    "kpi_timeseries": (reports.kpi_timeseries, A.KPI_TIMESERIES_SQL, True),
    "anomaly_timeseries": (reports.anomaly_timeseries, A.ANOMALY_TIMESERIES_SQL, True),
    "worst_cells_p95": (reports.worst_cells_p95, A.WORST_CELLS_P95_SQL, True),
    "active_incidents": (reports.active_incidents, A.ACTIVE_INCIDENTS_SQL, False),
    "freshness": (reports.freshness, A.FRESHNESS_SQL, False),
    "top_latency_cells": (reports.top_latency_cells, A.TOP_LATENCY_CELLS_SQL, True),
    "top_loss_sites": (reports.top_loss_sites, A.TOP_LOSS_SITES_SQL, True),
    "anomalies_by_region": (reports.anomalies_by_region, A.ANOMALIES_BY_REGION_SQL, True),
    "throughput_by_technology": (reports.throughput_by_technology, A.THROUGHPUT_BY_TECHNOLOGY_SQL, True),
    "repeat_incidents": (reports.repeat_incidents, A.REPEAT_INCIDENTS_SQL, True),
    "latency_by_load_bucket": (reports.latency_by_load_bucket, A.LATENCY_BY_LOAD_BUCKET_SQL, True),
    "recent_metrics": (reports.recent_metrics, A.RECENT_METRICS_SQL, True),
    "recent_anomalies": (reports.recent_anomalies, A.RECENT_ANOMALIES_SQL, True),
    "cell_latest_metrics": (reports.cell_latest_metrics, A.CELL_LATEST_METRICS_SQL, False),
    "cell_recent_history": (reports.cell_recent_history, A.CELL_RECENT_HISTORY_SQL, False),
    "upsert_sites": (reports.upsert_sites, M.UPSERT_SITES_SQL, False),
    "upsert_cells": (reports.upsert_cells, M.UPSERT_CELLS_SQL, False),
    "merge_incident_labels": (reports.merge_incident_labels, M.MERGE_INCIDENT_LABELS_SQL, False),
    "list_sites": (reports.list_sites, M.LIST_SITES_SQL, True),
    "list_cells": (reports.list_cells, M.LIST_CELLS_SQL, True),
    "filter_options": (reports.filter_options, M.FILTER_OPTIONS_SQL, True),
    "force_anomaly_rule": (detection.force_anomaly_rule, D.FORCE_ANOMALY_RULE_SQL, False),
    "blend_scores": (detection.blend_scores, D.BLEND_SCORES_SQL, False),
    "classify_severity": (detection.classify_severity, D.CLASSIFY_SEVERITY_SQL, False),
    "label_scores": (detection.label_scores, D.LABEL_SCORES_SQL, False),
    "evaluate_detector": (detection.evaluate_detector, D.EVALUATE_DETECTOR_SQL, True),
    "unscored_rows": (detection.unscored_rows, D.UNSCORED_ROWS_SQL, False),
    "append_scores": (detection.append_scores, D.APPEND_SCORES_SQL, False),
    "tune_detector": (detection.tune_detector, D.TUNE_DETECTOR_SQL, False),
    "kpi_drift": (detection.kpi_drift, KPI_DRIFT_SQL, False),
    "evaluate_causes": (detection.evaluate_causes, D.EVALUATE_CAUSES_SQL, False),
    "lag_metrics": (detection.lag_metrics, X.LAG_METRICS_SQL, False),
    "normal_rows": (detection.normal_rows, X.NORMAL_ROWS_SQL, False),
    "load_features": (detection.load_features, X.LOAD_FEATURES_SQL, False),
    "dedup_first_wins": (ingest.dedup_first_wins, G.DEDUP_FIRST_WINS_SQL, False),
    "count_duplicates": (ingest.count_duplicates, G.COUNT_DUPLICATES_SQL, False),
    "cell_baselines": (detection.cell_baselines, X.CELL_BASELINES_SQL, False),
    "explain_cause": (detection.explain_cause, D.EXPLAIN_CAUSE_SQL, False),
    "network_health": (alerting.network_health, A.NETWORK_HEALTH_SQL, False),
    "escalate_alerts": (alerting.escalate_alerts, L.ESCALATE_ALERTS_SQL, False),
    "recent_alerts": (alerting.recent_alerts, L.RECENT_ALERTS_SQL, True),
    "cell_latest_alert": (alerting.cell_latest_alert, L.CELL_LATEST_ALERT_SQL, False),
    "silent_cells": (service.silent_cells, V.SILENT_CELLS_SQL, False),
    "outage_episodes": (service.outage_episodes, V.OUTAGE_EPISODES_SQL, False),
    "incident_detection": (service.incident_detection, V.INCIDENT_DETECTION_SQL, False),
    "site_tickets": (service.site_tickets, V.SITE_TICKETS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_restatement(spark, sf001, name):
    fn, sql, ordered = CASES[name]
    got = fn(spark, sf001)
    cols = got.columns
    want = duck(sf001, sql)
    assert list(want.columns) == cols, (list(want.columns), cols)
    assert_same(rows_of(got.toPandas(), cols), rows_of(want, cols), ordered=ordered)
