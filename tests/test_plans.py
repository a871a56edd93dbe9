"""Physical plans: no Python on the validation path, no nested-loop joins on facts."""

from __future__ import annotations

import pytest

from cellwatch.plans import alerting, common, detection, ingest, reports

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    ingest.validate_messages, ingest.dedup_first_wins, reports.hourly_cell_metrics,
    reports.worst_cells_p95, reports.cell_recent_history, detection.normal_rows,
    detection.label_scores, detection.zscore_features, alerting.build_alerts,
], ids=lambda f: f.__name__)
def test_no_python_or_nested_loops(spark, sf0001, fn):
    plan = plan_of(fn(spark, sf0001))
    for op in FORBIDDEN + ("ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert op not in plan, op


def test_recent_history_limits_map_side(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(reports.cell_recent_history(spark, sf0001))


def test_validation_is_not_a_udf(spark, sf0001):
    plan = plan_of(ingest.validate_messages(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_time_range_reaches_the_scan_and_loses_nothing(spark, sf001):
    start, end = "2026-03-02T12:00:00Z", "2026-03-02T13:30:00Z"
    about = common.messages_about(common.source(spark, sf001, "metric_messages"), start, end)
    pushed = plan_of(about).split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(kafka_" in pushed and "LessThanOrEqual(kafka_" in pushed
    got = common.clean(spark, sf001, event_from=start, event_to=end).drop("processed_ts")
    want = common.within(common.clean(spark, sf001), "event_ts", start, end).drop("processed_ts")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
