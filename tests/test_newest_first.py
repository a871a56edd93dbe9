"""Reports of the newest rows equal those over the whole history, and open only what they need."""

from __future__ import annotations

from cellwatch.operators import analytics as A
from cellwatch.operators import ingest, quality
from cellwatch.plans import common, reports


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_newest_rows_equal_the_whole_history(spark, sf0001):
    clean, v = common.clean(spark, sf0001), common.validated(spark, sf0001, with_bytes=True)
    for limit in (1, 50, 200):
        assert _rows(reports.recent_metrics(spark, sf0001, limit)) == _rows(A.recent_metrics(clean, limit))
    for limit in (3, 10_000):  # the second asks for more than there are
        assert _rows(reports.recent_invalid(spark, sf0001, limit)) == _rows(A.recent_invalid(ingest.quarantine_invalid(v), limit))
    assert _rows(reports.freshness(spark, sf0001)) == _rows(A.freshness(clean, common.DEFAULT_AS_OF))
    assert _rows(reports.latest_quality(spark, sf0001)) == _rows(quality.latest_quality(quality.quality_snapshots(v)))


def test_stored_history_is_read_newest_date_first(spark, sf0001, tmp_path):
    clean, day = common.clean(spark, sf0001), "event_date"
    table = clean.selectExpr("*", "to_date(event_ts) AS event_date")
    table.write.partitionBy(day).parquet(f"{tmp_path}/clean")
    table.selectExpr("* EXCEPT (event_ts, event_date)", "event_ts - INTERVAL 9 DAYS AS event_ts",
                     "event_date - 9 AS event_date").write.mode("append").partitionBy(day).parquet(f"{tmp_path}/clean")
    newest = common.newest_clean(spark, sf0001, 50, str(tmp_path))
    assert "PartitionFilters: [isnotnull(event_date" in newest._jdf.queryExecution().toString()
    assert newest.where("event_date < '2026-03-01'").isEmpty()
    assert _rows(reports.recent_metrics(spark, sf0001, 50, str(tmp_path))) == _rows(A.recent_metrics(clean, 50))
    assert _rows(reports.freshness(spark, sf0001, warehouse=str(tmp_path))) == _rows(A.freshness(clean, common.DEFAULT_AS_OF))
