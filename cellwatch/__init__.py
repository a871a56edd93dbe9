"""cellwatch: mobile-network telemetry analytics on Spark.

Validates, quarantines and deduplicates cell measurements, builds hourly and
daily rollups, derives detector features, fits and applies an isolation
forest, turns anomalies into explained alerts and tickets, and answers the
operational KPI queries of a network operations team.  Every operator is a
function from DataFrames to a DataFrame so that batch jobs and Structured
Streaming jobs share one implementation.
"""

__all__ = ["session", "schemas"]
