"""Stock history cleaning and reporting on Spark.

Turns hand-kept stock workbooks, daily stock log lines and nightly stock
captures into a clean daily history per item and warehouse, and reports on
it. Every public function takes and returns Spark DataFrames, so the work
runs on the cluster and scales with the data.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
