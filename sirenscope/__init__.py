"""sirenscope: emergency-call analytics on Spark.

Loads landed call records, hourly weather reports, census demographics and
tract boundaries; cleans them into typed tables; enriches every call with its
tract, the tract's demographics and the same-hour weather; and derives summary
tables, audits and data-quality reports.  Every job is a composition of
DataFrame operations, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["session"]
