"""eventflow: event-time analytics on Spark DataFrames.

Operators are plain functions from DataFrames (and column names or Column
predicates) to DataFrames.  They run unchanged on a laptop and on a large
cluster: every operator is a composition of Spark SQL expressions, shuffles
and windows, and none collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
