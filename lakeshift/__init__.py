"""lakeshift: change-capture, message-relay and versioned-lake jobs on Spark.

Every job is a function from DataFrames to DataFrames, expressed with the
DataFrame / SQL API so that Catalyst plans it and it runs unchanged on a
laptop or on a large cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
