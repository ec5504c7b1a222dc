"""weft: Spark DataFrame jobs for web access logs, market baskets, a social graph
and self-describing registry tables.

Every operator is a function over DataFrames built from Spark's native expressions,
so Catalyst plans it and the work runs on the executors. ``weft.plans`` holds the
jobs that read a folder of Parquet tables; ``weft.streaming`` holds the
Structured Streaming and incremental-merge jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
