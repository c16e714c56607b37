"""cadenza: listening-history, audio-feature and genre analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
readers and writers for the raw and landed tables (``sources``), column
expressions shared by the operators (``functions``), whole jobs that run the
operators over a folder of tables (``plans``) and incremental versions of the
ingest jobs (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
