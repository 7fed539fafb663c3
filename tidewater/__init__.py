"""Tidewater: sensor time series, telemetry streams and link graphs on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers for the raw inputs and
stored tables (``sources``), Structured Streaming jobs (``streaming``) and the
composed analyses a data team runs over its tables (``plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
