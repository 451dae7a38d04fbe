"""Spark jobs for climate series, traffic telemetry, web links and patent citations."""

__version__ = "0.2.0"
