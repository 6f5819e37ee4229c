"""Spark jobs for a fleet of indoor temperature sensors: ingest, enrich, predict, alert, serve."""

__version__ = "0.1.0"
