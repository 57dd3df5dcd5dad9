"""contrail: aircraft position telemetry on Spark.

Raw poll responses and topic records become typed position events; events feed a
versioned position table, climb/descent alerts and per-country event-time window
counts; the table feeds the dashboard panels. Every operator is a plain
DataFrame -> DataFrame function, shared by batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
