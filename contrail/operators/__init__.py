"""DataFrame -> DataFrame operators: ingest, decode, alerts, windows, table and dashboard."""
