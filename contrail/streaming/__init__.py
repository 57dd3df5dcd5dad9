"""Structured Streaming forms of the operators: stateful alerts, watermarked windows,
table upserts, topic store and archive, snapshot ingest, the three-branch job and
the dashboard refresh. Every query has its own checkpoint folder and resumes from it.
"""
