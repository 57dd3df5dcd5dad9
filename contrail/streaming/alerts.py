"""Climb and descent alerts on an unbounded event stream.

The last event of each aircraft is carried from one micro-batch to the next, and each batch is
paired with it exactly as the batch form pairs a whole table: an aircraft with very many events
is spread over many tasks, and no Python runs. Arrival time (``ingest_s``) is the clock. An
aircraft that has been silent for ``ttl_s`` leaves the carried rows, so they hold those heard lately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import labelled_line
from contrail.operators.alerts import LAST_EVENT_SCHEMA, alerts_after, last_events
from contrail.schema import ALERT_LABEL, ALERT_THRESHOLD_MPS, ALERT_TTL_S
from contrail.streaming.runner import run_query
from contrail.streaming.state import CarriedRows


def carried_events(spark, checkpoint: str) -> CarriedRows:
    """Each aircraft's last event as of every micro-batch of the alert stream with this checkpoint."""
    return CarriedRows(spark, f"{checkpoint}/carried/alerts", LAST_EVENT_SCHEMA)


def alert_stream(events: DataFrame, out: str, lines_out: str | None, checkpoint: str,
                 threshold: float = ALERT_THRESHOLD_MPS, ttl_s: int | None = ALERT_TTL_S,
                 trigger: str | None = None, wait: bool = True):
    """Alerts of typed events (with ``seq`` and ``ingest_s``) as rows and, if asked, ``ALERT>`` text lines.

    An aircraft's events must come in order of ``seq``; others may be further ahead. Where topic
    partitions are read unevenly, ``partition`` has to be among the columns. Each
    micro-batch has its own ``batch=<id>`` folder, which a replay replaces.
    """
    last = carried_events(events.sparkSession, checkpoint)
    source = F.col("partition") if "partition" in events.columns else F.lit(0)
    events = events.where(F.col("icao24").isNotNull()).select(
        "seq", "icao24", "ingest_s", "callsign", "last_contact", "baro_altitude", source.cast("int").alias("source"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = last.read(batch_id - 1)
            alerts_after(batch, before, threshold, ttl_s).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            if lines_out:
                written = batch.sparkSession.read.parquet(f"{out}/batch={batch_id}")
                (written.select(labelled_line(ALERT_LABEL, F.col("message")).alias("line"))
                 .write.mode("overwrite").text(f"{lines_out}/batch={batch_id}"))
            last.save(last_events(batch, before, ttl_s), batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
