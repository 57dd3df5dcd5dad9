"""The snapshot ingest as a stream: newly landed responses to keyed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.operators.ingest import snapshot_records, with_arrival_seq
from contrail.sources.topic import Topic, publish
from contrail.streaming.runner import run_query


def snapshot_ingest_stream(snapshots: DataFrame, topic: Topic, checkpoint: str,
                           trigger: str | None = None, wait: bool = True):
    """Publish the capped states of each newly landed response, resuming after a stop.

    Unreadable or failed responses yield nothing and never stop the stream. A
    micro-batch replayed after a crash may publish its records again (at least once);
    the key ``(poll_id, pos)`` identifies repeats downstream.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        publish(with_arrival_seq(snapshot_records(batch)), topic, order="seq")

    writer = snapshots.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
