"""Starting streaming queries: triggers, checkpoint folders and waiting for one-shot runs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def one_shot(trigger: str | None) -> bool:
    """Whether a query with this trigger ends by itself."""
    return trigger in (None, "available-now")


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` processes what is there and stops; otherwise an interval."""
    if one_shot(trigger):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_query(writer: DataStreamWriter, trigger: str | None, wait: bool = True) -> StreamingQuery:
    """Start a query and return its handle.

    A query that processes what is there is waited for, however long it takes, and its
    error is raised; with ``wait=False`` the caller does that by ``awaitTermination``. A
    query with an interval keeps running until its handle is stopped.
    """
    query = with_trigger(writer, trigger).start()
    if wait and one_shot(trigger):
        query.awaitTermination()
    return query
