"""The whole stream application: one topic, one decoded log, three branches.

The topic is decoded once into a lasting event log, which also sets bad records aside. Three
streams read the log: (1) the store branch keeps the converging flights table and the panels'
shares; (2) the alert branch pairs each aircraft's events; (3) the window branch counts events
per country. Each has its own checkpoint and resumes on its own after a restart. Only the window
branch drops late events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.flights_table import path_exists
from contrail.sources.topic import Topic, read_topic
from contrail.streaming.alerts import alert_stream
from contrail.streaming.event_log import log_stream, logged_events
from contrail.streaming.runner import one_shot
from contrail.streaming.table import upsert_stream
from contrail.streaming.windows import window_stream


@dataclass
class PipelineOutputs:
    """Where the log and the three branches write; every folder is created on first use."""

    root: str

    @property
    def flights(self) -> str:
        return f"{self.root}/flights"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def alert_lines(self) -> str:
        return f"{self.root}/alert_lines"

    @property
    def windows(self) -> str:
        return f"{self.root}/windows"

    @property
    def window_lines(self) -> str:
        return f"{self.root}/window_lines"

    def checkpoint(self, branch: str) -> str:
        return f"{self.root}/_checkpoints/{branch}"


def run_pipeline(spark: SparkSession, topic: Topic, outputs: PipelineOutputs,
                 trigger: str | None = None, **limits: int) -> list[StreamingQuery]:
    """Run the log and the three branches that read it.

    With an interval ``trigger`` all four keep running until their returned handles are
    stopped. With the default, what has arrived is logged, then the branches work it off at
    once, and the call returns when all have. Either way the next call resumes each of them from
    its checkpoint. ``limits`` bound a micro-batch of the topic, as in ``read_topic``.
    """
    log = log_stream(read_topic(spark, topic, streaming=True, **limits), outputs.log,
                     outputs.checkpoint("log"), trigger)
    if not path_exists(spark, outputs.log):  # it appears with the first micro-batch
        log.processAllAvailable()

    def events() -> DataFrame:
        return logged_events(spark, outputs.log, streaming=True)

    queries = [
        upsert_stream(events(), outputs.flights, outputs.checkpoint("store"), trigger, wait=False),
        alert_stream(events(), outputs.alerts, outputs.alert_lines, outputs.checkpoint("alerts"),
                     trigger=trigger, wait=False),
        window_stream(events(), outputs.windows, outputs.window_lines, outputs.checkpoint("windows"),
                      trigger=trigger, wait=False),
    ]
    if one_shot(trigger):
        for query in queries:
            query.awaitTermination()
    return [log, *queries]
