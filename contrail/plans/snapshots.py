"""Jobs over landed poll responses: parsing, capping, flattening and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import ingest
from contrail.session import new_run_dir, read_table
from contrail.sources.topic import Topic, publish, read_topic


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_snapshots(_snapshots(spark, data_dir))


def cap_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cap_states(ingest.read_snapshots(_snapshots(spark, data_dir)))


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.explode_states(ingest.read_snapshots(_snapshots(spark, data_dir)))


def flatten_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened states; the rejected short ones are written to a report folder first."""
    states = ingest.explode_states(ingest.read_snapshots(_snapshots(spark, data_dir)))
    report = new_run_dir(spark, "rejected-states") + "/rejected"
    ingest.rejected_states(states).write.parquet(report)
    return ingest.flatten_states(states)


def capped_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.capped_snapshot_events(_snapshots(spark, data_dir))


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.snapshot_validation(_snapshots(spark, data_dir))


def snapshot_ingest_to_topic(spark: SparkSession, data_dir: str,
                             topic: Topic | None = None) -> DataFrame:
    """Publish the capped states of every readable response; returns the published records.

    Records are keyed by aircraft and published in poll and position order. Without
    a broker the topic is a fresh Parquet folder and the rows are read back from it.
    """
    topic = topic or Topic(path=new_run_dir(spark, "ingest-topic") + "/raw_flight_data")
    records = ingest.snapshot_records(_snapshots(spark, data_dir))
    keyed = ingest.with_arrival_seq(records)
    publish(keyed, topic, order="seq")
    if topic.bootstrap_servers:
        return records
    shift = 1 << ingest.SEQ_POS_BITS
    return read_topic(spark, topic).select(
        (F.col("offset") / shift).cast("bigint").alias("poll_id"),
        (F.col("offset") % shift).cast("int").alias("pos"), "key", "value")
