"""The raw position topic: Kafka when a broker is configured, Kafka-shaped Parquet otherwise.

Both forms carry Spark's Kafka columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so decoding and every downstream job
read them the same way. Publishing keeps each aircraft's records in arrival order:
records are dealt to tasks by key and sorted by ``seq`` within each task, and the
producer allows one in-flight request so retries cannot reorder them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import PRODUCER_OPTIONS, RECORD_SCHEMA, TOPIC


@dataclass
class Topic:
    """Where the topic lives: ``bootstrap_servers`` for Kafka, else a Parquet ``path``."""

    name: str = TOPIC
    bootstrap_servers: str | None = None
    path: str | None = None
    partitions: int = 1
    producer_options: dict[str, str] = field(default_factory=lambda: dict(PRODUCER_OPTIONS))

    def __post_init__(self) -> None:
        if not (self.bootstrap_servers or self.path):
            raise ValueError("a topic needs bootstrap_servers or a path")


def kafka_reader_options(topic: Topic, streaming: bool, starting: str = "earliest", ending: str | None = None,
                         max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka reader. Offsets are ``earliest``, ``latest`` or JSON per partition.

    ``ending`` bounds a batch read and ``max_offsets_per_trigger`` a micro-batch. With ``min_partitions``,
    long offset ranges of one topic partition are read by several tasks.
    """
    options = {"kafka.bootstrap.servers": topic.bootstrap_servers, "subscribe": topic.name, "startingOffsets": starting,
               "endingOffsets": None if streaming else ending,
               "maxOffsetsPerTrigger": max_offsets_per_trigger if streaming else None, "minPartitions": min_partitions}
    return {name: str(value) for name, value in options.items() if value is not None}


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = False,
               starting: str = "earliest", max_files_per_trigger: int | None = None, **kafka: int | str) -> DataFrame:
    """Records of the topic from the earliest offset, as a batch or a stream.

    ``max_files_per_trigger`` bounds a micro-batch of a Parquet topic; for Kafka, see
    ``kafka_reader_options``.
    """
    reader = spark.readStream if streaming else spark.read
    if topic.bootstrap_servers:
        return reader.format("kafka").options(**kafka_reader_options(topic, streaming, starting, **kafka)).load()
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(RECORD_SCHEMA).parquet(topic.path)


def as_topic_records(keyed: DataFrame, topic: Topic, order: str = "seq",
                     time_s: str | None = None) -> DataFrame:
    """Kafka-shaped rows for keyed ``(key, value)`` records, kept in ``order`` per key.

    The partition is a hash of the key, so one aircraft stays in one partition; the
    offset is ``order`` itself (unique and increasing, with gaps, as offsets may be).
    """
    ts = (F.timestamp_seconds(F.col(time_s)) if time_s
          else F.current_timestamp())
    return keyed.select(
        "key", "value", F.lit(topic.name).alias("topic"),
        F.pmod(F.hash("key"), F.lit(topic.partitions)).cast("int").alias("partition"),
        F.col(order).cast("bigint").alias("offset"),
        ts.alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def in_publishing_order(keyed: DataFrame, order: str = "seq", publishers: int | None = None) -> DataFrame:
    """Keyed records dealt to ``publishers`` tasks, all records of a key to one task and in ``order``.

    There can be more tasks than topic partitions; without a number Spark chooses one.
    """
    dealt = keyed.repartition(publishers, "key") if publishers else keyed.repartition("key")
    return dealt.sortWithinPartitions(order)


def publish(keyed: DataFrame, topic: Topic, order: str = "seq",
            time_s: str | None = None, publishers: int | None = None) -> None:
    """Publish keyed records, each aircraft's records in ``order``.

    To Kafka with acks from all replicas, 5 retries and one request in flight; or
    appended to the topic's Parquet folder.
    """
    if topic.bootstrap_servers:
        (in_publishing_order(keyed, order, publishers).select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name).options(**topic.producer_options).save())
        return
    # The offset carries the order here, so any number of tasks can write.
    ordered = keyed.repartitionByRange(order).sortWithinPartitions(order)
    as_topic_records(ordered, topic, order, time_s).write.mode("append").parquet(topic.path)
