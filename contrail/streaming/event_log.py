"""The raw topic as a lasting typed event log, written once while it streams in.

Every record is parsed a single time. Good and bad ones land in two parts of one log, each
record exactly once, also across restarts. The store, alert and window branches read the good
part as a stream of their own; the other is the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.decode import decode_records
from contrail.schema import EVENT_COLUMNS, EVENT_FIELDS
from contrail.streaming.runner import run_query

LOG_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrival_s", T.LongType()), T.StructField("partition", T.IntegerType()),
     T.StructField("raw_value", T.StringType()), T.StructField("error", T.StringType())]
    + [T.StructField(n, t) for n, t in EVENT_FIELDS] + [T.StructField("bad", T.BooleanType())])


def log_stream(records: DataFrame, log: str, checkpoint: str, trigger: str | None = None, wait: bool = True):
    """Decode topic records into ``log``; only bad ones keep their raw text."""
    bad = F.col("error").isNotNull()
    decoded = decode_records(records).withColumn("bad", bad).withColumn("raw_value", F.when(bad, F.col("raw_value")))
    writer = (decoded.select(*LOG_SCHEMA.fieldNames()).writeStream.format("parquet").partitionBy("bad")
              .option("path", log).option("checkpointLocation", checkpoint).outputMode("append"))
    return run_query(writer, trigger, wait)


def logged_events(spark: SparkSession, log: str, streaming: bool = False) -> DataFrame:
    """The log's good records as typed events: seq, ingest_s, partition and the twelve fields."""
    rows = (spark.readStream if streaming else spark.read).schema(LOG_SCHEMA).parquet(log)
    return rows.where(~F.col("bad")).select("seq", F.col("arrival_s").alias("ingest_s"), "partition", *EVENT_COLUMNS)


def quarantined_records(spark: SparkSession, log: str) -> DataFrame:
    """The log's bad records: partition, offset, raw value and the reason."""
    return spark.read.schema(LOG_SCHEMA).parquet(log).where("bad").select(
        "partition", F.col("seq").alias("offset"), F.col("raw_value").alias("value"), "error")
