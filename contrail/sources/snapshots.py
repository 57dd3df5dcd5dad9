"""Landed poll responses: one row per response, read as a batch or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import SNAPSHOT_SCHEMA


def read_landed_snapshots(spark: SparkSession, path: str, streaming: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses landed as Parquet under ``path`` (``poll_id, ingest_s, status, body``)."""
    if streaming:
        reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
