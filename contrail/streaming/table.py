"""A stored table that converges on the latest version of each position as batches arrive.

The table is kept in one partition for each hour of ``time_position``, which is part of the
key, so all versions of a position meet in one partition. A micro-batch reads and rewrites only
the hours it has rows for; as positions arrive soon after they were taken, those are few.
Beside the rows, each hour has its share of the dashboard's panels, recomputed with it.

The merged rows are saved before any partition is replaced. If the job dies in between, the
replayed batch takes them from there, so nothing is lost and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.dashboard import PANEL_PARTS_SCHEMA, panel_parts
from contrail.operators.table import latest_versions, storage_rows
from contrail.schema import FLIGHTS_COLUMNS, FLIGHTS_KEY, FLIGHTS_SCHEMA
from contrail.sources.flights_table import conform, path_exists
from contrail.streaming.runner import run_query
from contrail.streaming.state import CarriedRows

_HOUR = T.StructType([T.StructField("hour", T.LongType())])
_ROWS = T.StructType(FLIGHTS_SCHEMA.fields + _HOUR.fields)
_PANELS = T.StructType(PANEL_PARTS_SCHEMA.fields + _HOUR.fields)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace_hours(rows: DataFrame, path: str) -> None:
    """Replace the partitions that ``rows`` belong to; the others' files stay as they are."""
    (rows.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(path))


def read_converged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The converged table: one row for each position."""
    return _read(spark, f"{table_dir}/rows", _ROWS).select(*FLIGHTS_COLUMNS)


def read_panel_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every hour's share of the dashboard panels."""
    return _read(spark, f"{table_dir}/panels", _PANELS)


def merge_batch(rows: DataFrame, table_dir: str, merged: CarriedRows, batch_id: int) -> None:
    """Merge stored rows into the table; the same batch again changes nothing.

    ``merged`` holds the rewritten hours until they are in place.
    """
    spark = rows.sparkSession
    if not merged.finished(batch_id):
        rows = conform(rows).withColumn("hour", F.expr("time_position div 3600")).persist()
        try:
            hours = [r["hour"] for r in rows.select("hour").distinct().collect()]  # as many as the batch spans
            stored = _read(spark, f"{table_dir}/rows", _ROWS).where(F.col("hour").isin(hours))
            merged.save(latest_versions(stored.unionByName(rows)), batch_id)
        finally:
            rows.unpersist()
    whole = merged.read(batch_id)
    _replace_hours(whole.sortWithinPartitions(*FLIGHTS_KEY), f"{table_dir}/rows")
    _replace_hours(panel_parts(whole, "hour"), f"{table_dir}/panels")


def merging(spark: SparkSession, checkpoint: str) -> CarriedRows:
    """Where a stream with this checkpoint keeps the hours that it is about to replace."""
    return CarriedRows(spark, f"{checkpoint}/carried/merged", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _ROWS))


def upsert_stream(events: DataFrame, table_dir: str, checkpoint: str,
                  trigger: str | None = None, wait: bool = True, already_stored: bool = False):
    """Keep ``table_dir`` converging on the latest versions as event micro-batches arrive."""
    merged = merging(events.sparkSession, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch if already_stored else storage_rows(batch), table_dir, merged, batch_id)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
