"""Running counts of the events that the window branch drops as late.

Two small tables under one folder hold the state: ``late/batch=<id>`` has a micro-batch's late
events per window, ``seen/batch=<id>`` the greatest event second up to that batch. A batch
replayed after a restart replaces its own folders, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.windows import late_flags, windowed_events
from contrail.schema import WATERMARK_DELAY_S, WINDOW_S
from contrail.streaming.runner import run_query


def late_count_stream(events: DataFrame, out: str, checkpoint: str,
                      delay_s: int = WATERMARK_DELAY_S, size_s: int = WINDOW_S,
                      trigger: str | None = None, wait: bool = True):
    """Count late events per window as they arrive; ``late_counts`` reads the counts meanwhile.

    Events must come in order of ``ingest_s``, those of one ``ingest_s`` in one micro-batch.
    ``out`` belongs to ``checkpoint``: both are new, or both continue the same stream.
    """
    spark = events.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        seen_s = None
        if batch_id > 0:
            seen_s = spark.read.parquet(f"{out}/seen/batch={batch_id - 1}").first()["seen_s"]
        batch.persist()
        try:
            (late_flags(batch, delay_s, size_s, seen_s=seen_s).where("is_late")
             .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late"))
             .write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}"))
            (windowed_events(batch, size_s)
             .agg(F.greatest(F.max("_t"), F.lit(seen_s).cast("bigint")).alias("seen_s"))
             .write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)


def late_counts(spark: SparkSession, out: str) -> DataFrame:
    """Late events per window so far, all countries together; windows without any are left out."""
    return (spark.read.schema("window_start bigint, n_late bigint").parquet(f"{out}/late")
            .groupBy("window_start").agg(F.sum("n_late").alias("n_late")))
