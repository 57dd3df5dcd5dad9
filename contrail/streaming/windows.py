"""Per-country event counts in 60-second event-time windows on a stream, each window emitted once.

The result doesn't depend on how the stream is cut into micro-batches. Inside a batch, events
are held against the watermark of the arrivals before them, as in the batch form. Windows that
are still open are carried to the next batch, with the greatest event time so far; a window
leaves when that time passes its end by the delay, and events that come for it later are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import labelled_line
from contrail.operators.windows import late_flags, reported, windowed_events
from contrail.schema import WATERMARK_DELAY_S, WINDOW_LABEL, WINDOW_S
from contrail.streaming.runner import run_query
from contrail.streaming.state import CarriedRows


def window_stream(events: DataFrame, out: str, lines_out: str | None, checkpoint: str,
                  delay_s: int = WATERMARK_DELAY_S, size_s: int = WINDOW_S,
                  trigger: str | None = None, wait: bool = True):
    """Write the closed windows' counts to ``out`` and, if asked, as ``COUNTRY-WINDOW>`` text lines.

    Events must come in order of ``ingest_s``, those of one ``ingest_s`` in one micro-batch.
    Each batch has its own ``batch=<id>`` folder, which a replay replaces.
    """
    spark = events.sparkSession
    carried = CarriedRows(spark, f"{checkpoint}/carried/windows",
                          "window_start bigint, country string, n_events bigint")
    greatest = CarriedRows(spark, f"{checkpoint}/carried/seen", "seen_s bigint")

    def each(batch: DataFrame, batch_id: int) -> None:
        before = greatest.read(batch_id - 1).first()
        before = before and before["seen_s"]
        batch = batch.persist()
        try:
            seen = (windowed_events(batch, size_s)
                    .agg(F.greatest(F.max("_t"), F.lit(before).cast("bigint"))).first()[0])
            kept = (late_flags(batch, delay_s, size_s, seen_s=before).where(~F.col("is_late"))
                    .groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("n_events")))
            counts = (carried.read(batch_id - 1).unionByName(kept)
                      .groupBy("window_start", "country").agg(F.sum("n_events").alias("n_events"))
                      .persist())
            closed = F.coalesce(F.col("window_start") + size_s + delay_s <= F.lit(seen), F.lit(False))
            emitted = reported(counts.where(closed), size_s)
            emitted.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            if lines_out:
                (emitted.select(labelled_line(WINDOW_LABEL, F.col("message")).alias("line"))
                 .write.mode("overwrite").text(f"{lines_out}/batch={batch_id}"))
            carried.save(counts.where(~closed), batch_id)
            greatest.save(spark.range(1).select(F.lit(seen).cast("bigint").alias("seen_s")), batch_id)
            counts.unpersist()
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
