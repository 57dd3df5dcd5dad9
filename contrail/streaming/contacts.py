"""One alarm for each airborne aircraft that has fallen silent, while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.contacts import ALARM_COLUMNS, CONTACT_SCHEMA, contacts
from contrail.schema import SILENCE_S
from contrail.streaming.runner import run_query
from contrail.streaming.state import CarriedRows


def lost_contact_stream(events: DataFrame, out: str, checkpoint: str, silence_s: int = SILENCE_S,
                        trigger: str | None = None, wait: bool = True):
    """Write each lost contact once, in the micro-batch that arrives ``silence_s`` after its last event.

    Events must come in order of ``ingest_s``, those of one ``ingest_s`` in one micro-batch. Open
    contacts are carried to the next batch; ended ones, lost or landed, are forgotten.
    """
    carried = CarriedRows(events.sparkSession, f"{checkpoint}/carried/contacts", CONTACT_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("icao24").isNotNull()).persist()
        try:
            now = batch.agg(F.max("ingest_s")).first()[0]
            found = contacts(batch, carried.read(batch_id - 1), silence_s).persist()
            ended = F.coalesce(F.lit(now) - F.col("last_heard_s") >= silence_s, F.lit(False))
            airborne = ~F.coalesce("on_ground", F.lit(False))
            found.where(ended & airborne).select(*ALARM_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            carried.save(found.where(~ended), batch_id)
            found.unpersist()
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
