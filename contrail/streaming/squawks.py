"""One alarm for each aircraft that starts to transmit an emergency code, as poll responses land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.squawks import SIGHTING_SCHEMA, emergency_sightings, last_sightings, new_emergencies
from contrail.schema import EMERGENCY_QUIET_S
from contrail.streaming.runner import run_query
from contrail.streaming.state import CarriedRows


def emergency_stream(snapshots: DataFrame, out: str, checkpoint: str, quiet_s: int = EMERGENCY_QUIET_S,
                     trigger: str | None = None, wait: bool = True):
    """Write each new emergency once, in the micro-batch in which its first sighting lands.

    Responses must come in order of ``ingest_s``, then ``poll_id``; unreadable ones hold no
    states. The last sighting of each aircraft and code is carried on until it is ``quiet_s`` old.
    """
    carried = CarriedRows(snapshots.sparkSession, f"{checkpoint}/carried/sightings", SIGHTING_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("ingest_s")).first()[0]
        earlier = carried.read(batch_id - 1)
        sightings = emergency_sightings(batch).persist()
        try:
            new_emergencies(sightings, earlier, quiet_s).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            recent = F.coalesce(F.lit(now) - F.col("ingest_s") < quiet_s, F.lit(True))
            carried.save(last_sightings(sightings, earlier).where(recent), batch_id)
        finally:
            sightings.unpersist()

    writer = snapshots.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)
