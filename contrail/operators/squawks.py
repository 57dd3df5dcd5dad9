"""Emergency codes that aircraft transmit, from landed poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.ingest import explode_states, flatten_states, read_snapshots
from contrail.schema import EMERGENCY_CODES, EMERGENCY_QUIET_S

SIGHTING_SCHEMA = "icao24 string, squawk string, ingest_s bigint, poll_id bigint, pos int"
EMERGENCY_COLUMNS = ["poll_id", "ingest_s", "icao24", "squawk", "callsign", "longitude", "latitude", "baro_altitude"]
_SQUAWK_SLOT = 14
_ARRIVAL = ["ingest_s", "poll_id", "pos"]


def emergency_sightings(snapshots: DataFrame) -> DataFrame:
    """Every state of a known aircraft that transmits an emergency code, typed, with its ``squawk``."""
    states = explode_states(read_snapshots(snapshots)).withColumn("squawk", F.get("state", F.lit(_SQUAWK_SLOT)))
    return flatten_states(states.where(F.col("squawk").isin(*EMERGENCY_CODES)), keep=("squawk",)).where(F.col("icao24").isNotNull())


def new_emergencies(sightings: DataFrame, earlier: DataFrame, quiet_s: int = EMERGENCY_QUIET_S) -> DataFrame:
    """Sightings that don't follow another of the same aircraft and code within ``quiet_s``.

    ``earlier`` holds the last sightings before these, which raise no alarm again.
    """
    order = Window.partitionBy("icao24", "squawk").orderBy(*_ARRIVAL)
    since = F.col("ingest_s") - F.lag("ingest_s").over(order)
    both = sightings.withColumn("told", F.lit(False)).unionByName(earlier.withColumn("told", F.lit(True)), allowMissingColumns=True)
    return (both.withColumn("goes_on", F.coalesce(since < quiet_s, F.lit(False)))
            .where(~F.col("told") & ~F.col("goes_on")).select(*EMERGENCY_COLUMNS))


def last_sightings(sightings: DataFrame, earlier: DataFrame) -> DataFrame:
    """The last sighting of each aircraft and code."""
    both = sightings.select(*earlier.columns).unionByName(earlier)
    return both.groupBy("icao24", "squawk").agg(F.max(F.struct(*_ARRIVAL)).alias("last")).select("icao24", "squawk", "last.*")
