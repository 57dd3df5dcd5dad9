"""Contacts: stretches in which an aircraft is heard without a long silence.

``LOST_CONTACTS_SQL`` states the lost contacts of a whole table ``position_events`` in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.sequence import BLOCK_WIDTH, attach_last_known, attach_previous
from contrail.schema import SILENCE_S

CONTACT_SCHEMA = ("icao24 string, last_seq bigint, last_heard_s bigint, on_ground boolean, callsign string, "
                  "longitude double, latitude double, baro_altitude double")
ALARM_COLUMNS = ["icao24", "last_seq", "last_heard_s", "callsign", "longitude", "latitude", "baro_altitude"]


def contacts(events: DataFrame, open_: DataFrame, silence_s: int = SILENCE_S, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """The contacts that ``events`` belong to, as of their last event; ``open_`` holds those that began earlier.

    Call sign, position and altitude are the latest that the contact has; NULL, NaN and ``''`` don't count.
    """
    earlier = open_.withColumnsRenamed({"last_seq": "seq", "last_heard_s": "ingest_s"})
    heard = events.where(F.col("icao24").isNotNull()).select(*earlier.columns).unionByName(earlier)
    paired = attach_previous(heard, "icao24", "seq", ["ingest_s"], block_width=block_width)
    goes_on = F.coalesce(F.col("ingest_s") - F.col("prev_ingest_s") < silence_s, F.lit(False))
    start = F.when(~goes_on, F.col("seq"))

    def known(column: str) -> Column:
        return F.col(column).isNotNull() & ~F.isnan(column)

    place = F.struct("longitude", "latitude")
    return (attach_last_known(paired, "icao24", "seq", {"earlier_start": start}, block_width)
            .groupBy("icao24", F.coalesce(start, "earlier_start").alias("first_seq"))
            .agg(F.max("seq").alias("last_seq"), F.max_by("ingest_s", "seq").alias("last_heard_s"),
                 F.max_by("on_ground", "seq").alias("on_ground"),
                 F.max_by("callsign", F.when(F.col("callsign") != "", F.col("seq"))).alias("callsign"),
                 F.max_by(place, F.when(known("longitude") & known("latitude"), F.col("seq"))).alias("place"),
                 F.max_by("baro_altitude", F.when(known("baro_altitude"), F.col("seq"))).alias("baro_altitude"))
            .select("icao24", "last_seq", "last_heard_s", "on_ground", "callsign", "place.longitude", "place.latitude", "baro_altitude"))


LOST_CONTACTS_SQL = """
WITH heard AS (
  SELECT *, CASE WHEN ingest_s - lag(ingest_s) OVER (PARTITION BY icao24 ORDER BY seq) < 1800 THEN 0 ELSE 1 END AS begins
  FROM position_events WHERE icao24 IS NOT NULL),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY icao24 ORDER BY seq) AS contact FROM heard)
SELECT icao24, max(seq) AS last_seq, max(ingest_s) AS last_heard_s,
       arg_max(callsign, seq) FILTER (WHERE callsign <> '') AS callsign,
       arg_max(longitude, seq) FILTER (WHERE NOT isnan(longitude) AND NOT isnan(latitude)) AS longitude,
       arg_max(latitude, seq) FILTER (WHERE NOT isnan(longitude) AND NOT isnan(latitude)) AS latitude,
       arg_max(baro_altitude, seq) FILTER (WHERE NOT isnan(baro_altitude)) AS baro_altitude
FROM numbered GROUP BY icao24, contact
HAVING NOT coalesce(arg_max(coalesce(on_ground, false), seq), false)
   AND max(ingest_s) <= (SELECT max(ingest_s) FROM heard) - 1800
"""
