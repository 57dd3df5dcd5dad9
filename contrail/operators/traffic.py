"""Flights and traffic density from stored positions.

Both take stored rows that are already converged (``latest_versions``). Positions at time
0 have no known time and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import window_start
from contrail.operators.sequence import BLOCK_WIDTH, attach_last_known, attach_previous
from contrail.schema import DENSITY_HOUR_S, EARTH_RADIUS_KM, FLIGHT_GAP_S, TRACK_STEP_S
from contrail.session import materialize


def on_the_map() -> Column:
    """Whether a row has a longitude and latitude that exist; false or NULL for NULL and NaN."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def distance_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance between two points in degrees, by the haversine formula."""
    half_chord = (F.pow(F.sin(F.radians(to_lat - lat) / 2), 2)
                  + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat))
                  * F.pow(F.sin(F.radians(to_lon - lon) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def flight_log(rows: DataFrame, gap_s: int = FLIGHT_GAP_S,
               block_width: int = BLOCK_WIDTH) -> DataFrame:
    """One row per flight: an aircraft's neighbouring airborne positions less than ``gap_s`` apart.

    The call sign is the last one that isn't empty. The distance follows the positions on the
    map in order and is 0 with fewer than two. Paired positions are written once, since finding
    the flights' starts reads them more than once.
    """
    known = rows.where(F.col("time_position") != 0).select(
        "icao24", "time_position", "on_ground", "callsign", "baro_altitude", "longitude", "latitude")
    paired = attach_previous(known, "icao24", "time_position", ["on_ground"], block_width=block_width)
    airborne = materialize(paired.where(~F.col("on_ground")))

    time = F.col("time_position")
    continues = F.coalesce(~F.col("prev_on_ground") & (time - F.col("prev_time_position") < gap_s),
                           F.lit(False))
    start = F.when(~continues, time)
    located = attach_last_known(airborne, "icao24", "time_position", {
        "earlier_start": start,
        "fix_s": F.when(on_the_map(), time),
        "fix_longitude": F.when(on_the_map(), F.col("longitude")),
        "fix_latitude": F.when(on_the_map(), F.col("latitude")),
    }, block_width).withColumn("start_s", F.coalesce(start, "earlier_start"))

    step = F.when(on_the_map() & (F.col("fix_s") >= F.col("start_s")),
                  distance_km(F.col("fix_longitude"), F.col("fix_latitude"),
                              F.col("longitude"), F.col("latitude")))
    return located.groupBy("icao24", "start_s").agg(
        F.max("time_position").alias("end_s"),
        F.max_by("callsign", F.when(F.col("callsign") != "", time)).alias("callsign"),
        F.count(F.lit(1)).alias("n_positions"),
        F.max(F.when(~F.isnan("baro_altitude"), F.col("baro_altitude"))).alias("max_altitude_m"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"))


def traffic_density(rows: DataFrame) -> DataFrame:
    """Aircraft, positions and mean altitude of airborne rows per hour and one-degree map cell."""
    altitude = F.when(~F.isnan("baro_altitude"), F.col("baro_altitude"))
    return (rows.where(~F.col("on_ground") & (F.col("time_position") != 0) & on_the_map())
            .groupBy(window_start(F.col("time_position"), DENSITY_HOUR_S).alias("hour_start"),
                     F.floor("latitude").cast("int").alias("lat_cell"),
                     F.floor("longitude").cast("int").alias("lon_cell"))
            .agg(F.count_distinct("icao24").alias("n_aircraft"),
                 F.count(F.lit(1)).alias("n_positions"),
                 F.avg(altitude).alias("mean_altitude_m")))


def resampled_tracks(rows: DataFrame, step_s: int = TRACK_STEP_S, gap_s: int = FLIGHT_GAP_S,
                     block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Each aircraft's position at every full minute, between positions less than ``gap_s`` apart.

    At a position's own time its values apply; in between, latitude, longitude and altitude run
    linearly, longitude the shorter way round, and ``gap_s`` is the time between the two positions.
    """
    time, earlier = F.col("time_position"), F.col("prev_time_position")
    altitude = F.when(~F.isnan("baro_altitude"), F.col("baro_altitude"))
    known = rows.where((time != 0) & on_the_map()).select("icao24", "time_position", "longitude", "latitude", altitude.alias("baro_altitude"))
    paired = attach_previous(known, "icao24", "time_position", ["longitude", "latitude", "baro_altitude"], block_width=block_width)

    joined = F.coalesce(time - earlier < gap_s, F.lit(False))
    first = F.when(joined, earlier + 1).otherwise(time)
    first = F.ceil(first / step_s) * step_s
    last = time - F.pmod(time, F.lit(step_s))
    steps = F.when(first <= last, F.sequence(first, last, F.lit(step_s).cast("bigint")))
    at = paired.withColumn("minute_s", F.explode(steps))

    own = F.col("minute_s") == time
    part = (F.col("minute_s") - earlier) / (time - earlier)

    def between(column: str) -> Column:
        return F.col("prev_" + column) + (F.col(column) - F.col("prev_" + column)) * part

    turn = F.col("longitude") - F.col("prev_longitude")
    turn = F.when(turn > 180, turn - 360).when(turn <= -180, turn + 360).otherwise(turn)
    east = F.col("prev_longitude") + turn * part
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    return at.select("icao24", "minute_s",
                     F.when(own, F.col("longitude")).otherwise(east).alias("longitude"),
                     F.when(own, F.col("latitude")).otherwise(between("latitude")).alias("latitude"),
                     F.when(own, F.col("baro_altitude")).otherwise(between("baro_altitude")).alias("baro_altitude"),
                     F.when(own, F.lit(0)).otherwise(time - earlier).cast("bigint").alias("gap_s"))
