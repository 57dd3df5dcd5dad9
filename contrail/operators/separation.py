"""How near aircraft came to each other, from converged stored positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.traffic import distance_km, on_the_map
from contrail.schema import EARTH_RADIUS_KM, MEETING_LEVEL_M, MEETING_S
from contrail.session import materialize

_ROUNDING_KM = 0.001


def _met(own: DataFrame, others: DataFrame, reach: dict[str, float], within_s: int, level_m: float) -> DataFrame:
    """Each aircraft's nearest meeting among those no farther apart than ``reach`` in any of its columns.

    Space is cut into boxes four times as wide as the reach. Another position is in one box;
    an own one looks into the one or two boxes, for each column, that its reach touches.
    """
    for name, r in reach.items():
        width = F.lit(4 * r)
        others = others.withColumn(f"{name}_box", F.floor(F.col(name) / width))
        own = own.withColumn(f"{name}_box", F.explode(F.sequence(F.floor((F.col(name) - r) / width), F.floor((F.col(name) + r) / width))))
    boxes = [f"{name}_box" for name in reach]
    facts = ["icao24", "at_s", "altitude", "longitude", "latitude"]
    others = others.select(*boxes, *[F.col(c).alias(f"other_{c}") for c in facts])
    meets = ((F.col("icao24") != F.col("other_icao24")) & (F.abs(F.col("at_s") - F.col("other_at_s")) <= within_s)
             & (F.abs(F.col("altitude") - F.col("other_altitude")) < level_m))
    apart = distance_km(*[F.col(c) for c in ("longitude", "latitude", "other_longitude", "other_latitude")])
    nearest = F.min(F.struct(apart.alias("distance_km"), "at_s", "other_icao24"))
    return (own.select(*boxes, *facts).join(others, boxes).where(meets)
            .groupBy("icao24").agg(nearest.alias("m")).select("icao24", "m.other_icao24", "m.at_s", "m.distance_km"))


def closest_approaches(rows: DataFrame, within_s: int = MEETING_S, level_m: float = MEETING_LEVEL_M,
                       radii_km: tuple[float, ...] = (50.0, 500.0)) -> DataFrame:
    """For each airborne aircraft, the nearest other one at its level: which, when and how far away.

    Two positions meet if they are at most ``within_s`` apart in time and less than ``level_m`` in
    altitude, at any distance. Ties go to the earliest own time, then the smallest other address.
    Most aircraft have company nearby, so each of ``radii_km`` is searched in turn, and only
    aircraft that met nobody within it go on to the next; the last search has no radius.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    place: dict[str, Column] = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    known = F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude")
    airborne = materialize(rows.where(~F.col("on_ground") & (F.col("time_position") != 0) & on_the_map() & known).select(
        "icao24", F.col("time_position").alias("at_s"), F.col("baro_altitude").alias("altitude"), "longitude", "latitude",
        *[(EARTH_RADIUS_KM * v).alias(name) for name, v in place.items()]))
    alike = {"at_s": within_s, "altitude": level_m}
    searching, found = airborne, []
    for radius in sorted(radii_km):
        near = _met(searching, airborne, alike | dict.fromkeys(place, radius + _ROUNDING_KM), within_s, level_m)
        found.append(materialize(near.where(F.col("distance_km") <= radius)))
        searching = searching.join(found[-1].select("icao24"), "icao24", "left_anti")
    return reduce(DataFrame.union, [*found, _met(searching, airborne, alike, within_s, level_m)])
