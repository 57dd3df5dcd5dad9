"""Jobs that turn the stored flights table into a flight log, a traffic density map, even tracks and a separation report.

``*_SQL`` constants state the same results in plain SQL over a table named ``flights``, as a
cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import separation, traffic
from contrail.operators.table import converged_flights
from contrail.plans.dashboard import LATEST_FLIGHTS_SQL
from contrail.session import read_table


def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.flight_log(converged_flights(read_table(spark, data_dir, "flights")))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_density(converged_flights(read_table(spark, data_dir, "flights")))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.resampled_tracks(converged_flights(read_table(spark, data_dir, "flights")))


def closest_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.closest_approaches(converged_flights(read_table(spark, data_dir, "flights")))


_ON_THE_MAP = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
FLIGHT_LOG_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN NOT lag(on_ground) OVER w AND time_position - lag(time_position) OVER w < 1800
                 THEN 0 ELSE 1 END AS begins
  FROM ({LATEST_FLIGHTS_SQL}) WHERE time_position <> 0
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)),
airborne AS (
  SELECT * FROM (SELECT *, sum(begins) OVER (PARTITION BY icao24 ORDER BY time_position) AS flight
                 FROM marked) WHERE NOT on_ground),
steps AS (
  SELECT icao24, flight, radians(latitude) AS lat, radians(lag(latitude) OVER w) AS prev_lat,
         radians(longitude - lag(longitude) OVER w) AS lon_change
  FROM airborne WHERE {_ON_THE_MAP}
  WINDOW w AS (PARTITION BY icao24, flight ORDER BY time_position)),
paths AS (
  SELECT icao24, flight,
         sum(2 * 6371 * asin(sqrt(least(1, pow(sin((lat - prev_lat) / 2), 2)
             + cos(lat) * cos(prev_lat) * pow(sin(lon_change / 2), 2))))) AS km
  FROM steps WHERE prev_lat IS NOT NULL GROUP BY icao24, flight)
SELECT icao24, min(time_position) AS start_s, max(time_position) AS end_s,
       arg_max(callsign, time_position) FILTER (WHERE callsign <> '') AS callsign,
       count(*) AS n_positions,
       max(baro_altitude) FILTER (WHERE NOT isnan(baro_altitude)) AS max_altitude_m,
       coalesce(max(km), 0) AS distance_km
FROM airborne LEFT JOIN paths USING (icao24, flight) GROUP BY icao24, flight
"""
TRAFFIC_DENSITY_SQL = f"""
SELECT CAST(floor(time_position / 3600) * 3600 AS BIGINT) AS hour_start,
       CAST(floor(latitude) AS INT) AS lat_cell, CAST(floor(longitude) AS INT) AS lon_cell,
       count(DISTINCT icao24) AS n_aircraft, count(*) AS n_positions,
       avg(baro_altitude) FILTER (WHERE NOT isnan(baro_altitude)) AS mean_altitude_m
FROM ({LATEST_FLIGHTS_SQL}) WHERE NOT on_ground AND time_position <> 0 AND {_ON_THE_MAP}
GROUP BY ALL
"""
RESAMPLED_TRACKS_SQL = f"""
WITH known AS (
  SELECT icao24, time_position AS t, longitude AS lon, latitude AS lat,
         CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt
  FROM ({LATEST_FLIGHTS_SQL}) WHERE time_position <> 0 AND {_ON_THE_MAP}),
spans AS (
  SELECT *, lead(t) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2, lead(alt) OVER w AS alt2
  FROM known WINDOW w AS (PARTITION BY icao24 ORDER BY t)),
inner_minutes AS (
  SELECT *, (m - t) / (t2 - t) AS f, lon2 - lon AS turn
  FROM (SELECT *, unnest(range((t // 60 + 1) * 60, t2, 60)) AS m FROM spans WHERE t2 - t < 1800)),
turned AS (SELECT *, lon + CASE WHEN turn > 180 THEN turn - 360 WHEN turn <= -180 THEN turn + 360 ELSE turn END * f AS x FROM inner_minutes)
SELECT icao24, t AS minute_s, lon AS longitude, lat AS latitude, alt AS baro_altitude, 0 AS gap_s FROM known WHERE t % 60 = 0
UNION ALL
SELECT icao24, m, CASE WHEN x > 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END,
       lat + (lat2 - lat) * f, alt + (alt2 - alt) * f, t2 - t FROM turned
"""
CLOSEST_APPROACHES_SQL = f"""
WITH airborne AS (
  SELECT icao24, time_position AS t, baro_altitude AS alt, radians(longitude) AS lon, radians(latitude) AS lat
  FROM ({LATEST_FLIGHTS_SQL})
  WHERE NOT on_ground AND time_position <> 0 AND {_ON_THE_MAP} AND NOT isnan(baro_altitude)),
meetings AS (
  SELECT a.icao24, b.icao24 AS other_icao24, a.t AS at_s,
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM airborne a JOIN airborne b
    ON a.icao24 <> b.icao24 AND b.t BETWEEN a.t - 5 AND a.t + 5 AND abs(a.alt - b.alt) < 300)
SELECT * FROM meetings
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY distance_km, at_s, other_icao24) = 1
"""
