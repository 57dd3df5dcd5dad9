"""Dashboard panels and ad-hoc queries over the stored flights table.

Every panel reads the table converged to the latest version of each position; the
raw summary reads it as stored. ``*_SQL`` constants state the same results in plain
SQL over a table named ``flights``, as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import dashboard as panels
from contrail.operators.table import converged_flights
from contrail.session import read_table


def _converged(spark: SparkSession, data_dir: str) -> DataFrame:
    return converged_flights(read_table(spark, data_dir, "flights"))


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.total_flights(_converged(spark, data_dir))


def airborne_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.airborne_flights(_converged(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.distinct_countries(_converged(spark, data_dir))


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.approx_distinct_countries(_converged(spark, data_dir))


def avg_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.avg_altitude(_converged(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.dashboard_summary(_converged(spark, data_dir))


def raw_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.dashboard_summary(read_table(spark, data_dir, "flights"))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.country_counts(_converged(spark, data_dir))


def top_countries_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.top_countries_panel(_converged(spark, data_dir))


def top_countries_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.top_countries_adhoc(_converged(spark, data_dir))


def altitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.altitude_histogram(_converged(spark, data_dir))


def altitude_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.altitude_sample(_converged(spark, data_dir))


def altitude_sample_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.altitude_sample_histogram(_converged(spark, data_dir))


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.live_feed(_converged(spark, data_dir))


# The converged table in SQL: latest version per (icao24, time_position).
LATEST_FLIGHTS_SQL = """
SELECT seq, icao24, callsign, origin_country, time_position, last_contact, longitude,
       latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate
FROM (SELECT *, row_number() OVER (PARTITION BY icao24, time_position
                                   ORDER BY last_contact DESC, seq DESC) AS rn
      FROM flights) WHERE rn = 1
"""

TOTAL_FLIGHTS_SQL = f"SELECT count(*) AS n_flights FROM ({LATEST_FLIGHTS_SQL})"
AIRBORNE_FLIGHTS_SQL = f"SELECT count(*) AS n_airborne FROM ({LATEST_FLIGHTS_SQL}) WHERE NOT on_ground"
DISTINCT_COUNTRIES_SQL = (
    f"SELECT count(DISTINCT origin_country) AS n_countries FROM ({LATEST_FLIGHTS_SQL})")
AVG_ALTITUDE_SQL = f"""
SELECT round_even(avg(baro_altitude), 0) AS avg_altitude_m
FROM ({LATEST_FLIGHTS_SQL}) WHERE NOT on_ground AND baro_altitude IS NOT NULL
"""
_SUMMARY = """
SELECT count(*) AS n_flights,
       count(*) FILTER (WHERE NOT on_ground) AS n_airborne,
       count(DISTINCT origin_country) AS n_countries,
       round_even(avg(baro_altitude) FILTER (WHERE NOT on_ground AND baro_altitude IS NOT NULL), 0)
         AS avg_altitude_m
FROM ({src})
"""
DASHBOARD_SUMMARY_SQL = _SUMMARY.format(src=LATEST_FLIGHTS_SQL)
RAW_TABLE_SUMMARY_SQL = _SUMMARY.format(src="SELECT * FROM flights")
COUNTRY_COUNTS_SQL = f"""
SELECT origin_country, count(*) AS flights FROM ({LATEST_FLIGHTS_SQL}) GROUP BY origin_country
"""
TOP_COUNTRIES_PANEL_SQL = f"""
SELECT origin_country, count(*) AS flights FROM ({LATEST_FLIGHTS_SQL})
WHERE origin_country <> '' GROUP BY origin_country
ORDER BY flights DESC, origin_country LIMIT 15
"""
TOP_COUNTRIES_ADHOC_SQL = f"""
SELECT origin_country, count(*) AS flights FROM ({LATEST_FLIGHTS_SQL})
GROUP BY origin_country ORDER BY flights DESC, origin_country LIMIT 10
"""
_POSITIVE_AIRBORNE = ("NOT on_ground AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude) "
                      "AND baro_altitude > 0")
ALTITUDE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(baro_altitude / 1000) * 1000 AS BIGINT) AS bucket_lo,
       CAST(floor(baro_altitude / 1000) * 1000 AS BIGINT) + 1000 AS bucket_hi,
       count(*) AS n
FROM ({LATEST_FLIGHTS_SQL}) WHERE {_POSITIVE_AIRBORNE}
GROUP BY 1, 2
"""
ALTITUDE_SAMPLE_SQL = f"""
SELECT baro_altitude FROM ({LATEST_FLIGHTS_SQL}) WHERE {_POSITIVE_AIRBORNE}
ORDER BY icao24, time_position LIMIT 5000
"""
ALTITUDE_SAMPLE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(baro_altitude / 1000) * 1000 AS BIGINT) AS bucket_lo,
       CAST(floor(baro_altitude / 1000) * 1000 AS BIGINT) + 1000 AS bucket_hi,
       count(*) AS n
FROM ({ALTITUDE_SAMPLE_SQL}) GROUP BY 1, 2
"""
LIVE_FEED_SQL = f"""
SELECT icao24, callsign, origin_country, baro_altitude, velocity, vertical_rate, on_ground,
       last_contact
FROM ({LATEST_FLIGHTS_SQL}) WHERE callsign IS NOT NULL
ORDER BY last_contact DESC, icao24, time_position LIMIT 50
"""
