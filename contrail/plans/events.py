"""Jobs over typed position events: alerts, window counts, stored rows and re-publishing.

``*_SQL`` constants restate results in plain SQL over a table named
``position_events``, as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import event_time
from contrail.operators import alerts, ingest, table, windows
from contrail.sources import flights_table, jdbc, lines
from contrail.sources.topic import Topic, publish, read_topic
from contrail.session import new_run_dir, read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_events")


def with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.with_previous(_events(spark, data_dir))


def vertical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.vertical_rates(_events(spark, data_dir))


def state_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.state_ttl(_events(spark, data_dir))


def rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.rate_alerts(_events(spark, data_dir))


def rate_alerts_no_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.rate_alerts_no_ttl(_events(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_episodes(_events(spark, data_dir))


def reported_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.reported_rate_audit(_events(spark, data_dir))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines written to a text sink; returns the lines read back from it."""
    out = new_run_dir(spark, "alert-lines") + "/lines"
    lines.write_lines(alerts.alert_lines(alerts.rate_alerts(_events(spark, data_dir))), out)
    return lines.read_lines(spark, out)


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select(
        "seq", "icao24", "last_contact", event_time("last_contact").alias("event_time"))


def country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.country_windows(_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.late_events(_events(spark, data_dir))


def country_windows_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.country_windows_on_time(_events(spark, data_dir))


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.late_event_counts(_events(spark, data_dir))


def window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window lines written to a text sink; returns the lines read back from it."""
    out = new_run_dir(spark, "window-lines") + "/lines"
    lines.write_lines(windows.window_lines(windows.country_windows_on_time(_events(spark, data_dir))), out)
    return lines.read_lines(spark, out)


def storage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.storage_rows(_events(spark, data_dir))


def events_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.events_latest_flights(_events(spark, data_dir))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.encode_records(_events(spark, data_dir))


def events_replay_to_topic(spark: SparkSession, data_dir: str,
                           topic: Topic | None = None) -> DataFrame:
    """Republish events to the raw topic in ``seq`` order; returns the published records.

    Without a broker the topic is a fresh Parquet folder and the returned rows are
    read back from it, so they are exactly what was published.
    """
    topic = topic or Topic(path=new_run_dir(spark, "replay-topic") + "/raw_flight_data")
    keyed = ingest.encode_records(_events(spark, data_dir), keep=("seq", "ingest_s"))
    publish(keyed, topic, order="seq", time_s="ingest_s")
    if topic.bootstrap_servers:
        return keyed.select("seq", "key", "value")
    return read_topic(spark, topic).select(F.col("offset").alias("seq"), "key", "value")


def flights_table_append(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the event batch, with storage defaults, to the stored table; returns the table.

    The given table stays as it is: new rows go to ``path`` (created with the fixed
    schema if absent, files sorted by key), and the table is scanned as the given
    folder plus ``path``. No existing row is copied or rewritten.
    """
    path = path or new_run_dir(spark, "flights-table") + "/appended"
    flights_table.append_flights(table.storage_rows(_events(spark, data_dir)), path)
    return flights_table.scan_flights(spark, [f"{data_dir.rstrip('/')}/flights.parquet", path])


def flights_database_append(spark: SparkSession, data_dir: str, url: str | None = None,
                            dbtable: str = "flights") -> DataFrame:
    """Append events with storage defaults to a database table; returns the table's rows.

    With no ``url`` the table lives in an in-memory embedded Derby database inside
    this JVM (no server, no port), created for this run.
    """
    if url is None:
        name = new_run_dir(spark, "flightsdb").rsplit("/", 1)[-1].replace("-", "_")
        url = f"jdbc:derby:memory:{name};create=true"
    rows = table.storage_rows(_events(spark, data_dir))
    jdbc.append_jdbc(rows, url, dbtable)
    times = rows.where("last_contact > 0").agg(F.min("last_contact"), F.max("last_contact")).first()
    read = jdbc.read_jdbc(spark, url, dbtable, ranges=spark.sparkContext.defaultParallelism, between=tuple(times))
    return read.select(*[F.col(c.upper()).alias(c) if c.upper() in read.columns else F.col(c)
                         for c in rows.columns if c != "seq"])


_PAIRED = """
SELECT seq, icao24, ingest_s, callsign, last_contact, baro_altitude,
       lag(seq) OVER w AS prev_seq, lag(ingest_s) OVER w AS prev_ingest_s,
       lag(last_contact) OVER w AS prev_last_contact,
       lag(baro_altitude) OVER w AS prev_baro_altitude
FROM position_events WHERE icao24 IS NOT NULL
WINDOW w AS (PARTITION BY icao24 ORDER BY seq)
"""
WITH_PREVIOUS_SQL = f"""
SELECT seq, icao24, prev_seq, prev_ingest_s, prev_last_contact, prev_baro_altitude FROM ({_PAIRED})
"""
VERTICAL_RATES_SQL = f"""
SELECT seq, icao24,
  CASE WHEN prev_seq IS NOT NULL AND baro_altitude IS NOT NULL AND prev_baro_altitude IS NOT NULL
        AND coalesce(last_contact, 0) - coalesce(prev_last_contact, 0) > 0
       THEN (baro_altitude - prev_baro_altitude)
            / CAST(coalesce(last_contact, 0) - coalesce(prev_last_contact, 0) AS DOUBLE) END
    AS rate_mps
FROM ({_PAIRED})
"""
STATE_TTL_SQL = f"""
SELECT seq, icao24,
  CASE WHEN prev_seq IS NOT NULL AND ingest_s - prev_ingest_s < 1800 THEN prev_seq END AS prev_seq,
  coalesce(prev_seq IS NOT NULL AND ingest_s - prev_ingest_s >= 1800, false) AS expired
FROM ({_PAIRED})
"""
_RATED = """
SELECT *, CASE WHEN seen AND baro_altitude IS NOT NULL AND prev_baro_altitude IS NOT NULL
        AND coalesce(last_contact, 0) - coalesce(prev_last_contact, 0) > 0
       THEN (baro_altitude - prev_baro_altitude)
            / CAST(coalesce(last_contact, 0) - coalesce(prev_last_contact, 0) AS DOUBLE) END
    AS rate_mps
FROM (SELECT *, prev_seq IS NOT NULL AND {expiry} AS seen FROM ({paired}))
"""
_ALERTS = """
SELECT seq, icao24, callsign, last_contact,
       CASE WHEN rate_mps > 0 THEN 'CLIMBING' ELSE 'DESCENDING' END AS direction,
       rate_mps, baro_altitude,
       printf('%s icao24=%s callsign=%s rate=%.1f m/s alt=%.0f m',
              CASE WHEN rate_mps > 0 THEN 'CLIMBING' ELSE 'DESCENDING' END, icao24,
              coalesce(callsign, '?'), round(rate_mps, 1), round(baro_altitude, 0)) AS message
FROM ({rated}) WHERE rate_mps IS NOT NULL AND NOT isnan(rate_mps) AND abs(rate_mps) >= 6.0
"""
_RATES = _RATED.format(expiry="ingest_s - prev_ingest_s < 1800", paired=_PAIRED)
RATE_ALERTS_SQL = _ALERTS.format(rated=_RATES)
RATE_ALERTS_NO_TTL_SQL = _ALERTS.format(rated=_RATED.format(expiry="true", paired=_PAIRED))
ALERT_LINES_SQL = f"SELECT 'ALERT> ' || message AS line FROM ({RATE_ALERTS_SQL})"
ALERT_EPISODES_SQL = f"""
WITH signed AS (
  SELECT *, CASE WHEN isnan(rate_mps) OR abs(rate_mps) < 6.0 THEN 0
                 ELSE coalesce(sign(rate_mps), 0) END AS way FROM ({_RATES})),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY seq)
            - row_number() OVER (PARTITION BY icao24, way ORDER BY seq) AS run FROM signed)
SELECT icao24, min(seq) AS first_seq, max(seq) AS last_seq,
       CASE WHEN way > 0 THEN 'CLIMBING' ELSE 'DESCENDING' END AS direction,
       arg_min(last_contact, seq) AS start_s, arg_max(last_contact, seq) AS end_s,
       count(*) AS n_alerts, arg_max(rate_mps, abs(rate_mps)) AS peak_rate_mps,
       arg_max(baro_altitude, seq) - arg_min(prev_baro_altitude, seq) AS altitude_change_m
FROM runs WHERE way <> 0 GROUP BY icao24, way, run
"""
REPORTED_RATE_AUDIT_SQL = f"""
SELECT icao24, count(*) AS n_rates, count(*) FILTER (WHERE reported IS NULL) AS n_unreported,
       avg(abs(reported - rate_mps)) AS mean_abs_diff_mps,
       count(*) FILTER (WHERE abs(rate_mps) >= 6.0) AS n_alerts,
       count(*) FILTER (WHERE abs(rate_mps) >= 6.0 AND coalesce(abs(reported) < 6.0, true)) AS n_missed
FROM (SELECT r.icao24, rate_mps, CASE WHEN NOT isnan(vertical_rate) THEN vertical_rate END AS reported
      FROM ({_RATES}) r JOIN position_events USING (seq)
      WHERE rate_mps IS NOT NULL AND NOT isnan(rate_mps))
GROUP BY icao24
"""

STORAGE_ROWS_SQL = """
SELECT seq, icao24, callsign, coalesce(origin_country, '') AS origin_country,
       coalesce(time_position, 0) AS time_position, coalesce(last_contact, 0) AS last_contact,
       longitude, latitude, baro_altitude, coalesce(on_ground, false) AS on_ground,
       velocity, true_track, vertical_rate
FROM position_events WHERE icao24 IS NOT NULL
"""
EVENTS_LATEST_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position
                               ORDER BY last_contact DESC, seq DESC) AS rn
  FROM ({STORAGE_ROWS_SQL})) WHERE rn = 1
"""
WITH_EVENT_TIME_SQL = """
SELECT seq, icao24, last_contact, make_timestamp(coalesce(last_contact, 0) * 1000000) AS event_time
FROM position_events
"""
_WINDOWED = """
SELECT seq, ingest_s, coalesce(last_contact, 0) AS t,
       coalesce(last_contact, 0) - (coalesce(last_contact, 0) % 60 + 60) % 60 AS window_start,
       coalesce(origin_country, 'Unknown') AS country
FROM position_events WHERE icao24 IS NOT NULL
"""
_MARKS = f"""
SELECT ingest_s, max(m) OVER (ORDER BY ingest_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5
         AS watermark
FROM (SELECT ingest_s, max(t) AS m FROM ({_WINDOWED}) GROUP BY ingest_s)
"""
_FLAGGED = f"""
SELECT e.*, coalesce(e.window_start + 60 <= m.watermark, false) AS is_late
FROM ({_WINDOWED}) e JOIN ({_MARKS}) m USING (ingest_s)
"""
_COUNTED = """
SELECT window_start, window_start + 60 AS window_end, country, count(*) AS n_events,
       'country=' || country || ' count=' || CAST(count(*) AS VARCHAR) AS message
FROM ({src}) GROUP BY window_start, country
"""
COUNTRY_WINDOWS_SQL = _COUNTED.format(src=_WINDOWED)
LATE_EVENTS_SQL = f"SELECT seq, window_start, country, is_late FROM ({_FLAGGED})"
COUNTRY_WINDOWS_ON_TIME_SQL = _COUNTED.format(src=f"SELECT * FROM ({_FLAGGED}) WHERE NOT is_late")
LATE_EVENT_COUNTS_SQL = f"""
SELECT window_start, country, count(*) AS n_events, count(*) FILTER (WHERE is_late) AS n_late
FROM ({_FLAGGED}) GROUP BY window_start, country
"""
WINDOW_LINES_SQL = f"SELECT 'COUNTRY-WINDOW> ' || message AS line FROM ({COUNTRY_WINDOWS_ON_TIME_SQL})"
FLIGHTS_TABLE_APPEND_SQL = f"SELECT * FROM flights UNION ALL {STORAGE_ROWS_SQL}"
FLIGHTS_DATABASE_APPEND_SQL = f"SELECT * EXCLUDE (seq) FROM ({STORAGE_ROWS_SQL})"
