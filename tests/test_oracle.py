"""Every job with a SQL statement of its result agrees with DuckDB running that SQL."""

import duckdb
import pytest

from contrail.plans import dashboard, events, table, traffic
from tests.helpers import multiset

CASES = {
    "with_previous": (events.with_previous, events.WITH_PREVIOUS_SQL),
    "vertical_rates": (events.vertical_rates, events.VERTICAL_RATES_SQL),
    "rate_alerts": (events.rate_alerts, events.RATE_ALERTS_SQL),
    "rate_alerts_no_ttl": (events.rate_alerts_no_ttl, events.RATE_ALERTS_NO_TTL_SQL),
    "state_ttl": (events.state_ttl, events.STATE_TTL_SQL),
    "alert_lines": (events.alert_lines, events.ALERT_LINES_SQL),
    "with_event_time": (events.with_event_time, events.WITH_EVENT_TIME_SQL),
    "country_windows": (events.country_windows, events.COUNTRY_WINDOWS_SQL),
    "late_events": (events.late_events, events.LATE_EVENTS_SQL),
    "country_windows_on_time": (events.country_windows_on_time, events.COUNTRY_WINDOWS_ON_TIME_SQL),
    "late_event_counts": (events.late_event_counts, events.LATE_EVENT_COUNTS_SQL),
    "window_lines": (events.window_lines, events.WINDOW_LINES_SQL),
    "storage_rows": (events.storage_rows, events.STORAGE_ROWS_SQL),
    "events_latest_flights": (events.events_latest_flights, events.EVENTS_LATEST_FLIGHTS_SQL),
    "flights_table_append": (events.flights_table_append, events.FLIGHTS_TABLE_APPEND_SQL),
    "latest_versions": (table.latest_versions, dashboard.LATEST_FLIGHTS_SQL),
    "flights_compaction": (table.flights_compaction, dashboard.LATEST_FLIGHTS_SQL),
    "total_flights": (dashboard.total_flights, dashboard.TOTAL_FLIGHTS_SQL),
    "airborne_flights": (dashboard.airborne_flights, dashboard.AIRBORNE_FLIGHTS_SQL),
    "distinct_countries": (dashboard.distinct_countries, dashboard.DISTINCT_COUNTRIES_SQL),
    "avg_altitude": (dashboard.avg_altitude, dashboard.AVG_ALTITUDE_SQL),
    "dashboard_summary": (dashboard.dashboard_summary, dashboard.DASHBOARD_SUMMARY_SQL),
    "raw_table_summary": (dashboard.raw_table_summary, dashboard.RAW_TABLE_SUMMARY_SQL),
    "country_counts": (dashboard.country_counts, dashboard.COUNTRY_COUNTS_SQL),
    "top_countries_panel": (dashboard.top_countries_panel, dashboard.TOP_COUNTRIES_PANEL_SQL),
    "top_countries_adhoc": (dashboard.top_countries_adhoc, dashboard.TOP_COUNTRIES_ADHOC_SQL),
    "altitude_histogram": (dashboard.altitude_histogram, dashboard.ALTITUDE_HISTOGRAM_SQL),
    "altitude_sample": (dashboard.altitude_sample, dashboard.ALTITUDE_SAMPLE_SQL),
    "altitude_sample_histogram": (dashboard.altitude_sample_histogram,
                                  dashboard.ALTITUDE_SAMPLE_HISTOGRAM_SQL),
    "live_feed": (dashboard.live_feed, dashboard.LIVE_FEED_SQL),
    "alert_episodes": (events.alert_episodes, events.ALERT_EPISODES_SQL),
    "reported_rate_audit": (events.reported_rate_audit, events.REPORTED_RATE_AUDIT_SQL),
    "flight_log": (traffic.flight_log, traffic.FLIGHT_LOG_SQL),
    "resampled_tracks": (traffic.resampled_tracks, traffic.RESAMPLED_TRACKS_SQL),
    "closest_approaches": (traffic.closest_approaches, traffic.CLOSEST_APPROACHES_SQL),
    "traffic_density": (traffic.traffic_density, traffic.TRAFFIC_DENSITY_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["flights", "position_events", "position_records", "snapshots"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = multiset(job(spark, path).collect())
    expected = multiset(duck(path).sql(sql).fetchall())
    assert got == expected
