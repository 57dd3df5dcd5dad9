"""Latest versions, storage defaults and the dashboard panels."""

import math

from pyspark.sql import functions as F

from contrail.operators import dashboard as panels
from contrail.operators.table import latest_versions, storage_rows
from contrail.operators.traffic import resampled_tracks
from contrail.schema import FLIGHTS_SCHEMA
from tests.helpers import events_df


def stored(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(seq=i, icao24="a", callsign="C1", origin_country="X", time_position=1,
                 last_contact=1, longitude=None, latitude=None, baro_altitude=100.0,
                 on_ground=False, velocity=None, true_track=None, vertical_rate=None)
        d.update(r)
        full.append(tuple(d[f.name] for f in FLIGHTS_SCHEMA))
    return spark.createDataFrame(full, FLIGHTS_SCHEMA)


def test_latest_version_ties_go_to_last_inserted(spark):
    rows = stored(spark, [dict(last_contact=v, callsign=f"v{i}") for i, v in enumerate([5, 7, 7, 6])])
    out = latest_versions(rows).collect()
    assert [(r.seq, r.callsign) for r in out] == [(2, "v2")]


def test_latest_versions_idempotent_and_ignores_copies(spark):
    rows = stored(spark, [dict(time_position=t, last_contact=c, seq=s)
                          for s, (t, c) in enumerate([(1, 5), (1, 6), (2, 3), (0, 9), (0, 4)])])
    once = latest_versions(rows)
    assert sorted(latest_versions(once).collect()) == sorted(once.collect())
    assert sorted(latest_versions(rows.unionByName(rows)).collect()) == sorted(once.collect())


def test_storage_defaults(spark):
    ev = events_df(spark, [dict(icao24="a"), dict(icao24=None, callsign="x")])
    out = storage_rows(ev).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.origin_country, r.time_position, r.last_contact, r.on_ground, r.callsign) == \
        ("", 0, 0, False, None)


def test_rows_without_fix_collapse_to_key_zero(spark):
    ev = events_df(spark, [dict(icao24="a", last_contact=5), dict(icao24="a", last_contact=6)])
    out = latest_versions(storage_rows(ev)).collect()
    assert [(r.time_position, r.last_contact) for r in out] == [(0, 6)]


def test_airborne_counts_after_convergence(spark):
    rows = stored(spark, [dict(last_contact=1, on_ground=False), dict(last_contact=2, on_ground=True)])
    assert panels.airborne_flights(latest_versions(rows)).first()[0] == 0
    assert panels.airborne_flights(rows).first()[0] == 1


def test_average_rounds_half_to_even_and_nan_and_empty(spark):
    rows = stored(spark, [dict(baro_altitude=2.0, time_position=1),
                          dict(baro_altitude=3.0, time_position=2)])
    assert panels.avg_altitude(rows).first()[0] == 2.0
    nan_rows = stored(spark, [dict(baro_altitude=float("nan"))])
    assert math.isnan(panels.avg_altitude(nan_rows).first()[0])
    empty = rows.where(F.lit(False))
    summary = panels.dashboard_summary(empty).first()
    assert (summary.n_flights, summary.n_airborne, summary.n_countries, summary.avg_altitude_m) == \
        (0, 0, 0, None)
    assert panels.approx_distinct_countries(empty).first()[0] == 0.0


def test_histogram_excludes_nan_ground_and_nonpositive(spark):
    rows = stored(spark, [dict(baro_altitude=a, on_ground=g, time_position=i)
                          for i, (a, g) in enumerate([(999.9, False), (1000.0, False), (0.0, False),
                                                      (-5.0, False), (float("nan"), False),
                                                      (5000.0, True), (None, False)])])
    out = sorted(tuple(r) for r in panels.altitude_histogram(rows).collect())
    assert out == [(0, 1000, 1), (1000, 2000, 1)]


def test_top_countries_skip_unknown_in_panel(spark):
    rows = stored(spark, [dict(origin_country=c, time_position=i)
                          for i, c in enumerate(["", "", "", "B", "B", "C"])])
    assert [r.origin_country for r in panels.top_countries(rows, 2, True).collect()] == ["B", "C"]
    assert [r.origin_country for r in panels.top_countries(rows, 2, False).collect()] == ["", "B"]


def test_approx_distinct_within_five_percent(spark, small_dir, odd_dir):
    from contrail.plans import dashboard
    for folder in (small_dir, odd_dir):
        est = dashboard.approx_distinct_countries(spark, folder).first()[0]
        exact = dashboard.distinct_countries(spark, folder).first()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_tracks_cross_the_date_line_the_shorter_way(spark):
    rows = stored(spark, [dict(time_position=60, longitude=179.0, latitude=10.0), dict(time_position=180, longitude=-179.0, latitude=12.0),
                          dict(time_position=190, longitude=float("nan"), latitude=12.0), dict(time_position=1980, longitude=5.0, latitude=5.0)])
    found = resampled_tracks(rows).orderBy("minute_s").collect()
    assert [(r.minute_s, r.longitude, r.latitude, r.gap_s) for r in found] == [
        (60, 179.0, 10.0, 0), (120, 180.0, 11.0, 120), (180, -179.0, 12.0, 0), (1980, 5.0, 5.0, 0)]
