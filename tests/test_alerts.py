"""Climb-rate and alert rules."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import alerts
from contrail.operators.sequence import attach_previous
from tests.helpers import events_df


def test_a_rate_needs_two_altitudes_and_time_that_moved_on(spark):
    nan = float("nan")
    flight = [(500.0, 100), (530.0, 110), (None, 120), (560.0, 130), (nan, 140), (590.0, 150), (620.0, 145), (632.0, 149),
              (640.0, None), (700.0, 160), (690.0, 160)]
    rows = [dict(icao24="77aa01", baro_altitude=altitude, last_contact=t) for altitude, t in flight]
    rates = [r.rate_mps for r in alerts.vertical_rates(events_df(spark, rows)).orderBy("seq").collect()]
    # First event; climb; altitude missing now, then before; NaN now, then before; a stale event, then
    # the one after it; no time, so the epoch; since the epoch; no time passed.
    assert [r if r is None or r == r else "NaN" for r in rates] == [
        None, 3.0, None, None, "NaN", "NaN", None, 3.0, None, 60.0 / 160, None]


def alerts_for(spark, pairs, callsign="CALL1", ingest=None):
    rows = []
    for i, (alt, lc) in enumerate(pairs):
        d = dict(icao24="abc123", callsign=callsign, baro_altitude=alt, last_contact=lc)
        if ingest is not None:
            d["ingest_s"] = ingest[i]
        rows.append(d)
    return alerts.rate_alerts(events_df(spark, rows)).orderBy("seq").collect()


def test_threshold_is_inclusive(spark):
    out = alerts_for(spark, [(1000.0, 10), (1060.0, 20)])
    assert [(r.direction, r.rate_mps) for r in out] == [("CLIMBING", 6.0)]
    assert alerts_for(spark, [(1000.0, 10), (1059.75, 20)]) == []


def test_null_altitude_replaces_state(spark):
    assert alerts_for(spark, [(1000.0, 10), (None, 20), (2000.0, 30)]) == []


def test_stale_event_is_the_previous_one(spark):
    out = alerts_for(spark, [(1000.0, 20), (500.0, 10), (1000.0, 30)])
    assert [(r.seq, r.rate_mps) for r in out] == [(2, 25.0)]


def test_missing_time_is_epoch_zero(spark):
    assert alerts_for(spark, [(1000.0, 1715000000), (1000.0, None), (2000.0, 1715000020)]) == []


def test_message_rounds_half_up_and_marks_missing_callsign(spark):
    out = alerts_for(spark, [(1213.0, 10), (1150.5, 20)], callsign=None)
    assert out[0].message == "DESCENDING icao24=abc123 callsign=? rate=-6.3 m/s alt=1151 m"
    assert out[0].callsign is None


def test_nan_altitude_never_alerts(spark):
    assert alerts_for(spark, [(1000.0, 10), (float("nan"), 20)]) == []
    rates = alerts.vertical_rates(events_df(spark, [
        dict(icao24="a", baro_altitude=1000.0, last_contact=10),
        dict(icao24="a", baro_altitude=float("nan"), last_contact=20)])).orderBy("seq").collect()
    assert rates[1].rate_mps != rates[1].rate_mps  # NaN


@pytest.mark.parametrize("gap,alerts_expected", [(1799, 1), (1800, 0)])
def test_state_expires_after_ttl_of_arrival_time(spark, gap, alerts_expected):
    out = alerts_for(spark, [(1000.0, 10), (20000.0, 1000)], ingest=[100, 100 + gap])
    assert len(out) == alerts_expected
    ttl = alerts.state_ttl(events_df(spark, [
        dict(icao24="a", last_contact=1, ingest_s=0),
        dict(icao24="a", last_contact=2, ingest_s=gap)])).orderBy("seq").collect()
    assert ttl[1].expired == (gap >= 1800)
    assert alerts.rate_alerts_no_ttl(events_df(spark, [
        dict(icao24="abc123", baro_altitude=1000.0, last_contact=10, ingest_s=100),
        dict(icao24="abc123", baro_altitude=20000.0, last_contact=1000, ingest_s=100 + gap),
    ])).count() == 1


def test_blocked_previous_equals_plain_window(spark):
    # A hot key interleaved with others; tiny blocks force the block-boundary path.
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((i * 5 + (i % 4), key, float(i % 50)))
    df = spark.createDataFrame(rows, "seq bigint, icao24 string, v double")
    blocked = attach_previous(df, "icao24", "seq", ["v"], block_width=37)
    plain = attach_previous(df, "icao24", "seq", ["v"], block_width=10_000)
    cols = ["seq", "icao24", "v", "prev_seq", "prev_v"]
    assert sorted(blocked.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_batch_plans_have_no_python(spark, small_dir):
    from contrail.plans import events
    plan = events.rate_alerts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Window" in plan
