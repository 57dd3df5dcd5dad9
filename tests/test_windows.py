"""Window counts, lateness and the watermarked stream."""

import tempfile

import pytest

from contrail.operators import windows
from contrail.streaming.windows import window_stream
from tests.helpers import events_df


def test_unknown_and_empty_country_are_separate_groups(spark):
    ev = events_df(spark, [dict(icao24="a", origin_country=None, last_contact=61),
                           dict(icao24="a", origin_country="", last_contact=62),
                           dict(icao24="a", origin_country=None, last_contact=119),
                           dict(icao24=None, origin_country=None, last_contact=70)])
    out = sorted((r.window_start, r.country, r.n_events, r.message)
                 for r in windows.country_windows(ev).collect())
    assert out == [(60, "", 1, "country= count=1"), (60, "Unknown", 2, "country=Unknown count=2")]


def test_late_only_when_window_closed_before_arrival(spark):
    # Arrival groups (ingest_s): 1 -> t=665, 2 -> t=620 (window 600 closed at 660 <= 660)
    ev = events_df(spark, [dict(icao24="a", last_contact=665, ingest_s=1),
                           dict(icao24="a", last_contact=659, ingest_s=2),
                           dict(icao24="a", last_contact=661, ingest_s=2),
                           dict(icao24="a", last_contact=None, ingest_s=3)])
    flags = {r.seq: r.is_late for r in windows.late_events(ev).collect()}
    assert flags == {0: False, 1: True, 2: False, 3: True}


@pytest.mark.parametrize("arrivals,expected", [
    ([[600, 664]], {}),                            # still open
    ([[600, 665]], {600: 1}),                      # closes at its end and five seconds
    ([[650], [601], [900]], {600: 2}),             # an old event counts while its window is open
    ([[600, 665], [620], [900]], {600: 1, 660: 1}),  # and not afterwards
    ([[None, 610], [None], [900]], {0: 1, 600: 1}),  # without a time it belongs to the epoch's window
])
def test_windows_close_by_the_time_seen_so_far(spark, arrivals, expected):
    root = tempfile.mkdtemp(prefix="closing-")
    seq = 0
    for second, times in enumerate(arrivals):
        rows = events_df(spark, [dict(seq=seq + i, icao24="a", ingest_s=second, last_contact=t) for i, t in enumerate(times)])
        seq += len(times)
        rows.write.mode("append").parquet(f"{root}/in")
        window_stream(spark.readStream.schema(rows.schema).parquet(f"{root}/in"), f"{root}/out", None, f"{root}/ck")
    assert {r.window_start: r.n_events for r in spark.read.parquet(f"{root}/out").collect()} == expected
