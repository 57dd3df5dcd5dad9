"""Streams equal their batch forms, for any in-order split and across restarts.

Each landing starts its stream anew, so every split is also a series of restarts.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators import alerts, table, windows
from contrail.operators import dashboard as panels
from contrail.operators.contacts import LOST_CONTACTS_SQL
from contrail.schema import SNAPSHOT_SCHEMA
from contrail.sources.topic import Topic
from contrail.streaming import lateness
from contrail.streaming import table as upsert
from contrail.streaming.alerts import alert_stream, carried_events
from contrail.streaming.contacts import lost_contact_stream
from contrail.streaming.dashboard import refresh_dashboard
from contrail.streaming.event_log import logged_events, quarantined_records
from contrail.streaming.pipeline import PipelineOutputs, run_pipeline
from contrail.streaming.squawks import emergency_stream
from contrail.streaming.windows import window_stream
from tests.helpers import events_df, multiset, python_events
from tests.test_oracle import duck


def land(df, order_col, folder, cuts):
    """Append ``df`` in order-preserving chunks, yielding after each landing."""
    lo = None
    for hi in cuts + [None]:
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) >= lo)
        if hi is not None:
            part = part.where(F.col(order_col) < hi)
        part.repartition(1).sortWithinPartitions(order_col).write.mode("append").parquet(folder)
        yield
        lo = hi


def quantiles(df, col, n):
    if n <= 1:
        return []
    return [int(x) for x in df.approxQuantile(col, [i / n for i in range(1, n)], 0.0)]


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(folder)


def test_stream_alerts_equal_batch_for_any_split(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/position_events.parquet")
    expected = multiset(alerts.rate_alerts(events).collect())
    for n in (1, 4):
        root = tempfile.mkdtemp(prefix="alerts-")
        for _ in land(events, "seq", f"{root}/in", quantiles(events, "seq", n)):
            alert_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/out", f"{root}/lines", f"{root}/ck")
        got = spark.read.parquet(f"{root}/out").drop("batch")
        assert multiset(got.collect()) == expected
        assert spark.read.text(f"{root}/lines").count() == len(expected)


def test_silent_aircraft_leave_the_state(spark):
    # Two aircraft; one falls silent for longer than the state lives.
    def event(seq, icao24, arrival, altitude):
        return dict(seq=seq, icao24=icao24, ingest_s=arrival, last_contact=arrival, baro_altitude=altitude)

    batches = [[event(0, "a", 0, 100.0), event(1, "b", 10, 100.0)], [event(2, "b", 1799, 100.0)],
               [event(3, "b", 1800, 120.0)], [event(4, "a", 1810, 90000.0), event(5, "b", 1811, 200.0)]]
    root = tempfile.mkdtemp(prefix="silent-")
    kept = []
    for i, batch in enumerate(batches):
        events = events_df(spark, batch)
        events.write.mode("append").parquet(f"{root}/in")
        alert_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/out", None, f"{root}/ck")
        kept.append(sorted(r.icao24 for r in carried_events(spark, f"{root}/ck").read(i).collect()))
    assert kept == [["a", "b"], ["a", "b"], ["b"], ["a", "b"]]
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == [3, 5]


def test_a_busy_aircraft_is_paired_in_many_tasks(spark):
    events = events_df(spark, [dict(icao24="hot" if i % 2 else f"a{i}", last_contact=10 * i, baro_altitude=float(i * i % 701)) for i in range(400)])
    events = events.select("seq", "icao24", "ingest_s", "callsign", "last_contact", "baro_altitude").withColumn("source", F.lit(0))
    early, late = events.where("seq < 150"), events.where("seq >= 150")
    last = alerts.last_events(early, early.limit(0))
    got = alerts.alerts_after(late, last, block_width=20)
    assert multiset(got.collect()) == multiset(alerts.rate_alerts(events).where("seq >= 150").collect())
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_windows_are_emitted_once_and_alike_for_any_split(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/position_events.parquet")
    newest = events.where("icao24 is not null").agg(F.max("last_contact")).first()[0]
    expected = multiset(windows.country_windows_on_time(events).where(F.col("window_end") <= newest - 5).collect())
    assert expected
    for n in (1, 4, 9):
        root = tempfile.mkdtemp(prefix="windows-")
        for _ in land(events, "ingest_s", f"{root}/in", quantiles(events, "ingest_s", n)):
            window_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/out", f"{root}/lines", f"{root}/ck")
        assert multiset(spark.read.parquet(f"{root}/out").drop("batch").collect()) == expected
        assert sorted(r[0] for r in spark.read.text(f"{root}/lines").collect()) == sorted(f"COUNTRY-WINDOW> {r[4][1]}" for r in expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_lost_contact_raises_one_alarm(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{path}/position_events.parquet")
    expected = multiset(duck(path).sql(LOST_CONTACTS_SQL).fetchall())
    assert expected
    for n in (1, 5):
        root = tempfile.mkdtemp(prefix="contacts-")
        for _ in land(events, "ingest_s", f"{root}/in", quantiles(events, "ingest_s", n)):
            lost_contact_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/out", f"{root}/ck")
        assert multiset(spark.read.parquet(f"{root}/out").drop("batch").collect()) == expected


def test_late_counts_equal_batch_for_any_split(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/position_events.parquet")
    expected = multiset(windows.late_event_counts(events).groupBy("window_start")
                        .agg(F.sum("n_late").alias("n_late")).where("n_late > 0").collect())
    assert expected
    for n in (1, 4):
        root = tempfile.mkdtemp(prefix="late-")
        for _ in land(events, "ingest_s", f"{root}/in", quantiles(events, "ingest_s", n)):
            src = stream_of(spark, f"{root}/in", events.schema)
            lateness.late_count_stream(src, f"{root}/out", f"{root}/ck")
        assert multiset(lateness.late_counts(spark, f"{root}/out").collect()) == expected


def test_each_emergency_raises_one_alarm_for_any_split(spark):
    # Made-up responses: aircraft a and b transmit emergency codes on and off.
    def state(icao24, squawk, n=17):
        return ([icao24, "CALL ", "Nowhere", 1, 1, 2.5, 3.5, 100, False, 1, 1, 1, None, None, squawk, False, 0])[:n]

    landed = [[state("a", "7700"), state("b", "1200")], None, [state("a", "7700"), state("a", "7700"), state(None, "7500")],
              [state("a", "7600"), state("b", "7500", 14)], [state("b", "7500")], [], [state("a", "7700"), state("b", "7500")]]
    times = [1000, 1010, 2799, 2800, 2801, 4000, 4599]
    bodies = ["{broken" if s is None else json.dumps({"time": t, "states": s}) for t, s in zip(times, landed)]
    snapshots = spark.createDataFrame([(i, t, 200, b) for i, (t, b) in enumerate(zip(times, bodies))], SNAPSHOT_SCHEMA)
    expected = [(0, 1000, "a", "7700"), (3, 2800, "a", "7600"), (4, 2801, "b", "7500"), (6, 4599, "a", "7700")]
    for cuts in ([], [1005, 2800, 4500]):
        root = tempfile.mkdtemp(prefix="emergencies-")
        for _ in land(snapshots, "ingest_s", f"{root}/in", cuts):
            emergency_stream(stream_of(spark, f"{root}/in", SNAPSHOT_SCHEMA), f"{root}/out", f"{root}/ck")
        got = spark.read.parquet(f"{root}/out").drop("batch")
        assert multiset(got.collect()) == multiset([(*e, "CALL ", 2.5, 3.5, 100.0) for e in expected])


def test_upsert_converges_and_ignores_replays(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/position_events.parquet")
    expected = multiset(table.events_latest_flights(events).collect())
    root = tempfile.mkdtemp(prefix="upsert-")
    cuts = quantiles(events, "seq", 3)
    # The first chunk is delivered a second time.
    for part, at in ((events, cuts), (events.where(F.col("seq") < cuts[0]), [])):
        for _ in land(part, "seq", f"{root}/in", at):
            upsert.upsert_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/table", f"{root}/ck")
    assert multiset(upsert.read_converged(spark, f"{root}/table").collect()) == expected


def stored(spark, rows):
    return table.storage_rows(events_df(spark, rows))


def test_a_batch_rewrites_only_the_hours_it_touches(spark):
    root = tempfile.mkdtemp(prefix="hours-")
    merged = upsert.merging(spark, f"{root}/ck")

    def files():
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for part in ("rows", "panels")
                for f, _, names in os.walk(f"{root}/t/{part}") for n in names if n.endswith(".parquet")}

    hours = [dict(icao24="a", time_position=3600 * h + 5, last_contact=3600 * h + 5, callsign="X") for h in range(1, 6)]
    upsert.merge_batch(stored(spark, hours), f"{root}/t", merged, 0)
    before = files()
    upsert.merge_batch(stored(spark, [dict(hours[2], seq=9, last_contact=99_999)]), f"{root}/t", merged, 1)
    after = files()
    changed = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert changed and all("/hour=3/" in f for f in changed)
    assert {r.time_position: r.seq for r in upsert.read_converged(spark, f"{root}/t").collect()}[3 * 3600 + 5] == 9


def test_a_crash_while_partitions_are_replaced_loses_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="crash-")
    merged = upsert.merging(spark, f"{root}/ck")
    old = [dict(icao24=f"a{i}", time_position=3605, last_contact=3605, callsign="X") for i in range(5)]
    upsert.merge_batch(stored(spark, old), f"{root}/t", merged, 0)
    new = stored(spark, [dict(icao24="b", time_position=3606, last_contact=3606, seq=7)])

    def dies(rows, path):
        # What a writer leaves that dies after it removed the old partition.
        spark.createDataFrame([], rows.schema).drop("hour").write.mode("overwrite").parquet(f"{path}/hour=1")
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_replace_hours", dies)
        with pytest.raises(RuntimeError):
            upsert.merge_batch(new, f"{root}/t", merged, 1)
    upsert.merge_batch(new, f"{root}/t", upsert.merging(spark, f"{root}/ck"), 1)
    assert sorted(r.icao24 for r in upsert.read_converged(spark, f"{root}/t").collect()) == ["a0", "a1", "a2", "a3", "a4", "b"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refreshed_panels_equal_a_full_recomputation(spark, request, folder):
    flights = spark.read.parquet(f"{request.getfixturevalue(folder)}/flights.parquet")
    root = tempfile.mkdtemp(prefix="panels-")
    for batch, _ in enumerate(land(flights, "seq", f"{root}/in", quantiles(flights, "seq", 3))):
        refresh_dashboard(stream_of(spark, f"{root}/in", flights.schema), f"{root}/table", f"{root}/out", f"{root}/ck", trigger=None)
        rows = table.converged_flights(spark.read.schema(flights.schema).parquet(f"{root}/in"))
        for name, panel in {"summary": panels.dashboard_summary, "top_countries": panels.top_countries_panel,
                            "altitude_histogram": panels.altitude_histogram, "live_feed": panels.live_feed}.items():
            got = spark.read.parquet(f"{root}/out/refresh={batch}/{name}")
            assert multiset(got.collect()) == multiset(panel(rows).collect()), name


def test_a_version_without_altitude_takes_its_bucket_back(spark):
    root = tempfile.mkdtemp(prefix="taken-back-")
    merged = upsert.merging(spark, f"{root}/ck")
    first = dict(icao24="a", time_position=3605, last_contact=1, baro_altitude=1500.0, callsign="X", origin_country="Y")
    for batch, row in enumerate([first, dict(first, seq=1, last_contact=2, baro_altitude=None, callsign=None, on_ground=True)]):
        upsert.merge_batch(stored(spark, [row]), f"{root}/t", merged, batch)
    found = panels.panels_from_parts(upsert.read_panel_parts(spark, f"{root}/t"))
    assert found["altitude_histogram"].count() == found["live_feed"].count() == 0
    assert tuple(found["summary"].first()) == (1, 0, 1, None)


def test_alerts_survive_uneven_reading(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/position_events.parquet").withColumn("partition", F.abs(F.hash("icao24")) % 2)
    expected = multiset(alerts.rate_alerts(events).collect())
    root = tempfile.mkdtemp(prefix="uneven-")
    half = quantiles(events, "seq", 2)[0]
    # One partition is read to its end, hours ahead, while the other is still at its beginning.
    ahead, early = F.col("partition") == 1, F.col("seq") < half
    for part in (events.where(ahead | early), events.where(~ahead & ~early)):
        part.write.mode("append").parquet(f"{root}/in")
        alert_stream(stream_of(spark, f"{root}/in", events.schema), f"{root}/out", None, f"{root}/ck")
    assert multiset(spark.read.parquet(f"{root}/out").drop("batch").collect()) == expected


def outputs_equal_batch(spark, outputs, folder):
    events = python_events(spark, folder)
    newest = events.agg(F.max("last_contact")).first()[0]
    on_time = windows.country_windows_on_time(events).where(F.col("window_end") <= newest - 5)
    records = spark.read.parquet(f"{folder}/position_records.parquet")
    assert multiset(logged_events(spark, outputs.log).drop("partition").collect()) == multiset(events.drop("poll_id").collect())
    assert quarantined_records(spark, outputs.log).count() == records.count() - events.count() > 0
    assert multiset(upsert.read_converged(spark, outputs.flights).collect()) == multiset(table.events_latest_flights(events).collect())
    assert multiset(spark.read.parquet(outputs.alerts).drop("batch").collect()) == multiset(alerts.rate_alerts(events).collect())
    assert multiset(spark.read.parquet(outputs.windows).drop("batch").collect()) == multiset(on_time.collect())


def test_all_branches_equal_their_batch_forms_after_restarts(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/position_records.parquet").withColumn("s", F.unix_seconds("timestamp"))
    root = tempfile.mkdtemp(prefix="pipeline-")
    outputs, topic = PipelineOutputs(f"{root}/out"), Topic(path=f"{root}/in")
    for _ in land(records, "s", topic.path, quantiles(records, "s", 3)):
        run_pipeline(spark, topic, outputs)
    outputs_equal_batch(spark, outputs, small_dir)


def test_all_branches_keep_running_until_stopped(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/position_records.parquet").withColumn("s", F.unix_seconds("timestamp"))
    root = tempfile.mkdtemp(prefix="running-")
    outputs, topic = PipelineOutputs(f"{root}/out"), Topic(path=f"{root}/in")
    landings = land(records, "s", topic.path, quantiles(records, "s", 2))
    next(landings)
    queries = run_pipeline(spark, topic, outputs, trigger="1 second")
    next(landings)
    for query in queries:  # the log first, then those that read it
        query.processAllAvailable()
        assert query.isActive
    for query in queries:
        query.stop()
    outputs_equal_batch(spark, outputs, small_dir)
