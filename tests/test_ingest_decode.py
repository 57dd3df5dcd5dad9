"""Snapshot parsing, flattening, encoding and strict decoding."""

import json

import pytest
from pyspark.sql import functions as F

from contrail.operators import ingest
from contrail.schema import EVENT_COLUMNS, SNAPSHOT_SCHEMA
from tests.helpers import multiset

# A made-up state vector as the position API sends it: 17 slots, first 12 used.
RAW_STATE = ["a1b2c3", "TST042  ", "Iceland", 1750003600, 1750003607, -21.94, 64.13,
             3352.8, False, 131.5, 88.25, 4.55, None, 3410.0, "0421", False, 0]


def snapshots(spark, bodies):
    rows = [(i, 1000 + i, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_flatten_keeps_first_twelve_slots_unchanged(spark):
    body = json.dumps({"time": 1, "states": [RAW_STATE]})
    out = ingest.capped_snapshot_events(snapshots(spark, [(200, body)])).collect()
    assert len(out) == 1
    got = [out[0][c] for c in EVENT_COLUMNS]
    assert got == RAW_STATE[:12]
    assert out[0].callsign == "TST042  "


def test_unreadable_responses_give_no_states(spark):
    # Made-up responses, deliberately cut off, non-200 or otherwise malformed.
    bodies = [(200, '{"time": 1, "states": []}'), (200, '{"time": 1}'),
              (200, '{"time": 1, "states": null}'), (200, '{"time": 1, "states": [["a"'),
              (429, "Too Many Requests"), (503, ""), (200, '{"states": [["x"]]} trailing'),
              (200, '{"states": [["x", NaN]]}')]
    polls = {r.poll_id: r.states for r in ingest.read_snapshots(snapshots(spark, bodies)).collect()}
    assert polls[0] == []
    assert all(polls[i] is None for i in range(1, 8))
    report = {r.poll_id: r for r in ingest.snapshot_validation(snapshots(spark, bodies)).collect()}
    assert report[0].readable and report[1].readable and not report[3].readable
    assert ingest.explode_states(ingest.read_snapshots(snapshots(spark, bodies))).count() == 0


def test_short_states_rejected_and_cap_counts_them(spark):
    states = [RAW_STATE[:11], RAW_STATE, RAW_STATE[:12] + [None] * 6, RAW_STATE]
    snaps = snapshots(spark, [(200, json.dumps({"states": states}))])
    out = ingest.capped_snapshot_events(snaps, n=3).collect()
    assert sorted(r.pos for r in out) == [1, 2]
    rep = ingest.snapshot_validation(snaps, n=3).first()
    assert (rep.n_states, rep.n_capped, rep.n_short, rep.n_published) == (4, 3, 1, 2)
    rejected = ingest.rejected_states(ingest.explode_states(ingest.read_snapshots(snaps))).collect()
    assert [(r.poll_id, r.pos) for r in rejected] == [(0, 0)]


def test_snapshot_records_keep_json_types(spark):
    state = list(RAW_STATE)
    state[4] = "1750003607"  # a number sent as text stays text
    snaps = snapshots(spark, [(200, json.dumps({"states": [state, [None] + state[1:]]}))])
    out = sorted(ingest.snapshot_records(snaps).collect(), key=lambda r: r.pos)
    value = json.loads(out[0].value)
    assert list(value) == EVENT_COLUMNS
    assert value["last_contact"] == "1750003607" and value["time_position"] == 1750003600
    assert value["callsign"] == "TST042  " and value["vertical_rate"] == 4.55
    assert bytes(out[0].key) == b"a1b2c3" and bytes(out[1].key) == b""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_validation_report_adds_up_to_published_records(spark, request, folder):
    path = request.getfixturevalue(folder)
    snaps = spark.read.parquet(f"{path}/snapshots.parquet")
    report = ingest.snapshot_validation(snaps)
    published = report.agg(F.sum("n_published")).first()[0]
    assert published == ingest.snapshot_records(snaps).count()
    assert published == ingest.capped_snapshot_events(snaps).count()
    assert report.where(F.col("n_capped") > F.col("n_states")).count() == 0
    # With the cap switched off, capping changes nothing.
    polls = ingest.read_snapshots(snaps)
    assert multiset(ingest.cap_states(polls, None).collect()) == multiset(polls.collect())


def test_numbers_keep_their_text_and_white_space_is_allowed_around_a_body(spark):
    # Made-up bodies.
    bodies = [(200, '{"states": [["a-1 2.50\\" 3", -0.0002, 1e-05, 100000000.0, -7, null, true]]}\n'),
              (200, '{"states": []} {"states": []}'), (200, '{"states": "none"}'), (200, '{"states": []}, {"states": []}')]
    polls = {r.poll_id: r.states for r in ingest.read_snapshots(snapshots(spark, bodies)).collect()}
    assert polls[0] == [['a-1 2.50" 3', "-0.0002", "1e-05", "100000000.0", "-7", None, "true"]]
    assert polls[1] is polls[2] is polls[3] is None
    report = {r.poll_id: r.readable for r in ingest.snapshot_validation(snapshots(spark, bodies)).collect()}
    assert report == {0: True, 1: False, 2: True, 3: False}
