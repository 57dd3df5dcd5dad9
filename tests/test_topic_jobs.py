"""Jobs over the raw topic, the database and publishing, against plain Python or the published order."""

import json

import pytest
from pyspark.sql import functions as F

from contrail.operators import alerts, windows
from contrail.plans import events, snapshots
from contrail.sources.topic import Topic, in_publishing_order, kafka_reader_options
from tests.helpers import multiset
from tests.test_oracle import duck


def plainly_mended(raw: bytes) -> bytes:
    """The record with numbers for numeric text and null for NaN and infinities, by Python's parser."""
    numeric = {"time_position", "last_contact", "longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate"}
    try:
        found = json.loads(raw, parse_constant=lambda _: None)
    except ValueError:
        return raw
    for name in numeric & set(found if isinstance(found, dict) else ()):
        if isinstance(found[name], str) and found[name] == found[name].strip():
            try:
                found[name] = json.loads(found[name], parse_constant=lambda _: found[name])
            except ValueError:
                pass
    return json.dumps(found).encode()


def test_database_holds_the_appended_events(spark, small_dir):
    # The embedded database has no NaN and keeps NULL instead.
    expected = [tuple(None if v != v else v for v in row) for row in duck(small_dir).sql(events.FLIGHTS_DATABASE_APPEND_SQL).fetchall()]
    rows = events.flights_database_append(spark, small_dir)
    assert multiset(rows.collect()) == multiset(expected)
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1  # ranges of time are read side by side


def test_snapshots_are_published_by_poll_and_place(spark, small_dir):
    expected = {}
    for r in spark.read.parquet(f"{small_dir}/snapshots.parquet").where("status = 200").collect():
        try:
            states = json.loads(r.body).get("states") or []
        except ValueError:
            continue
        for pos, state in enumerate(states[:200]):
            if len(state) >= 12:
                expected[r.poll_id, pos] = ((state[0] or "").encode(), state[:12])
    rows = snapshots.snapshot_ingest_to_topic(spark, small_dir).collect()
    assert {(r.poll_id, r.pos): (bytes(r.key), list(json.loads(r.value).values())) for r in rows} == expected and len(rows) == len(expected)


def test_events_are_published_in_order_of_arrival(spark, small_dir):
    typed = spark.read.parquet(f"{small_dir}/position_events.parquet").orderBy("seq").collect()
    got = events.events_replay_to_topic(spark, small_dir)
    order = "offset" if "offset" in got.columns else "seq"
    assert [bytes(r.key).decode() for r in got.orderBy(order).collect()] == [r.icao24 or "" for r in typed]


def test_many_tasks_publish_and_each_aircraft_stays_in_order(spark):
    keyed = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("seq"), (F.col("id") % 40).cast("string").alias("key"))
    dealt = in_publishing_order(keyed, "seq", publishers=6).select("*", F.spark_partition_id().alias("task")).collect()
    tasks = {}
    for r in dealt:
        tasks.setdefault(r.key, []).append((r.task, r.seq))
    assert all(len({task for task, _ in rows}) == 1 and rows == sorted(rows) for rows in tasks.values())
    assert len({r.task for r in dealt}) > 3


def test_kafka_reads_can_be_bounded():
    # No broker is used here: only the options that reach Spark's reader are looked at.
    kafka = Topic(name="t", bootstrap_servers="broker:9092")
    common = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "t", "startingOffsets": "earliest"}
    assert kafka_reader_options(kafka, True) == kafka_reader_options(kafka, False) == common
    bounds = dict(ending='{"t":{"0":99}}', max_offsets_per_trigger=5000, min_partitions=12)
    assert kafka_reader_options(kafka, True, **bounds) == common | {"maxOffsetsPerTrigger": "5000", "minPartitions": "12"}
    assert kafka_reader_options(kafka, False, **bounds) == common | {"endingOffsets": '{"t":{"0":99}}', "minPartitions": "12"}
