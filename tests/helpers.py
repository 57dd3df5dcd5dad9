"""Shared helpers: building event frames and comparing result multisets."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import EVENT_COLUMNS, EVENT_FIELDS

EVENT_DDL = "seq bigint, poll_id bigint, ingest_s bigint, " + ", ".join(
    f"{n} {t.simpleString()}" for n, t in EVENT_FIELDS)


def events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Typed events from dicts; missing fields are NULL, seq/poll/ingest default from position."""
    full = []
    for i, r in enumerate(rows):
        d = {"seq": i, "poll_id": i, "ingest_s": 1_000 + 10 * i}
        d.update(r)
        full.append(tuple(d.get(c) for c in
                          ["seq", "poll_id", "ingest_s"] + [n for n, _ in EVENT_FIELDS]))
    return spark.createDataFrame(full, EVENT_DDL)


def norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (2,) if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, (bytes, bytearray)):
        return (1, bytes(v))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return (1, v.replace(tzinfo=None))
    return (1, v)


def multiset(rows) -> list:
    return sorted(tuple(norm(x) for x in r) for r in rows)


def strict_python_decode(raw: bytes):
    """Brute-force decoder in plain Python: the fields, or None for a bad record."""
    def no_constants(_):
        raise ValueError("non-standard token")
    if not raw:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"), parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("icao24") is None:
        return None
    out = []
    for name in EVENT_COLUMNS:
        v = obj.get(name)
        if name in ("time_position", "last_contact"):
            if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
                return None
        elif name == "on_ground":
            if v is not None and not isinstance(v, bool):
                return None
        elif name in ("icao24", "callsign", "origin_country"):
            if v is not None and not isinstance(v, str):
                v = json.dumps(v)
        elif v is not None:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None
            v = float(v)
        out.append(v)
    return tuple(out)


def python_events(spark: SparkSession, folder: str) -> DataFrame:
    """The good topic records of a data folder as typed events, decoded in plain Python."""
    rows = []
    for r in spark.read.parquet(f"{folder}/position_records.parquet").selectExpr("offset", "unix_seconds(timestamp) AS s", "value").collect():
        fields = strict_python_decode(bytes(r.value))
        if fields:
            rows.append((r.offset, None, r.s, *fields))
    return spark.createDataFrame(rows, EVENT_DDL)
