"""Ingest: landed poll responses to typed events and keyed topic records.

A poll response is a JSON object whose ``states`` is an array of positional state
vectors. Everything here is a per-row projection or an ``explode``: no shuffle, so
the whole ingest is one stage and works unchanged on a stream of landed responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import is_one_json_object
from contrail.schema import EVENT_COLUMNS, EVENT_FIELDS, STATE_CAP, STATES_TYPE

STATE_SLOTS = len(EVENT_FIELDS)  # slots 0-11 are used; later ones are dropped
SEQ_POS_BITS = 16                # seq = poll_id * 65536 + pos

_BODY_SCHEMA = T.StructType([
    T.StructField("states", STATES_TYPE),
    T.StructField("_corrupt", T.StringType()),
])
# Strict JSON: no NaN tokens, no single quotes.
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


# What comes before a number outside strings, and the number. Quoted, a number keeps its text.
_NUMBER = (r'(\G(?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])')


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Landed responses with ``readable`` and the raw ``states`` array.

    ``states`` is NULL unless the status is 200, the body is one complete JSON object
    and its ``states`` key is present and not NULL. Each slot is the text of its JSON
    scalar: strings unquoted and untrimmed, numbers as written,
    booleans as ``true``/``false``, JSON null as NULL. A bad response never fails the run.
    """
    ok = (F.col("status") == 200) & is_one_json_object("body")
    # Parsed once into its own column; later expressions refer to the column, so the
    # optimizer does not copy the parse into every filter and projection.
    staged = snapshots.select("poll_id", "ingest_s", "status",
                              F.coalesce(ok, F.lit(False)).alias("readable"),
                              F.when(ok, F.from_json(F.regexp_replace("body", _NUMBER, '$1"$2"'), _BODY_SCHEMA, _STRICT_JSON))
                              .alias("_parsed"))
    parsed = F.col("_parsed")
    return staged.select(
        "poll_id", "ingest_s", "status",
        "readable",
        F.when(parsed["_corrupt"].isNull(), parsed["states"]).alias("states"),
    )


def read_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per landed response: ``poll_id``, ``ingest_s`` and its state arrays (or NULL)."""
    return parse_snapshots(snapshots).select("poll_id", "ingest_s", "states")


def cap_states(polls: DataFrame, n: int | None = STATE_CAP) -> DataFrame:
    """Keep the first ``n`` state vectors of each poll, in order; ``n=None`` keeps all.

    Counts states of any length. A per-row ``slice``: no shuffle, valid on streams.
    """
    if n is None:
        return polls
    return polls.withColumn("states", F.slice("states", 1, n))


def explode_states(polls: DataFrame) -> DataFrame:
    """One row per state vector with its 0-based position; NULL or empty ``states`` give none."""
    # The outer form plus an explicit filter keeps Spark from inferring a filter on
    # ``states`` below the generator, which would re-evaluate the JSON parse there.
    return (polls.select("poll_id", "ingest_s",
                         F.posexplode_outer("states").alias("pos", "state"))
            .where(F.col("pos").isNotNull()))


def short_state() -> Column:
    """A state vector with fewer slots than the twelve named fields."""
    return F.coalesce(F.size("state") < STATE_SLOTS, F.lit(True))


def _typed_slot(state: Column, i: int, dtype: T.DataType) -> Column:
    slot = F.get(state, i)
    if isinstance(dtype, T.StringType):
        return slot
    if isinstance(dtype, T.BooleanType):
        return F.when(slot == "true", F.lit(True)).when(slot == "false", F.lit(False))
    return slot.try_cast(dtype)


def flatten_states(states: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name and type slots 0-11 of each state vector; shorter vectors are left out.

    A JSON null or a slot whose text is not a value of its type gives NULL; text is
    never trimmed. ``rejected_states`` returns the vectors left out. Columns named in ``keep`` stay.
    """
    typed = [_typed_slot(F.col("state"), i, t).alias(n) for i, (n, t) in enumerate(EVENT_FIELDS)]
    return (states.where(~short_state())
            .select("poll_id", "ingest_s", "pos", *keep, *typed))


def rejected_states(states: DataFrame) -> DataFrame:
    """State vectors too short to flatten, identified by ``poll_id`` and ``pos``."""
    return (states.where(short_state())
            .select("poll_id", "pos", F.coalesce(F.size("state"), F.lit(-1)).alias("n_slots")))


def with_arrival_seq(flat: DataFrame) -> DataFrame:
    """Arrival order of flattened states: by poll, then by position in the poll."""
    return flat.withColumn(
        "seq", F.col("poll_id") * F.lit(1 << SEQ_POS_BITS) + F.col("pos").cast("bigint"))


def capped_snapshot_events(snapshots: DataFrame, n: int | None = STATE_CAP) -> DataFrame:
    """Typed events as the producer sends them: first ``n`` states per poll, flattened."""
    flat = flatten_states(explode_states(cap_states(read_snapshots(snapshots), n)))
    return with_arrival_seq(flat).select("seq", "poll_id", "ingest_s", "pos", *EVENT_COLUMNS)


def snapshot_validation(snapshots: DataFrame, n: int = STATE_CAP) -> DataFrame:
    """Per-poll ingest report: readable, states held, kept by the cap, too short, published."""
    parsed = parse_snapshots(snapshots)
    n_states = F.coalesce(F.size("states"), F.lit(0)).cast("bigint")
    capped = F.slice("states", 1, n)
    n_short = F.coalesce(
        F.size(F.filter(capped, lambda s: F.coalesce(F.size(s) < STATE_SLOTS, F.lit(True)))),
        F.lit(0)).cast("bigint")
    return (parsed.select("poll_id", "status", "readable",
                          n_states.alias("n_states"),
                          F.least(n_states, F.lit(n).cast("bigint")).alias("n_capped"),
                          n_short.alias("n_short"))
            .withColumn("n_published", F.col("n_capped") - F.col("n_short")))


def encode_records(events: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Topic records: key = UTF-8 ``icao24`` (empty when NULL), value = JSON of all twelve fields.

    NULL fields are written out as ``null``, never omitted.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select(*keep,
                         F.encode(F.coalesce(F.col("icao24"), F.lit("")), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))


def snapshot_records(snapshots: DataFrame, n: int | None = STATE_CAP) -> DataFrame:
    """Keyed JSON position records from landed responses, as the producer publishes them.

    Each state's slots 0-11 go out unchanged under their field names, keeping their
    JSON types (a number sent as text stays text); nulls are written out. The body is
    parsed once as a VARIANT so the types survive. Only status-200 responses with a
    complete JSON object and a non-empty ``states`` array yield records; the cap counts
    states of any length; states shorter than twelve slots are dropped.
    """
    ok = (F.col("status") == 200) & is_one_json_object("body")
    doc = F.when(ok, F.try_parse_json("body"))
    states = F.try_variant_get(doc, "$.states", "array<variant>")
    if n is not None:
        states = F.slice(states, 1, n)
    exploded = (snapshots.select("poll_id", F.posexplode_outer(states).alias("pos", "state"))
                .where(F.col("pos").isNotNull()))
    slots = F.try_variant_get(F.col("state"), "$", "array<variant>")
    kept = exploded.where(F.coalesce(F.size(slots) >= STATE_SLOTS, F.lit(False)))
    fields = [F.get(slots, i).alias(name) for i, name in enumerate(EVENT_COLUMNS)]
    key_text = F.when(~F.is_variant_null(F.get(slots, 0)),
                      F.try_variant_get(F.get(slots, 0), "$", "string"))
    return kept.select(
        "poll_id", "pos",
        F.encode(F.coalesce(key_text, F.lit("")), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
