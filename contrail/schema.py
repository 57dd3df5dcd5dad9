"""Schemas, storage defaults and the job's fixed constants.

One event schema is declared here; the stored-row, topic-record and snapshot
schemas are derived from it so the field list exists in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a position event, in state-vector slot order (slots 0-11).
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Values the stored table uses in place of NULL; every other column keeps its NULLs.
STORAGE_DEFAULTS: dict[str, object] = {
    "origin_country": "",
    "time_position": 0,
    "last_contact": 0,
    "on_ground": False,
}
STORED_NOT_NULL = {"icao24", *STORAGE_DEFAULTS}

# Stored flights table: arrival order (seq) plus the twelve fields.
FLIGHTS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + [T.StructField(n, t, n not in STORED_NOT_NULL) for n, t in EVENT_FIELDS]
)
FLIGHTS_COLUMNS: list[str] = ["seq", *EVENT_COLUMNS]
# Logical key of the stored table and its version column.
FLIGHTS_KEY = ["icao24", "time_position"]
FLIGHTS_VERSION = "last_contact"

# Typed events as they arrive: arrival metadata plus the twelve fields.
ARRIVAL_COLUMNS = ["seq", "poll_id", "ingest_s"]

# Kafka-shaped topic record, as Spark's Kafka source returns it.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Landed poll responses.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("ingest_s", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
STATES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

# Job constants; every operator takes them as overridable parameters.
TOPIC = "raw_flight_data"
STATE_CAP = 200               # states kept per poll by the producer
ALERT_THRESHOLD_MPS = 6.0     # |climb rate| that raises an alert (inclusive)
ALERT_TTL_S = 1800            # previous-event state lifetime, restarted on write
WINDOW_S = 60                 # tumbling window size
WATERMARK_DELAY_S = 5         # bounded out-of-orderness
UNKNOWN_COUNTRY = "Unknown"   # window branch's name for a NULL country
ALERT_LABEL = "ALERT"
WINDOW_LABEL = "COUNTRY-WINDOW"
HISTOGRAM_BUCKET_M = 1000
TOP_COUNTRIES_PANEL = 15
TOP_COUNTRIES_ADHOC = 10
ALTITUDE_SAMPLE_ROWS = 5000
LIVE_FEED_ROWS = 50
DASHBOARD_REFRESH_S = 10
FLIGHT_GAP_S = 1800           # time without a position that ends a flight
DENSITY_HOUR_S = 3600         # time step of the traffic density map
SILENCE_S = 1800              # silence after which a contact has ended
EMERGENCY_CODES = ("7500", "7600", "7700")  # hijacking, radio failure, general emergency
EMERGENCY_QUIET_S = 1800      # time without a code after which it is a new emergency
MEETING_S = 5                 # greatest time between two positions that count as simultaneous
MEETING_LEVEL_M = 300.0       # altitude difference from which aircraft are on different levels
TRACK_STEP_S = 60             # time step of resampled tracks
EARTH_RADIUS_KM = 6371.0
# Producer delivery settings and the database sink's flush policy.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5",
                    "kafka.max.in.flight.requests.per.connection": "1"}
JDBC_BATCH_ROWS = 1000
JDBC_FLUSH_INTERVAL = "1 second"
JDBC_RETRIES = 3
