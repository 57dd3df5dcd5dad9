"""The stored position table: storage defaults and convergence to the latest version.

The table's logical key is ``(icao24, time_position)`` with version ``last_contact``;
it keeps every appended row, and readers converge it to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import storage_value
from contrail.schema import EVENT_COLUMNS, FLIGHTS_COLUMNS, FLIGHTS_KEY, FLIGHTS_VERSION


def storage_rows(events: DataFrame) -> DataFrame:
    """Typed events as stored rows: ``seq`` plus the twelve fields with storage defaults.

    NULL country becomes ``''``, NULL times become 0 and NULL ``on_ground`` becomes false;
    every other NULL (and NaN) is kept. An event without an aircraft address is a bad
    record and is left out. A pure projection: no shuffle, valid on streams.
    """
    return (events.where(F.col("icao24").isNotNull())
            .select(F.col("seq"), *[storage_value(c) for c in EVENT_COLUMNS]))


def latest_versions(rows: DataFrame, key: list[str] | None = None,
                    version: str = FLIGHTS_VERSION, tiebreak: str = "seq") -> DataFrame:
    """One whole row per key: the greatest version, then the greatest ``seq``.

    Plans as a ranking window with ``rn = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: every map task keeps only its best row
    per key, so a key with many versions (a busy aircraft's unknown-position key 0)
    sends at most one row per map task to its reducer.
    """
    key = key or FLIGHTS_KEY
    w = Window.partitionBy(*key).orderBy(F.col(version).desc(), F.col(tiebreak).desc())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def converged_flights(rows: DataFrame) -> DataFrame:
    """The converged stored table, projected to the stored columns."""
    return latest_versions(rows.select(*FLIGHTS_COLUMNS))


def events_latest_flights(events: DataFrame) -> DataFrame:
    """Backfill of the converged table straight from typed events: defaults, then latest versions."""
    return latest_versions(storage_rows(events))


def missing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose position and version the table lacks, one for each: that with the greatest ``seq``.

    ``seq`` itself isn't compared, since an event that was published again has a new one.
    """
    version = [*FLIGHTS_KEY, FLIGHTS_VERSION]
    return latest_versions(rows, key=version, version="seq").join(stored.select(*version), version, "left_anti").select(*FLIGHTS_COLUMNS)
