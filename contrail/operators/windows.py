"""Per-country event counts in tumbling event-time windows, and lateness (batch form).

Event time is ``last_contact`` (the epoch when missing). The stream drops an event
when its window had already closed under the watermark, which trails the greatest
event time seen in earlier arrivals by the delay. In batch the arrivals are the
distinct ``ingest_s`` values in increasing order; the watermark each arrival group
sees comes from a small per-group table (one row per distinct arrival second, so
its size follows the time span, not the event volume), joined back to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import (
    event_seconds,
    labelled_line,
    window_country,
    window_message,
    window_start,
)
from contrail.schema import WATERMARK_DELAY_S, WINDOW_LABEL, WINDOW_S

WINDOW_COLUMNS = ["window_start", "window_end", "country", "n_events", "message"]
DAY_S = 86_400


def windowed_events(events: DataFrame, size_s: int = WINDOW_S) -> DataFrame:
    """Events with their event second ``_t``, ``window_start`` and grouping ``country``.

    Events without an aircraft address are bad records and are left out.
    """
    t = event_seconds("last_contact")
    return (events.where(F.col("icao24").isNotNull())
            .withColumn("_t", t)
            .withColumn("window_start", window_start(t, size_s))
            .withColumn("country", window_country("origin_country")))


def reported(counts: DataFrame, size_s: int = WINDOW_S) -> DataFrame:
    """Counts (window_start, country, n_events) with the window's end and the message."""
    return counts.select("window_start", (F.col("window_start") + size_s).alias("window_end"),
                         "country", "n_events",
                         window_message(F.col("country"), F.col("n_events")).alias("message"))


def _counted(rows: DataFrame, size_s: int) -> DataFrame:
    return reported(rows.groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("n_events")), size_s)


def country_windows(events: DataFrame, size_s: int = WINDOW_S) -> DataFrame:
    """Events per origin country per window, every event counted (repeats and stale ones too)."""
    return _counted(windowed_events(events, size_s), size_s)


def arrival_watermarks(events: DataFrame, delay_s: int = WATERMARK_DELAY_S,
                       seen_s: int | None = None) -> DataFrame:
    """Per arrival second (``ingest_s``): the watermark its events are filtered with.

    The watermark is the greatest event second over all earlier arrivals minus the
    delay; the first ones have none (NULL). ``seen_s`` is the greatest event second that
    arrived before these events, if any did. The running maximum is taken within each day
    of arrivals, then across days, so a task orders one day's seconds, or one row per day.
    """
    groups = (events.groupBy("ingest_s").agg(F.max(event_seconds("last_contact")).alias("_m"))
              .withColumn("_day", F.expr(f"ingest_s div {DAY_S}")))
    earlier = (Window.unboundedPreceding, -1)
    days = (groups.groupBy("_day").agg(F.max("_m").alias("_m"))
            .select("_day", F.max("_m").over(Window.orderBy("_day").rowsBetween(*earlier))
                    .alias("_before")))
    in_day = F.max("_m").over(Window.partitionBy("_day").orderBy("ingest_s").rowsBetween(*earlier))
    watermark = F.greatest("_in_day", "_before", F.lit(seen_s).cast("bigint")) - F.lit(delay_s)
    return (groups.withColumn("_in_day", in_day).join(days, "_day", "left")
            .select("ingest_s", watermark.alias("watermark")))


def late_flags(events: DataFrame, delay_s: int = WATERMARK_DELAY_S, size_s: int = WINDOW_S,
               seen_s: int | None = None) -> DataFrame:
    """Windowed events with ``is_late``: their window end is at or before their watermark."""
    rows = windowed_events(events, size_s)
    marks = arrival_watermarks(rows, delay_s, seen_s)
    late = F.coalesce((F.col("window_start") + size_s) <= F.col("watermark"), F.lit(False))
    return rows.join(marks, "ingest_s", "left").withColumn("is_late", late)


def late_events(events: DataFrame, delay_s: int = WATERMARK_DELAY_S,
                size_s: int = WINDOW_S) -> DataFrame:
    """Which events the window branch drops as late."""
    return late_flags(events, delay_s, size_s).select("seq", "window_start", "country", "is_late")


def country_windows_on_time(events: DataFrame, delay_s: int = WATERMARK_DELAY_S,
                            size_s: int = WINDOW_S) -> DataFrame:
    """Per-country window counts as the stream reports them: late events dropped."""
    flagged = late_flags(events, delay_s, size_s)
    return _counted(flagged.where(~F.col("is_late")), size_s)


def late_event_counts(events: DataFrame, delay_s: int = WATERMARK_DELAY_S,
                      size_s: int = WINDOW_S) -> DataFrame:
    """Per window and country: all events and the late ones the window branch drops."""
    return (late_flags(events, delay_s, size_s)
            .groupBy("window_start", "country")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("is_late"), F.lit(1))).alias("n_late")))


def window_lines(counts: DataFrame) -> DataFrame:
    """The window branch's printed lines: ``COUNTRY-WINDOW> country=... count=...``."""
    return counts.select(labelled_line(WINDOW_LABEL, F.col("message")).alias("line"))
