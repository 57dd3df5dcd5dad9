"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import STORAGE_DEFAULTS, UNKNOWN_COUNTRY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_json_object(text: str | Column) -> Column:
    """Whether ``text`` is one complete JSON object, white space around it allowed; false for NULL.

    Spark's JSON readers stop after the first value. Inside brackets, whatever follows it is
    a second element or an error.
    """
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))


def event_seconds(last_contact: str | Column = "last_contact") -> Column:
    """Event time in epoch seconds: the last contact, or 0 (the epoch) when it is missing."""
    return F.coalesce(_col(last_contact), F.lit(0).cast("bigint"))


def event_time(last_contact: str | Column = "last_contact") -> Column:
    """Event time as a timestamp: ``last_contact`` seconds after the epoch, the epoch when NULL."""
    return F.timestamp_seconds(event_seconds(last_contact))


def storage_value(name: str) -> Column:
    """Column ``name`` as the stored table keeps it: its storage default in place of NULL."""
    if name in STORAGE_DEFAULTS:
        return F.coalesce(F.col(name), F.lit(STORAGE_DEFAULTS[name])).alias(name)
    return F.col(name)


def climb_rate(alt: Column, prev_alt: Column, t: Column, prev_t: Column) -> Column:
    """Altitude change per elapsed second; NULL when an altitude is NULL or time did not advance.

    A NaN altitude yields NaN. The reported ``vertical_rate`` is never used.
    """
    dt = t - prev_t
    return F.when(
        alt.isNotNull() & prev_alt.isNotNull() & prev_t.isNotNull() & (dt > 0),
        (alt - prev_alt) / dt.cast("double"),
    )


def alert_message(direction: Column, icao24: Column, callsign: Column,
                  rate: Column, altitude: Column) -> Column:
    """Alert text; the rate has one decimal and the altitude none, rounded half up.

    ``format_string`` uses Java's formatter, which rounds the shortest decimal form of
    the double half away from zero (6.25 gives 6.3, -0.4 gives -0).
    """
    return F.format_string(
        "%s icao24=%s callsign=%s rate=%.1f m/s alt=%.0f m",
        direction, icao24, F.coalesce(callsign, F.lit("?")), rate,
        F.coalesce(altitude, F.lit(0.0)),
    )


def window_start(seconds: Column, size_s: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``seconds``, in epoch seconds."""
    return seconds - F.pmod(seconds, F.lit(size_s).cast("bigint"))


def window_country(origin_country: str | Column = "origin_country") -> Column:
    """The window branch's grouping country: NULL becomes ``Unknown``; ``''`` stays its own group."""
    return F.coalesce(_col(origin_country), F.lit(UNKNOWN_COUNTRY))


def window_message(country: Column, n_events: Column) -> Column:
    """Window count text; the window bounds are not part of it."""
    return F.concat(F.lit("country="), country, F.lit(" count="), n_events.cast("string"))


def labelled_line(label: str, message: Column) -> Column:
    """A printed result line: ``LABEL> message``."""
    return F.concat(F.lit(f"{label}> "), message)
