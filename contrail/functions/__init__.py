"""Column expressions shared by the batch and streaming operators (all JVM-side)."""

from contrail.functions.columns import (
    alert_message,
    climb_rate,
    event_seconds,
    event_time,
    is_one_json_object,
    labelled_line,
    storage_value,
    window_country,
    window_message,
    window_start,
)

__all__ = [
    "alert_message",
    "climb_rate",
    "event_seconds",
    "event_time",
    "is_one_json_object",
    "labelled_line",
    "storage_value",
    "window_country",
    "window_message",
    "window_start",
]
