"""Column expressions: text splitting and trimming, UTF-16 lengths, the
polynomial string hash, event-time conversions and event formatting.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from eventflow.functions.text import (
    java_split,
    java_trim,
    string_hash32,
    utf16_length,
)
from eventflow.functions.time import (
    bucket_start,
    event_time,
    event_time_seconds,
)
from eventflow.functions.format import format_event, format_timestamp_ms

__all__ = [
    "java_split",
    "java_trim",
    "string_hash32",
    "utf16_length",
    "bucket_start",
    "event_time",
    "event_time_seconds",
    "format_event",
    "format_timestamp_ms",
]
