"""Event time helpers. Timestamps are ``timestamp_ntz`` values in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    hour,
    left,
    length,
    lit,
    replace,
    right,
    rpad,
    substring_index,
    unix_micros,
    when,
)

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_INSTANT = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})\z"
_OFFSET_LENGTH = len("+02:00")


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` followed by ``Z`` or a UTC offset. Returns null for any other input."""
    utc_ts = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    local_ts = left(text, length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz")
    offset = right(text, lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    return when(
        text.rlike(_ISO_INSTANT),
        when(text.endswith("Z"), utc_ts).otherwise(local_ts - offset),
    )


def format_iso(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 with a ``Z`` suffix, including six fractional digits unless all are zero."""
    text = replace(ts.cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("2026-03-02T00:00:00.000000"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("Z"))


def instant_in_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of ``num_seconds`` seconds."""
    return expr(f"INTERVAL {int(num_seconds)} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return _exact_seconds(end - start).cast("double")


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (_exact_seconds(ts - _epoch()) * 1_000_000).cast("bigint")


def time_slot(ts: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the Unix epoch."""
    return floor((ts - _epoch()).cast("bigint") / slot_seconds)


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + hour(ts) * seconds(3600)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")
