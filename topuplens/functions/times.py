"""Time handling: 17-digit ``yyyyMMddHHmmssSSS`` texts, latency and text buckets.

Times are wall-clock values stored as UTC instants. Parsing appends an explicit
``Z`` offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEVENTEEN_DIGITS_PREFIX = r"^[0-9]{17}"
_SEVENTEEN_DIGITS = r"^[0-9]{17}\z"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def compact_time(text17: Column | str) -> Column:
    """Parse exactly 17 digits as a UTC timestamp with milliseconds; null when invalid.

    Spark cannot parse ``yyyyMMddHHmmssSSS`` directly (adjacent digit fields),
    so a point is inserted before the milliseconds. The strict resolver rejects
    impossible dates and times such as month 13 or 24:00.
    """
    text = _text(text17)
    stamped = F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3), F.lit("Z"))
    return F.try_to_timestamp(stamped, F.lit("yyyyMMddHHmmss.SSSX"))


def request_time(request_id: Column | str) -> Column:
    """Request instant: the first 17 characters of the request id, when all are digits."""
    text = _text(request_id)
    return F.when(text.rlike(_SEVENTEEN_DIGITS_PREFIX), compact_time(F.substring(text, 1, 17)))


def notify_time(notify_text: Column | str) -> Column:
    """Notification instant: the text must be exactly 17 digits."""
    text = _text(notify_text)
    return F.when(text.rlike(_SEVENTEEN_DIGITS), compact_time(text))


def latency_ms(request_ts: Column | str, notify_ts: Column | str) -> Column:
    """Signed whole milliseconds from request to notification."""
    return F.unix_millis(_text(notify_ts)) - F.unix_millis(_text(request_ts))


def day_bucket(request_id: Column | str) -> Column:
    """Request day as ``yyyyMMdd`` text, cut from the request id (no time zone applied)."""
    return F.substring(_text(request_id), 1, 8)


def hour_bucket(request_id: Column | str) -> Column:
    """Request hour as two-digit text."""
    return F.substring(_text(request_id), 9, 2)


def minute_bucket(request_id: Column | str) -> Column:
    """Request minute as two-digit text."""
    return F.substring(_text(request_id), 11, 2)


def arrival_day(ts: Column | str) -> Column:
    """``yyyyMMdd`` of an instant's UTC calendar day, independent of the session zone."""
    days = F.floor(F.unix_micros(_text(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")
