"""Column expressions over the top-up log; all are built-in Spark functions (no UDFs)."""

from topuplens.functions.amounts import fee_amount, fee_is_blank, fee_is_plain_number
from topuplens.functions.json_fields import LOG_FIELDS, PAYLOAD_SCHEMA, decode_payload
from topuplens.functions.times import (
    arrival_day, compact_time, day_bucket, hour_bucket, latency_ms, minute_bucket,
    notify_time, request_time,
)

__all__ = [
    "LOG_FIELDS", "PAYLOAD_SCHEMA", "decode_payload", "fee_amount", "fee_is_blank",
    "fee_is_plain_number", "arrival_day", "compact_time", "day_bucket", "hour_bucket",
    "latency_ms", "minute_bucket", "notify_time", "request_time",
]
