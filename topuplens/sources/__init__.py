"""Readers for the landed log, the bus, dimensions and counter tables."""

from topuplens.sources.tables import (
    LOG_KEY, LOG_SCHEMA, read_counter_edits, read_counter_requests, read_counter_writes,
    read_log, read_map_selection, read_province_dim, read_stream_offsets, table_path,
)

__all__ = [
    "LOG_KEY", "LOG_SCHEMA", "read_counter_edits", "read_counter_requests",
    "read_counter_writes", "read_log", "read_map_selection", "read_province_dim",
    "read_stream_offsets", "table_path",
]
