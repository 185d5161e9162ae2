"""Export of KPI totals to the serving hash-counter store.

The export sets absolute totals (never increments), so exporting twice leaves
the same values, and it sets a 48-hour expiry on every key it writes. Rows are
pushed from the executors with one store connection per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.counters import KEY_TTL_SECONDS, counter_layout


def stored_text(key: str, field: str, value) -> str:
    """Counters as readers parse them: whole numbers, but for the daily amount."""
    return str(value) if key.startswith("A-") and field == "money" else str(int(value))


def push_partition(rows: Iterable, connect: Callable[[], object], ttl_seconds: int) -> None:
    """Write one partition's counters through a single connection.

    ``connect()`` returns a client with ``hset(key, field, value)``,
    ``expire(key, seconds)`` and optionally ``pipeline()`` (as redis-py does).
    """
    client = connect()
    sink = client.pipeline() if hasattr(client, "pipeline") else client
    keys = set()
    for row in rows:
        sink.hset(row["key"], row["field"], stored_text(row["key"], row["field"], row["value"]))
        keys.add(row["key"])
    for key in keys:
        sink.expire(key, ttl_seconds)
    if sink is not client:
        sink.execute()
    close = getattr(client, "close", None)
    if close:
        close()


def export_counters(rows: DataFrame, connect: Callable[[], object],
                    ttl_seconds: int = KEY_TTL_SECONDS) -> None:
    """Set every (key, field) to its absolute value and restart each key's expiry."""
    rows.select("key", "field", "value").foreachPartition(
        lambda part: push_partition(part, connect, ttl_seconds))


def counter_export(spark: SparkSession, root: str) -> DataFrame:
    """The rows an export writes: absolute totals of the whole log in counter layout."""
    return counter_layout(spark, root)
