"""Full counter-store state at any instant: the journal of increments and every correction, in time order.

Store semantics replayed here (per key, events in time order; at one instant
journal writes apply before corrections, then by id):

- an increment adds to its field and restarts the key's expiry (48 hours);
- ``set`` replaces a field; with ``ttl_seconds`` it also sets the key's expiry,
  without it a live key keeps its expiry and a new key gets none;
- ``delete_field`` removes a field, ``delete_key`` removes the whole key;
- ``expire`` sets a live key's expiry (``ttl_seconds`` from the edit);
- a key past its expiry is gone; a later event starts it from zero.

Key lifetimes depend on the previous state (an expiry or a set on a dead key
behaves differently), so they are replayed per key with ``applyInPandas`` over
the key's distinct event instants, never over field rows. Field values then
follow from joins and windows: the last absolute value of each field in the
key's current lifetime plus the increments after it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.counters import KEY_TTL_SECONDS, VALUE_TYPE
from topuplens.sources.tables import read_counter_edits, read_counter_writes

# Ordering of simultaneous events: journal increments first, then corrections.
RANK_WRITE, RANK_EDIT = 0, 1
_MICROS = 1_000_000

LIFETIME_SCHEMA = "key STRING, born_us BIGINT, born_rank INT, born_id BIGINT, deadline_us BIGINT, live BOOLEAN"


def journal_events(writes: DataFrame, edits: DataFrame) -> DataFrame:
    """Both tables as one event table: (key, field, op, value, ttl, t_us, rank, id)."""
    w = writes.select(
        "key", "field", F.lit("incr").alias("op"), F.col("delta").cast(VALUE_TYPE).alias("value"),
        F.lit(None).cast("bigint").alias("ttl"), F.unix_micros("written_at").alias("t_us"),
        F.lit(RANK_WRITE).alias("rank"), F.col("write_id").alias("id"))
    e = edits.select(
        "key", "field", "op", F.col("value").cast(VALUE_TYPE).alias("value"),
        F.col("ttl_seconds").alias("ttl"), F.unix_micros("edited_at").alias("t_us"),
        F.lit(RANK_EDIT).alias("rank"), F.col("edit_id").alias("id"))
    return w.unionByName(e)


def _lifetime(as_of_us: int, ttl_us: int):
    def replay(events: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values(["t_us", "rank", "id"], kind="mergesort")
        alive, born, deadline = False, None, None
        for t, rank, event_id, op, ttl in zip(*(events[c] for c in ("t_us", "rank", "id", "op", "ttl"))):
            if t > as_of_us:
                break
            if alive and deadline is not None and t > deadline:
                alive = False
            if op == "incr":
                if not alive:
                    alive, born = True, (t, rank, event_id)
                deadline = t + ttl_us
            elif op == "set":
                if not alive:
                    alive, born, deadline = True, (t, rank, event_id), None
                if not pd.isna(ttl):
                    deadline = t + int(ttl) * _MICROS
            elif op == "expire":
                if alive and not pd.isna(ttl):
                    deadline = t + int(ttl) * _MICROS
            elif op == "delete_key":
                alive, born, deadline = False, None, None
        live = alive and (deadline is None or as_of_us <= deadline)
        born_us, born_rank, born_id = born if live else (None, None, None)
        return pd.DataFrame({"key": [events["key"].iloc[0]], "born_us": [born_us], "born_rank": [born_rank],
                             "born_id": [born_id], "deadline_us": [deadline if live else None], "live": [live]},
                            ).astype({c: "Int64" for c in ("born_us", "born_rank", "born_id", "deadline_us")})
    return replay


def key_lifetimes(events: DataFrame, as_of_us: int, ttl_seconds: int = KEY_TTL_SECONDS) -> DataFrame:
    """Per key: whether it is live at ``as_of_us`` and since when (its current lifetime)."""
    key_events = events.filter(F.col("op") != "delete_field") \
        .select("key", "op", "ttl", "t_us", "rank", "id")
    # One row per key instant for increments: a batch's many field writes are one key event.
    incr = key_events.filter(F.col("op") == "incr").groupBy("key", "t_us").agg(
        F.lit("incr").alias("op"), F.lit(None).cast("bigint").alias("ttl"),
        F.lit(RANK_WRITE).alias("rank"), F.min("id").alias("id"))
    other = key_events.filter(F.col("op") != "incr")
    compact = incr.select(*other.columns).unionByName(other)
    return compact.groupBy("key").applyInPandas(_lifetime(as_of_us, ttl_seconds * _MICROS), LIFETIME_SCHEMA)


def state_as_of(writes: DataFrame, edits: DataFrame, as_of=None,
                ttl_seconds: int = KEY_TTL_SECONDS) -> DataFrame:
    """Every live (key, field) at ``as_of`` with its value and the key's expiry (null: none)."""
    events = journal_events(writes, edits)
    if as_of is None:
        as_of_us = events.agg(F.max("t_us")).first()[0]
    else:
        # Spark converts the instant, so a naive value means the session's local time.
        as_of_us = events.sparkSession.range(1).select(F.unix_micros(F.lit(as_of))).first()[0]
    live = key_lifetimes(events, as_of_us, ttl_seconds).filter("live")
    fields = events.filter(F.col("op").isin("incr", "set", "delete_field")) \
        .filter(F.col("t_us") <= as_of_us) \
        .join(live.drop("live"), "key")
    order = F.struct("t_us", "rank", "id")
    # A key deleted and set again at one instant starts empty, so the whole order counts, not just the time.
    fields = fields.filter(order >= F.struct(F.col("born_us").alias("t_us"), F.col("born_rank").alias("rank"),
                                             F.col("born_id").alias("id")))
    is_abs = F.col("op").isin("set", "delete_field")
    # Last absolute write per field: an aggregation (partial per task), joined back.
    last_abs = fields.filter(is_abs).groupBy("key", "field").agg(F.max(order).alias("_last_abs"))
    marked = fields.join(last_abs, ["key", "field"], "left")
    after = marked.filter(F.col("_last_abs").isNull() | (order >= F.col("_last_abs")))
    summed = after.groupBy("key", "field").agg(
        F.max_by(F.struct("op", "value"), F.when(is_abs, order)).alias("_abs"),
        F.sum(F.when(F.col("op") == "incr", F.col("value"))).alias("_incr"),
        F.max("deadline_us").alias("deadline_us"))
    deleted = F.col("_abs.op") == "delete_field"
    base = F.when(F.col("_abs.op") == "set", F.col("_abs.value")).otherwise(F.lit(0))
    value = (base + F.coalesce(F.col("_incr"), F.lit(0))).cast(VALUE_TYPE)
    present = ~(deleted & F.col("_incr").isNull())
    return summed.filter(present).select(
        "key", "field", value.alias("value"),
        F.when(F.col("deadline_us").isNotNull(), F.timestamp_micros("deadline_us")).alias("expires_at"))


def counter_state_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return state_as_of(read_counter_writes(spark, root), read_counter_edits(spark, root), as_of)
