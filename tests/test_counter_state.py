"""Counter store replay against a brute-force, event-by-event simulation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from topuplens.operators import counters
from topuplens.operators.counter_state import state_as_of
from topuplens.sources.tables import read_counter_edits, read_counter_writes
from tests.helpers import assert_same_rows, spark_rows

TTL = dt.timedelta(hours=48)


def simulate(writes, edits, as_of):
    """Apply every event in order to a dict store, expiring keys lazily."""
    events = [(w["written_at"], 0, w["write_id"], "incr", w["key"], w["field"], Decimal(w["delta"]), None)
              for w in writes]
    events += [(e["edited_at"], 1, e["edit_id"], e["op"], e["key"], e["field"],
                None if e["value"] is None else Decimal(e["value"]), e["ttl_seconds"]) for e in edits]
    store, deadline = {}, {}

    def expire_if_due(key, now):
        if key in store and deadline.get(key) is not None and now > deadline[key]:
            del store[key]
            deadline.pop(key, None)

    for t, _, _, op, key, field, value, ttl in sorted(events, key=lambda e: e[:3]):
        if t > as_of:
            break
        expire_if_due(key, t)
        if op == "incr":
            if key not in store:
                store[key], deadline[key] = {}, None
            store[key][field] = store[key].get(field, Decimal(0)) + value
            deadline[key] = t + TTL
        elif op == "set":
            if key not in store:
                store[key], deadline[key] = {}, None
            store[key][field] = value
            if ttl is not None:
                deadline[key] = t + dt.timedelta(seconds=ttl)
        elif op == "delete_field":
            if key in store:
                store[key].pop(field, None)
        elif op == "delete_key":
            store.pop(key, None)
            deadline.pop(key, None)
        elif op == "expire":
            if key in store and ttl is not None:
                deadline[key] = t + dt.timedelta(seconds=ttl)
    rows = []
    for key in list(store):
        expire_if_due(key, as_of)
    for key, fields in store.items():
        for field, value in fields.items():
            rows.append((key, field, value.quantize(Decimal("0.01")), deadline.get(key)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_simulation(spark, folder):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), folder)
    writes = read_counter_writes(spark, root)
    edits = read_counter_edits(spark, root)
    w, e = writes.collect(), edits.collect()
    last = max([r["written_at"] for r in w] + [r["edited_at"] for r in e])
    for as_of in (last, last - dt.timedelta(hours=30), last - dt.timedelta(days=6)):
        got = spark_rows(state_as_of(writes, edits, as_of))
        from tests.helpers import normalize
        assert_same_rows(got, normalize(simulate(w, e, as_of)))


def test_without_edits_equals_live_counters(spark, sf001):
    writes = read_counter_writes(spark, sf001)
    no_edits = read_counter_edits(spark, sf001).limit(0)
    got = state_as_of(writes, no_edits).select("key", "field", "value")
    want = counters.live_counters(writes).select("key", "field", "value")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_key_deleted_and_set_at_one_instant_starts_empty(spark):
    t = dt.datetime(2026, 3, 1, 10)
    writes = spark.createDataFrame([(1, 1, t - dt.timedelta(hours=1), "A-1", "old", "5")],
                                   "write_id BIGINT, batch_id BIGINT, written_at TIMESTAMP, key STRING, field STRING, delta STRING")
    edits = spark.createDataFrame([(1, t, "set", "A-1", "before", "1", None), (2, t, "delete_key", "A-1", None, None, None),
                                   (3, t, "set", "A-1", "new", "7", None)],
                                  "edit_id BIGINT, edited_at TIMESTAMP, op STRING, key STRING, field STRING, value STRING, ttl_seconds BIGINT")
    assert [(r.field, int(r.value)) for r in state_as_of(writes, edits).collect()] == [("new", 7)]
