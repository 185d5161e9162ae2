"""Hand-built counter journals: expiry refresh, expiry, restart from zero, per-batch truncation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from topuplens.operators.counters import counter_rows, live_counters
from topuplens.operators.facts import facts_from_log
from topuplens.operators.kpis import all_kpis
from tests.fixtures import golden_dim, golden_log

T0 = dt.datetime(2026, 2, 1, 0, 0)
WRITES_DDL = "write_id BIGINT, batch_id BIGINT, written_at TIMESTAMP, key STRING, field STRING, delta STRING"


def _writes(spark, rows):
    return spark.createDataFrame(
        [(i, b, T0 + dt.timedelta(hours=h), k, f, d) for i, (b, h, k, f, d) in enumerate(rows)], WRITES_DDL)


def _live(spark, rows, as_of_hours):
    got = live_counters(_writes(spark, rows), T0 + dt.timedelta(hours=as_of_hours)).collect()
    return {(r["key"], r["field"]): r["value"] for r in got}


def test_each_write_restarts_the_whole_keys_expiry(spark):
    rows = [(0, 0, "A-1", "total", "5"), (1, 40, "A-1", "succ", "2")]
    # The succ write at hour 40 keeps the total written at hour 0 alive until hour 88.
    assert _live(spark, rows, 87) == {("A-1", "total"): Decimal("5.00"), ("A-1", "succ"): Decimal("2.00")}
    assert _live(spark, rows, 88) == {("A-1", "total"): Decimal("5.00"), ("A-1", "succ"): Decimal("2.00")}
    assert _live(spark, rows, 88.01) == {}


def test_gap_over_48_hours_restarts_from_zero(spark):
    rows = [(0, 0, "A-1", "total", "5"), (1, 49, "A-1", "total", "3"), (2, 60, "A-1", "money", "1.25")]
    assert _live(spark, rows, 60) == {("A-1", "total"): Decimal("3.00"), ("A-1", "money"): Decimal("1.25")}
    # Before the restart the old run is already gone (expired at hour 48).
    assert _live(spark, rows, 48.5) == {}
    assert _live(spark, rows, 48) == {("A-1", "total"): Decimal("5.00")}


def test_batch_written_twice_counts_twice_in_the_store(spark):
    rows = [(7, 1, "B-1", "T03", "4"), (7, 2, "B-1", "T03", "4")]
    assert _live(spark, rows, 3) == {("B-1", "T03"): Decimal("8.00")}


def test_minute_amounts_truncate_per_batch(spark):
    log = golden_log(spark, landed_twice=False)
    first = log.filter(F.col("kafka_offset") < 104)
    second = log.filter(F.col("kafka_offset") >= 104)
    dim = golden_dim(spark)
    per_batch = [counter_rows(all_kpis(facts_from_log(part)), dim) for part in (first, second)]
    served = per_batch[0].unionByName(per_batch[1]).groupBy("key", "field").agg(F.sum("value").alias("value"))
    hash_d = {r["field"]: r["value"] for r in served.filter("key = 'D-20170412'").collect()}
    assert hash_d["salary0300"] == Decimal("2030.00")
    assert hash_d["province0300"] == Decimal("4.00")
    assert hash_d["salary0301"] == Decimal("0.00")
    whole = counter_rows(all_kpis(facts_from_log(log)), dim).filter("key = 'D-20170412'")
    assert {r["field"]: r["value"] for r in whole.collect()}["salary0300"] == Decimal("2031.00")
