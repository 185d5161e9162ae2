"""Settlement and counter repair on small tables; all orders and counters are made up."""

from __future__ import annotations

from decimal import Decimal

from tests.fixtures import  ts
from tests.helpers import spark_rows
from topuplens.plans.repair import corrections, repair


def test_repair_leaves_nothing_to_correct_and_keeps_expiry(spark, scratch):
    counter = "key STRING, field STRING, value DECIMAL(38,2)"
    soon, late = ts("2026-03-03 00:00:00.000"), ts("2026-03-04 00:00:00.000")
    served = spark.createDataFrame([
        ("A-1", "total", Decimal(5), soon), ("A-1", "succ", Decimal(4), soon), ("A-1", "stray", Decimal(0), soon),
        ("B-1", "T00", Decimal(5), late)], f"{counter}, expires_at TIMESTAMP")
    correct = spark.createDataFrame([
        ("A-1", "total", Decimal(7)), ("A-1", "succ", Decimal(4)), ("A-1", "money", Decimal("1.50")),
        ("B-1", "T00", Decimal(5)), ("A-0", "total", Decimal(9))], counter)
    changes, repaired = repair(served, correct, f"{scratch}/repair")
    assert spark_rows(changes) == [
        ("A-1", "money", "set", None, Decimal("1.50")), ("A-1", "stray", "delete_field", Decimal("0.00"), None),
        ("A-1", "total", "set", Decimal("5.00"), Decimal("7.00"))]
    assert spark_rows(repaired) == [
        ("A-1", "money", Decimal("1.50"), soon), ("A-1", "succ", Decimal("4.00"), soon),
        ("A-1", "total", Decimal("7.00"), soon), ("B-1", "T00", Decimal("5.00"), late)]
    assert corrections(repaired, correct).count() == 0
