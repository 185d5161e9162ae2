"""Bus helpers: topic lists, start positions for the bus, and the map form of counter hashes."""

from __future__ import annotations

import json
from decimal import Decimal

from topuplens.operators.counters import as_hashes


def test_hashes_in_map_form(spark):
    rows = [("A-1", "total", Decimal("5.00")), ("A-1", "succ", Decimal("4.00")), ("B-1", "T00", Decimal("1.00"))]
    counters = spark.createDataFrame(rows, "key STRING, field STRING, value DECIMAL(38,2)")
    got = {r["key"]: r["fields"] for r in as_hashes(counters).collect()}
    assert got == {"A-1": {"total": Decimal("5.00"), "succ": Decimal("4.00")}, "B-1": {"T00": Decimal("1.00")}}
