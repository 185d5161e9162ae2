"""End-to-end jobs: written tables, backfill scope, export semantics and the dimension check."""

from __future__ import annotations

import pytest

from topuplens.operators import counters
from topuplens.operators.dimensions import DuplicateCodeError, validate_dimension
from topuplens.plans.export import export_counters


class FileBackedStore:
    """Stand-in for a hash-counter store (made up for the test).

    Executors run in other processes, so each connection appends its commands
    to its own file, and the test replays them in order.
    """

    def __init__(self, folder):
        import os
        import uuid
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.log")
        self.lines = []

    def hset(self, key, field, value):
        self.lines.append(f"hset\t{key}\t{field}\t{value}")

    def expire(self, key, seconds):
        self.lines.append(f"expire\t{key}\t{seconds}")

    def close(self):
        with open(self.path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(self.lines))


def _replay(folder):
    import os
    hashes, ttl = {}, {}
    for name in sorted(os.listdir(folder), key=lambda n: os.path.getmtime(os.path.join(folder, n))):
        for line in open(os.path.join(folder, name), encoding="utf-8").read().splitlines():
            parts = line.split("\t")
            if parts[0] == "hset":
                hashes.setdefault(parts[1], {})[parts[2]] = parts[3]
            elif parts[0] == "expire":
                ttl[parts[1]] = int(parts[2])
    return hashes, ttl


def test_export_sets_absolute_values_and_expiry(spark, sf0001, tmp_path):
    import functools
    rows = counters.counter_layout(spark, sf0001)
    once, twice = tmp_path / "once", tmp_path / "twice"
    once.mkdir()
    twice.mkdir()
    export_counters(rows, functools.partial(FileBackedStore, str(once)))
    export_counters(rows, functools.partial(FileBackedStore, str(twice)))
    export_counters(rows, functools.partial(FileBackedStore, str(twice)))
    first, ttl = _replay(str(once))
    assert _replay(str(twice)) == (first, ttl)
    # Readers parse whole numbers; only the daily amount has decimals.
    want = {(r["key"], r["field"]): f"{r['value']:.2f}" if r["field"] == "money" else f"{r['value']:.0f}" for r in rows.collect()}
    got = {(k, f): v for k, fields in first.items() for f, v in fields.items()}
    assert got == want
    assert set(ttl) == {k for k, _ in want} and set(ttl.values()) == {172800}


def test_dimension_with_repeated_codes_is_rejected(spark):
    dim = spark.createDataFrame([("1", "A"), ("1", "B")], "province_code STRING, province_name STRING")
    with pytest.raises(DuplicateCodeError):
        validate_dimension(dim)
