"""Streaming jobs over small folders of landed files built by the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from topuplens.operators.kpis import all_kpis
from topuplens.streaming.kpi_stream import (
     narrow_records,
)
from tests.fixtures import GOOD, LOG_DDL


def _msg(request: str, notify: str, result: str = "0000", fee: str = "10", code: str = "200") -> str:
    # Made-up notification for the test.
    return GOOD.replace("20170412030013393000001", request + "000001") \
        .replace("20170412030017393", notify).replace('"0000"', f'"{result}"') \
        .replace('"1000"', f'"{fee}"').replace('"200"', f'"{code}"')


def _rows():
    """Arrival-ordered records over three days, with late rows, repeats and rejects."""
    base = dt.datetime(2026, 3, 2, 0, 0)
    rows = []
    off = 0
    for i in range(60):
        arrive = base + dt.timedelta(hours=i)
        req = arrive - dt.timedelta(seconds=5)
        if i % 10 == 7:  # late by a day and a half
            req = arrive - dt.timedelta(hours=36)
        stamp = req.strftime("%Y%m%d%H%M%S") + "000"
        note = (req + dt.timedelta(seconds=2)).strftime("%Y%m%d%H%M%S") + "000"
        result = "1001" if i % 4 == 0 else "0000"
        rows.append(("topup-notify-a", i % 2, off, arrive, None, _msg(stamp, note, result, str(10 + i))))
        off += 1
        if i % 9 == 0:  # the same record landed twice
            rows.append(rows[-1])
        if i % 13 == 0:  # a reject
            rows.append(("topup-notify-b", 0, off, arrive, None, "{bad"))
            off += 1
    return rows


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Six files written one after another, in arrival order."""
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = _rows()
    chunk = (len(rows) + 5) // 6
    for i in range(6):
        part = rows[i * chunk:(i + 1) * chunk]
        spark.createDataFrame(part, LOG_DDL).coalesce(1).write.mode("append").parquet(folder)
    return folder, spark.createDataFrame(rows, LOG_DDL)


def test_records_with_other_texts_are_no_copies(spark):
    """Without an offset, only the text tells two records of one instant apart."""
    at, good = dt.datetime(2026, 3, 2), _msg("20260302100000000", "20260302100000500")
    rows = [("a", 0, None, at, None, text) for text in (good, good, good.replace("{", "{ ", 1))]
    assert narrow_records(spark.createDataFrame(rows, LOG_DDL)).distinct().count() == 2
