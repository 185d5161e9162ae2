"""Results do not depend on the session time zone: times are wall-clock values stored as UTC."""

from __future__ import annotations

import pytest

from topuplens.operators import counters, kpis, reports
from tests.helpers import spark_rows

QUERIES = [kpis.kpi_all, counters.name_value_list, reports.reject_summary,
           reports.late_arrivals, reports.clock_skew_report, reports.daily_volume_trend]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_session_zone(spark, sf001, query):
    utc = spark_rows(query(spark, sf001))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = spark_rows(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
