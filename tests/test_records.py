"""Record classification, golden KPI values and the fact/reject/other law on hand-built logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from topuplens.operators.facts import FACT_COLUMNS, facts_from_log
from topuplens.operators.kpis import (
    all_kpis, daily_kpis, hourly_kpis, minute_kpis, named_province_successes, province_kpis,
)
from topuplens.operators.records import classify, distinct_records, quarantine, rejected_records
from tests.fixtures import BAD_CASES, FACT_CASES, LOG_DDL, golden_dim, golden_log, ts


def _log_of(spark, messages):
    rows = [("t", 0, i, ts("2017-04-13 00:00:00.000"), None, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, LOG_DDL)


def test_each_bad_row_gets_its_reason(spark):
    log = _log_of(spark, [m for m, _ in BAD_CASES])
    got = {r["kafka_offset"]: r["reject_reason"] for r in rejected_records(log).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD_CASES)}


def test_odd_but_valid_rows_are_facts(spark):
    log = _log_of(spark, [m for m, _, _ in FACT_CASES])
    facts = {r["kafka_offset"]: r for r in facts_from_log(log).collect()}
    assert sorted(facts) == list(range(len(FACT_CASES)))
    for i, (_, succ, money) in enumerate(FACT_CASES):
        assert (facts[i]["succ"], facts[i]["money"]) == (succ, Decimal(money)), i
    assert facts[3]["province_code"] == " 200" and facts[4]["province_code"] == ""


def test_other_services_are_neither_facts_nor_rejects(spark):
    log = _log_of(spark, ['{"serviceName":"payNotifyReq"}', '{"serviceName":" reChargeNotifyReq"}',
                          '{"serviceName":"reChargeNotifyReq "}', '{"serviceName":"rechargenotifyreq"}'])
    status = {r["kafka_offset"]: r["status"] for r in classify(log).collect()}
    assert status[0] == status[1] == status[2] == "other"
    assert status[3] == "reject"


def test_every_distinct_record_is_exactly_one_of_fact_reject_other(spark, sf001):
    from topuplens.sources.tables import read_log
    log = read_log(spark, sf001, ["topic", "kafka_partition", "kafka_offset", "value"])
    tagged = distinct_records(classify(log))
    counts = {r["status"]: r["count"] for r in tagged.groupBy("status").count().collect()}
    distinct = log.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    assert sum(counts.values()) == distinct
    assert counts["fact"] == facts_from_log(log).count()
    assert counts["reject"] == rejected_records(log).count()


def test_golden_daily_hourly_minute_and_province(spark):
    facts = facts_from_log(golden_log(spark))
    assert facts.columns == FACT_COLUMNS
    daily = {r["day"]: tuple(r)[1:] for r in daily_kpis(facts).collect()}
    assert daily == {"20170412": (6, 5, Decimal("5031.20"), 9701),
                     "20170413": (1, 1, Decimal("500.00"), -250)}
    hourly = {(r["day"], r["hour"]): (r["total"], r["succ"]) for r in hourly_kpis(facts).collect()}
    assert hourly == {("20170412", "03"): (5, 4), ("20170412", "23"): (1, 1), ("20170413", "00"): (1, 1)}
    minute = {tuple(r)[:3]: tuple(r)[3:] for r in minute_kpis(facts).collect()}
    assert minute[("20170412", "03", "00")] == (4, Decimal("2031.20"))
    assert minute[("20170412", "03", "01")] == (0, Decimal("0.00"))
    named = {(r["day"], r["province"]): r["succ"]
             for r in named_province_successes(province_kpis(facts), golden_dim(spark)).collect()}
    assert named == {("20170412", "Southport"): 3, ("20170412", "Northfield"): 0,
                     ("20170412", "999"): 1, ("20170412", "Eastbay"): 1, ("20170413", "Northfield"): 1}


def test_codes_sharing_a_name_merge(spark):
    from tests.fixtures import GOLDEN_MESSAGES
    first = GOLDEN_MESSAGES[0]
    msgs = [first, first.replace('"provinceCode":"200"', '"provinceCode":"201"')]
    facts = facts_from_log(_log_of(spark, msgs))
    named = named_province_successes(province_kpis(facts), golden_dim(spark)).collect()
    assert [(r["province"], r["succ"]) for r in named] == [("Southport", 2)]


def test_kpi_all_levels_match_single_families_and_add_up(spark, sf001):
    from topuplens.operators.facts import facts_query
    facts = facts_query(spark, sf001).persist()
    combined = all_kpis(facts).persist()
    daily = {r["day"]: r for r in daily_kpis(facts).collect()}
    for level, family in ((7, daily_kpis), (3, hourly_kpis), (6, province_kpis), (1, minute_kpis)):
        mine = combined.filter(F.col("grouping_id") == level).select(*family(facts).columns)
        assert mine.exceptAll(family(facts)).count() == 0
        assert family(facts).exceptAll(mine).count() == 0
    for level in (3, 6, 1):
        sums = combined.filter(F.col("grouping_id") == level).groupBy("day").agg(F.sum("succ").alias("s"))
        for r in sums.collect():
            assert r["s"] == daily[r["day"]]["succ"]
    for r in daily.values():
        assert r["succ"] <= r["total"]
    facts.unpersist()
    combined.unpersist()


def test_result_does_not_depend_on_row_order_or_split(spark):
    log = golden_log(spark)
    a = daily_kpis(facts_from_log(log)).collect()
    b = daily_kpis(facts_from_log(log.orderBy(F.rand(7)).repartition(3))).collect()
    assert sorted(a) == sorted(b)


def test_quarantine_counts_the_rows_it_writes(spark, scratch):
    # Made-up payloads: one broken, one broken and landed twice, one of another service.
    rows = [("t", 0, k, dt.datetime(2026, 3, 2), None, value) for k, value in ((1, "{bad"), (2, "[1]"), (2, "[1]"), (3, '{"serviceName":"other"}'))]
    table, n = quarantine(spark.createDataFrame(rows, LOG_DDL), f"{scratch}/rejects")
    assert n == 2 == spark.read.parquet(f"{scratch}/rejects").count()
    assert {(r.kafka_offset, r.reject_reason) for r in table.collect()} == {(1, "bad_json"), (2, "bad_json")}
