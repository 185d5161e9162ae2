"""Physical plan checks: the plans the jobs rely on for scale."""

from __future__ import annotations

import contextlib
import io
import re

from topuplens.operators import counters, kpis, reports


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_kpi_path_is_jvm_only_and_pruned(spark, sf001):
    plan = plan_of(kpis.kpi_all(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    scan = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "value" in scan and "msg_key" not in scan and "kafka_ts" not in scan


def test_four_families_share_one_expand_and_two_shuffles(spark, sf001):
    from topuplens.operators.facts import facts_from_log
    from topuplens.sources.tables import read_log
    log = read_log(spark, sf001, ["topic", "kafka_partition", "kafka_offset", "value"], spread=False)
    plan = plan_of(kpis.all_kpis(facts_from_log(log)))
    assert plan.count("Expand") >= 1
    # One exchange deduplicates records on their key, one combines partial sums.
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^\n]*)\)", plan)
    assert len(exchanges) == 2, exchanges
    assert any("kafka_offset" in e for e in exchanges)
    assert "SortAggregate" not in plan


def test_dimension_join_is_a_broadcast_after_aggregation(spark, sf001):
    plan = plan_of(kpis.province_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf001):
    plan = plan_of(reports.slowest_orders(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_counter_queries_use_no_cross_join(spark, sf001):
    for df in (counters.counter_expiry(spark, sf001), counters.counter_upsert(spark, sf001),
               reports.minute_gapfill(spark, sf001), reports.hourly_profile(spark, sf001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_single_split_scan_is_spread_by_record_key(spark, sf001):
    from topuplens.sources.tables import read_log
    log = read_log(spark, sf001, ["topic", "kafka_partition", "kafka_offset", "value"])
    slots = spark.sparkContext.defaultParallelism
    assert log.rdd.getNumPartitions() == slots
    plan = plan_of(log)
    assert re.search(r"hashpartitioning\(topic#\d+, kafka_partition#\d+, kafka_offset#\d+L?, " + str(slots), plan)
