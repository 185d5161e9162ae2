"""Reports over the recharge facts and KPI tables: rates, shares, rankings and data-quality views.

Each report aggregates before it names provinces (the dimension join sees one
row per group, not per fact), and every window is partitioned by a bounded
group (a day's hours, minutes or provinces). Per-day top-k rankings use a
row-number filter, which Spark turns into a partial group limit before the
shuffle, so only k rows per task and day travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.functions.times import arrival_day, latency_ms, notify_time
from topuplens.operators.dimensions import name_provinces, province_dim_table, shareable
from topuplens.operators.facts import CLASSIFIED_SQL, facts_query, with_facts
from topuplens.operators.kpis import (
    MONEY_TOTAL_TYPE, daily_kpis, hourly_kpis, minute_kpis, named_province_successes,
    province_kpis,
)
from topuplens.operators.records import REJECT_REASONS, STATUS_REJECT, classify, distinct_records
from topuplens.sources.tables import LOG_KEY, read_log, read_map_selection

MINUTES_PER_DAY = 1440


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------------------
# Rates and shares


def daily_success_rates(daily: DataFrame) -> DataFrame:
    return daily.select(
        "day", "total", "succ", "money",
        _ratio(F.col("succ"), F.col("total")).alias("success_rate"),
        _ratio(F.col("cost_ms"), F.col("succ")).alias("avg_cost_ms"),
        _ratio(F.col("money"), F.col("succ")).alias("avg_money"))


def success_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_success_rates(daily_kpis(facts_query(spark, root)))


def named_totals(facts: DataFrame, dim: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sum measures per keys + raw code, then name the provinces and merge by name."""
    per_code = facts.groupBy(*keys, "province_code").agg(*[F.sum(m).alias(m) for m in sums])
    named = name_provinces(per_code, dim)
    return named.groupBy(*keys, "province").agg(*[F.sum(m).alias(m) for m in sums])


def province_success_rate(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root)
    rows = named_totals(facts, province_dim_table(spark, root), ["day"], ["total", "succ"])
    return rows.select("day", "province", F.col("total").cast("bigint").alias("total"),
                       F.col("succ").cast("bigint").alias("succ"),
                       _ratio(F.col("succ"), F.col("total")).alias("success_rate"))


def day_shares(value: str, scale: float = 1.0) -> Column:
    """Each row's share of its day's total of ``value`` (null when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy("day"))
    return F.when(total != 0, F.lit(scale) * F.col(value).cast("double") / total.cast("double"))


def province_share_daily(spark: SparkSession, root: str) -> DataFrame:
    rows = named_province_successes(province_kpis(facts_query(spark, root)),
                                    province_dim_table(spark, root))
    return rows.select("day", "province", "succ", day_shares("succ").alias("share"))


def selection_shares(selection: DataFrame) -> DataFrame:
    """Each selected region's percentage of the selection's total value (map tooltip)."""
    chosen = selection.filter(F.col("selected"))
    total = chosen.agg(F.sum("region_value").alias("_total"))  # one row
    return chosen.crossJoin(F.broadcast(total)).select(
        "region_name", "region_value", F.try_divide(F.lit(100.0) * F.col("region_value"), "_total").alias("pct"))


def selection_share(spark: SparkSession, root: str) -> DataFrame:
    return selection_shares(read_map_selection(spark, root))


def province_selection_share(spark: SparkSession, root: str) -> DataFrame:
    named = named_province_successes(province_kpis(facts_query(spark, root)),
                                     province_dim_table(spark, root))
    chosen = read_map_selection(spark, root).filter(F.col("selected")) \
        .select(F.col("region_name").alias("province")).distinct()
    kept = named.join(shareable(chosen), "province", "left_semi")
    return kept.select("day", "province", "succ", day_shares("succ", 100.0).alias("pct"))


# ---------------------------------------------------------------------------
# Rankings


def top_provinces(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    money = named_totals(facts, dim, ["day"], ["money"])
    order = Window.partitionBy("day").orderBy(F.col("money").desc(), F.col("province").asc())
    ranked = money.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "province",
                         F.col("money").cast(MONEY_TOTAL_TYPE).alias("money"))


def top_provinces_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return top_provinces(facts_query(spark, root), province_dim_table(spark, root))


def slowest(facts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k successful facts with the largest latency (ties by record key)."""
    order = Window.partitionBy("day").orderBy(
        F.col("cost_ms").desc(), *[F.col(c).asc() for c in LOG_KEY])
    ranked = facts.filter(F.col("succ") == 1).withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), *LOG_KEY,
                         F.col("requestId").alias("request_id"), "province_code", "cost_ms")


def slowest_orders(spark: SparkSession, root: str) -> DataFrame:
    return slowest(facts_query(spark, root, extra=["requestId"]))


# ---------------------------------------------------------------------------
# Breakdowns and data-quality views


def failure_code_breakdown(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root, extra=["bussinessRst"])
    return facts.filter(F.col("succ") == 0).groupBy(
        "day", F.col("bussinessRst").alias("result_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, root, [*LOG_KEY, "kafka_ts", "value"])
    tagged = classify(log).filter(F.col("status") == STATUS_REJECT)
    rejects = distinct_records(tagged.select(*LOG_KEY, "kafka_ts", "reject_reason"))
    return rejects.groupBy(arrival_day("kafka_ts").alias("arrival_day"), "reject_reason") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("rejects"))


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root, extra=["receiveNotifyTime"])
    lat = latency_ms("request_ts", notify_time("receiveNotifyTime"))
    return facts.withColumn("_lat", lat).groupBy("day").agg(
        F.count(F.when(F.col("_lat") < 0, 1)).cast("bigint").alias("negative_orders"),
        F.min(F.when(F.col("_lat") < 0, F.col("_lat"))).cast("bigint").alias("min_latency_ms"))


def midnight_crossers(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root, extra=["receiveNotifyTime"])
    crosses = F.substring("receiveNotifyTime", 1, 8) != F.col("day")
    return facts.groupBy("day").agg(
        F.count(F.when(crosses, 1)).cast("bigint").alias("crossing_orders"),
        F.count(F.when(crosses & (F.col("succ") == 1), 1)).cast("bigint").alias("crossing_succ"))


def duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root, extra=["requestId", "kafka_ts"])
    return facts.groupBy(F.col("requestId").alias("request_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival")) \
        .filter(F.col("copies") >= 2)


def unknown_province_codes(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root)
    per_code = facts.groupBy("day", "province_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("succ").cast("bigint").alias("succ"))
    known = province_dim_table(spark, root).select("province_code")
    return per_code.join(shareable(known), "province_code", "left_anti") \
        .select("day", "province_code", "orders", "succ")


def late_arrivals(spark: SparkSession, root: str, delay_seconds: int = 3600) -> DataFrame:
    facts = facts_query(spark, root, extra=["receiveNotifyTime", "kafka_ts"])
    delay = F.unix_millis("kafka_ts") - F.unix_millis(notify_time("receiveNotifyTime"))
    return facts.withColumn("_delay", delay).groupBy("day").agg(
        F.count(F.when(F.col("_delay") > delay_seconds * 1000, 1)).cast("bigint").alias("late_orders"),
        F.max("_delay").cast("bigint").alias("max_delay_ms"))


def province_hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    rows = named_totals(facts_query(spark, root), province_dim_table(spark, root),
                        ["day", "hour"], ["total", "succ"])
    return rows.select("day", "hour", "province", F.col("total").cast("bigint").alias("total"),
                       F.col("succ").cast("bigint").alias("succ"))


def fee_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root)
    return facts.filter(F.col("succ") == 1).groupBy("day", "money").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))


def province_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    facts = facts_query(spark, root).filter(F.col("succ") == 1)
    per_code = facts.groupBy("day", "province_code").agg(
        F.count(F.lit(1)).alias("succ"), F.sum("cost_ms").alias("cost"),
        F.min("cost_ms").alias("lo"), F.max("cost_ms").alias("hi"))
    named = name_provinces(per_code, province_dim_table(spark, root))
    return named.groupBy("day", "province").agg(
        F.sum("succ").cast("bigint").alias("succ"),
        (F.sum("cost").cast("double") / F.sum("succ")).alias("avg_cost_ms"),
        F.min("lo").cast("bigint").alias("min_cost_ms"), F.max("hi").cast("bigint").alias("max_cost_ms"))


def reject_rates_by_source(log: DataFrame) -> DataFrame:
    """Per arrival day and bus partition: distinct records, rejects, reject rate, rejects per reason."""
    tagged = distinct_records(classify(log.select(*LOG_KEY, "kafka_ts", "value"))
                              .select(*LOG_KEY, "kafka_ts", "reject_reason"))
    per_reason = [F.count(F.when(F.col("reject_reason") == r, 1)).cast("bigint").alias(r)
                  for r in REJECT_REASONS]
    agg = tagged.groupBy(arrival_day("kafka_ts").alias("arrival_day"), "topic", "kafka_partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count("reject_reason").cast("bigint").alias("rejects"), *per_reason)
    return agg.select("arrival_day", "topic", "kafka_partition", "records", "rejects",
                      (F.col("rejects") / F.col("records")).alias("reject_rate"), *REJECT_REASONS)


def reject_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reject_rates_by_source(read_log(spark, root, [*LOG_KEY, "kafka_ts", "value"]))


def province_minute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, successes and amount per request minute and named province (alert drill-down)."""
    rows = named_totals(facts_query(spark, root), province_dim_table(spark, root),
                        ["day", "hour", "minute"], ["total", "succ", "money"])
    return rows.select("day", "hour", "minute", "province", F.col("total").cast("bigint").alias("total"),
                       F.col("succ").cast("bigint").alias("succ"),
                       F.col("money").cast(MONEY_TOTAL_TYPE).alias("money"))


# ---------------------------------------------------------------------------
# Time series: full day grids, running totals, changes and smoothing


def hour_grid(days: DataFrame) -> DataFrame:
    """Every (day, hour) of the given days, hour as two-digit text."""
    return days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")) \
        .select("day", F.lpad(F.col("_h").cast("string"), 2, "0").alias("hour"))


def minute_grid(days: DataFrame) -> DataFrame:
    """Every (day, hour, minute) of the given days: 1,440 rows per day."""
    m = F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("_m")
    return days.select("day", m).select(
        "day", F.lpad(F.floor(F.col("_m") / 60).cast("string"), 2, "0").alias("hour"),
        F.lpad((F.col("_m") % 60).cast("string"), 2, "0").alias("minute"),
        F.col("_m").alias("minute_of_day"))


def _filled(per_day: DataFrame, slot: Column, slots: int, values: list[tuple[str, str]]) -> DataFrame:
    """Expand each day's map of slot -> values to every slot 0..slots-1, zeros where absent.

    A day holds at most ``slots`` entries (1,440 minutes or 24 hours), so the
    per-day map is bounded whatever the data volume.
    """
    entry = F.struct(*[F.col(name) for name, _ in values])
    by_day = per_day.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct(slot, entry))).alias("_m"))
    grid = by_day.select("day", "_m", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_slot"))
    got = F.col("_m")[F.col("_slot")]
    return grid.select("day", "_slot", *[F.coalesce(got[name], F.lit(0)).cast(kind).alias(name)
                                         for name, kind in values])


def gapfilled_minutes(facts: DataFrame) -> DataFrame:
    """Every minute of every day with facts: successes and amount, zeros where nothing happened."""
    minutes = minute_kpis(facts)
    slot = (F.col("hour").cast("int") * 60 + F.col("minute").cast("int"))
    filled = _filled(minutes, slot, MINUTES_PER_DAY, [("succ", "bigint"), ("money", MONEY_TOTAL_TYPE)])
    return filled.select(
        "day", F.lpad(F.floor(F.col("_slot") / 60).cast("string"), 2, "0").alias("hour"),
        F.lpad((F.col("_slot") % 60).cast("string"), 2, "0").alias("minute"),
        F.col("_slot").alias("minute_of_day"), "succ", "money")


def minute_gapfill(spark: SparkSession, root: str) -> DataFrame:
    return gapfilled_minutes(facts_query(spark, root)).drop("minute_of_day")


def minute_running_amount(spark: SparkSession, root: str) -> DataFrame:
    minutes = minute_kpis(facts_query(spark, root))
    upto = Window.partitionBy("day").orderBy("hour", "minute") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return minutes.select("day", "hour", "minute", "money",
                          F.sum("money").over(upto).cast(MONEY_TOTAL_TYPE).alias("running_money"))


def hourly_change(spark: SparkSession, root: str) -> DataFrame:
    hours = hourly_kpis(facts_query(spark, root))
    order = Window.partitionBy("day").orderBy("hour")
    prev_hour = F.lag("hour").over(order)
    prev_succ = F.lag("succ").over(order)
    hour_no = F.col("hour").cast("int")
    prev = F.when(hour_no == 0, F.lit(None)) \
        .when(prev_hour.cast("int") == hour_no - 1, prev_succ).otherwise(F.lit(0))
    out = hours.select("day", "hour", "succ", prev.cast("bigint").alias("prev_succ"))
    return out.withColumn("change", (F.col("succ") - F.col("prev_succ")).cast("bigint"))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    hours = hourly_kpis(facts_query(spark, root))
    filled = _filled(hours, F.col("hour").cast("int"), 24, [("total", "bigint"), ("succ", "bigint")])
    return filled.groupBy(F.lpad(F.col("_slot").cast("string"), 2, "0").alias("hour")).agg(
        F.avg("total").alias("avg_total"), F.avg("succ").alias("avg_succ"))


def ewma(series: DataFrame, value: str, alpha: float, order: str) -> Column:
    """Exponentially weighted mean per day, first value as seed, written as a window sum.

    With e(0) = x(0) and e(m) = a*x(m) + (1-a)*e(m-1), unrolling gives
    e(m) = (1-a)^m * [x(0) + sum_{k=1..m} a*(1-a)^(-k) * x(k)].
    """
    decay = 1.0 - alpha
    pos = F.col(order)
    weight = F.when(pos == 0, F.lit(1.0)).otherwise(F.lit(alpha) * F.pow(F.lit(decay), -pos))
    upto = Window.partitionBy("day").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.pow(F.lit(decay), pos) * F.sum(weight * F.col(value)).over(upto)


def minute_ewma_baseline(spark: SparkSession, root: str, alpha: float = 0.2) -> DataFrame:
    series = gapfilled_minutes(facts_query(spark, root))
    return series.select("day", "hour", "minute", "succ",
                         ewma(series, "succ", alpha, "minute_of_day").alias("ewma_succ"))


def minute_anomalies(series: DataFrame, lookback: int = 60, sigmas: int = 3) -> DataFrame:
    """Minutes straying more than ``sigmas`` population deviations from the preceding window.

    The test is decided in exact integer arithmetic on the window's count n,
    sum S and sum of squares Q: |x - S/n| > k*sd  <=>  (n*x - S)^2 > k^2 * (n*Q - S^2),
    so minutes lying exactly on the threshold are never flagged by rounding noise.
    """
    trailing = Window.partitionBy("day").orderBy("minute_of_day").rowsBetween(-lookback, -1)
    x = F.col("succ")
    scored = series.select(
        "day", "hour", "minute", "minute_of_day", "succ",
        F.count(F.lit(1)).over(trailing).cast("decimal(38,0)").alias("_n"),
        F.sum(x).over(trailing).cast("decimal(38,0)").alias("_s"),
        F.sum(x * x).over(trailing).cast("decimal(38,0)").alias("_q"))
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    spread = n * q - s * s
    dev = n * x - s
    flagged = (F.col("minute_of_day") >= lookback) & (
        ((spread > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread))
        | ((spread == 0) & (dev != 0)))
    mean = s.cast("double") / n.cast("double")
    std = F.sqrt(F.greatest(q.cast("double") / n.cast("double") - mean * mean, F.lit(0.0)))
    return scored.filter(flagged).select("day", "hour", "minute", "succ",
                                         mean.alias("trailing_mean"), std.alias("trailing_std"))


def minute_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return minute_anomalies(gapfilled_minutes(facts_query(spark, root)))


# ---------------------------------------------------------------------------
# Sketches and a trend line


def latency_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-day p50/p90/p99 of successful latency from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error at n/accuracy, far inside 1% of n.
    """
    ok = facts.filter(F.col("succ") == 1)
    q = F.percentile_approx("cost_ms", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("day", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return latency_percentiles(facts_query(spark, root))


def distinct_requests(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, exact fact count and a HyperLogLog++ estimate of distinct request ids."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("facts"),
        F.approx_count_distinct("requestId", rsd).cast("bigint").alias("approx_distinct"))


def distinct_requests_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_requests(facts_query(spark, root, extra=["requestId"]))


def volume_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line through (days since first day, orders); projects the next day."""
    x = F.datediff(F.to_date("day", "yyyyMMdd"), F.lit("1970-01-01").cast("date")).cast("double")
    pts = daily.select(x.alias("x"), F.col("total").cast("double").alias("y"))
    agg = pts.agg(F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("s"),
                  F.regr_intercept("y", "x").alias("i"), F.min("x").alias("x0"),
                  F.max("x").alias("x1"), F.avg("y").alias("ybar"))
    slope = F.coalesce(F.col("s"), F.lit(0.0))
    intercept = F.when(F.col("s").isNull(), F.col("ybar")).otherwise(F.col("i") + F.col("s") * F.col("x0"))
    out = agg.select(F.col("days").cast("bigint").alias("days"), slope.alias("slope"),
                     intercept.alias("intercept"), (F.col("x1") - F.col("x0")).alias("_span"))
    return out.select("days", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * (F.col("_span") + 1)).alias("next_total"))


def daily_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return volume_trend(daily_kpis(facts_query(spark, root)))


# ---------------------------------------------------------------------------
# Reference formulations for DuckDB over the same tables (used by the tests).

_NAMED = "LEFT JOIN province_dim d ON d.province_code = f.province_code"

SUCCESS_RATE_DAILY_SQL = with_facts("""
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(succ) AS BIGINT) AS succ,
       CAST(sum(money) AS DECIMAL(38,2)) AS money,
       sum(succ) / count(*) AS success_rate,
       CASE WHEN sum(succ) > 0 THEN sum(cost_ms) / sum(succ) END AS avg_cost_ms,
       CASE WHEN sum(succ) > 0 THEN CAST(sum(money) AS DOUBLE) / sum(succ) END AS avg_money
FROM facts GROUP BY day
""")

PROVINCE_SUCCESS_RATE_SQL = with_facts(f"""
SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(f.succ) AS BIGINT) AS succ,
       sum(f.succ) / count(*) AS success_rate
FROM facts f {_NAMED} GROUP BY 1, 2
""")

PROVINCE_SHARE_DAILY_SQL = with_facts(f"""
SELECT day, province, succ,
       CASE WHEN sum(succ) OVER (PARTITION BY day) > 0
            THEN succ / sum(succ) OVER (PARTITION BY day) END AS share
FROM (SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
             CAST(sum(f.succ) AS BIGINT) AS succ FROM facts f {_NAMED} GROUP BY 1, 2)
""")

SELECTION_SHARE_SQL = """
SELECT region_name, region_value, 100 * region_value / sum(region_value) OVER () AS pct
FROM map_selection WHERE selected
"""

PROVINCE_SELECTION_SHARE_SQL = with_facts(f"""
SELECT day, province, succ,
       CASE WHEN sum(succ) OVER (PARTITION BY day) > 0
            THEN 100.0 * succ / sum(succ) OVER (PARTITION BY day) END AS pct
FROM (SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
             CAST(sum(f.succ) AS BIGINT) AS succ FROM facts f {_NAMED} GROUP BY 1, 2)
WHERE province IN (SELECT region_name FROM map_selection WHERE selected)
""")

TOP_PROVINCES_BY_AMOUNT_SQL = with_facts(f"""
SELECT day, CAST(rank AS INTEGER) AS rank, province, money FROM (
  SELECT day, province, money,
         row_number() OVER (PARTITION BY day ORDER BY money DESC, province ASC) AS rank
  FROM (SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
               CAST(sum(f.money) AS DECIMAL(38,2)) AS money FROM facts f {_NAMED} GROUP BY 1, 2))
WHERE rank <= 5
""")

SLOWEST_ORDERS_SQL = with_facts("""
SELECT day, CAST(rank AS INTEGER) AS rank, topic, kafka_partition, kafka_offset, request_id,
       province_code, cost_ms FROM (
  SELECT day, topic, kafka_partition, kafka_offset, requestId AS request_id, province_code, cost_ms,
         row_number() OVER (PARTITION BY day ORDER BY cost_ms DESC, topic, kafka_partition, kafka_offset) AS rank
  FROM facts WHERE succ = 1)
WHERE rank <= 10
""")

FAILURE_CODE_BREAKDOWN_SQL = with_facts("""
SELECT day, bussinessRst AS result_code, CAST(count(*) AS BIGINT) AS orders
FROM facts WHERE succ = 0 GROUP BY 1, 2
""")

REJECT_SUMMARY_SQL = f"""
SELECT strftime(kafka_ts, '%Y%m%d') AS arrival_day, reject_reason, CAST(count(*) AS BIGINT) AS rejects
FROM ({CLASSIFIED_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

CLOCK_SKEW_REPORT_SQL = with_facts("""
SELECT day, CAST(count(*) FILTER (WHERE lat < 0) AS BIGINT) AS negative_orders,
       CAST(min(lat) FILTER (WHERE lat < 0) AS BIGINT) AS min_latency_ms
FROM (SELECT day, epoch_ms(notify_ts) - epoch_ms(request_ts) AS lat FROM facts) GROUP BY day
""")

MIDNIGHT_CROSSERS_SQL = with_facts("""
SELECT day, CAST(count(*) FILTER (WHERE substr(receiveNotifyTime, 1, 8) <> day) AS BIGINT) AS crossing_orders,
       CAST(count(*) FILTER (WHERE substr(receiveNotifyTime, 1, 8) <> day AND succ = 1) AS BIGINT) AS crossing_succ
FROM facts GROUP BY day
""")

DUPLICATE_REQUESTS_SQL = with_facts("""
SELECT requestId AS request_id, CAST(count(*) AS BIGINT) AS copies,
       min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM facts GROUP BY 1 HAVING count(*) >= 2
""")

UNKNOWN_PROVINCE_CODES_SQL = with_facts("""
SELECT day, province_code, CAST(count(*) AS BIGINT) AS orders, CAST(sum(succ) AS BIGINT) AS succ
FROM facts WHERE province_code NOT IN (SELECT province_code FROM province_dim) GROUP BY 1, 2
""")

LATE_ARRIVALS_SQL = with_facts("""
SELECT day, CAST(count(*) FILTER (WHERE delay > 3600000) AS BIGINT) AS late_orders,
       CAST(max(delay) AS BIGINT) AS max_delay_ms
FROM (SELECT day, epoch_ms(kafka_ts) - epoch_ms(notify_ts) AS delay FROM facts) GROUP BY day
""")

PROVINCE_HOURLY_HEATMAP_SQL = with_facts(f"""
SELECT f.day, f.hour, coalesce(d.province_name, f.province_code) AS province,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(f.succ) AS BIGINT) AS succ
FROM facts f {_NAMED} GROUP BY 1, 2, 3
""")

FEE_MIX_DAILY_SQL = with_facts("""
SELECT day, money, CAST(count(*) AS BIGINT) AS orders FROM facts WHERE succ = 1 GROUP BY 1, 2
""")

HOURLY_PROFILE_SQL = with_facts("""
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour,
       coalesce(sum(t.total), 0) / (SELECT count(DISTINCT day) FROM facts) AS avg_total,
       coalesce(sum(t.succ), 0) / (SELECT count(DISTINCT day) FROM facts) AS avg_succ
FROM range(24) r(h)
LEFT JOIN (SELECT hour, count(*) AS total, sum(succ) AS succ FROM facts GROUP BY hour) t
       ON t.hour = lpad(CAST(h AS VARCHAR), 2, '0')
GROUP BY 1
""")

PROVINCE_LATENCY_DAILY_SQL = with_facts(f"""
SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
       CAST(count(*) AS BIGINT) AS succ, avg(f.cost_ms) AS avg_cost_ms,
       CAST(min(f.cost_ms) AS BIGINT) AS min_cost_ms, CAST(max(f.cost_ms) AS BIGINT) AS max_cost_ms
FROM facts f {_NAMED} WHERE f.succ = 1 GROUP BY 1, 2
""")

_GAPFILL = """
SELECT days.day, lpad(CAST(m // 60 AS VARCHAR), 2, '0') AS hour,
       lpad(CAST(m % 60 AS VARCHAR), 2, '0') AS minute, m AS minute_of_day,
       CAST(coalesce(k.succ, 0) AS BIGINT) AS succ, CAST(coalesce(k.money, 0) AS DECIMAL(38,2)) AS money
FROM (SELECT DISTINCT day FROM facts) days CROSS JOIN range(1440) r(m)
LEFT JOIN (SELECT day, hour, minute, sum(succ) AS succ, sum(money) AS money FROM facts GROUP BY 1, 2, 3) k
  ON k.day = days.day AND k.hour = lpad(CAST(m // 60 AS VARCHAR), 2, '0')
 AND k.minute = lpad(CAST(m % 60 AS VARCHAR), 2, '0')
"""

MINUTE_GAPFILL_SQL = with_facts(f"SELECT day, hour, minute, succ, money FROM ({_GAPFILL})")

MINUTE_RUNNING_AMOUNT_SQL = with_facts("""
SELECT day, hour, minute, money,
       CAST(sum(money) OVER (PARTITION BY day ORDER BY hour, minute
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_money
FROM (SELECT day, hour, minute, CAST(sum(money) AS DECIMAL(38,2)) AS money FROM facts GROUP BY 1, 2, 3)
""")

HOURLY_CHANGE_SQL = with_facts("""
WITH h AS (SELECT day, hour, CAST(sum(succ) AS BIGINT) AS succ FROM facts GROUP BY 1, 2)
SELECT h.day, h.hour, h.succ,
       CASE WHEN h.hour = '00' THEN NULL ELSE coalesce(p.succ, 0) END AS prev_succ,
       CASE WHEN h.hour = '00' THEN NULL ELSE h.succ - coalesce(p.succ, 0) END AS change
FROM h LEFT JOIN h p ON p.day = h.day AND CAST(p.hour AS INTEGER) = CAST(h.hour AS INTEGER) - 1
""")

MINUTE_ANOMALY_FLAGS_SQL = with_facts(f"""
SELECT day, hour, minute, succ, s / n AS trailing_mean, sqrt(greatest(q / n - (s / n) * (s / n), 0)) AS trailing_std
FROM (
  SELECT *, CAST(count(*) OVER w AS HUGEINT) AS n, CAST(sum(succ) OVER w AS HUGEINT) AS s,
         CAST(sum(succ * succ) OVER w AS HUGEINT) AS q
  FROM ({_GAPFILL})
  WINDOW w AS (PARTITION BY day ORDER BY minute_of_day ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
WHERE minute_of_day >= 60 AND (
  (n * q - s * s > 0 AND (n * succ - s) * (n * succ - s) > 9 * (n * q - s * s))
  OR (n * q - s * s = 0 AND n * succ <> s))
""")

DAILY_VOLUME_TREND_SQL = with_facts("""
WITH d AS (SELECT day, count(*) AS y FROM facts GROUP BY day),
p AS (SELECT date_diff('day', (SELECT min(strptime(day, '%Y%m%d')) FROM d), strptime(day, '%Y%m%d')) AS x,
             CAST(y AS DOUBLE) AS y FROM d),
s AS (SELECT count(*) AS n, coalesce(regr_slope(y, x), 0) AS slope,
             CASE WHEN regr_slope(y, x) IS NULL THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
             max(x) AS xmax FROM p)
SELECT CAST(n AS BIGINT) AS days, slope, intercept, intercept + slope * (xmax + 1) AS next_total FROM s
""")

REJECT_RATE_BY_SOURCE_SQL = f"""
SELECT strftime(kafka_ts, '%Y%m%d') AS arrival_day, topic, kafka_partition,
       CAST(count(*) AS BIGINT) AS records, CAST(count(reject_reason) AS BIGINT) AS rejects,
       count(reject_reason) / count(*) AS reject_rate,
       CAST(count(*) FILTER (WHERE reject_reason = 'bad_json') AS BIGINT) AS bad_json,
       CAST(count(*) FILTER (WHERE reject_reason = 'missing_service') AS BIGINT) AS missing_service,
       CAST(count(*) FILTER (WHERE reject_reason = 'bad_fee') AS BIGINT) AS bad_fee,
       CAST(count(*) FILTER (WHERE reject_reason = 'bad_request_id') AS BIGINT) AS bad_request_id,
       CAST(count(*) FILTER (WHERE reject_reason = 'bad_notify_time') AS BIGINT) AS bad_notify_time,
       CAST(count(*) FILTER (WHERE reject_reason = 'missing_result') AS BIGINT) AS missing_result,
       CAST(count(*) FILTER (WHERE reject_reason = 'missing_province') AS BIGINT) AS missing_province
FROM ({CLASSIFIED_SQL}) GROUP BY 1, 2, 3
"""

PROVINCE_MINUTE_KPIS_SQL = with_facts(f"""
SELECT f.day, f.hour, f.minute, coalesce(d.province_name, f.province_code) AS province,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(f.succ) AS BIGINT) AS succ,
       CAST(sum(f.money) AS DECIMAL(38,2)) AS money
FROM facts f {_NAMED} GROUP BY 1, 2, 3, 4
""")
