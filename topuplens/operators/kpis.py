"""The four KPI families over recharge facts, and their province naming.

All measures are sums, so every family is a plain ``groupBy().agg(sum)``:
Spark aggregates partially inside each task before the shuffle, which also
defuses the fully skewed day key (a live stream has about one distinct day)
and hot province codes; no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.dimensions import name_provinces, province_dim_table
from topuplens.operators.facts import facts_query, with_facts

MONEY_TOTAL_TYPE = "decimal(38,2)"

# grouping_id over (day, hour, minute, province_code), bit set for an ungrouped column.
LEVEL_DAILY, LEVEL_HOURLY, LEVEL_PROVINCE, LEVEL_MINUTE = 7, 3, 6, 1
LEVEL_KEYS = {
    LEVEL_DAILY: ["day"],
    LEVEL_HOURLY: ["day", "hour"],
    LEVEL_PROVINCE: ["day", "province_code"],
    LEVEL_MINUTE: ["day", "hour", "minute"],
}
KPI_ALL_COLUMNS = ["grouping_id", "day", "hour", "minute", "province_code",
                   "total", "succ", "money", "cost_ms"]


def _sums(measures: list[str]) -> list:
    out = []
    for m in measures:
        expr = F.sum(m)
        out.append((expr.cast(MONEY_TOTAL_TYPE) if m == "money" else expr.cast("bigint")).alias(m))
    return out


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Orders, successes, amount and summed latency per request day."""
    return facts.groupBy("day").agg(*_sums(["total", "succ", "money", "cost_ms"]))


def hourly_kpis(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "hour").agg(*_sums(["total", "succ"]))


def province_kpis(facts: DataFrame) -> DataFrame:
    """Successes per day and raw province code; codes with only failures give 0."""
    return facts.groupBy("day", "province_code").agg(*_sums(["succ"]))


def minute_kpis(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "hour", "minute").agg(*_sums(["succ", "money"]))


def all_kpis(facts: DataFrame) -> DataFrame:
    """All four families in one aggregation (one Expand and one shuffle)."""
    sets = [LEVEL_KEYS[level] for level in (LEVEL_DAILY, LEVEL_HOURLY, LEVEL_PROVINCE, LEVEL_MINUTE)]
    agg = facts.groupingSets(sets, "day", "hour", "minute", "province_code").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        *_sums(["total", "succ", "money", "cost_ms"]))
    return agg.select(*KPI_ALL_COLUMNS)


def merge_kpi_sums(parts: DataFrame, *more: Column) -> DataFrame:
    """Add up partial kpi_all rows (for example per-batch sums) into totals, with further aggregates if given."""
    keys = ["grouping_id", "day", "hour", "minute", "province_code"]
    return parts.groupBy(*keys).agg(*_sums(["total", "succ", "money", "cost_ms"]), *more)


def named_province_successes(province_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """province_lookup: successes per day and province name (or unknown code), merged by name."""
    named = name_provinces(province_rows, dim)
    return named.groupBy("day", "province").agg(F.sum("succ").cast("bigint").alias("succ"))


def kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis(facts_query(spark, root))


def kpi_hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly_kpis(facts_query(spark, root))


def kpi_province(spark: SparkSession, root: str) -> DataFrame:
    return province_kpis(facts_query(spark, root))


def kpi_minute(spark: SparkSession, root: str) -> DataFrame:
    return minute_kpis(facts_query(spark, root))


def kpi_all(spark: SparkSession, root: str) -> DataFrame:
    return all_kpis(facts_query(spark, root))


def province_lookup(spark: SparkSession, root: str) -> DataFrame:
    return named_province_successes(kpi_province(spark, root), province_dim_table(spark, root))


KPI_DAILY_SQL = with_facts("""
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(succ) AS BIGINT) AS succ,
       CAST(sum(money) AS DECIMAL(38,2)) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM facts GROUP BY day
""")

KPI_HOURLY_SQL = with_facts("""
SELECT day, hour, CAST(count(*) AS BIGINT) AS total, CAST(sum(succ) AS BIGINT) AS succ
FROM facts GROUP BY day, hour
""")

KPI_PROVINCE_SQL = with_facts("""
SELECT day, province_code, CAST(sum(succ) AS BIGINT) AS succ FROM facts GROUP BY day, province_code
""")

KPI_MINUTE_SQL = with_facts("""
SELECT day, hour, minute, CAST(sum(succ) AS BIGINT) AS succ,
       CAST(sum(money) AS DECIMAL(38,2)) AS money
FROM facts GROUP BY day, hour, minute
""")

KPI_ALL_SQL = with_facts("""
SELECT CAST(grouping(day, hour, minute, province_code) AS INTEGER) AS grouping_id,
       day, hour, minute, province_code,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(succ) AS BIGINT) AS succ,
       CAST(sum(money) AS DECIMAL(38,2)) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM facts
GROUP BY GROUPING SETS ((day), (day, hour), (day, province_code), (day, hour, minute))
""")

PROVINCE_LOOKUP_SQL = with_facts("""
SELECT f.day, coalesce(d.province_name, f.province_code) AS province,
       CAST(sum(f.succ) AS BIGINT) AS succ
FROM facts f LEFT JOIN province_dim d ON d.province_code = f.province_code
GROUP BY 1, 2
""")
