"""Incidents: stretches of minutes in which many top-ups failed.

Orders are first counted per minute and province; everything after that works on
these counts. Neighbouring alerts are found within each day, and a table with one
row per day carries the last alert and incident start over midnight, so no task
sees the alerts of all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.operators.dimensions import name_provinces, province_dim_table
from topuplens.sources.tables import read_topup_archive

SUCCESS_CODE = "0000"
GAP_MINUTES = 5
MIN_ORDERS = 20
MIN_SUCCESS_RATE = 0.8


def minute_failures(orders: DataFrame) -> DataFrame:
    """Orders and failed orders per minute and province code."""
    failed = ~F.col("result_code").eqNullSafe(SUCCESS_CODE)
    return orders.groupBy(F.date_trunc("minute", "request_ts").alias("minute"), "province_code").agg(
        F.count("*").alias("total"), F.count_if(failed).alias("failures"))


def alert_spans(minutes: DataFrame, gap: int = GAP_MINUTES, min_orders: int = MIN_ORDERS,
                min_rate: float = MIN_SUCCESS_RATE) -> DataFrame:
    """Join alerting minutes that start at most ``gap`` minutes apart into spans."""
    totals = minutes.groupBy("minute").agg(F.sum("total").alias("total"), F.sum("failures").alias("failures"))
    low = (F.col("total") - F.col("failures")) / F.col("total") < min_rate
    alerts = totals.where((F.col("total") >= min_orders) & low).select("minute", F.to_date("minute").alias("day"))

    days = Window.orderBy("day")  # over one row per day
    in_day = Window.partitionBy("day").orderBy("minute")
    last_alerts = alerts.groupBy("day").agg(F.max("minute").alias("last")) \
        .select("day", F.lag("last").over(days).alias("last_before"))
    before = F.coalesce(F.lag("minute").over(in_day), "last_before")
    begins = before.isNull() | (F.col("minute") > before + F.make_interval(mins=F.lit(gap)))
    marked = alerts.join(last_alerts, "day").select("day", "minute", F.when(begins, F.col("minute")).alias("begin"))

    last_begins = marked.groupBy("day").agg(F.max("begin").alias("begin")) \
        .select("day", F.max("begin").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("begin_before"))
    start = F.coalesce(F.max("begin").over(in_day), "begin_before")
    return marked.join(last_begins, "day").select("minute", start.alias("start_ts")).groupBy("start_ts").agg(
        (F.max("minute") + F.make_interval(mins=F.lit(1))).alias("end_ts"), F.count("*").alias("alert_minutes"))


def incidents(orders: DataFrame, dim: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Each incident with its duration, all orders and failures in it, and the province hit most."""
    minutes = minute_failures(orders)
    covered = alert_spans(minutes, gap).withColumn("minute", F.explode(F.sequence(
        F.col("start_ts"), F.col("end_ts") - F.make_interval(mins=F.lit(1)), F.make_interval(mins=F.lit(1)))))
    span = ["start_ts", "end_ts", "alert_minutes"]
    sums = [F.sum("total").alias("total"), F.sum("failures").alias("failures")]
    per_code = minutes.join(covered, "minute").groupBy(*span, "province_code").agg(*sums)
    per_name = name_provinces(per_code, dim).groupBy(*span, "province").agg(*sums)
    return per_name.groupBy(*span).agg(
        *sums, F.min_by("province", F.struct(-F.col("failures"), "province")).alias("top_province"),
        F.max("failures").alias("top_failures"))


def failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents(read_topup_archive(spark, root), province_dim_table(spark, root))


FAILURE_INCIDENTS_SQL = """
WITH o AS (SELECT request_ts, province_code, CASE WHEN result_code = '0000' THEN 0 ELSE 1 END AS failed FROM topup_archive),
m AS (SELECT date_trunc('minute', request_ts) AS minute FROM o GROUP BY 1 HAVING count(*) >= 20 AND 1 - avg(failed) < 0.79999999),
a AS (SELECT minute, CASE WHEN lag(minute) OVER (ORDER BY minute) >= minute - INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins FROM m),
g AS (SELECT minute, sum(begins) OVER (ORDER BY minute) AS n FROM a),
i AS (SELECT min(minute) AS start_ts, max(minute) + INTERVAL 1 MINUTE AS end_ts, count(*) AS alert_minutes FROM g GROUP BY n),
p AS (SELECT start_ts, end_ts, alert_minutes, coalesce(province_name, o.province_code) AS province,
             count(*) AS total, sum(failed) AS failures
      FROM i JOIN o ON request_ts >= start_ts AND request_ts < end_ts
             LEFT JOIN province_dim d ON d.province_code = o.province_code GROUP BY ALL)
SELECT start_ts, end_ts, alert_minutes, CAST(sum(total) AS BIGINT) AS total, CAST(sum(failures) AS BIGINT) AS failures,
       first(province ORDER BY failures DESC, province) AS top_province, CAST(max(failures) AS BIGINT) AS top_failures
FROM p GROUP BY start_ts, end_ts, alert_minutes
"""
