"""Backfill: recompute a range of request days from the landed history, replacing only those days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.facts import with_facts
from topuplens.operators.kpis import LEVEL_DAILY
from topuplens.plans.batch_job import run_batch
from topuplens.session import fresh_work_dir
from topuplens.sources.tables import table_path


def run_backfill(spark: SparkSession, log_path: str, output_root: str, day_from: str, day_to: str,
                 dim_path: str | None = None) -> DataFrame:
    """One bounded run over the whole history; rewrites the range's day partitions of all KPI tables.

    Days compare as ``yyyyMMdd`` text, inclusive. Returns the daily rows of the range.
    """
    rows = run_batch(spark, log_path, output_root, dim_path, day_from=day_from, day_to=day_to,
                     write_quarantine=False)
    return rows.filter(F.col("grouping_id") == LEVEL_DAILY).select("day", "total", "succ", "money", "cost_ms")


def recharge_kpi_backfill(spark: SparkSession, root: str, day_from: str = "20260303",
                          day_to: str = "20260305") -> DataFrame:
    return run_backfill(spark, table_path(root, "recharge_log"), fresh_work_dir(spark, "kpi-backfill"),
                        day_from, day_to, table_path(root, "province_dim"))


# Reference formulation for DuckDB over the same tables (used by the tests).
RECHARGE_KPI_BACKFILL_SQL = with_facts("""
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(succ) AS BIGINT) AS succ,
       CAST(sum(money) AS DECIMAL(38,2)) AS money, CAST(sum(cost_ms) AS BIGINT) AS cost_ms
FROM facts WHERE day BETWEEN '20260303' AND '20260305' GROUP BY day
""")
