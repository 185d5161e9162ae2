"""Recharge facts: one row per valid top-up notification, with buckets and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.amounts import AMOUNT_TYPE, fee_amount
from topuplens.functions.times import (
    day_bucket, hour_bucket, latency_ms, minute_bucket, notify_time, request_time,
)
from topuplens.operators.records import (
    NOTIFY_SERVICE, STATUS_FACT, SUCCESS_CODE, classify, distinct_records, is_success,
    with_payload,
)
from topuplens.sources.tables import LOG_KEY, read_log

FACT_COLUMNS = [*LOG_KEY, "day", "hour", "minute", "province_code", "request_ts",
                "total", "succ", "money", "cost_ms"]


def fact_columns(success_code: str = SUCCESS_CODE, extra: list[str] | None = None,
                 with_key: bool = True) -> list:
    """Projection from a classified record (see ``classify``) to its fact row."""
    succ = is_success("bussinessRst", success_code)
    return [
        *[F.col(c) for c in (LOG_KEY if with_key else [])],
        day_bucket("requestId").alias("day"),
        hour_bucket("requestId").alias("hour"),
        minute_bucket("requestId").alias("minute"),
        F.col("provinceCode").alias("province_code"),
        F.col("request_ts"),
        F.lit(1).cast("bigint").alias("total"),
        succ.cast("bigint").alias("succ"),
        F.when(succ, F.col("fee"))
         .otherwise(F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("money"),
        F.when(succ, latency_ms("request_ts", "notify_ts"))
         .otherwise(F.lit(0)).cast("bigint").alias("cost_ms"),
        *[F.col(c) for c in (extra or [])],
    ]


def facts_from_log(log: DataFrame, service: str = NOTIFY_SERVICE,
                   success_code: str = SUCCESS_CODE, extra: list[str] | None = None,
                   deduplicate: bool = True) -> DataFrame:
    """recharge_facts over a landed log (columns ``LOG_KEY`` + ``value`` at least).

    ``extra`` keeps further decoded columns (for example ``requestId`` or
    ``kafka_ts``). Pass ``deduplicate=False`` for a log already written by
    the landing deduplication job; that skips the only wide shuffle.
    """
    keep = [*LOG_KEY, "value"] + [c for c in ("kafka_ts",) if c in log.columns]
    tagged = classify(log.select(*keep), service, success_code)
    facts = tagged.filter(F.col("status") == STATUS_FACT).select(
        *fact_columns(success_code, extra))
    return distinct_records(facts) if deduplicate else facts


def facts_query(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    cols = [*LOG_KEY, "value"] + (["kafka_ts"] if extra and "kafka_ts" in extra else [])
    return facts_from_log(read_log(spark, root, cols), extra=extra)


def recharge_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts_query(spark, root).select(*FACT_COLUMNS)


def success_measures(spark: SparkSession, root: str) -> DataFrame:
    return facts_query(spark, root).select(*LOG_KEY, "succ", "money", "cost_ms")


def time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return facts_query(spark, root).select(*LOG_KEY, "day", "hour", "minute")


def fee_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record with a non-null fee, any service: its text and exact amount."""
    decoded = with_payload(read_log(spark, root, [*LOG_KEY, "value"]))
    rows = decoded.filter(F.col("chargefee").isNotNull()).select(
        *LOG_KEY, F.col("chargefee").alias("fee_text"), fee_amount("chargefee").alias("fee"))
    return distinct_records(rows)


def _times(spark: SparkSession, root: str) -> DataFrame:
    decoded = with_payload(read_log(spark, root, [*LOG_KEY, "value"]))
    return decoded.select(
        *LOG_KEY, "requestId", "receiveNotifyTime",
        request_time("requestId").alias("request_ts"),
        notify_time("receiveNotifyTime").alias("notify_ts"))


def event_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record carrying a request or notify time, with both parsed (or null)."""
    rows = _times(spark, root).filter(
        F.col("requestId").isNotNull() | F.col("receiveNotifyTime").isNotNull())
    return distinct_records(rows.select(*LOG_KEY, "request_ts", "notify_ts"))


def latency(spark: SparkSession, root: str) -> DataFrame:
    """Signed latency of every distinct record whose two times are valid, any outcome."""
    rows = _times(spark, root).filter(
        F.col("request_ts").isNotNull() & F.col("notify_ts").isNotNull())
    return distinct_records(rows.select(
        *LOG_KEY, latency_ms("request_ts", "notify_ts").alias("latency_ms")))


# Reference formulation of the fact table for DuckDB over the same Parquet tables
# (views named as the tables); the queries' own tests compare against it.
DECODED_LOG_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
       topic, kafka_partition, kafka_offset, kafka_ts, value,
       (value IS NULL OR NOT coalesce(json_valid(value), false)
        OR (CASE WHEN json_valid(value) THEN json_type(value) END) <> 'OBJECT') AS corrupt
FROM recharge_log
"""

FIELDS_SQL = f"""
SELECT *,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.serviceName') END AS serviceName,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.bussinessRst') END AS bussinessRst,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.chargefee') END AS chargefee,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.requestId') END AS requestId,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.receiveNotifyTime') END AS receiveNotifyTime,
  CASE WHEN NOT corrupt THEN json_extract_string(value, '$.provinceCode') END AS provinceCode
FROM ({DECODED_LOG_SQL})
"""

PARSED_SQL = f"""
SELECT *,
  CASE WHEN regexp_full_match(trim(chargefee), '[+-]?[0-9]+([.][0-9]*)?')
       THEN round(CAST(regexp_extract(trim(chargefee), '^([+-]?[0-9]+([.][0-9]{{0,3}})?)', 1)
                       AS DECIMAL(38,3)), 2)::DECIMAL(18,2) END AS fee,
  CASE WHEN regexp_matches(requestId, '^[0-9]{{17}}')
       THEN try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g') END AS request_ts,
  CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{{17}}')
       THEN try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS notify_ts,
  lower(serviceName) = 'rechargenotifyreq' AS is_notify
FROM ({FIELDS_SQL})
"""

CLASSIFIED_SQL = f"""
SELECT *,
  CASE WHEN corrupt THEN 'bad_json'
       WHEN serviceName IS NULL THEN 'missing_service'
       WHEN NOT is_notify THEN NULL
       WHEN (chargefee IS NOT NULL AND trim(chargefee) <> '' AND fee IS NULL)
         OR (bussinessRst = '0000' AND (chargefee IS NULL OR trim(chargefee) = '')) THEN 'bad_fee'
       WHEN request_ts IS NULL THEN 'bad_request_id'
       WHEN notify_ts IS NULL THEN 'bad_notify_time'
       WHEN bussinessRst IS NULL THEN 'missing_result'
       WHEN provinceCode IS NULL THEN 'missing_province'
  END AS reject_reason
FROM ({PARSED_SQL})
"""

RECHARGE_FACTS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset,
  substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour,
  substr(requestId, 11, 2) AS minute, provinceCode AS province_code, request_ts,
  CAST(1 AS BIGINT) AS total,
  CAST(CASE WHEN bussinessRst = '0000' THEN 1 ELSE 0 END AS BIGINT) AS succ,
  CAST(CASE WHEN bussinessRst = '0000' THEN fee ELSE 0 END AS DECIMAL(18,2)) AS money,
  CAST(CASE WHEN bussinessRst = '0000'
            THEN epoch_ms(notify_ts) - epoch_ms(request_ts) ELSE 0 END AS BIGINT) AS cost_ms,
  requestId, receiveNotifyTime, notify_ts, bussinessRst, kafka_ts
FROM ({CLASSIFIED_SQL})
WHERE is_notify AND reject_reason IS NULL
"""

REJECT_ROWS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, value, reject_reason
FROM ({CLASSIFIED_SQL}) WHERE reject_reason IS NOT NULL
"""


def with_facts(sql: str) -> str:
    """Prefix reference SQL with the fact table as a ``facts`` common table expression."""
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH facts AS ({RECHARGE_FACTS_SQL}),\n{body[5:]}"
    return f"WITH facts AS ({RECHARGE_FACTS_SQL})\n{sql}"


# The fact table with exactly its published columns.
FACT_TABLE_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, day, hour, minute, province_code, request_ts,
       total, succ, money, cost_ms
FROM ({RECHARGE_FACTS_SQL})
"""

JSON_DECODE_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, corrupt, serviceName, bussinessRst, chargefee, requestId,
       receiveNotifyTime, provinceCode
FROM ({FIELDS_SQL})
"""

SERVICE_FILTER_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, serviceName AS service_name FROM ({PARSED_SQL}) WHERE is_notify
"""

FEE_CAST_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, chargefee AS fee_text, fee FROM ({PARSED_SQL})
WHERE chargefee IS NOT NULL
"""

EVENT_TIMES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, request_ts, notify_ts FROM ({PARSED_SQL})
WHERE requestId IS NOT NULL OR receiveNotifyTime IS NOT NULL
"""

LATENCY_MS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, CAST(epoch_ms(notify_ts) - epoch_ms(request_ts) AS BIGINT) AS latency_ms
FROM ({PARSED_SQL}) WHERE request_ts IS NOT NULL AND notify_ts IS NOT NULL
"""

TIME_BUCKETS_SQL = with_facts("SELECT topic, kafka_partition, kafka_offset, day, hour, minute FROM facts")

SUCCESS_MEASURES_SQL = with_facts("SELECT topic, kafka_partition, kafka_offset, succ, money, cost_ms FROM facts")

LANDING_DEDUP_SQL = "SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value FROM recharge_log"
