"""Landed records: deduplication, JSON decoding, classification into facts, rejects and others.

Everything here is a narrow (map-side) transformation except the one
deduplication shuffle on the record key. Rows are classified and projected
to narrow columns *before* that shuffle, so the JSON text crosses the network
only where an output needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.amounts import fee_amount, fee_is_blank
from topuplens.functions.json_fields import LOG_FIELDS, decode_payload
from topuplens.functions.times import notify_time, request_time
from topuplens.session import fresh_work_dir
from topuplens.sources.tables import LOG_KEY, read_log

# Service name of a top-up notification; matched ignoring letter case, blanks not trimmed.
NOTIFY_SERVICE = "reChargeNotifyReq"
# Result code of a successful top-up; matched exactly.
SUCCESS_CODE = "0000"

# Reject reasons in the order they are tested; the first that applies is reported.
REJECT_REASONS = ("bad_json", "missing_service", "bad_fee", "bad_request_id",
                  "bad_notify_time", "missing_result", "missing_province")

STATUS_FACT, STATUS_REJECT, STATUS_OTHER = "fact", "reject", "other"


def distinct_records(log: DataFrame) -> DataFrame:
    """Keep one row per (topic, kafka_partition, kafka_offset).

    Rows sharing the key are whole copies of one landed record, and every
    derived column is a function of the row, so whole-row ``distinct`` keeps
    one row per key. It plans as a hash aggregate on the narrow projected row
    (``dropDuplicates`` on the key would keep ``first()`` of text columns,
    which forces a sort-based aggregate). Payloads resent at another offset
    are other records and stay.
    """
    return log.distinct()


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pin the columns of ``df`` so that later filters read them instead of recomputing them.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the predicate; for JSON decoding and time parsing that
    would evaluate them again per row (the filter does not share common
    subexpressions with the projection). A filter cannot move below a
    generator, so each row passes through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def with_payload(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``corrupt`` and the six message fields (as text) to each record."""
    decoded = evaluated_once(log.withColumn("_msg", decode_payload(value)))
    return decoded.select(
        *[c for c in log.columns], F.col("_msg.corrupt").alias("corrupt"),
        *[F.col(f"_msg.{name}").alias(name) for name in LOG_FIELDS])


def is_notification(service_name: Column | str = "serviceName",
                    service: str = NOTIFY_SERVICE) -> Column:
    """Service name equal to the notification service ignoring case (no trimming)."""
    name = F.col(service_name) if isinstance(service_name, str) else service_name
    return F.coalesce(F.lower(name) == service.lower(), F.lit(False))


def is_success(result: Column | str = "bussinessRst", code: str = SUCCESS_CODE) -> Column:
    name = F.col(result) if isinstance(result, str) else result
    return F.coalesce(name == code, F.lit(False))


def reject_reason(service: str = NOTIFY_SERVICE, success_code: str = SUCCESS_CODE) -> Column:
    """First reason, in ``REJECT_REASONS`` order, that the record cannot be counted.

    Expects the parsed columns ``fee``, ``request_ts`` and ``notify_ts`` (see
    :func:`with_parsed`). Bad JSON and a missing service are checked for every
    record; the other checks apply only to notifications. Other services get
    no reason.
    """
    fee_blank = fee_is_blank("chargefee")
    bad_fee = ((~fee_blank) & F.col("fee").isNull()) | \
        (is_success("bussinessRst", success_code) & fee_blank)
    return (F.when(F.col("corrupt"), "bad_json")
            .when(F.col("serviceName").isNull(), "missing_service")
            .when(~is_notification("serviceName", service), F.lit(None))
            .when(bad_fee, "bad_fee")
            .when(F.col("request_ts").isNull(), "bad_request_id")
            .when(F.col("notify_ts").isNull(), "bad_notify_time")
            .when(F.col("bussinessRst").isNull(), "missing_result")
            .when(F.col("provinceCode").isNull(), "missing_province"))


def with_parsed(decoded: DataFrame) -> DataFrame:
    """Parse the amount and both times once per record, for every later use."""
    return decoded.select(
        "*", fee_amount("chargefee").alias("fee"),
        request_time("requestId").alias("request_ts"),
        notify_time("receiveNotifyTime").alias("notify_ts"))


def classify(log: DataFrame, service: str = NOTIFY_SERVICE,
             success_code: str = SUCCESS_CODE) -> DataFrame:
    """Decode every record and tag it ``fact``, ``reject`` (with reason) or ``other``."""
    parsed = with_parsed(with_payload(log))
    reason = reject_reason(service, success_code)
    tagged = (parsed
              .withColumn("reject_reason", reason)
              .withColumn("status",
                          F.when(F.col("reject_reason").isNotNull(), STATUS_REJECT)
                          .when(is_notification("serviceName", service), STATUS_FACT)
                          .otherwise(STATUS_OTHER)))
    return evaluated_once(tagged)


def decode_log(log: DataFrame) -> DataFrame:
    """json_decode: one row per distinct record with ``corrupt`` and the six text fields."""
    return distinct_records(
        with_payload(log.select(*LOG_KEY, "value")).drop("value"))


def keep_notifications(log: DataFrame, service: str = NOTIFY_SERVICE) -> DataFrame:
    """service_filter: distinct records whose service is the notification service."""
    decoded = with_payload(log.select(*LOG_KEY, "value"))
    kept = decoded.filter(is_notification("serviceName", service))
    return distinct_records(kept.select(*LOG_KEY, F.col("serviceName").alias("service_name")))


def rejected_records(log: DataFrame, service: str = NOTIFY_SERVICE,
                     success_code: str = SUCCESS_CODE) -> DataFrame:
    """reject_rows: distinct records set aside, with their text and first reason."""
    tagged = classify(log.select(*LOG_KEY, "value"), service, success_code)
    return distinct_records(
        tagged.filter(F.col("status") == STATUS_REJECT)
        .select(*LOG_KEY, "value", "reject_reason"))


def quarantine(log: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the rejected records as a new table; the table and its rows, counted while they are written."""
    rejects, counted = rejected_records(log), Observation()
    rejects.observe(counted, F.count("*").alias("rows")).write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.schema(rejects.schema).parquet(path), counted.get["rows"]


def write_deduplicated_log(log: DataFrame, path: str) -> DataFrame:
    """Write the landed log with each record once, partitioned by topic; returns the written table.

    Later jobs read it with ``deduplicate=False`` and skip their own dedup shuffle.
    """
    distinct_records(log).write.mode("errorifexists").partitionBy("topic").parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path).select(*log.columns)


def landing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Landed log with records landed twice kept once (all columns unchanged)."""
    return write_deduplicated_log(read_log(spark, root), fresh_work_dir(spark, "landed-once"))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_log(read_log(spark, root, [*LOG_KEY, "value"]))


def service_filter(spark: SparkSession, root: str) -> DataFrame:
    return keep_notifications(read_log(spark, root, [*LOG_KEY, "value"]))


def reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of the whole log."""
    return quarantine(read_log(spark, root, [*LOG_KEY, "value"]), fresh_work_dir(spark, "quarantine"))[0]
