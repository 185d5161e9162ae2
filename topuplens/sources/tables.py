"""Batch readers for the Parquet tables the jobs consume.

Each reader selects only the columns the jobs use, so the Parquet scan
prunes the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A landed bus record is identified by its topic, partition and offset.
LOG_KEY = ["topic", "kafka_partition", "kafka_offset"]

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("kafka_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic_name", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("group_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(root, name)).select(*columns)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has task slots.

    JSON decoding is the CPU-heavy step; a log held in one large row group
    would otherwise be decoded by a single task. A big landed history has
    many splits and passes through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= slots:
        return df
    # Hash on the record key where present: deterministic on retry without the
    # local sort that a round-robin repartition adds.
    keys = [c for c in LOG_KEY if c in df.columns]
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def read_log(spark: SparkSession, root: str, columns: list[str] | None = None,
             spread: bool = True) -> DataFrame:
    """The landed log: one row per landed bus record (a record may be landed twice)."""
    log = _read(spark, root, "recharge_log", columns or LOG_SCHEMA.fieldNames())
    return spread_scan(log) if spread else log


def read_province_dim(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "province_dim", ["province_code", "province_name"])


def read_map_selection(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "map_selection", ["region_name", "region_value", "selected"])


def read_stream_offsets(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "stream_offsets", OFFSETS_SCHEMA.fieldNames())


def read_counter_writes(spark: SparkSession, root: str, name: str = "counter_writes") -> DataFrame:
    return _read(spark, root, name,
                 ["write_id", "batch_id", "written_at", "key", "field", "delta"])


def read_topup_archive(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "topup_archive", ["request_ts", "province_code", "result_code"])


def read_counter_edits(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "counter_edits",
                 ["edit_id", "edited_at", "op", "key", "field", "value", "ttl_seconds"])


def read_counter_requests(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "counter_requests", ["request_id", "key", "field"])
