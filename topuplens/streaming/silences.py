"""Provinces that stop sending top-up notifications, noticed while they are still silent.

The job remembers runs of activity: stretches of bus time in which a province was never
quiet for longer than allowed. Silences are the gaps between runs, and the time since the
last one. Runs merge in any order and as often as one likes, so neither the cut into
micro-batches nor a record landed twice, late or in a batch that runs again changes them.

Layout under one root:

- ``presence/slot=S``: the runs after a batch, where S is 0 or 1 in turn. A batch reads the
  slot of the one before it and replaces the other;
- ``updates/batch_id=N``: the silences that batch N noticed first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.operators.dimensions import shareable
from topuplens.operators.records import STATUS_FACT, classify
from topuplens.sources.tables import LOG_KEY
from topuplens.streaming.kpi_stream import TRIGGER_INTERVAL, UPDATES, start_stream
from topuplens.streaming.store import BatchStore

QUIET = dt.timedelta(hours=2)
PRESENCE = "presence"
# Instants are microseconds since 1970; the rows without a province are all other records.
RUN_SCHEMA = "province STRING, first BIGINT, last BIGINT"
SILENCE_SCHEMA = "province STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP, silent_ms BIGINT"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def seen_provinces(records: DataFrame, names: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """First and last arrival per province and time slot; a slot is too short to hold a silence."""
    code = F.when(F.col("status") == STATUS_FACT, F.col("provinceCode"))
    at = F.unix_micros("kafka_ts")
    slots = classify(records.select(*LOG_KEY, "kafka_ts", "value")).groupBy(
        code.alias("province_code"), F.floor(at / F.lit(_micros(quiet))).alias("_slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    return slots.join(names, "province_code", "left").select(F.col("province_name").alias("province"), "first", "last")


def merged_runs(runs: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Join runs of a province that lie at most ``quiet`` apart."""
    order = Window.partitionBy("province").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("first") > reach + _micros(quiet)), F.col("first"))
    started = runs.withColumn("_begin", begins).withColumn("_run", F.max("_begin").over(order))
    return started.groupBy("province", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def silences(runs: DataFrame, now: int, quiet: dt.timedelta = QUIET) -> DataFrame:
    """The gaps between the runs of each province, and the one up to ``now`` if it is long enough."""
    back = F.lead("first").over(Window.partitionBy("province").orderBy("first"))
    until = F.coalesce("resumed", F.lit(now))
    gaps = runs.where(F.col("province").isNotNull()).select("province", "last", back.alias("resumed"))
    return gaps.where(until - F.col("last") > _micros(quiet)).select(
        "province", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("resumed").alias("resumed_at"),
        F.floor((until - F.col("last")) / 1000).cast("bigint").alias("silent_ms"))


class SilenceWriter:
    """``foreachBatch`` function: bring the runs up to date, then report silences not known before."""

    def __init__(self, store: BatchStore, dim: DataFrame, quiet: dt.timedelta = QUIET):
        self.store, self.quiet = store, quiet
        self.names = shareable(dim.select("province_code", "province_name"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, self.store.new_attempt()
        before = _runs(spark, self.store, batch_id - 1) if batch_id else spark.createDataFrame([], RUN_SCHEMA)
        seen = before.unionByName(seen_provinces(batch, self.names, self.quiet))
        (merged_runs(seen, self.quiet).withColumn("batch_id", F.lit(batch_id).cast("bigint")).coalesce(1)
         .write.mode("overwrite").parquet(_slot(self.store, batch_id)))
        known = self._silences(before).select("province", "last_seen")
        news = self._silences(_runs(spark, self.store, batch_id)).join(known, ["province", "last_seen"], "left_anti")
        self.store.write(news.coalesce(1), UPDATES, batch_id, attempt)
        self.store.commit(spark, batch_id, attempt)

    def _silences(self, runs: DataFrame) -> DataFrame:
        return silences(runs, _bus_time(runs), self.quiet)


def _slot(store: BatchStore, batch_id: int) -> str:
    return f"{store.path(PRESENCE)}/slot={batch_id % 2}"


def _runs(spark: SparkSession, store: BatchStore, batch_id: int) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(_slot(store, batch_id))


def _bus_time(runs: DataFrame) -> int:
    """The latest arrival of any record."""
    return runs.agg(F.max("last")).first()[0] or 0


def start_silence_watch(spark: SparkSession, records: DataFrame, root: str, dim: DataFrame, quiet: dt.timedelta = QUIET,
                        available_now: bool = False, trigger_interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Start or go on watching a stream of landed records; ``dim`` lists the provinces to watch."""
    store = BatchStore(root)
    return start_stream(records, store, SilenceWriter(store, dim, quiet), available_now, trigger_interval)


def noticed(spark: SparkSession, root: str) -> DataFrame:
    """Silences as they were first reported, each with the number of its batch."""
    return BatchStore(root).committed(spark, UPDATES, schema=SILENCE_SCHEMA).select(
        "province", "last_seen", "resumed_at", "silent_ms", "batch_id")


def all_silences(spark: SparkSession, root: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Every silence up to the last finished batch, one row each, with its end if it has one."""
    store = BatchStore(root)
    if not store.has_table(spark, "_commits"):
        return spark.createDataFrame([], SILENCE_SCHEMA)
    runs = _runs(spark, store, store.commits(spark).agg(F.max("batch_id")).first()[0])
    return silences(runs, _bus_time(runs), quiet)
