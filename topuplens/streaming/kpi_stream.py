"""The KPI stream: micro-batches of landed records -> per-batch KPI sums -> running totals.

Every measure is a sum, so running totals are the sum of per-batch sums. The
stream itself holds no KPI state: each batch's sums are written to its own
``batch_id`` partition (see :class:`BatchStore`), and Spark commits the batch to
the checkpoint only after ``foreachBatch`` returns, i.e. after every output of
the batch is written. A batch that runs again replaces its own partition, so
totals never count it twice, and late records simply add to their own request
day, hour and minute in whatever batch they arrive.

A record landed twice has the same (topic, partition, offset). The bus itself
delivers each offset once per checkpoint; over landed files, the offsets read are
stored as ranges beside the outputs and later copies are left out. There is no
watermark, so partitions with a backlog may lag behind others by any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.functions.times import arrival_day
from topuplens.operators.facts import FACT_COLUMNS, fact_columns
from topuplens.operators.kpis import (
    KPI_ALL_COLUMNS, LEVEL_PROVINCE, MONEY_TOTAL_TYPE, all_kpis, merge_kpi_sums,
)
from topuplens.operators.records import (
    NOTIFY_SERVICE, STATUS_FACT, STATUS_OTHER, STATUS_REJECT, SUCCESS_CODE, classify,
)
from topuplens.sources.tables import LOG_KEY
from topuplens.streaming.store import COMMITS, BatchStore, at_once

# Micro-batch interval of the live job.
TRIGGER_INTERVAL = "2 seconds"
SHUFFLES = "spark.sql.shuffle.partitions"
OPEN_COST = "spark.sql.files.openCostInBytes"
MERGE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

SUMS, REJECTS, UPDATES = "sums", "rejects", "updates"
REJECT_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value STRING, "
                 "reject_reason STRING, arrival_day STRING")
REJECT_COLUMNS = [*LOG_KEY, "kafka_ts", "value", "reject_reason", "arrival_day"]


def narrow_records(records: DataFrame, service: str = NOTIFY_SERVICE,
                   success_code: str = SUCCESS_CODE) -> DataFrame:
    """Classify all records into one narrow row shape, which keeps only the text of rejects.

    ``text_hash`` stands for the text, so that only copies of a record are equal rows.
    """
    tagged = classify(records.select(*LOG_KEY, "kafka_ts", "value"), service, success_code)
    fact_cols = fact_columns(success_code, with_key=False)
    return tagged.select(
        *LOG_KEY, "kafka_ts", "status", "reject_reason",
        F.when(F.col("status") == STATUS_REJECT, F.col("value")).alias("value"), *fact_cols,
        F.xxhash64("value").alias("text_hash"))


def tag_records(records: DataFrame, service: str = NOTIFY_SERVICE,
                success_code: str = SUCCESS_CODE) -> DataFrame:
    """Classify records and keep facts and rejects in one narrow row shape."""
    return narrow_records(records, service, success_code).filter(F.col("status") != STATUS_OTHER).drop("text_hash")


def facts_of(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("status") == STATUS_FACT).select(*FACT_COLUMNS)


def rejects_of(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("status") == STATUS_REJECT).select(
        *LOG_KEY, "kafka_ts", "value", "reject_reason", arrival_day("kafka_ts").alias("arrival_day"))


class KpiBatchWriter:
    """``foreachBatch`` function: parse the batch once, write sums and rejects, then commit.

    ``copies`` tells whether the source can hold a record twice. ``report`` may turn the
    totals that a batch changed (see :func:`changed_totals`) into rows kept as its updates.
    """

    def __init__(self, store: BatchStore, service: str = NOTIFY_SERVICE,
                 success_code: str = SUCCESS_CODE, copies: bool = True,
                 report: Callable[[DataFrame], DataFrame] | None = None):
        self.store = store
        self.service = service
        self.success_code = success_code
        self.copies = copies
        self.report = report

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = self.store.new_attempt()
        # Read and decoded once, whatever follows; the texts, most of a record, are not shuffled.
        source = narrow_records(batch, self.service, self.success_code).persist()
        try:
            tagged, remember = self.store.new_landings(source, batch_id) if self.copies else (source, None)
            outputs = [lambda: self.store.write(all_kpis(facts_of(tagged)), SUMS, batch_id, attempt),
                       lambda: self.store.write(rejects_of(tagged), REJECTS, batch_id, attempt)]
            at_once(batch.sparkSession, outputs + [remember] * self.copies)
            if self.report:
                changed = changed_totals(batch.sparkSession, self.store, batch_id, attempt)
                self.store.write(self.report(changed), UPDATES, batch_id, attempt)
            self.store.commit(batch.sparkSession, batch_id, attempt)
        finally:
            source.unpersist()


def changed_totals(spark: SparkSession, store: BatchStore, batch_id: int, attempt: str) -> DataFrame:
    """Days, hours and minutes that a batch adds to, with totals before and after it."""
    keys = ["grouping_id", "day", "_hour", "_minute"]
    measures = ["total", "succ", "money", "cost_ms"]

    def keyed(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("grouping_id") != LEVEL_PROVINCE)
                .select("grouping_id", F.col("day").cast("string").alias("day"), F.coalesce("hour", F.lit("")).alias("_hour"),
                        F.coalesce("minute", F.lit("")).alias("_minute"), *measures))

    own = store.written(spark, SUMS, KPI_ALL_SCHEMA).filter((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
    before = keyed(running_totals(spark, store.root, upto_batch=batch_id - 1))
    before = before.select(*keys, *[F.col(m).alias(f"old_{m}") for m in measures])
    old = {m: F.coalesce(f"old_{m}", F.lit(0)) for m in measures}
    return keyed(own).join(before, keys, "left").select(
        "grouping_id", "day", F.nullif("_hour", F.lit("")).alias("hour"), F.nullif("_minute", F.lit("")).alias("minute"),
        *[old[m].alias(f"old_{m}") for m in measures],
        *[(F.col(m) + old[m]).cast(MONEY_TOTAL_TYPE if m == "money" else "bigint").alias(m) for m in measures])


def start_stream(records: DataFrame, store: BatchStore,
                 writer: Callable[[DataFrame, int], None], available_now: bool = False,
                 trigger_interval: str = TRIGGER_INTERVAL, output_mode: str = "append",
                 query_name: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query whose checkpoint lives inside its output root.

    The query gets its own copy of the session when it starts, with settings for small batches.
    """
    writer_stream = records.writeStream.outputMode(output_mode).foreachBatch(writer) \
        .option("checkpointLocation", store.checkpoint)
    if query_name:
        writer_stream = writer_stream.queryName(query_name)
    writer_stream = writer_stream.trigger(availableNow=True) if available_now \
        else writer_stream.trigger(processingTime=trigger_interval)
    with batch_settings(records.sparkSession):
        return writer_stream.start()


@contextmanager
def batch_settings(spark: SparkSession) -> Iterator[None]:
    """Settings that a query started meanwhile keeps, while the session itself gets its own back.

    A micro-batch is small, so it is shuffled to one task per core at most, and to fewer where
    little is left, also when it is cached. State is split in as many parts. Landed messages
    pack well and take long to decode, so even small files are read by several tasks.
    """
    shuffles = int(spark.conf.get(SHUFFLES))
    wanted = {SHUFFLES: str(min(shuffles, spark.sparkContext.defaultParallelism)), MERGE_CACHED: "true", OPEN_COST: "1MB"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def start_kpi_stream(records: DataFrame, output_root: str, available_now: bool = False,
                     trigger_interval: str = TRIGGER_INTERVAL,
                     writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run the four KPI families on every micro-batch of landed records.

    ``available_now`` processes what is available and stops (backfills and
    tests); otherwise the query triggers every ``trigger_interval``.
    """
    store = BatchStore(output_root)
    return start_stream(records, store,
                        writer or KpiBatchWriter(store), available_now, trigger_interval)


KPI_ALL_SCHEMA = ("grouping_id INT, hour STRING, minute STRING, province_code STRING, "
                  "total BIGINT, succ BIGINT, money DECIMAL(38,2), cost_ms BIGINT, day STRING")


def _empty_kpis(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], KPI_ALL_SCHEMA).select(*KPI_ALL_COLUMNS)


def running_totals(spark: SparkSession, output_root: str, upto_batch: int | None = None) -> DataFrame:
    """Totals so far: the latest snapshot plus every committed batch after it."""
    store = BatchStore(output_root)
    if not store.has_table(spark, SUMS) or not store.has_table(spark, COMMITS):
        return _empty_kpis(spark)
    version = store.latest_snapshot_version(spark)
    parts = store.committed(spark, SUMS, after_batch=version, schema=KPI_ALL_SCHEMA)
    if upto_batch is not None:
        parts = parts.filter(F.col("batch_id") <= upto_batch)
    parts = parts.select(*KPI_ALL_COLUMNS)
    if version is not None:
        parts = parts.unionByName(
            store.snapshot(spark, version, KPI_ALL_SCHEMA).select(*KPI_ALL_COLUMNS))
    return merge_kpi_sums(parts)


def roll_up(spark: SparkSession, output_root: str) -> int | None:
    """Fold committed batch sums into a new day-partitioned snapshot; returns its version.

    The snapshot records the last batch id it includes, and readers add only
    later batches to it, so batch folders need not be rewritten or removed.
    """
    store = BatchStore(output_root)
    if not store.has_table(spark, SUMS):
        return None
    last = store.commits(spark).agg(F.max("batch_id")).first()[0]
    current = store.latest_snapshot_version(spark)
    if last is None or (current is not None and last <= current):
        return current
    totals = running_totals(spark, output_root, upto_batch=int(last))
    store.write_snapshot(spark, totals, int(last))
    return int(last)


def committed_rejects(spark: SparkSession, output_root: str) -> DataFrame:
    store = BatchStore(output_root)
    return store.committed(spark, REJECTS, schema=REJECT_SCHEMA).select(*REJECT_COLUMNS, "batch_id")


def batch_input_sizes(query: StreamingQuery) -> list[int]:
    """Input rows of each recent micro-batch (from the query's progress reports)."""
    return [int(p["numInputRows"]) for p in query.recentProgress]
