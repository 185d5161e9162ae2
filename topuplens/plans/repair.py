"""Repair of served counters that differ from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.counters import COUNTER_EXPIRY_SQL, COUNTER_LAYOUT_SQL, live_counters, write_new_table
from topuplens.plans.export import counter_export
from topuplens.session import fresh_work_dir, materialize
from topuplens.sources.tables import read_counter_writes

SET, DELETE_FIELD = "set", "delete_field"


def corrections(served: DataFrame, correct: DataFrame) -> DataFrame:
    """What to set or delete so that every served key holds exactly its correct fields.

    Keys that are not served (expired, or never written) stay away.
    """
    keys = served.select("key").distinct()
    wanted = correct.join(keys, "key", "left_semi").select("key", "field", "value")
    both = served.select("key", "field", F.col("value").alias("served_value")).join(wanted, ["key", "field"], "full")
    op = F.when(F.col("value").isNull(), DELETE_FIELD).otherwise(SET)
    return both.where(~F.col("served_value").eqNullSafe(F.col("value"))).select(
        "key", "field", op.alias("op"), "served_value", "value")


def corrected(served: DataFrame, changes: DataFrame) -> DataFrame:
    """The served counters (key, field, value, expires_at) after the changes; keys keep their expiry."""
    expiry = served.groupBy("key").agg(F.max("expires_at").alias("expires_at"))
    kept = served.select("key", "field", "value", "expires_at").join(changes, ["key", "field"], "left_anti")
    new = changes.where(F.col("op") == SET).select("key", "field", "value").join(expiry, "key")
    return kept.unionByName(new)


def repair(served: DataFrame, correct: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the corrections, then the repaired counters, as new tables under ``folder``."""
    changes = write_new_table(corrections(served, correct), f"{folder}/corrections")
    return changes, write_new_table(corrected(served, changes), f"{folder}/counters")


def counter_repair(spark: SparkSession, root: str) -> DataFrame:
    """The corrections that put the live counters right by the whole log."""
    served = materialize(live_counters(read_counter_writes(spark, root, "live_counter_writes")), "served")
    return repair(served, counter_export(spark, root), fresh_work_dir(spark, "counter-repair"))[0]


COUNTER_REPAIR_SQL = f"""
WITH served AS ({COUNTER_EXPIRY_SQL.replace("counter_writes", "live_counter_writes")}),
correct AS (SELECT * FROM ({COUNTER_LAYOUT_SQL}) WHERE key IN (SELECT key FROM served))
SELECT coalesce(s.key, c.key) AS key, coalesce(s.field, c.field) AS field,
       CASE WHEN c.key IS NULL THEN 'delete_field' ELSE 'set' END AS op, s.value AS served_value, c.value AS value
FROM served s FULL JOIN correct c ON s.key = c.key AND s.field = c.field
WHERE s.value IS DISTINCT FROM c.value
"""
