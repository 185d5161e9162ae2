"""The hash-counter view: layout of the KPIs as (key, field, value) rows, and bulk queries over it.

A serving store keeps one hash per KPI family and request day:

- ``A-<day>``: ``total``, ``succ``, ``money`` (two decimals) and ``cost``;
- ``B-<day>``: ``T<HH>`` orders and ``S<HH>`` successes per hour;
- ``C-<day>``: successes per province name (or unknown code);
- ``D-<day>``: ``province<HHmm>`` successes and ``salary<HHmm>`` integer amount per minute.

Every key expires 48 hours after its last write. The journal of increments
(``counter_writes``) and a table of corrections (``counter_edits``) let the
store's contents be rebuilt and queried in bulk, as joins and aggregations.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.operators.dimensions import name_provinces, province_dim_table
from topuplens.session import fresh_work_dir
from topuplens.functions.times import arrival_day
from topuplens.operators.facts import facts_query, with_facts
from topuplens.operators.kpis import (
    LEVEL_DAILY, LEVEL_HOURLY, LEVEL_MINUTE, LEVEL_PROVINCE, all_kpis, daily_kpis,
)
from topuplens.sources.tables import (
    read_counter_edits, read_counter_requests, read_counter_writes,
)

VALUE_TYPE = "decimal(38,2)"
# Retention of a counter key after its last write, in seconds (48 hours).
KEY_TTL_SECONDS = 48 * 3600
COUNTER_COLUMNS = ["key", "field", "value"]


def _entries(key: Column, pairs: list[tuple[Column, Column]]) -> Column:
    """An array of (key, field, value) structs, one per (field, value) pair."""
    return F.array(*[F.struct(key.alias("key"), field.alias("field"), value.cast(VALUE_TYPE).alias("value"))
                     for field, value in pairs])


def counter_rows(kpis: DataFrame, dim: DataFrame, changed: Column | None = None) -> DataFrame:
    """Unpivot kpi_all-shaped sums into counter rows (key, field, value) in one pass.

    Minute amounts (``salary<HHmm>``) are truncated toward zero, as the store
    keeps integers; when ``kpis`` holds one batch's sums this reproduces the
    per-batch truncation, and over totals it gives the truncated exact total.
    Province rows are named through the dimension first; the final sum merges
    codes that share a name (every other (key, field) is already unique).

    With ``changed``, a condition on the KPI rows, only counters that at least one such
    row adds to are returned, with their whole values.
    """
    level = F.col("grouping_id")
    named = name_provinces(kpis, dim)
    entries = (
        F.when(level == LEVEL_DAILY, _entries(F.concat(F.lit("A-"), "day"), [
            (F.lit("total"), F.col("total")), (F.lit("succ"), F.col("succ")),
            (F.lit("money"), F.col("money")), (F.lit("cost"), F.col("cost_ms"))]))
        .when(level == LEVEL_HOURLY, _entries(F.concat(F.lit("B-"), "day"), [
            (F.concat(F.lit("T"), "hour"), F.col("total")),
            (F.concat(F.lit("S"), "hour"), F.col("succ"))]))
        .when(level == LEVEL_PROVINCE, _entries(F.concat(F.lit("C-"), "day"), [
            (F.col("province"), F.col("succ"))]))
        .when(level == LEVEL_MINUTE, _entries(F.concat(F.lit("D-"), "day"), [
            (F.concat(F.lit("province"), "hour", "minute"), F.col("succ")),
            (F.concat(F.lit("salary"), "hour", "minute"), F.col("money").cast("bigint"))])))
    total = F.sum("value").cast(VALUE_TYPE).alias("value")
    if changed is None:
        return named.select(F.inline(entries)).groupBy("key", "field").agg(total)
    rows = named.select(changed.alias("_changed"), F.inline(entries))
    return rows.groupBy("key", "field").agg(total, F.max("_changed").alias("_changed")).where("_changed").drop("_changed")


def counter_layout(spark: SparkSession, root: str) -> DataFrame:
    """The whole log as one batch, laid out as counter rows."""
    return counter_rows(all_kpis(facts_query(spark, root)), province_dim_table(spark, root))


# ---------------------------------------------------------------------------
# Expiry: live counters from the journal of increments


def default_as_of(writes: DataFrame) -> dt.datetime:
    """Latest journal write: the instant the store was last observed."""
    return writes.agg(F.max("written_at")).first()[0]


def key_runs(writes: DataFrame, as_of, ttl_seconds: int = KEY_TTL_SECONDS) -> DataFrame:
    """Per key: start of its last run of writes, its last write, and whether it is live.

    Each write restarts the key's expiry, so a gap longer than the TTL between
    consecutive writes starts a new run from zero. The window runs over the
    distinct write instants of each key (one per batch), not over field rows.
    """
    seen = writes.filter(F.col("written_at") <= F.lit(as_of)) \
        .select("key", "written_at").distinct()
    order = Window.partitionBy("key").orderBy("written_at")
    gaps = seen.withColumn("_prev", F.lag("written_at").over(order))
    starts = gaps.withColumn(
        "_starts_run",
        F.col("_prev").isNull()
        | (F.col("written_at") > F.col("_prev") + F.make_interval(secs=F.lit(ttl_seconds))))
    return starts.groupBy("key").agg(
        F.max(F.when(F.col("_starts_run"), F.col("written_at"))).alias("run_start"),
        F.max("written_at").alias("last_write")) \
        .withColumn("expires_at", F.col("last_write") + F.make_interval(secs=F.lit(ttl_seconds))) \
        .withColumn("live", F.lit(as_of) <= F.col("expires_at"))


def live_counters(writes: DataFrame, as_of=None, ttl_seconds: int = KEY_TTL_SECONDS) -> DataFrame:
    """Counters of live keys as of ``as_of``: deltas summed over each key's last run."""
    as_of = as_of if as_of is not None else default_as_of(writes)
    runs = key_runs(writes, as_of, ttl_seconds).filter("live")
    # One row per live key; Spark's adaptive planner broadcasts it at run time when small.
    counted = writes.filter(F.col("written_at") <= F.lit(as_of)).join(
        runs.select("key", "run_start", "last_write", "expires_at"), "key")
    counted = counted.filter(F.col("written_at") >= F.col("run_start"))
    return counted.groupBy("key", "field").agg(
        F.sum(F.col("delta").cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("value"),
        F.first("last_write").alias("last_write"),
        F.first("expires_at").alias("expires_at"))


def counter_expiry(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return live_counters(read_counter_writes(spark, root), as_of) \
        .select("key", "field", "value", "last_write", "expires_at")


def as_hashes(counters: DataFrame) -> DataFrame:
    """One row per key with its fields as a map (a hash holds at most a few thousand fields)."""
    return counters.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def counter_scan(spark: SparkSession, root: str) -> DataFrame:
    """All live fields of the keys requested without a field."""
    wanted = read_counter_requests(spark, root).filter(F.col("field").isNull()).select("key").distinct()
    live = live_counters(read_counter_writes(spark, root))
    return live.join(wanted, "key", "left_semi").select(*COUNTER_COLUMNS)


def hash_as_list(live: DataFrame, key: str) -> DataFrame:
    """One hash as (name, whole-number value) rows, fraction truncated toward zero."""
    return live.filter(F.col("key") == key).select(
        F.col("field").alias("name"), F.col("value").cast("bigint").alias("value"))


def name_value_list(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Serving read of one hash; by default the minute hash of the last written day."""
    writes = read_counter_writes(spark, root)
    as_of = default_as_of(writes)
    if key is None:
        # The day is formatted in UTC by Spark, whatever the session time zone.
        key = writes.agg(F.concat(F.lit("D-"), arrival_day(F.max("written_at")))).first()[0]
    return hash_as_list(live_counters(writes, as_of), key)


def counter_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Value of each requested (key, field), null when absent or expired."""
    requests = read_counter_requests(spark, root).filter(F.col("field").isNotNull())
    live = live_counters(read_counter_writes(spark, root)).select(*COUNTER_COLUMNS)
    return requests.join(live, ["key", "field"], "left").select("request_id", "key", "field", "value")


def counter_exists(spark: SparkSession, root: str) -> DataFrame:
    """For each request, whether its key has at least one live counter."""
    requests = read_counter_requests(spark, root)
    keys = live_counters(read_counter_writes(spark, root)).select("key").distinct() \
        .withColumn("_live", F.lit(True))
    return requests.join(keys, "key", "left").select(
        "request_id", "key", F.coalesce("_live", F.lit(False)).alias("exists"))


# ---------------------------------------------------------------------------
# Corrections applied to the live counters, each returning a new table


def latest_sets(edits: DataFrame) -> DataFrame:
    """Per (key, field), the winning ``set`` edit: latest edited_at, then larger edit_id."""
    sets = edits.filter(F.col("op") == "set")
    order = F.struct("edited_at", "edit_id")
    win = sets.groupBy("key", "field").agg(
        F.max_by(F.struct("value", "edited_at", "ttl_seconds"), order).alias("w"))
    return win.select("key", "field", F.col("w.value").cast(VALUE_TYPE).alias("value"),
                      F.when(F.col("w.ttl_seconds").isNotNull(),
                             F.col("w.edited_at") + F.make_interval(secs=F.col("w.ttl_seconds")))
                      .alias("expires_at"))


def upsert_counters(live: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply set edits as set-or-insert over the live counters."""
    sets = latest_sets(edits)
    kept = live.select("key", "field", "value", "expires_at").join(
        sets.select("key", "field"), ["key", "field"], "left_anti")
    return kept.unionByName(sets)


def delete_counters(live: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop whole keys (``delete_key``) and single fields (``delete_field``)."""
    keys = edits.filter(F.col("op") == "delete_key").select("key").distinct()
    fields = edits.filter(F.col("op") == "delete_field").select("key", "field").distinct()
    return live.select(*COUNTER_COLUMNS).join(keys, "key", "left_anti") \
        .join(fields, ["key", "field"], "left_anti")


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write corrected counters as a new table (never over the stream's own output)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def counter_upsert(spark: SparkSession, root: str) -> DataFrame:
    live = live_counters(read_counter_writes(spark, root))
    result = upsert_counters(live, read_counter_edits(spark, root))
    return write_new_table(result, fresh_work_dir(spark, "counters-upserted"))


def counter_delete(spark: SparkSession, root: str) -> DataFrame:
    live = live_counters(read_counter_writes(spark, root))
    result = delete_counters(live, read_counter_edits(spark, root))
    return write_new_table(result, fresh_work_dir(spark, "counters-deleted"))


# ---------------------------------------------------------------------------
# Journal replay and consistency checks


def replayed_totals(writes: DataFrame) -> DataFrame:
    """Totals per (key, field) with batches written twice counted once; expiry ignored.

    A field that only a repeated attempt wrote is listed with value 0.
    """
    firsts = writes.groupBy("batch_id").agg(F.min("written_at").alias("_first"))
    counted = F.col("written_at") == F.col("_first")
    return writes.join(firsts, "batch_id").groupBy("key", "field").agg(
        F.coalesce(F.sum(F.when(counted, F.col("delta").cast(VALUE_TYPE))), F.lit(0)).cast(VALUE_TYPE).alias("value"),
        F.countDistinct(F.when(counted, F.col("batch_id"))).cast("bigint").alias("batches"))


def journal_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    return replayed_totals(read_counter_writes(spark, root))


# Family consistency checks: name, expected field of A-<day>, rule selecting the other side.
RECONCILE_CHECKS = (
    ("hour_total", "total", "B", r"^T([01][0-9]|2[0-3])$"),
    ("hour_succ", "succ", "B", r"^S([01][0-9]|2[0-3])$"),
    ("province_succ", "succ", "C", r"^"),
    ("minute_succ", "succ", "D", r"^province"),
)


def reconcile_families(totals: DataFrame) -> DataFrame:
    """Per day, compare the daily counters with the sums of the other families."""
    family = F.substring("key", 1, 1)
    keyed = totals.filter(F.col("key").rlike(r"^[ABCD]-")).select(
        family.alias("family"), F.expr("substring(key, 3)").alias("day"), "field", "value")
    sums = []
    for name, a_field, fam, rule in RECONCILE_CHECKS:
        expected = F.sum(F.when((F.col("family") == "A") & (F.col("field") == a_field), F.col("value")))
        actual = F.sum(F.when((F.col("family") == fam) & F.col("field").rlike(rule), F.col("value")))
        sums += [F.coalesce(expected, F.lit(0)).cast(VALUE_TYPE).alias(f"{name}__e"),
                 F.coalesce(actual, F.lit(0)).cast(VALUE_TYPE).alias(f"{name}__a")]
    per_day = keyed.groupBy("day").agg(*sums)
    checks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"{name}__e").alias("expected"),
                 F.col(f"{name}__a").alias("actual")) for name, *_ in RECONCILE_CHECKS]))
    return per_day.select("day", checks.alias("c")).select("day", "c.*") \
        .filter(F.col("expected") != F.col("actual"))


def counter_family_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_families(replayed_totals(read_counter_writes(spark, root)))


# What each counter family holds of a day: family, measure, rule for its fields, daily KPI.
FAMILY_MEASURES = (
    ("A", "total", r"^total\z", "total"), ("A", "succ", r"^succ\z", "succ"),
    ("A", "money", r"^money\z", "money"), ("A", "cost", r"^cost\z", "cost_ms"),
    ("B", "total", r"^T", "total"), ("B", "succ", r"^S", "succ"),
    ("C", "succ", r"^", "succ"),
    ("D", "succ", r"^province", "succ"), ("D", "money", r"^salary", "money"),
)


def served_drift(writes: DataFrame, daily: DataFrame) -> DataFrame:
    """Per day and family measure: what the counters add up to against the daily KPIs.

    Every journal row counts, also those of batches written twice, as the store
    served them.
    """
    keyed = writes.where(F.col("key").rlike(r"^[ABCD]-[0-9]{8}\z")).select(
        F.expr("substring(key, 3)").alias("day"), F.substring("key", 1, 1).alias("family"), "field",
        F.col("delta").cast(VALUE_TYPE).alias("value"))
    rules = [(F.col("family") == family) & F.col("field").rlike(rule) for family, _, rule, _ in FAMILY_MEASURES]
    known = reduce(or_, rules)
    served = keyed.where(known).groupBy("day").agg(
        *[F.sum(F.when(rule, F.col("value"))).alias(f"served_{k}") for k, rule in enumerate(rules)])
    both = served.join(daily, "day", "full")

    def amount(column: str) -> Column:
        return F.coalesce(F.col(column).cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE))

    measures = F.array(*[
        F.struct(F.lit(family).alias("family"), F.lit(measure).alias("measure"),
                 amount(f"served_{k}").alias("served"), amount(kpi).alias("expected"))
        for k, (family, measure, _, kpi) in enumerate(FAMILY_MEASURES)])
    return both.select("day", F.inline(measures)).withColumn(
        "drift", (F.col("served") - F.col("expected")).cast(VALUE_TYPE))


def counter_drift(spark: SparkSession, root: str) -> DataFrame:
    return served_drift(read_counter_writes(spark, root, "live_counter_writes"), daily_kpis(facts_query(spark, root)))


# ---------------------------------------------------------------------------
# Reference formulations for DuckDB over the same tables (used by the tests).

COUNTER_LAYOUT_SQL = with_facts("""
SELECT 'A-' || day AS key, 'total' AS field, CAST(count(*) AS DECIMAL(38,2)) AS value FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'succ', CAST(sum(succ) AS DECIMAL(38,2)) FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'money', CAST(sum(money) AS DECIMAL(38,2)) FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'cost', CAST(sum(cost_ms) AS DECIMAL(38,2)) FROM facts GROUP BY day
UNION ALL SELECT 'B-' || day, 'T' || hour, CAST(count(*) AS DECIMAL(38,2)) FROM facts GROUP BY day, hour
UNION ALL SELECT 'B-' || day, 'S' || hour, CAST(sum(succ) AS DECIMAL(38,2)) FROM facts GROUP BY day, hour
UNION ALL SELECT 'D-' || day, 'province' || hour || minute, CAST(sum(succ) AS DECIMAL(38,2))
          FROM facts GROUP BY day, hour, minute
UNION ALL SELECT 'D-' || day, 'salary' || hour || minute, CAST(trunc(sum(money)) AS DECIMAL(38,2))
          FROM facts GROUP BY day, hour, minute
UNION ALL SELECT 'C-' || f.day, coalesce(d.province_name, f.province_code), CAST(sum(f.succ) AS DECIMAL(38,2))
          FROM facts f LEFT JOIN province_dim d ON d.province_code = f.province_code GROUP BY 1, 2
""")

LIVE_COUNTERS_SQL = """
WITH obs AS (SELECT max(written_at) AS t FROM counter_writes),
w AS (SELECT * FROM counter_writes WHERE written_at <= (SELECT t FROM obs)),
i AS (SELECT DISTINCT key, written_at FROM w),
g AS (SELECT key, written_at, lag(written_at) OVER (PARTITION BY key ORDER BY written_at) AS prev FROM i),
r AS (SELECT key, max(CASE WHEN prev IS NULL OR written_at > prev + INTERVAL 48 HOUR THEN written_at END) AS run_start,
             max(written_at) AS last_write FROM g GROUP BY key),
live AS (SELECT * FROM r WHERE (SELECT t FROM obs) <= last_write + INTERVAL 48 HOUR)
SELECT w.key, w.field, CAST(sum(CAST(w.delta AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS value,
       live.last_write, live.last_write + INTERVAL 48 HOUR AS expires_at
FROM w JOIN live ON w.key = live.key AND w.written_at >= live.run_start
GROUP BY w.key, w.field, live.last_write
"""

COUNTER_EXPIRY_SQL = LIVE_COUNTERS_SQL

COUNTER_SCAN_SQL = f"""
SELECT c.key, c.field, c.value FROM ({LIVE_COUNTERS_SQL}) c
WHERE c.key IN (SELECT key FROM counter_requests WHERE field IS NULL)
"""

COUNTER_LOOKUP_SQL = f"""
SELECT r.request_id, r.key, r.field, c.value
FROM counter_requests r LEFT JOIN ({LIVE_COUNTERS_SQL}) c ON c.key = r.key AND c.field = r.field
WHERE r.field IS NOT NULL
"""

COUNTER_EXISTS_SQL = f"""
SELECT r.request_id, r.key, r.key IN (SELECT key FROM ({LIVE_COUNTERS_SQL})) AS "exists"
FROM counter_requests r
"""

NAME_VALUE_LIST_SQL = f"""
SELECT field AS name, CAST(trunc(value) AS BIGINT) AS value FROM ({LIVE_COUNTERS_SQL})
WHERE key = 'D-' || strftime((SELECT max(written_at) FROM counter_writes), '%Y%m%d')
"""

COUNTER_UPSERT_SQL = f"""
WITH live AS ({LIVE_COUNTERS_SQL}),
s AS (SELECT key, field, value, edited_at, ttl_seconds,
             row_number() OVER (PARTITION BY key, field ORDER BY edited_at DESC, edit_id DESC) AS rn
      FROM counter_edits WHERE op = 'set'),
w AS (SELECT key, field, CAST(value AS DECIMAL(38,2)) AS value,
             CASE WHEN ttl_seconds IS NOT NULL THEN edited_at + to_seconds(ttl_seconds) END AS expires_at
      FROM s WHERE rn = 1)
SELECT key, field, value, expires_at FROM live
WHERE (key, field) NOT IN (SELECT (key, field) FROM w)
UNION ALL SELECT key, field, value, expires_at FROM w
"""

COUNTER_DELETE_SQL = f"""
SELECT key, field, value FROM ({LIVE_COUNTERS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM counter_edits e WHERE e.op = 'delete_key' AND e.key = c.key)
  AND NOT EXISTS (SELECT 1 FROM counter_edits e WHERE e.op = 'delete_field' AND e.key = c.key AND e.field = c.field)
"""

JOURNAL_REPLAY_DEDUP_SQL = """
WITH f AS (SELECT batch_id, min(written_at) AS t FROM counter_writes GROUP BY batch_id)
SELECT w.key, w.field, CAST(sum(CAST(w.delta AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS value,
       CAST(count(DISTINCT w.batch_id) AS BIGINT) AS batches
FROM counter_writes w JOIN f ON f.batch_id = w.batch_id AND f.t = w.written_at
GROUP BY w.key, w.field
"""

COUNTER_FAMILY_RECONCILE_SQL = f"""
WITH t AS (SELECT substr(key, 1, 1) AS fam, substr(key, 3) AS day, field, value
           FROM ({JOURNAL_REPLAY_DEDUP_SQL}) WHERE regexp_matches(key, '^[ABCD]-')),
d AS (SELECT day,
  coalesce(sum(value) FILTER (WHERE fam = 'A' AND field = 'total'), 0) AS a_total,
  coalesce(sum(value) FILTER (WHERE fam = 'A' AND field = 'succ'), 0) AS a_succ,
  coalesce(sum(value) FILTER (WHERE fam = 'B' AND regexp_matches(field, '^T([01][0-9]|2[0-3])$')), 0) AS b_t,
  coalesce(sum(value) FILTER (WHERE fam = 'B' AND regexp_matches(field, '^S([01][0-9]|2[0-3])$')), 0) AS b_s,
  coalesce(sum(value) FILTER (WHERE fam = 'C'), 0) AS c_s,
  coalesce(sum(value) FILTER (WHERE fam = 'D' AND starts_with(field, 'province')), 0) AS d_s
  FROM t GROUP BY day),
c AS (SELECT day, 'hour_total' AS check_name, a_total AS expected, b_t AS actual FROM d
      UNION ALL SELECT day, 'hour_succ', a_succ, b_s FROM d
      UNION ALL SELECT day, 'province_succ', a_succ, c_s FROM d
      UNION ALL SELECT day, 'minute_succ', a_succ, d_s FROM d)
SELECT day, check_name, CAST(expected AS DECIMAL(38,2)) AS expected, CAST(actual AS DECIMAL(38,2)) AS actual
FROM c WHERE expected <> actual
"""

COUNTER_DRIFT_SQL = with_facts("""
SELECT day, family, measure, CAST(sum(served) AS DECIMAL(38,2)) AS served, CAST(sum(expected) AS DECIMAL(38,2)) AS expected,
       CAST(sum(served) - sum(expected) AS DECIMAL(38,2)) AS drift
FROM (
  SELECT days.day, m.family, m.measure, 0 AS served, 0 AS expected
  FROM (SELECT day FROM facts UNION SELECT substr(key, 3) FROM live_counter_writes
        WHERE regexp_full_match(key, 'A-[0-9]{8}') AND field IN ('total', 'succ', 'money', 'cost')
           OR regexp_full_match(key, 'B-[0-9]{8}') AND field[1] IN ('T', 'S') OR regexp_full_match(key, 'C-[0-9]{8}')
           OR regexp_full_match(key, 'D-[0-9]{8}') AND (starts_with(field, 'province') OR starts_with(field, 'salary'))) days,
       (VALUES ('A', 'total'), ('A', 'succ'), ('A', 'money'), ('A', 'cost'), ('B', 'total'), ('B', 'succ'),
               ('C', 'succ'), ('D', 'succ'), ('D', 'money')) m(family, measure)
  UNION ALL
  SELECT substr(key, 3), key[1], CASE
           WHEN key[1] = 'A' AND field IN ('total', 'succ', 'money', 'cost') THEN field
           WHEN key[1] = 'B' AND field[1] = 'T' THEN 'total' WHEN key[1] = 'B' AND field[1] = 'S' THEN 'succ'
           WHEN key[1] = 'C' OR key[1] = 'D' AND starts_with(field, 'province') THEN 'succ'
           WHEN key[1] = 'D' AND starts_with(field, 'salary') THEN 'money' END, CAST(delta AS DECIMAL(38,2)), 0
  FROM live_counter_writes WHERE regexp_full_match(key, '[ABCD]-[0-9]{8}')
  UNION ALL SELECT day, unnest(['A', 'B']), 'total', 0, 1 FROM facts
  UNION ALL SELECT day, unnest(['A', 'B', 'C', 'D']), 'succ', 0, succ FROM facts
  UNION ALL SELECT day, unnest(['A', 'D']), 'money', 0, money FROM facts
  UNION ALL SELECT day, 'A', 'cost', 0, cost_ms FROM facts)
WHERE measure IS NOT NULL GROUP BY day, family, measure
""")
