"""Web archives: captures stored as "not modified" get the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "hour"  # captures of one address are first matched within such a slice of time
#: Headers of a not-modified reply that describe the connection or an absent body, not the stored page.
WITHHELD = ["connection", "content-encoding", "content-length", "content-range", "content-type", "date",
            "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One spelling per address: lower-case host, no default port or fragment, sorted query."""
    text = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(text, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.+)$", 1)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(
        F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """Value of the first header of this name in any letter case, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each revisit with the latest earlier full response of its address.

    ``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status``, ``headers`` (array of ``name`` and ``value``) and
    ``payload_digest``; further columns are ignored. Full responses have status 200.
    Of captures at one instant, responses come first, then smaller ids.

    Returns one row per revisit: ``record_id``, ``url`` (canonical), ``captured_at``,
    ``response_id``, ``outcome``, ``headers`` and ``payload_digest``. The outcome is
    ``resolved`` if the validators agree: the entity tag (weak or strong) if both have
    one, else the modification date, else the payload digest; ``changed`` if they
    don't, ``unverified`` if there is none to compare, ``missing`` without an earlier
    response, as for a null address or time. Only resolved revisits get headers: the
    stored ones, replaced by those that a not-modified reply may update.
    """
    slim = records.select(
        "record_id", "record_type", canonical_url(F.col("url")).alias("url"), "captured_at", "headers", "payload_digest",
        (F.coalesce(F.col("record_type") == "response", F.lit(False)) & F.coalesce(F.col("status") == 200, F.lit(False))).alias("full"))
    slim = slim.where("full or record_type = 'revisit'").withColumn("slice", F.date_trunc(SLICE, "captured_at"))
    response = F.struct("captured_at", "record_id", "headers", "payload_digest")
    usable = F.col("full") & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    before = (Window.partitionBy("url", "slice").orderBy("captured_at", F.desc("full"), "record_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = slim.withColumn("stored", F.last(F.when(usable, response), ignorenulls=True).over(before))
    # An address with very many captures is only followed through one row per slice.
    ends = slim.where(usable).groupBy("url", "slice").agg(F.max(F.struct("captured_at", "record_id")).alias("end"))
    slices = slim.select("url", "slice").distinct().join(ends, ["url", "slice"], "left")
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slices.select("url", "slice", F.last("end", ignorenulls=True).over(earlier).alias("end")).where("end is not null")
               .select("url", "slice", F.col("end.record_id").alias("carried_id")))
    heads = (slim.where(usable).join(ends.select("url", F.col("end.record_id").alias("record_id")), ["url", "record_id"], "left_semi")
             .select("url", F.col("record_id").alias("carried_id"), response.alias("carried")).dropDuplicates(["url", "carried_id"]))
    revisits = (near.where("record_type = 'revisit'").join(carried, ["url", "slice"], "left")
                .join(heads, ["url", "carried_id"], "left")
                .withColumn("stored", F.coalesce("stored", "carried")))
    return revisits.select(
        "record_id", "url", "captured_at", F.col("stored.record_id").alias("response_id"), _outcome().alias("outcome"),
        "headers", "stored", F.col("stored.payload_digest").alias("payload_digest")).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(F.col("outcome") == "resolved", _merged(F.col("stored.headers"), F.col("headers"))).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("payload_digest")).alias("payload_digest"))


def _outcome() -> Column:
    old, new = F.col("stored.headers"), F.col("headers")
    pairs = [tuple(F.regexp_replace(header(h, "etag"), "^W/", "") for h in (old, new)),
             tuple(header(h, "last-modified") for h in (old, new)),
             (F.col("stored.payload_digest"), F.col("payload_digest"))]
    agrees = F.coalesce(*[a == b for a, b in pairs])  # null unless both sides have the validator
    return (F.when(F.col("stored").isNull(), "missing").when(agrees, "resolved")
            .when(agrees.isNull(), "unverified").otherwise("changed"))


def _merged(stored: Column, update: Column) -> Column:
    allowed = F.filter(F.coalesce(update, F.array().cast("array<struct<name:string,value:string>>")),
                       lambda h: ~F.lower(h["name"]).isin(WITHHELD))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)
