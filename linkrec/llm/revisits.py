"""Resolve "not modified" revisits of a web archive to the response they stand for.

A revisit record says that a page had not changed since an earlier capture. It is joined to the
latest earlier full response of the same canonical URL; where the validators agree (entity tag,
else modification time, else payload digest), the response's headers are completed by those that a
"not modified" answer may update.

The as-of join works on quarters of an hour: the last response of each URL and quarter is carried forward over
the quarters, then records are only compared within their own. A URL captured very often is
therefore spread over many tasks, and bodies are never moved. Entity tags are compared weakly, as such answers do:
``W/"1"`` agrees with ``"1"``.

A record without URL or time, or without an earlier response, has outcome ``no response``; one
whose validators differ, or that shares none, ``changed``. Of responses at the same time the one
with the largest record id counts; a response at the revisit's own time is not earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a "not modified" answer may carry to update the stored response.
UPDATING = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLOT_SECONDS = 900


def canonical_url(url: str | Column) -> Column:
    """A URL without scheme, "www.", default port, fragment, tracking parameters and last slash; host in lower case,
    parameters in alphabetical order."""
    u = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), r"#.*$", "")
    u = F.regexp_replace(u, r"(?i)^[a-z][a-z0-9+.-]*://(?:www\.)?", "")
    u = F.regexp_replace(u, r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(u, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(u, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(u, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, response_id, outcome, headers`` for every revisit.

    ``records`` has ``record_id, url, captured_at, kind`` (``response`` or ``revisit``), ``headers`` (a map with
    lower-case names) and ``payload_digest``; other columns are ignored.
    """
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "headers", "payload_digest"))
    rows = records.where("kind IN ('response', 'revisit')").select(
        "record_id", "captured_at", "kind", "headers", "payload_digest",
        F.coalesce(canonical_url("url"), F.concat(F.lit("?"), F.col("record_id").cast("string"))).alias("page"),
        F.floor(F.unix_seconds("captured_at") / SLOT_SECONDS).alias("time_slot"), response.alias("full"))
    order = F.struct("full.captured_at", "full.record_id")
    slots = rows.groupBy("page", "time_slot").agg(F.max_by("full", F.when(F.col("full").isNotNull(), order)).alias("last"))
    before = slots.withColumn("carried", F.last("last", True).over(
        Window.partitionBy("page").orderBy("time_slot").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    # Structs compare field by field, so the largest is the latest; maps cannot be compared and travel as entries.
    packed = F.when(F.col("full").isNotNull(), F.struct(
        F.col("full.captured_at"), F.col("full.record_id"), F.map_entries("full.headers").alias("entries"),
        F.col("full.payload_digest")))
    earlier = Window.partitionBy("page", "time_slot").orderBy(F.unix_micros("captured_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    revisits = rows.withColumn("recent", F.max(packed).over(earlier)).where("kind = 'revisit'").drop("full")
    recent = F.when(F.col("recent").isNotNull(), F.struct(
        "recent.captured_at", "recent.record_id", F.map_from_entries("recent.entries").alias("headers"),
        "recent.payload_digest"))
    known = revisits.join(before, ["page", "time_slot"], "left").withColumn(
        "r", F.when(F.col("captured_at").isNotNull(), F.coalesce(recent, "carried")))
    agree = lambda name: F.col("headers")[name] == F.col("r.headers")[name]
    tag = lambda column: F.regexp_replace(F.col(column)["etag"], "^W/", "")
    same = F.coalesce(tag("headers") == tag("r.headers"), agree("last-modified"), F.col("payload_digest") == F.col("r.payload_digest"), F.lit(False))
    outcome = F.when(F.col("r").isNull(), "no response").when(same, "resolved").otherwise("changed")
    own = F.map_filter("headers", lambda k, _: k.isin(*UPDATING))
    kept = F.map_filter("r.headers", lambda k, _: ~F.coalesce(F.array_contains(F.map_keys(own), k), F.lit(False)))
    merged = F.when(F.col("headers").isNull(), F.col("r.headers")).when(F.col("r.headers").isNull(), own).otherwise(
        F.map_concat(kept, own))
    return known.withColumn("outcome", outcome).select(
        "record_id", F.when(F.col("outcome") == "resolved", F.col("r.record_id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
