"""Resolve not-modified captures of web archives to the response they stand for.

A crawler that revisits an unchanged page stores headers only.  The content is
that of the latest earlier full response of the same canonical URL, if the
validators agree, with those headers updated that a 304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autobattle.session import materialize

#: Headers of a not-modified response that replace the stored ones (RFC 9110, section 15.4.5).
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
TRACKING = r"^(utm_[^=]*|fbclid|gclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path without a final slash, and sorted
    query parameters without tracking; scheme and fragment go.  Null without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]+://([^#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    kept = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(kept), "&")
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _lower_keys(headers: Column) -> Column:
    """Header fields as sorted ``(name, value)`` pairs in lower case, the last of each name."""
    fields = "array<struct<name:string,value:string>>"
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    none = F.array().cast(fields)
    last = F.aggregate(pairs, none, lambda kept, p: F.concat(F.filter(kept, lambda k: k["name"] != p["name"]), F.array(p)).cast(fields))
    return F.array_sort(F.coalesce(last, none))


def _field(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified capture: where its content is and which headers apply.

    ``captures`` has ``record_id long``, ``url``, ``captured_at timestamp``,
    ``status int`` and ``headers map<string,string>``; 200 is a full response, 304
    a revisit, and others are ignored.  The result has ``record_id``, ``url``,
    ``response_id``, ``state`` and ``headers``.  States: ``resolved``, ``changed``
    (validators differ) and ``missing`` (no earlier response, or no URL or time).
    Only in the first are headers merged; else they are the revisit's own.  Of
    responses at one time the greatest record id counts.  An entity tag decides
    before a date, and a revisit without either is taken as unchanged.

    Captures are sorted by URL and time over all tasks.  A URL that spans several
    tasks gets the last response before each from a short summary, so no task
    holds all captures of a popular page.
    """
    wanted = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
        (F.col("status") == 200).alias("full"), _lower_keys(F.col("headers")).alias("headers"),
    )
    placed = materialize(
        wanted.where("page is not null and at is not null").repartitionByRange("page", "at").withColumn("part", F.spark_partition_id()),
        "captures-by-page",
    )
    response = F.when(F.col("full"), F.struct("at", "record_id", "headers"))
    before = Window.partitionBy("part", "page").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part", "page").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", "page", F.last("last", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")
    found = (
        placed.withColumn("near", F.max(response).over(before)).where("not full")
        .join(carried, ["part", "page"], "left").withColumn("response", F.coalesce("near", "carried"))
        .select("record_id", "url", "headers", "response")
    )
    lost = wanted.where("not full and (page is null or at is null)").select("record_id", "url", "headers", F.lit(None).cast(found.schema["response"].dataType).alias("response"))
    tag, old_tag = (F.regexp_replace(_field(F.col(c), "etag"), "^W/", "") for c in ("headers", "response.headers"))
    date, old_date = (_field(F.col(c), "last-modified") for c in ("headers", "response.headers"))
    same = F.when(tag.isNotNull() & old_tag.isNotNull(), tag == old_tag).when(date.isNotNull() & old_date.isNotNull(), date == old_date).otherwise(True)
    state = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    update = F.filter("headers", lambda h: h["name"].isin(*PERMITTED_HEADERS))
    names = F.transform(update, lambda h: h["name"])
    merged = F.array_sort(F.concat(F.filter("response.headers", lambda h: ~F.array_contains(names, h["name"])), update))
    return found.unionByName(lost).withColumn("state", state).select(
        "record_id", "url", F.col("response.record_id").alias("response_id"), "state",
        F.when(F.col("state") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
    )
