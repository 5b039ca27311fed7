"""Resolving "not modified" captures of a web archive.

A crawler that gets the answer 304 stores a revisit record without a body.
Its content is that of the latest earlier full response for the same page, if
the validators of both agree.  The page is known by its canonical URL, and the
stored headers are updated by those that the 304 brought.

The search for the latest response runs within spans of time, because one page
may have a large part of all captures.  What a span doesn't answer comes from
the last response of the spans before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.storage import stored

SPANS = 64
#: Headers that describe the transfer or the stored body, which a 304 leaves
#: as they are.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
#: Query parameters that only trace where a visitor came from.
TRACKING = "utm_[a-z]+|gclid|fbclid"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, ``www.``,
    default port, fragment, tracking parameters and final slash, the host in
    lower case and the other parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))




def latest_responses(captures: DataFrame) -> DataFrame:
    """The as-of join: for each revisit of ``captures`` (``record_id``,
    ``kind``, ``page``, ``at`` in microseconds) the ``response_id`` of the
    latest response of its page at an earlier time, or null.  Of responses at
    one time the larger id counts."""
    edges = captures.select(F.percentile_approx("at", [i / SPANS for i in range(1, SPANS)], 1000)).first()[0] or []
    span = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges)))), lambda e: e <= F.col("at"))) if edges else F.lit(0)
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    rows = captures.withColumn("span", span).withColumn("response", response)
    before = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("found", F.max("response").over(before)).where("kind = 'revisit'")
    spans = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("page", "span").agg(F.max("response").alias("last")).withColumn("carried", F.max("last").over(spans))
    joined = inside.join(ends.select("page", "span", "carried"), ["page", "span"], "left")
    return joined.select("record_id", F.coalesce("found", "carried")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """For every revisit among ``records`` its ``outcome``: ``resolved``,
    ``no earlier response`` or ``changed`` where the validators differ.
    Resolved ones get the ``payload`` and the merged ``headers`` of their
    ``response_id``.

    ``records`` have ``record_id`` (unique; repeated rows count once),
    ``kind`` (``response`` or ``revisit``), ``url``, ``fetched_at``,
    ``headers`` (a map with names in lower case) and ``payload``.  Entity tags
    are compared if both sides have one, without their weakness mark, or else
    the dates of last modification; with neither, nothing speaks against the
    response.  Rows without id, URL or time are left out, other columns too."""
    records = records.select("record_id", "kind", "url", "fetched_at", "headers", "payload")
    records = records.where("record_id is not null and url is not null and fetched_at is not null")
    page, at = canonical_url(F.col("url")).alias("page"), F.unix_micros("fetched_at").alias("at")
    light = records.where("kind in ('response', 'revisit')").select("record_id", "kind", page, at).distinct()
    found = stored(latest_responses(stored(light, "captures")), "latest-responses")

    revisits = records.where("kind = 'revisit'").drop("payload", "kind").dropDuplicates(["record_id"])
    revisits = revisits.join(found, "record_id").withColumnRenamed("headers", "new")
    responses = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), "headers", "payload")
    # Revisits without a response would all meet in one task under a null key.
    key = F.coalesce("response_id", F.concat(F.lit("none for "), "record_id"))
    responses = responses.dropDuplicates(["response_id"])
    # Most revisits may be of one page, so those of a response are dealt out.
    uses = found.groupBy("response_id").agg(F.count("*").alias("n"))
    responses = responses.join(uses, "response_id").withColumnRenamed("response_id", "key")
    joined = join_evenly(revisits.withColumn("key", key), responses, ["key"], "record_id", found.count(), "left")

    def differ(name: str) -> Column:
        old, new = (F.regexp_replace(F.element_at(c, name), "^W/", "") for c in ("headers", "new"))
        return old != new

    changed = F.coalesce(differ("etag"), differ("last-modified"), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no earlier response").when(changed, "changed").otherwise("resolved")
    none = F.create_map().cast("map<string,string>")
    new = F.map_filter(F.coalesce("new", none), lambda k, _: ~k.isin(KEPT_HEADERS))
    old = F.map_filter(F.coalesce("headers", none), lambda k, _: ~F.array_contains(F.map_keys(new), k))
    rows = joined.withColumn("outcome", outcome).withColumn("merged", F.map_concat(old, new))
    resolved = F.col("outcome") == "resolved"
    return rows.select(
        "record_id", "url", "fetched_at", "outcome", "response_id",
        F.when(resolved, F.col("merged")).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"),
    )
