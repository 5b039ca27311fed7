"""Reading stored responses of the paged JSON feed.

A crawl requests pages at offsets 0, page_size, 2 * page_size, ... and ends
at the first empty page.  Per page offset only the last attempt counts.
The page metadata (final attempt, status, emptiness, end of crawl) is
worked out first on small rows; page bodies are joined back once and
exploded in parallel, one task per group of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.functions.columns import record_id
from platecheck.operators.joins import broadcast_if_bounded

PAGE_KEYS = ["dataset", "run_id", "page_offset"]
RUN_KEYS = ["dataset", "run_id"]


# An empty JSON array, possibly with white space around or inside it.
_EMPTY_ARRAY = r"^[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*$"


def pages_read(pages: DataFrame) -> DataFrame:
    """One row per page a crawl read: its final attempt, status, whether it
    was empty and earlier retries, up to and including the first empty
    page.  A final attempt that did not succeed fails the job in the task
    that meets it.  Emptiness is a text test, so bodies are not parsed
    here."""
    final = pages.groupBy(*PAGE_KEYS).agg(
        F.max("attempt").alias("attempt"),
        F.max_by("status", "attempt").alias("status"),
        F.max_by(F.col("body").rlike(_EMPTY_ARRAY), "attempt").alias("empty"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
    ends = (
        final.where(F.col("empty"))
        .groupBy(*RUN_KEYS)
        .agg(F.min("page_offset").alias("end_offset"))
    )
    joined = final.join(ends, on=RUN_KEYS, how="left")
    in_crawl = F.col("end_offset").isNull() | (F.col("page_offset") <= F.col("end_offset"))
    failed = F.raise_error(
        F.format_string(
            "feed page %s run %s offset %s ended with HTTP status %s",
            F.col("dataset"),
            F.col("run_id"),
            F.col("page_offset"),
            F.col("status"),
        )
    )
    # The check mentions the crawl's end so that it cannot be pushed below
    # the join and fire on pages that were never read.
    status_ok = F.when(~in_crawl | (F.col("status") == 200), F.lit(True)).otherwise(
        failed.cast("boolean")
    )
    return joined.where(in_crawl & status_ok)


def page_bodies(pages: DataFrame, read: DataFrame, page_row_bound: int | None = None) -> DataFrame:
    """The bodies of the pages read.  ``page_row_bound`` (a proven bound of
    the page rows, such as the row count of the stored pages) lets the small
    per-page metadata be broadcast, so the bodies never cross a shuffle."""
    if page_row_bound is not None:
        read = broadcast_if_bounded(read, page_row_bound)
    return pages.select(*PAGE_KEYS, "attempt", "body").join(
        read, on=[*PAGE_KEYS, "attempt"], how="inner"
    )


def _page_elements(pages: DataFrame, page_row_bound: int | None) -> DataFrame:
    """Every array element of the pages read, with its feed position, JSON
    text and whether it is an object.

    A page is parsed twice: as ``array<variant>``, which types every
    element exactly, and as ``array<string>``, which keeps objects and
    arrays as the text sent.  The typed parse of a whole page fails when
    one of its objects repeats a key; the elements of such a page are then
    classified from their text (valid JSON starting with ``{`` is an
    object), so the page is never lost.  A string element whose content is
    itself valid JSON is the one case that text alone cannot tell apart.
    """
    bodies = page_bodies(pages, pages_read(pages), page_row_bound)
    damaged = F.raise_error(
        F.format_string(
            "feed page %s run %s offset %s is not a JSON array", "dataset", "run_id", "page_offset"
        )
    )
    # The status comes from the pages read, which keeps the check from being
    # pushed below the join to pages that were never read.
    is_array = F.json_array_length("body").isNotNull() | (F.col("status") != 200)
    texts = F.from_json("body", "array<string>")
    parsed = bodies.select(
        "dataset",
        "run_id",
        "page_offset",
        F.when(is_array, texts).otherwise(damaged.cast("array<string>")).alias("texts"),
        F.from_json("body", "array<variant>").alias("typed"),
    )
    # Page-level values are settled before the explode, so the exploded
    # rows carry only small columns and never the page itself.
    zipped = parsed.select(
        "dataset",
        "run_id",
        "page_offset",
        F.col("typed").isNotNull().alias("_typed"),
        F.arrays_zip(
            F.col("texts").alias("text"),
            F.coalesce(
                F.col("typed"),
                F.array_repeat(F.lit(None).cast("variant"), F.size("texts")),
            ).alias("record"),
        ).alias("_elements"),
    )
    exploded = zipped.select(
        "dataset",
        "run_id",
        "page_offset",
        "_typed",
        F.posexplode("_elements").alias("index", "element"),
    )
    text = F.col("element.text")
    record = F.col("element.record")
    kind = F.schema_of_variant(record)
    valid_text = F.coalesce(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)
    )
    raw_json = valid_text & ~F.startswith(text, F.lit('"'))
    quoted = F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)
    exact_text = F.when(kind.rlike("^(OBJECT|ARRAY)"), text).otherwise(F.to_json(record))
    text_only = F.when(text.isNull(), F.lit("null")).when(raw_json, text).otherwise(quoted)
    return exploded.select(
        "dataset",
        "run_id",
        "page_offset",
        (F.col("page_offset") + F.col("index")).alias("position"),
        F.when(F.col("_typed"), exact_text).otherwise(text_only).alias("element"),
        F.when(F.col("_typed"), F.startswith(kind, F.lit("OBJECT")))
        .otherwise(raw_json & F.startswith(text, F.lit("{")))
        .alias("is_object"),
    )


def feed_elements(
    pages: DataFrame, max_rows: int | None = None, page_row_bound: int | None = None
) -> DataFrame:
    """One row per array element of the pages read, object or not, with its
    feed position (page offset + index); positions from ``max_rows`` on are
    dropped if it is given.  ``element`` is the element's JSON text (objects and arrays as
    sent) and ``is_object`` tells objects apart."""
    elements = _page_elements(pages, page_row_bound).drop("page_offset")
    return elements if max_rows is None else elements.where(F.col("position") < max_rows)


def element_counts(pages: DataFrame, page_row_bound: int | None = None) -> DataFrame:
    """Array elements of the pages read, per dataset."""
    bodies = page_bodies(pages, pages_read(pages), page_row_bound)
    return bodies.groupBy("dataset").agg(F.sum(F.json_array_length("body")).cast("bigint").alias("elements"))


def topic_records(elements: DataFrame, key_field: str | None) -> DataFrame:
    """Object elements as messages: ``value`` is the object as UTF-8 JSON;
    ``key`` is the UTF-8 of the ``key_field`` string (empty bytes when it
    is missing or not a string), or NULL for an unkeyed topic."""
    objects = elements.where(F.col("is_object"))
    if key_field is None:
        key = F.lit(None).cast("binary")
    else:
        # A struct parse takes the last value of a repeated field and types
        # just this one field.
        field = F.from_json(F.col("element"), f"`{key_field}` variant").getField(key_field)
        is_text = F.schema_of_variant(field) == "STRING"
        text = F.variant_get(field, "$", "string")
        key = F.when(is_text, F.encode(text, "UTF-8")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return objects.select(
        "run_id",
        "position",
        key.alias("key"),
        F.encode(F.col("element"), "UTF-8").alias("value"),
    )


def crawl_summary(
    pages: DataFrame, max_rows: int | None = None, page_row_bound: int | None = None
) -> DataFrame:
    """Per crawl: pages read, elements kept under the cap, object elements,
    retries, and how it ended (empty page, cap, or short page)."""
    read = pages_read(pages)
    kept = F.lit(True) if max_rows is None else F.col("position") < max_rows
    per_page = (
        _page_elements(pages, page_row_bound)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count_if(kept).alias("kept"),
            F.count_if(~kept).alias("dropped"),
            F.count_if(kept & F.col("is_object")).alias("objects"),
        )
    )
    pages_with_counts = read.join(per_page, on=PAGE_KEYS, how="left")
    return pages_with_counts.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("bigint").alias("objects"),
        F.sum("retries").cast("bigint").alias("retries"),
        F.when(F.max("end_offset").isNotNull(), F.lit("empty_page"))
        .when(F.sum("dropped") > 0, F.lit("cap"))
        .otherwise(F.lit("short_page"))
        .alias("ended_by"),
    )


def crawl_order(pages: DataFrame) -> DataFrame:
    """Every crawl with its number in time order and the crawl before it."""
    crawls = pages.groupBy("dataset", "run_id").agg(F.min("fetched_at").alias("began"))
    in_order = Window.partitionBy("dataset").orderBy("began", "run_id")
    return crawls.select(
        "dataset", "run_id", F.row_number().over(in_order).alias("crawl"),
        F.lag("run_id").over(in_order).alias("previous_run_id"),
    )


def record_changes(records: DataFrame, last: int) -> DataFrame:
    """Each record that a crawl added to or removed from those of the crawl
    before.  ``records`` are a dataset's records with the number of their
    ``crawl``; ``last`` is the number of the last crawl.

    A record is compared with its own occurrences only, of which it has one
    for each crawl."""
    columns = [name for name in records.columns if name != "crawl"]
    once = records.distinct().withColumn("_record", record_id(columns))
    own = Window.partitionBy("_record").orderBy("crawl")
    before, after = F.lag("crawl").over(own), F.lead("crawl").over(own)
    change = {
        "added": F.when(before.isNull() | (before < F.col("crawl") - 1), F.col("crawl")),
        "removed": F.when((F.col("crawl") < last) & (after.isNull() | (after > F.col("crawl") + 1)), F.col("crawl") + 1),
    }
    steps = F.array(*[F.struct(crawl.alias("crawl"), F.lit(name).alias("change")) for name, crawl in change.items()])
    found = once.withColumn("_steps", steps).select(*columns, F.inline("_steps"))
    return found.where(F.col("crawl").isNotNull())
