"""A live reader for a paged JSON feed, as a Python data source.

The feed answers ``limit`` / ``offset`` requests with a JSON array of
records.  The reader plans ``concurrency`` partitions; partition ``k``
requests pages ``k, k + concurrency, ...`` in turn on an executor, pausing
between requests so that the feed's rate limit holds, and stops at its
first empty page (every later page is empty too) or at a row cap, if one is set.  A
throttled request is retried in place after a growing pause; any other
failed request, or a page that is not a JSON array, fails the task, so
Spark retries it.  Rows are ``(position, element)``: the feed position
and the element's JSON text, objects and non-objects alike.

The URL either contains ``{limit}`` and ``{offset}`` placeholders or gets
``$limit``, ``$offset`` and ``$order`` query parameters appended (a stable
order keeps pages from shifting between requests).
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "paged_json_feed"

# HTTP statuses that mean "slow down": the page is asked for again.
THROTTLED = (429, 503)


def page_url(url: str, limit: int, offset: int, order: str | None) -> str:
    if "{offset}" in url:
        return url.format(limit=limit, offset=offset)
    params = {"$limit": limit, "$offset": offset}
    if order:
        params["$order"] = order
    separator = "&" if "?" in url else "?"
    return f"{url}{separator}{urllib.parse.urlencode(params)}"


class _Slice(InputPartition):
    def __init__(self, index: int):
        self.index = index


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 5000))
        self.max_rows = float(options.get("max_rows", "inf"))
        self.concurrency = max(1, int(options.get("concurrency", 4)))
        self.pause = float(options.get("pause_seconds", 1.0))
        self.timeout = float(options.get("timeout_seconds", 60))
        self.order = options.get("order")
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff_seconds", 2.0))

    def partitions(self):
        pages = max(1, self.max_rows / self.page_size)
        return [_Slice(k) for k in range(self.concurrency) if k < pages]

    def _fetch(self, offset: int) -> list:
        """One page; a throttled request (HTTP 429 or 503) is retried after
        a growing pause, any other failure fails the task."""
        request = page_url(self.url, self.page_size, offset, self.order)
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    status = getattr(response, "status", 200) or 200
                    if status != 200:
                        raise RuntimeError(f"feed page at offset {offset} returned HTTP {status}")
                    page = json.loads(response.read().decode("utf-8"))
                break
            except urllib.error.HTTPError as error:
                if error.code not in THROTTLED or attempt == self.retries:
                    raise
                time.sleep(self.backoff * (2**attempt))
        if not isinstance(page, list):
            raise RuntimeError(f"feed page at offset {offset} is not a JSON array")
        return page

    def read(self, partition: _Slice):
        offset = partition.index * self.page_size
        step = self.concurrency * self.page_size
        first = True
        while offset < self.max_rows:
            if not first and self.pause > 0:
                time.sleep(self.pause)
            first = False
            page = self._fetch(offset)
            if not page:
                return
            for index, element in enumerate(page):
                position = offset + index
                if position < self.max_rows:
                    yield (position, json.dumps(element, ensure_ascii=False))
            offset += step


class PagedJsonFeed(DataSource):
    """``spark.read.format("paged_json_feed").option("url", ...).load()``"""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "position bigint, element string"

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self.options)


def read_paged_feed(
    spark: SparkSession,
    url: str,
    page_size: int = 5000,
    max_rows: int | None = None,
    concurrency: int = 4,
    pause_seconds: float = 1.0,
    order: str | None = None,
) -> DataFrame:
    """Every element of a live paged feed with its position."""
    spark.dataSource.register(PagedJsonFeed)
    reader = (
        spark.read.format(FORMAT)
        .option("url", url)
        .option("page_size", str(page_size))
        .option("concurrency", str(concurrency))
        .option("pause_seconds", str(pause_seconds))
    )
    if max_rows is not None:
        reader = reader.option("max_rows", str(max_rows))
    if order:
        reader = reader.option("order", order)
    return reader.load()
