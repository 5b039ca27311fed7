"""The live feed reader over page files (``file://`` URLs, no server)."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from platecheck.sources.feed_reader import page_url, read_paged_feed


def _write_pages(records: list, page_size: int, pages: int) -> str:
    folder = Path(tempfile.mkdtemp(prefix="platecheck-feed-"))
    for p in range(pages):
        chunk = records[p * page_size : (p + 1) * page_size]
        (folder / f"page-{p * page_size}.json").write_text(json.dumps(chunk), encoding="utf-8")
    return f"file://{folder}/page-{{offset}}.json"


def test_page_urls():
    # Made-up feed addresses; only the URL text is built.
    assert page_url("https://feed/x.json", 5, 10, ":id") == "https://feed/x.json?%24limit=5&%24offset=10&%24order=%3Aid"
    assert page_url("file:///p/{offset}.json", 5, 10, None) == "file:///p/10.json"


def test_reads_all_rows_until_the_empty_page(spark):
    # Made-up feed records, with a non-object element among them.
    records = [{"camis": str(i)} for i in range(11)] + [7]
    url = _write_pages(records, page_size=4, pages=6)
    rows = read_paged_feed(spark, url, page_size=4, max_rows=100, concurrency=3, pause_seconds=0).collect()
    got = sorted((r.position, json.loads(r.element)) for r in rows)
    assert got == list(enumerate(records))


def test_cap_inside_a_page(spark):
    records = [{"n": i} for i in range(10)]
    url = _write_pages(records, page_size=4, pages=4)
    rows = read_paged_feed(spark, url, page_size=4, max_rows=6, concurrency=2, pause_seconds=0).collect()
    assert sorted(r.position for r in rows) == [0, 1, 2, 3, 4, 5]


def test_empty_first_page(spark):
    url = _write_pages([], page_size=4, pages=3)
    assert read_paged_feed(spark, url, page_size=4, max_rows=8, concurrency=2, pause_seconds=0).count() == 0


def test_throttled_page_is_retried(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from platecheck.sources import feed_reader

    calls = []

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.HTTPError(url, 503, "throttled", {}, None)
        return Response(b'[{"camis": "1"}]')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # A made-up feed address; no request leaves the process.
    reader = feed_reader._PagedReader({"url": "https://feed/x", "backoff_seconds": "0"})
    assert reader._fetch(0) == [{"camis": "1"}]
    assert len(calls) == 2


def test_other_http_errors_fail(monkeypatch):
    import urllib.error
    import urllib.request

    import pytest

    from platecheck.sources import feed_reader

    def fake_urlopen(url, timeout):
        raise urllib.error.HTTPError(url, 404, "missing", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # A made-up feed address; no request leaves the process.
    reader = feed_reader._PagedReader({"url": "https://feed/x", "backoff_seconds": "0"})
    with pytest.raises(urllib.error.HTTPError):
        reader._fetch(0)
