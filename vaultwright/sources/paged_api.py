"""Fetching paged JSON feeds on executors, as a Python data source.

Every seed URL is one input partition: its task follows the ``info.next``
cursors of that feed until the cursor is null or empty, so feeds are fetched
in parallel while each feed stays in page order (cursor pagination is
serial by nature). Each page is tried up to ``attempts`` times in all,
sleeping ``backoff`` seconds after every failed attempt, and the last error
is raised when all fail. A body that is not JSON fails at once (it is
never retried, and is not silently turned into NULLs). The task pauses
``pause`` seconds after every page and stops if a cursor repeats.

The rows are landed pages: ``feed, page_no, request_url, fetched_at, body, error``.
With ``strict`` off, a page that stays unreadable after all attempts has its
reason in ``error``, and the feed goes on from its next known start, if any.
Land them once (for example with :func:`land_pages`) and read everything
else from the landed table: a retried task would fetch again.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The reader classes travel to the executors by value, so the fetch runs
# there even where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "feed string, page_no int, request_url string, fetched_at timestamp, body string, error string"
DEFAULT_HEADERS = {"User-Agent": "Mozilla/5.0"}


class FetchError(RuntimeError):
    """A page could not be fetched after all attempts."""


def http_fetch(url: str, headers: dict, timeout: float) -> str:
    """GET ``url`` and return the body text; HTTP errors (4xx included) raise."""
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read().decode("utf-8")


def fetch_with_retries(fetch: Callable, url: str, headers: dict, timeout: float, attempts: int,
                       backoff: float, sleep: Callable[[float], None] = time.sleep) -> str:
    last: Exception | None = None
    for _ in range(attempts):
        try:
            return fetch(url, headers, timeout)
        except Exception as exc:  # any request error is retried, as the feed's client did
            last = exc
            sleep(backoff)
    raise FetchError(f"{url}: {attempts} attempts failed") from last


def page_cursor(body: str) -> str | None:
    """The next URL of a page body; raises ValueError if the body is no page."""
    data = json.loads(body)
    if not isinstance(data, dict) or not isinstance(data.get("results"), list):
        raise ValueError("not a page: no list of results")
    info = data.get("info")
    following = info.get("next") if isinstance(info, dict) else None
    return following if isinstance(following, str) and following else None


def fetch_readable(fetch: Callable, url: str, headers: dict, timeout: float, attempts: int, backoff: float,
                   sleep: Callable[[float], None]) -> tuple[str | None, str | None, str | None]:
    """(body, next URL, error): an unreadable answer counts as a failed attempt, like a request error."""
    body, error = None, None
    for attempt in range(attempts):
        try:
            body = fetch(url, headers, timeout)
            return body, page_cursor(body), None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            sleep(backoff)
    return body, None, f"{attempts} attempts failed, last with {error}"


def follow_feed(seed: str, fetch: Callable = http_fetch, headers: dict | None = None, attempts: int = 5,
                timeout: float = 30.0, backoff: float = 5.0, pause: float = 1.0,
                sleep: Callable[[float], None] = time.sleep, strict: bool = True,
                starts: list[tuple[int, str]] | None = None) -> Iterator[tuple]:
    """Yield (feed, page_no, request_url, fetched_at, body, error) for every page of one feed.

    ``starts``: (page number, URL) pairs to begin at, the seed as page 1 by default; each is
    followed until its pages end or one was already fetched. With ``strict``, a page that
    cannot be fetched, or is not JSON, raises. Otherwise it is retried and, if it stays
    unreadable, returned with its ``error``, and the feed resumes at its next start.
    """
    headers = dict(headers or DEFAULT_HEADERS)
    seen: set[str] = set()
    for page_no, url in sorted(starts or [(1, seed)]):
        while url and url not in seen:
            seen.add(url)
            if strict:
                body, error = fetch_with_retries(fetch, url, headers, timeout, attempts, backoff, sleep), None
                data = json.loads(body)  # malformed JSON is never retried
                following = page_cursor(body) if isinstance(data, dict) and isinstance(data.get("results"), list) else None
            else:
                body, following, error = fetch_readable(fetch, url, headers, timeout, attempts, backoff, sleep)
            yield (seed, page_no, url, _dt.datetime.now(_dt.timezone.utc), body, error)
            url, page_no = following, page_no + 1
            sleep(pause)


class _SeedPartition(InputPartition):
    def __init__(self, seed: str, starts: list | None = None):
        super().__init__(seed)
        self.seed = seed
        self.starts = starts


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Callable, starts: dict):
        self.options = options
        self.fetch = fetch
        self.starts = starts

    def partitions(self):
        return [_SeedPartition(seed, starts) for seed, starts in self.starts.items()]

    def read(self, partition):
        o = self.options
        self.starts = {}
        headers = json.loads(o["headers"]) if o.get("headers") else None
        yield from follow_feed(
            partition.seed, self.fetch, headers, attempts=int(o.get("attempts", 5)),
            timeout=float(o.get("timeout", 30)), backoff=float(o.get("backoff", 5)),
            pause=float(o.get("pause", 1)), strict=o.get("strict", "true").lower() == "true",
            starts=partition.starts)


def paged_api_source(starts: dict[str, list | None], fetch: Callable = http_fetch, name: str = "paged_json"):
    """A data source class for paged feeds using ``fetch(url, headers, timeout) -> text``.

    ``starts`` maps each feed's seed to where to begin (see :func:`follow_feed`).

    The fetch function travels with the class to the executors, so a test can
    inject one that serves local files.
    """

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return PagedApiReader(self.options, fetch, starts)

    return PagedApiSource


def fetch_pages(spark: SparkSession, seeds: list[str] | dict[str, list[tuple[int, str]]], fetch: Callable = http_fetch, headers: dict | None = None,
                attempts: int = 5, timeout: float = 30.0, backoff: float = 5.0, pause: float = 1.0,
                strict: bool = True) -> DataFrame:
    """Read every page of the given feeds (one task per feed) as a DataFrame of landed pages.

    ``seeds`` lists the feeds, or maps them to the (page number, URL) pairs to begin at.
    """
    source = paged_api_source(seeds if isinstance(seeds, dict) else dict.fromkeys(seeds), fetch)
    spark.dataSource.register(source)
    reader = (spark.read.format(source.name()).option("attempts", attempts).option("timeout", timeout)
              .option("backoff", backoff).option("pause", pause).option("strict", str(strict).lower()))
    if headers:
        reader = reader.option("headers", json.dumps(headers))
    return reader.load()


def with_page_ids(pages: DataFrame) -> DataFrame:
    """Give fetched pages a 64-bit landing id derived from what was fetched and when."""
    return pages.select(F.xxhash64("feed", "page_no", "request_url", "fetched_at").alias("page_id"), "*")


def incomplete_feeds(landed: DataFrame) -> DataFrame:
    """(feed, page_no, request_url, error) of every page that could not be read: what its feed lacks from there on."""
    return landed.where(F.col("error").isNotNull()).select("feed", "page_no", "request_url", "error")


def land_pages(pages: DataFrame, path: str) -> DataFrame:
    """Append fetched pages, with landing ids, to the landed-pages table at ``path``.

    The fetch runs exactly once, inside this write; the returned frame reads
    the landed rows back.
    """
    with_page_ids(pages).write.mode("append").parquet(path)
    return pages.sparkSession.read.parquet(path)
