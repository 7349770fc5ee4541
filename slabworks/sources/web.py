"""Web clients that fetch over live HTTP or replay recorded responses."""

import codecs
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import cached_property, partial
from http.client import HTTPException
from threading import Semaphore, Thread
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from slabworks.functions.charsets import FALLBACK_CHARSET, decode_page
from slabworks.functions.links import host
from slabworks.operators.keyed import last_per_key
from slabworks.operators.rowwise import derive_columns
from slabworks.operators.sieve import join_payloads
from slabworks.runtime import materialize_as_table
from slabworks.schemas import BYTES, INT, TEXT, struct_of

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
PAGE_KEY = ["crawl_id", "page_no"]

# Request English pages because the keywords are in English.
DEFAULT_HEADERS = {"User-Agent": "slabworks", "Accept-Language": "en-US,en;q=0.5"}


def body_if_ok(body_col: str) -> Column:
    """Return ``body_col`` where ``status`` is 200, or null so that error bodies are ignored."""
    return when(col("status") == HTTP_OK, col(body_col)).alias(body_col)


def decode_bodies(
    responses: DataFrame, fallback_charset: str = FALLBACK_CHARSET
) -> DataFrame:
    """Decode each response, replacing its ``body`` and declared ``charset`` columns.

    Outputs ``html``, the resolved ``charset`` and its detection source, ``found_by``. All three
    are null if the body is null.
    """

    def decode(body: bytes | None, declared_charset: str | None) -> tuple | None:
        return (
            None
            if body is None
            else decode_page(body, declared_charset, fallback_charset)
        )

    codecs.lookup(fallback_charset)
    input_cols = ["body", "charset"]
    output_schema = struct_of(html=TEXT, charset=TEXT, found_by=TEXT)
    return derive_columns(responses, decode, input_cols, output_schema, drop=input_cols)


class WebClient(Protocol):
    """Fetches a DataFrame of requests without retries. A null status means no response."""

    def get_pages(self, requests: DataFrame) -> DataFrame:
        """Add ``status`` and ``html`` to rows of crawl_id, page_no, url and base_url."""

    def get_photos(self, requests: DataFrame) -> DataFrame:
        """Add ``status`` and ``image_bytes`` to rows with distinct values of ``image_url``."""


@dataclass(frozen=True)
class ReplayWebClient:
    """Serves the latest recorded fetch for each request, to replay crawls offline."""

    pages: DataFrame | None = None
    photos: DataFrame | None = None

    def get_pages(self, requests: DataFrame) -> DataFrame:
        """See :class:`WebClient`."""
        return self._answer_pages(requests)

    def get_photos(self, requests: DataFrame) -> DataFrame:
        """See :class:`WebClient`."""
        return self._answer_photos(requests)

    @cached_property
    def _answer_pages(self) -> Callable[[DataFrame], DataFrame]:
        return _build_replay_lookup(self.pages, PAGE_KEY, "html")

    @cached_property
    def _answer_photos(self) -> Callable[[DataFrame], DataFrame]:
        return _build_replay_lookup(self.photos, ["image_url"], "image_bytes")


def _build_replay_lookup(
    fetches: DataFrame | None, key_cols: list[str], body_col: str
) -> Callable:
    """Build a function that joins requests to their latest recorded fetch.

    The latest fetches are computed once, without bodies, so only requested bodies are shuffled.
    """
    if fetches is None:
        raise ValueError(f"no fetches with {body_col} were recorded")
    fetches = fetches.withColumnRenamed("fetch_id", "_recorded")
    metadata = fetches.select(*key_cols, "_recorded", "status")
    latest = materialize_as_table(last_per_key(metadata, key_cols, ["_recorded"]))
    bodies = fetches.select("_recorded", body_if_ok(body_col))

    def lookup_responses(requests: DataFrame) -> DataFrame:
        matched = requests.join(latest, key_cols, "left")
        return join_payloads(matched, bodies, "_recorded", spread_by=key_cols).drop(
            "_recorded"
        )

    return lookup_responses


class Response(NamedTuple):
    """An HTTP response."""

    status: int
    body: bytes = b""
    charset: str | None = None


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a GET request. Only HTTP(S) is allowed because URLs come from crawled pages."""
    parts = urlsplit(url)
    if parts.scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url}")
    path, query = (
        quote(part, "%/:=&?~+!$,;'@()*[]") for part in (parts.path, parts.query)
    )
    request = Request(
        parts._replace(path=path, query=query).geturl(), headers=dict(headers)
    )
    deadline = time.monotonic() + timeout
    body = bytearray()
    try:
        with urlopen(request, timeout=timeout) as response:
            while chunk := response.read1(1 << 16):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
            # The final read raises if the body is shorter than its Content-Length.
            body += response.read()
            return Response(
                response.status, bytes(body), response.headers.get_content_charset()
            )
    except HTTPError as error:
        with error:
            return Response(error.code)


@dataclass(frozen=True)
class LiveWeb:
    """Fetches on the executors, using ``tasks`` (default: one per core) with ``threads`` each.

    Concurrent requests per host are limited to ``slots_per_host`` regardless of cluster size, and
    a slot backs off for ``pause`` seconds after an HTTP 429. A request that exceeds ``timeout``
    seconds gets a null status. ``headers`` extend or override the defaults. ``charset`` is the
    fallback for pages that declare none and are not UTF-8.
    """

    timeout: float = 10.0
    headers: Mapping[str, str] = field(default_factory=dict)
    charset: str = FALLBACK_CHARSET
    tasks: int | None = None
    threads: int = 4
    slots_per_host: int = 4
    pause: float = 5.0
    transport: Callable[[str, Mapping[str, str], float], Response] = http_get

    def get_pages(self, requests: DataFrame) -> DataFrame:
        """See :class:`WebClient`."""
        return decode_bodies(self._fetch(requests, "url", "base_url"), self.charset)

    def get_photos(self, requests: DataFrame) -> DataFrame:
        """See :class:`WebClient`."""
        responses = self._fetch(requests, "image_url")
        return responses.drop("charset").withColumnRenamed("body", "image_bytes")

    def _fetch(self, requests: DataFrame, url: str, *referer_cols: str) -> DataFrame:
        """Fetch requests partitioned by slot, so each slot runs serially within a single task."""
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        slot = xxhash64(host(url), pmod(xxhash64(url), lit(self.slots_per_host)))
        partitioned = requests.withColumn("_slot", slot).repartition(num_tasks, "_slot")
        return derive_columns(
            partitioned.sortWithinPartitions(F.hash(url)),
            partial(self._get, {}),
            ["_slot", url, *referer_cols],
            struct_of(status=INT, body=BYTES, charset=TEXT),
            drop=["_slot"],
            threads=self.threads,
        )

    def _get(
        self, slot_locks: dict, slot: int, url: str, referer: str = ""
    ) -> tuple | None:
        headers = DEFAULT_HEADERS | (
            {"Referer": quote(referer, "%/:=&?")} if referer else {}
        )
        headers |= {name.title(): value for name, value in self.headers.items()}
        with slot_locks.setdefault(slot, Semaphore()):
            try:
                response = _call_with_deadline(
                    self.timeout, partial(self.transport, url, headers, self.timeout)
                )
            except (HTTPException, OSError, ValueError):
                return None
            if response.status == HTTP_TOO_MANY_REQUESTS:
                time.sleep(self.pause)
        return (
            response.status,
            response.body if response.status == HTTP_OK else None,
            response.charset,
        )


def _call_with_deadline(seconds: float, func: Callable[[], Response]) -> Response:
    """Run ``func`` in a thread with an overall deadline, as socket timeouts reset on every byte."""
    future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    Thread(target=run, daemon=True).start()
    return future.result(seconds)
