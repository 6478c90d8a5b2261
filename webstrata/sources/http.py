"""Fetch home pages from inside Spark tasks."""

import gzip
import http.client
import io
import math
import socket
import ssl
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from itertools import batched
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webstrata.sources import schemas

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CONCURRENT_REQUESTS = 16
MAX_REDIRECTS = 32
_ROWS_PER_ARROW_BATCH = 64
_VALID_DOMAIN_PATTERN = r"^[\p{L}0-9.-]++\z"
_OUTCOMES_SCHEMA = (
    "response_id bigint, domain string, url string, fetched_at timestamp, elapsed_ms int, "
    f"status int, error string, headers {schemas.HEADERS}, body string"
)


class HttpResponse(NamedTuple):
    """An HTTP response with any status code. Headers keep their original order, including duplicates."""

    status: int
    headers: list[tuple[str, str]]
    body: str


Transport = Callable[[str], HttpResponse]
"""A callable that fetches a URL and raises if there is no response. Must be picklable and thread-safe."""


class TooManyRedirects(Exception):
    """Raised on a redirect loop or when the redirect limit is exceeded."""


class ResponseTooLarge(Exception):
    """Raised when the response or its decompressed body exceeds the transport's size limit."""


# Maps exception types to stored error names. Any other exception is recorded as "connect".
_ERROR_NAMES = {
    TimeoutError: "timeout",
    socket.gaierror: "dns",
    ssl.SSLError: "tls",
    UnicodeError: "bad_domain",
    TooManyRedirects: "too_many_redirects",
    ResponseTooLarge: "too_large",
}


class _LimitedReader(io.RawIOBase):
    """A stream wrapper that enforces time and size limits while reading a single response."""

    def __init__(self, source: io.RawIOBase, timeout_seconds: float, max_bytes: float):
        self.source = source
        self.deadline = time.monotonic() + timeout_seconds
        self.bytes_left = max_bytes

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        n_bytes = self.source.readinto(buffer)
        self.bytes_left -= n_bytes
        if self.bytes_left < 0:
            raise ResponseTooLarge
        if time.monotonic() > self.deadline:
            raise TimeoutError
        return n_bytes

    def close(self) -> None:
        self.source.close()
        super().close()


class _LimitedHandler(urllib.request.HTTPHandler, urllib.request.HTTPSHandler):
    """A handler that applies a transport's limits to every connection, including redirects."""

    def __init__(self, limits: "HttpTransport"):
        super().__init__(context=ssl.create_default_context())
        self.limits = limits

    def do_open(self, http_class, req, **connection_args):
        limits = self.limits

        class LimitedResponse(http.client.HTTPResponse):
            def __init__(self, *args, **kwargs):
                super().__init__(*args, **kwargs)
                self.fp = io.BufferedReader(
                    _LimitedReader(
                        self.fp.detach(), limits.answer_timeout, limits.max_bytes
                    )
                )

        class LimitedConnection(http_class):
            response_class = LimitedResponse

            def connect(self):
                super().connect()
                self.sock.settimeout(limits.read_timeout)

        return super().do_open(LimitedConnection, req, **connection_args)


@dataclass(frozen=True)
class HttpTransport:
    """An HTTP client that follows redirects and optionally uses a proxy. Timeouts are in seconds.

    By default, response size and duration are unlimited as long as data keeps arriving. Set ``answer_timeout`` or
    ``max_bytes`` to fail requests whose response exceeds those limits. Truncated bodies are never stored.
    """

    proxy: str | None = field(default=None, repr=False)
    """The proxy URL, e.g. ``http://user:password@host:port``."""
    connect_timeout: float = 10
    read_timeout: float = 10
    max_redirects: int = MAX_REDIRECTS
    answer_timeout: float = math.inf
    max_bytes: float = math.inf

    def __call__(self, url: str) -> HttpResponse:
        url_parts = urlsplit(url)
        ascii_url = url_parts._replace(
            netloc=url_parts.netloc.encode("idna").decode()
        ).geturl()
        try:
            response = self._opener.open(ascii_url, timeout=self.connect_timeout)
        except urllib.error.HTTPError as error:
            if error.reason.startswith(urllib.request.HTTPRedirectHandler.inf_msg):
                error.close()
                raise TooManyRedirects(url) from error
            response = error
        with response:
            return HttpResponse(
                response.status, response.getheaders(), self._read_text(response)
            )

    def __getstate__(self) -> dict:
        # Exclude the cached opener from pickling; each task builds its own.
        return {name: value for name, value in vars(self).items() if name != "_opener"}

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        # Register handlers explicitly to restrict redirects to HTTP and HTTPS.
        opener = urllib.request.OpenerDirector()
        opener.addheaders = [("User-Agent", "webstrata"), ("Accept-Encoding", "gzip")]
        redirect_handler = urllib.request.HTTPRedirectHandler()
        redirect_handler.max_redirections = self.max_redirects
        for handler in (
            urllib.request.ProxyHandler(
                {"http": self.proxy, "https": self.proxy} if self.proxy else {}
            ),
            _LimitedHandler(self),
            redirect_handler,
            urllib.request.HTTPErrorProcessor(),
            urllib.request.HTTPDefaultErrorHandler(),
            urllib.request.UnknownHandler(),
        ):
            opener.add_handler(handler)
        return opener

    def _read_text(self, response: http.client.HTTPResponse) -> str:
        is_gzipped = response.getheader("Content-Encoding", "").lower() == "gzip"
        stream = gzip.GzipFile(fileobj=response) if is_gzipped else response
        body = (
            stream.read(int(self.max_bytes) + 1)
            if math.isfinite(self.max_bytes)
            else stream.read()
        )
        if len(body) > self.max_bytes:
            raise ResponseTooLarge
        if response.length:
            raise http.client.IncompleteRead(body, response.length)
        return _decode_body(body, response.headers.get_content_charset("utf-8"))


def _decode_body(body: bytes, charset: str) -> str:
    """Decode the body with its declared charset, falling back to UTF-8 if it is unknown or yields invalid text."""
    try:
        return body.decode(charset, "replace").encode().decode()
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def fetch(
    work: DataFrame,
    transport: Transport,
    n_tasks: int,
    requests_at_once: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Request ``https://<domain>`` once for each row. Failures are recorded in the ``error`` column.

    Every action on the result resends the requests, so write it to storage before any other use.
    """
    schema = StructType.fromDDL(_OUTCOMES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for outcomes in batched(
            _fetch_all(rows, transport, requests_at_once), _ROWS_PER_ARROW_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(outcomes), arrow_schema)

    url = F.when(
        F.col("domain").rlike(_VALID_DOMAIN_PATTERN),
        F.concat(F.lit("https://"), "domain"),
    )
    requests = work.select("response_id", "domain", url.alias("url")).repartition(
        n_tasks, "response_id"
    )
    via_proxy = bool(getattr(transport, "proxy", None))
    return requests.mapInArrow(fetch_partition, schema).withColumn(
        "via_proxy", F.lit(via_proxy)
    )


def _fetch_all(
    rows: Iterable[dict], transport: Transport, requests_at_once: int
) -> Iterator[dict]:
    """Yield outcomes as requests complete. A slow site blocks only one thread, and response buffering is bounded."""
    with ThreadPoolExecutor(requests_at_once) as pool:
        pending = set()
        for row in rows:
            if len(pending) == requests_at_once:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
            pending.add(pool.submit(_fetch_one, row, transport))
        yield from (future.result() for future in as_completed(pending))


def _fetch_one(row: dict, transport: Transport) -> dict:
    fetched_at = datetime.now(UTC)
    start_time = time.monotonic()
    try:
        outcome = (
            transport(row["url"])._asdict() if row["url"] else {"error": "bad_domain"}
        )
    except Exception as error:
        outcome = {"error": _classify_error(error)}
    return (
        row
        | outcome
        | {
            "fetched_at": fetched_at,
            "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
        }
    )


def _classify_error(error: Exception) -> str:
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    return next(
        (
            name
            for error_type, name in _ERROR_NAMES.items()
            if isinstance(cause, error_type)
        ),
        "connect",
    )
