"""Test fetching with fake transports and sockets. No test accesses the network."""

import gzip
import io
import pickle
import socket
import ssl
import threading
import time
import urllib.error
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    at,
    make_attempt,
    make_df,
    read_output_lines,
    pages_from_attempts,
    rows,
    scripts,
    write_file,
)
from webstrata.jobs import crawl
from webstrata.operators.detect import profiles
from webstrata.sources import http
from webstrata.sources.http import HttpResponse, HttpTransport
from webstrata.sources.store import Store
from webstrata.sources.tables import FETCHED, read_responses

HEADERS = [("Server", "Apache"), ("server", "nginx")]
FAILURES = {
    "timeout": TimeoutError(),
    "dns": urllib.error.URLError(socket.gaierror()),
    "tls": urllib.error.URLError(ssl.SSLError()),
    "connect": ConnectionResetError(),
    "bug": ZeroDivisionError(),
}


@dataclass
class FakeTransport:
    """Transport that responds or raises based on the first hostname label and logs each request to its own file."""

    log: Path

    def __call__(self, url: str) -> HttpResponse:
        (self.log / uuid.uuid4().hex).write_text(url)
        label = url.removeprefix("https://").split(".")[0]
        if label in FAILURES:
            raise FAILURES[label]
        return HttpResponse(
            int(label) if label.isdigit() else 200, HEADERS, scripts("vue.js")
        )

    def requests(self) -> list[str]:
        return sorted(file.read_text() for file in self.log.iterdir())


@pytest.fixture
def transport(tmp_path_factory):
    return FakeTransport(tmp_path_factory.mktemp("requests"))


def domain_list(spark, *domains):
    return make_df(spark, "domains", [(domain,) for domain in domains]).coalesce(1)


def test_fetch_stores_every_entry_and_requests_each_valid_entry_once(
    spark, tmp_path, transport
):
    valid_domains = [
        "Étoile.test",
        "a.test",
        "a.test",
        "404.test",
        *(f"{name}.test" for name in FAILURES),
    ]
    invalid_domains = [None, "", " a.test", "a.test/x", "a.test\n"]
    domains = domain_list(spark, *valid_domains, *invalid_domains).repartition(12)
    responses = crawl.fetch_domains(
        domains, str(tmp_path), transport, pace=crawl.Pace(batch_rows=5)
    )

    assert rows(responses, "status", "error") == [
        *[(None, "bad_domain")] * 5,
        *((None, error) for error in ("connect", "connect", "dns", "timeout", "tls")),
        *[(200, None)] * 3,
        (404, None),
    ]
    page = responses.filter(responses.domain == "Étoile.test").first()
    assert (page.url, page.headers, page.via_proxy) == (
        "https://Étoile.test",
        HEADERS,
        False,
    )
    assert responses.select("response_id").distinct().count() == 14
    assert len(Store(spark, str(tmp_path)).folders(FETCHED)) == 3
    assert transport.requests() == sorted(
        f"https://{domain}" for domain in valid_domains
    )


def test_live_scan_writes_one_line_per_successful_fetch(
    spark, tmp_path, transport, caplog
):
    entries = [("a.test",), ("a.test",), ("500.test",), ("dns.test",), (None,)]
    domains_path = write_file(tmp_path / "list.parquet", "domains", entries)
    with caplog.at_level("INFO", "webstrata"):
        scan = crawl.scan_domains(spark, domains_path, str(tmp_path / "out"), transport)
    output_lines = read_output_lines(tmp_path / "out" / "profiles")
    assert output_lines == ['{"domain":"a.test","technologies":["Nginx","Vue"]}'] * 2
    assert scan.total == 4 and "Total technologies detected: 4" in caplog.messages


@contextmanager
def stopping_at_second_batch(monkeypatch):
    original_fetch = http.fetch
    should_fetch = iter([True, False])

    def fetch_or_interrupt(*args):
        if not next(should_fetch):
            raise KeyboardInterrupt
        return original_fetch(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(http, "fetch", fetch_or_interrupt)
        yield crawl.Pace(batch_rows=2, batches_at_once=1)


def test_interrupted_scan_resumes_without_duplicate_requests_or_output(
    spark, tmp_path, transport, monkeypatch
):
    names = [f"site{i}.test" for i in range(6)]
    domains_path = write_file(tmp_path / "list.parquet", "domains", zip(names))
    output_dir = str(tmp_path / "out")
    with stopping_at_second_batch(monkeypatch) as batch_config:
        crawl.scan_domains(
            spark, domains_path, output_dir, transport, pace=batch_config
        )
    for _ in range(2):
        assert (
            crawl.scan_domains(spark, domains_path, output_dir, transport).total == 12
        )
        assert len(read_output_lines(tmp_path / "out" / "profiles")) == 6
        assert transport.requests() == [f"https://{name}" for name in names]
    other_path = write_file(tmp_path / "other.parquet", "domains", [("other.test",)])
    assert rows(
        crawl.scan_domains(spark, other_path, output_dir, transport).lines, "domain"
    ) == [("other.test",)]


def test_batches_run_concurrently_and_new_crawl_date_refetches(
    spark, tmp_path, transport, monkeypatch
):
    original_fetch = http.fetch
    barrier = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(
        http, "fetch", lambda *args: (barrier.wait(), original_fetch(*args))[1]
    )
    for day in (1, 1, 2):
        domains = domain_list(spark, "a.test", "b.test")
        batch_config = crawl.Pace(batch_rows=1)
        assert (
            crawl.fetch_domains(
                domains, str(tmp_path), transport, date(2025, 1, day), batch_config
            ).count()
            == 2
        )
    assert (
        len(transport.requests()) == read_responses(spark, str(tmp_path)).count() == 4
    )


def test_interrupted_fetch_keeps_completed_batches_and_resumes_idempotently(
    spark, tmp_path, transport, monkeypatch
):
    names = [f"site{i}.test" for i in range(5)] + ["timeout.test"]
    domains = domain_list(spark, *names)
    store_path = str(tmp_path)
    with stopping_at_second_batch(monkeypatch) as batch_config:
        crawl.fetch_domains(domains, store_path, transport, pace=batch_config)
    partial_crawl = read_responses(spark, store_path)
    assert partial_crawl.count() == 2

    first, second = (
        rows(
            crawl.resume_crawl(domains, partial_crawl, f"{store_path}/rest", transport)
        )
        for _ in range(2)
    )
    assert first == second
    assert [(domain,) for domain, origin, *_ in first if origin != "resumed"] == rows(
        partial_crawl, "domain"
    )
    assert [outcome for _, _, *outcome in first] == [[200, "Nginx,Vue"]] * 5 + [
        [None, None]
    ]
    assert transport.requests() == [f"https://{name}" for name in names]


def test_offline_resume_reuses_earlier_crawls_and_is_idempotent(spark, tmp_path):
    responses = [
        make_attempt(1, "old.test", scripts("vue")),
        make_attempt(2, "done.test", status=403, crawl_date=date(2025, 2, 1)),
    ]
    entries = [
        ("old.test",),
        ("done.test",),
        ("new.test",),
        ("late.test", None, at(days=26)),
    ]
    inputs = make_df(spark, "domains", entries), make_df(spark, "responses", responses)
    for _ in range(2):
        assert rows(crawl.resume_crawl(*inputs, str(tmp_path), None)) == [
            ("done.test", "stored", 403, None),
            ("new.test", "resumed", None, None),
            ("old.test", "resumed", 200, "Vue"),
        ]
    assert len(Store(spark, str(tmp_path)).folders(FETCHED)) == 1


def test_task_is_limited_to_16_concurrent_requests():
    lock = threading.Lock()
    in_flight = set()
    in_flight_counts = []

    def slow_transport(url):
        with lock:
            in_flight.add(url)
            in_flight_counts.append(len(in_flight))
        time.sleep(0.2)
        with lock:
            in_flight.remove(url)
        return HttpResponse(200, [], "")

    results = list(
        http._fetch_all(
            ({"url": str(n)} for n in range(50)),
            slow_transport,
            http.MAX_CONCURRENT_REQUESTS,
        )
    )
    assert len(results) == 50 and max(in_flight_counts) == 16


class FakeSocket:
    """Socket shared by all connections that records addresses, timeouts and sent data, and replays queued responses."""

    def __init__(self):
        self.replies = []
        self.addresses = []
        self.timeouts = []
        self.sent = b""

    def connect(self, address, timeout, *_):
        self.addresses.append(address)
        self.timeouts.append(timeout)
        return self

    def makefile(self, *_):
        return io.BufferedReader(io.BytesIO(self.replies.pop(0)))

    def sendall(self, data):
        self.sent += data

    def settimeout(self, timeout):
        self.timeouts.append(timeout)

    def setsockopt(self, *_):
        pass

    def close(self):
        pass

    def reply(self, status: int, *headers: str, body: bytes = b""):
        self.replies.append(
            "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
        )


@pytest.fixture
def wire(monkeypatch):
    fake_socket = FakeSocket()
    monkeypatch.setattr(socket, "create_connection", fake_socket.connect)
    monkeypatch.setattr(ssl.SSLContext, "wrap_socket", lambda _, sock, **__: sock)
    return fake_socket


def test_transport_follows_redirects_and_keeps_repeated_headers(wire):
    wire.reply(301, "Location: https://www.shop.test/home")
    wire.reply(
        200,
        "Server: a",
        "Via: b",
        "server: c",
        "Content-Encoding: gzip",
        body=gzip.compress("café".encode()),
    )
    response = HttpTransport(connect_timeout=3, read_timeout=7)("https://étoile.test")
    assert response == (
        200,
        [("Server", "a"), ("Via", "b"), ("server", "c"), ("Content-Encoding", "gzip")],
        "café",
    )
    assert wire.addresses == [("xn--toile-9ra.test", 443), ("www.shop.test", 443)]
    assert wire.timeouts == [3, 7, 3, 7]


@pytest.mark.parametrize(
    ("charset", "text"),
    [("latin-1", "café"), ("nonsense", "caf\N{REPLACEMENT CHARACTER}")],
)
def test_transport_decodes_error_responses_using_declared_charset(wire, charset, text):
    wire.reply(403, f"Content-Type: text/html; charset={charset}", body=b"caf\xe9")
    response = HttpTransport()("https://shop.test")
    assert (response.status, response.body, wire.timeouts) == (403, text, [10, 10])


def test_transport_tunnels_through_an_authenticated_proxy(wire):
    # Dummy credentials for this test.
    transport = HttpTransport(proxy="http://user:made-up@proxy.test:7000")
    wire.reply(200)
    wire.reply(204)
    assert transport("https://shop.test").status == 204
    assert wire.addresses == [("proxy.test", 7000)]
    assert (
        wire.sent.startswith(b"CONNECT shop.test:443")
        and wire.sent.count(b"Basic dXNlcjptYWRlLXVw") == 1
    )
    assert "made-up" not in repr(transport)
    assert pickle.loads(pickle.dumps(transport)) == transport


@pytest.mark.parametrize(
    ("replies", "settings", "error"),
    [
        ([(302, "Location: /again")] * 20, {}, "too_many_redirects"),
        ([(302, "Location: ftp://shop.test/")], {}, "connect"),
        ([(200,)], {"max_bytes": 25}, "too_large"),
        ([(302, "Location: /next")], {"max_bytes": 40}, "too_large"),
        ([(200,)], {"answer_timeout": -1}, "timeout"),
        ([(200, "Content-Length: 99")], {}, "connect"),
    ],
)
def test_transport_reports_error_instead_of_partial_response(
    wire, replies, settings, error
):
    for reply in replies:
        wire.reply(*reply, body=b"0123456789")
    assert (
        http._fetch_one({"url": "https://shop.test"}, HttpTransport(**settings)).get(
            "error"
        )
        == error
    )


@pytest.mark.parametrize(
    ("n_hops", "error"), [(20, None), (32, None), (33, "too_many_redirects")]
)
def test_transport_follows_up_to_32_redirects(wire, n_hops, error):
    for hop in range(n_hops):
        wire.reply(302, f"Location: /{hop}")
    wire.reply(200)
    assert (
        http._fetch_one({"url": "https://shop.test"}, HttpTransport()).get("error")
        == error
    )


def test_20_megabyte_page_is_fetched_and_profiled(spark, wire):
    wire.reply(200, body=b"x" * (20 << 20) + scripts("vue.js").encode())
    page = make_attempt(1, body=HttpTransport()("https://shop.test").body)
    assert rows(profiles(pages_from_attempts(spark, [page])), "technologies") == [
        ("Vue",)
    ]


def test_transport_enforces_size_limit_after_decompression(wire):
    wire.reply(200, "Content-Encoding: gzip", body=gzip.compress(bytes(100_000)))
    with pytest.raises(http.ResponseTooLarge):
        HttpTransport(max_bytes=1_000)("https://shop.test")


def test_transport_decodes_chunked_response(wire):
    wire.reply(
        200, "Transfer-Encoding: chunked", body=b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    )
    assert HttpTransport()("https://shop.test").body == "abc"
