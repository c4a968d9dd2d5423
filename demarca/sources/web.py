"""Probing URLs over HTTP."""

import http.client
import ipaddress
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import get_shuffle_partitions
from demarca.operators.links import host

TIMEOUT_SECONDS = 20
REQUESTS_PER_TASK = 8
TASKS_PER_HOST = 16
# Reserved top-level domains that never resolve to a public server (RFC 2606).
RESERVED_DOMAINS = ("example", "invalid", "localhost", "test")

Fetch = Callable[[str], int | None]

_PROBE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "started": pa.int64(),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
    }
)


class PublicRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Follow redirects only to public URLs; treat any other redirect as the final response."""

    def redirect_request(self, request, response, code, message, headers, url):
        if not _is_public_url(urllib.parse.urlsplit(url)):
            return None
        return super().redirect_request(request, response, code, message, headers, url)


def _open_url(url: str, timeout: float) -> http.client.HTTPResponse:
    return urllib.request.build_opener(PublicRedirectHandler).open(url, timeout=timeout)


def final_status(url: str, open_url: Callable = _open_url) -> int | None:
    """Return the GET status after redirects, or None without a response. The body is not read."""
    try:
        parsed_url = urllib.parse.urlsplit(url)
        if not _is_public_url(parsed_url):
            return None
        encoded_url = parsed_url._replace(
            path=urllib.parse.quote(parsed_url.path, safe="%/:@!$&'()*+,;="),
            query=urllib.parse.quote(parsed_url.query, safe="%/:@!$&'()*+,;=?"),
        )
        with open_url(encoded_url.geturl(), timeout=TIMEOUT_SECONDS) as response:
            return response.status
    except urllib.error.HTTPError as error:
        return error.code
    except (OSError, ValueError, http.client.HTTPException):
        return None


def _is_public_url(url: urllib.parse.SplitResult) -> bool:
    """Check for a public HTTP(S) URL, since end users cannot reach cluster-internal links.

    Hostnames and shorthand addresses such as ``127.1`` are checked by their resolved IP addresses.
    An unresolvable hostname raises ``OSError``, as a request to it would.
    """
    if url.scheme not in ("http", "https"):
        return False
    hostname = urllib.parse.unquote(url.hostname or "")
    try:
        return ipaddress.ip_address(hostname).is_global
    except ValueError:
        name, _, tld = hostname.rstrip(".").rpartition(".")
    if not name or tld in RESERVED_DOMAINS:
        return False
    address_infos = socket.getaddrinfo(hostname, None, type=socket.SOCK_STREAM)
    return all(
        ipaddress.ip_address(address[0]).is_global for *_, address in address_infos
    )


def probe_urls(
    urls_df: DataFrame,
    fetch: Fetch = final_status,
    tasks_per_host: int = TASKS_PER_HOST,
) -> DataFrame:
    """Fetch each ``url`` and add ``checked_at``, ``http_status`` and ``elapsed_ms``.

    The work is bound by latency rather than data size, so it uses a fixed partition count. Each
    host is salted across up to ``tasks_per_host`` partitions: enough to avoid stragglers on a hot
    host, and few enough that a large cluster does not overload it. Every action on the result
    repeats the requests, so materialize it before reusing it.
    """

    def probe_url(url: str) -> dict:
        start_micros = time.time_ns() // 1000
        start_monotonic = time.monotonic()
        status = fetch(url)
        elapsed_ms = int(1000 * (time.monotonic() - start_monotonic))
        return {
            "url": url,
            "started": start_micros,
            "http_status": status,
            "elapsed_ms": elapsed_ms,
        }

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                probes = list(pool.map(probe_url, batch["url"].to_pylist()))
                yield pa.RecordBatch.from_pylist(probes, _PROBE_SCHEMA)

    salt = F.pmod(F.hash("url"), tasks_per_host)
    return (
        urls_df.select("url")
        .repartition(get_shuffle_partitions(urls_df.sparkSession), host(), salt)
        .mapInArrow(
            probe_partition,
            "url STRING, started BIGINT, http_status INT, elapsed_ms INT",
        )
        .selectExpr(
            "url",
            "timestamp_micros(started) AS checked_at",
            "http_status",
            "elapsed_ms",
        )
    )
