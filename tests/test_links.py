import contextlib
import io
import random
import socket
import urllib.error
import urllib.request
from types import SimpleNamespace
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from demarca.operators import link_model
from demarca.operators.links import link_counts_as_of
from demarca.plans.links.probing import link_failure_model, link_probe_fetch
from demarca.plans.sheets.checks import metadata_findings
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.sources.web import PublicRedirectHandler, final_status, probe_urls
from tests import awkward
from tests.awkward import DEAD_URL, FLAKY_URL, GOOD_URL
from tests.support import at, collect_rows, query_relation, collect_sorted_tuples


def test_as_of_link_counts_match_brute_force_for_skewed_release(spark, make_tables):
    rng = random.Random(8)
    urls = ["hot"] * 200 + [f"u{i % 12}" for i in range(40)]
    probes = [
        (i, url, at(rng.randrange(60)), rng.choice([200, 200, 404, None]))
        for i, url in enumerate(urls)
    ]
    links = [
        (release, url) for release in ("busy", "quiet") for url in {*urls, "never"}
    ]
    cutoffs = [("busy", at(hour)) for hour in range(-1, 61)] + [
        ("quiet", at(30)),
        ("other", at(1)),
    ]
    expected = []
    for release, cutoff in cutoffs:
        release_urls = [url for name, url in links if name == release]
        prior_probes = sorted(
            (p for p in probes if p[1] in release_urls and p[2] <= cutoff),
            key=lambda p: (p[2], p[0]),
        )
        statuses = list({url: status for _, url, _, status in prior_probes}.values())
        expected.append(
            (release, cutoff, len(release_urls), len(statuses), statuses.count(200))
        )
    counts_df = link_counts_as_of(
        spark.createDataFrame(cutoffs, "release_id STRING, moment TIMESTAMP"),
        spark.createDataFrame(links, "release_id STRING, url STRING"),
        Tables(spark, make_tables(link_probes=probes))["link_probes"],
    )
    assert collect_sorted_tuples(counts_df) == sorted(expected)


def probe_history(n_urls: int) -> list[tuple]:
    """Generate five probes per URL. Some links fail permanently, and one host in five is flaky."""
    rng = random.Random(9)
    probes = []
    for url_id in range(n_urls):
        host = url_id % 10
        failure_step = rng.randrange(40)
        for step in range(5):
            transient_failure = rng.random() < (0.4 if host < 2 else 0.02)
            status = (
                404
                if step >= failure_step
                else rng.choice([503, None]) if transient_failure else 200
            )
            probes.append(
                (len(probes), f"https://h{host}.example/{url_id}", at(step), status, 10)
            )
    return probes


def test_model_beats_constant_baseline_without_label_leakage(
    spark, make_tables, out_dir
):
    probes = [*probe_history(1200), (-1, "probed once", at(0), 500, 1)]
    data_dir = make_tables(link_probes=probes + probes[:50])
    scored = collect_rows(link_failure_model(spark, data_dir, out_dir))
    test_labels = {probe[0]: probe[3] != 200 for probe in probes if probe[2] == at(4)}
    assert {row["probe_id"]: row["failed"] for row in scored} == test_labels

    train_labels = [probe[3] != 200 for probe in probes if probe[0] not in test_labels]
    baseline_mse = (
        sum(
            (sum(train_labels) / len(train_labels) - row["failed"]) ** 2
            for row in scored
        )
        / 1200
    )
    model_mse = sum((row["p_fail"] - row["failed"]) ** 2 for row in scored) / 1200
    assert model_mse < 0.9 * baseline_mse
    metrics = StoredTable(spark, f"{out_dir}/model_error").read().first()
    assert (metrics.model_error, metrics.constant_error) == pytest.approx(
        (model_mse, baseline_mse)
    )

    predictions = sorted((row["probe_id"], row["p_fail"]) for row in scored)
    flipped_probes = [
        (*p[:3], 200 if test_labels[p[0]] else 410, 999) if p[0] in test_labels else p
        for p in probes
    ]
    rerun_df = link_failure_model(spark, make_tables(link_probes=flipped_probes))
    assert collect_sorted_tuples(rerun_df, "probe_id", "p_fail") == predictions

    examples_df = link_model.with_model_features(Tables(spark, data_dir)["link_probes"])
    rescored_df = link_model.score(
        examples_df.filter("n_before = 4"),
        StoredTable(spark, f"{out_dir}/model").read(),
    )
    assert collect_sorted_tuples(rescored_df, "probe_id", "p_fail") == predictions


def test_each_url_is_fetched_once_and_appended(spark, awkward_dir, out_dir):
    def fake_fetch(url: str) -> int | None:
        return {"https": 200, "http": 404}.get(url.partition(":")[0])

    for _ in range(2):
        probes_df = link_probe_fetch(spark, awkward_dir, out_dir, fake_fetch)
        assert collect_sorted_tuples(probes_df, "url", "http_status") == sorted(
            [("ask", None), (GOOD_URL, 200), (DEAD_URL, 200), (FLAKY_URL, 404)]
        )
    probe_ids = {
        probe_id
        for (probe_id,) in collect_sorted_tuples(
            StoredTable(spark, f"{out_dir}/link_probes").read(), "probe_id"
        )
    }
    assert len(probe_ids) == 8
    assert min(probe_ids) > max(
        row["probe_id"] for row in query_relation(awkward_dir, "link_probes")
    )


def test_rules_use_probes_appended_to_data_dir(spark, make_tables):
    data_dir = make_tables(**awkward.tables())

    def get_failing_links() -> set[tuple]:
        findings_df = metadata_findings(spark, data_dir).filter(
            "reason IN ('unprobed', 'bad_status')"
        )
        return set(collect_sorted_tuples(findings_df, "found"))

    assert get_failing_links() == {("ask",), (DEAD_URL,)}
    link_probe_fetch(
        spark, data_dir, data_dir, lambda url: 200 if "://" in url else None
    )
    assert get_failing_links() == {("ask",)}


def test_hot_host_is_spread_across_bounded_number_of_tasks(spark):
    urls_df = spark.range(500).selectExpr("'https://busy.example/' || id AS url")
    probes_df = probe_urls(urls_df, lambda url: 200, tasks_per_host=3)
    partition_sizes = [
        n
        for (n,) in collect_sorted_tuples(
            probes_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert 1 < len(partition_sizes) <= 3 and sum(partition_sizes) == 500


@pytest.fixture
def name_service(monkeypatch):
    """Stub DNS resolution with fake records so that no DNS server is queried."""
    dns_records = {
        "example.org": ["93.184.215.14"],
        "example.com": ["93.184.215.14"],
        "inside.example.org": ["93.184.215.14", "169.254.0.9"],
    }
    original_getaddrinfo = socket.getaddrinfo

    def fake_getaddrinfo(host: str, port: int | None, *args, **kwargs):
        if port is not None:
            return original_getaddrinfo(host, port, *args, **kwargs)
        addresses = dns_records.get(host, [host])
        return [
            original_getaddrinfo(ip, None, flags=socket.AI_NUMERICHOST)[0]
            for ip in addresses
        ]

    monkeypatch.setattr(socket, "getaddrinfo", fake_getaddrinfo)


def test_final_status(name_service):
    requested_urls = []

    def fake_urlopen(url: str, timeout: float):
        """Stub HTTP requests; the URLs are fake and never contacted."""
        requested_urls.append(url)
        if url.endswith("gone"):
            raise urllib.error.HTTPError(url, 410, "Gone", None, None)
        if url.endswith("slow"):
            raise TimeoutError(timeout)
        return contextlib.nullcontext(SimpleNamespace(status=200))

    paths = ["é a%20b?q=1", "gone", "slow"]
    statuses = [
        final_status(f"https://example.org/{path}", fake_urlopen) for path in paths
    ]
    assert statuses == [200, 410, None]
    assert requested_urls[0] == "https://example.org/%C3%A9%20a%20b?q=1"
    for url in (
        "ask Kim",
        "file:///notes.txt",
        "http://",
        "http://[",
        "http://localhost/",
        "http://10.0.0.1/",
        "http://[::1]/",
        "http://127.1/",
        "http://0x7f.0.0.1/",
        "http://%31%30.0.0.1/",
        "http://inside.example.org/",
        "http://unknown.example.org/",
        GOOD_URL,
    ):
        assert final_status(url, fake_urlopen) is None
    assert len(requested_urls) == 3


def test_redirects_are_followed_to_public_addresses_only(name_service):
    class FakeHTTPHandler(urllib.request.HTTPHandler):
        """Stub HTTP requests; the URLs are fake and never contacted."""

        def http_open(self, request):
            requested_hosts.append(request.host)
            target = request.full_url.partition("?to=")[2]
            status = 302 if target else 200
            response = addinfourl(
                io.BytesIO(), {"location": target}, request.full_url, status
            )
            response.msg = ""
            return response

    requested_hosts = []
    opener = urllib.request.build_opener(PublicRedirectHandler, FakeHTTPHandler)
    assert (
        final_status("http://example.org/?to=http://example.com/", opener.open) == 200
    )
    assert final_status("http://example.org/?to=http://10.0.0.1/", opener.open) == 302
    assert (
        final_status("http://example.org/?to=http://inside.example.org/", opener.open)
        == 302
    )
    assert requested_hosts == [
        "example.org",
        "example.com",
        "example.org",
        "example.org",
    ]
