"""Tests for writing and reading WARC archives. All pages in this file are synthetic."""

import base64
import hashlib
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from demarca.llm.bundles import read_frame_offsets
from demarca.llm.queries import archived_pages
from demarca.llm.warc import read_archive, write_archive
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

SAMPLE_PAGES = [
    (number, f"https://a.example/{number}", generate_text(number, 100))
    for number in range(120)
]


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)


def payload_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def test_sample_data_round_trips(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages")
    expected = [
        (row["page_id"], *payload_length_and_digest(row["html"]), "response", None)
        for row in rows
    ]
    assert collect_sorted_tuples(archived_pages(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows(spark, tmp_path):
    injection_payload = (
        "é\0\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <x>\r\nPage-ID: 99\r\n\r\n"
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "https://a.example/\r\nPage-ID: 7\r\n\r\n", injection_payload),
        *[(4, "https://a.example/a b", injection_payload)] * 2,
        (None, "https://a.example/", injection_payload),
        (5, "https://a.example/", VERY_LONG_TEXT),
    ]
    with_conflicting_columns(pages(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(
        archived_pages(spark, str(tmp_path), str(tmp_path / "an archive"))
    ) == [
        (None, *payload_length_and_digest(injection_payload), "revisit", 4),
        (1, *payload_length_and_digest(""), "revisit", 2),
        (2, *payload_length_and_digest(""), "response", None),
        (3, *payload_length_and_digest(injection_payload), "revisit", 4),
        *[(4, *payload_length_and_digest(injection_payload), "response", None)] * 2,
        (5, *payload_length_and_digest(VERY_LONG_TEXT), "response", None),
    ]


def test_small_payloads_are_not_deduplicated(spark, out_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    records = read_archive(
        write_archive(pages(spark, rows), out_dir, min_revisit_bytes=3), out_dir
    )
    assert collect_sorted_tuples(
        records.filter("record_type = 'revisit'"), "page_id", "payload"
    ) == [(3, None)]


def test_plain_zstandard_reader_yields_well_formed_records(spark, out_dir):
    warc_date = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_archive(
        pages(spark, SAMPLE_PAGES),
        out_dir,
        0,
        warc_date,
        frame_bytes=5000,
        bundle_bytes=10_000,
    )
    bundles = list(Path(out_dir, "bundles").iterdir())
    payloads = []
    for bundle in bundles:
        stream = io.BufferedReader(zstandard.open(bundle))
        while stream.peek():
            header = b"".join(iter(stream.readline, b"\r\n")).decode()
            assert (
                header.startswith("WARC/1.1\r\n")
                and "WARC-Date: 2025-01-02T03:04:05Z" in header
            )
            block = stream.read(int(re.search(r"Content-Length: (\d+)", header)[1]))
            payloads.append(block.partition(b"\r\n\r\n")[2].decode())
            assert (
                f"sha1:{payload_length_and_digest(payloads[-1])[1]}" in header
                and stream.read(4) == b"\r\n\r\n"
            )
    assert len(bundles) > 2 and sorted(payloads) == sorted(
        html for *_, html in SAMPLE_PAGES
    )


def test_record_lookup_requires_only_target_frame(spark, out_dir):
    index = write_archive(pages(spark, SAMPLE_PAGES), out_dir, frame_bytes=5000)
    entry = index.filter("frame = 3 AND offset > 0").first()
    path = Path(out_dir, "bundles", entry.bundle)
    content = bytearray(path.read_bytes())
    offsets = read_frame_offsets(pa.BufferReader(content))
    # Deliberately zero out all other frames.
    content[: offsets[3]] = bytes(offsets[3])
    content[offsets[4] : offsets[-1]] = bytes(offsets[-1] - offsets[4])
    path.write_bytes(content)
    (record,) = collect_rows(
        read_archive(index.filter(F.col("record_id") == entry.record_id), out_dir)
    )
    assert record["record_id"] == entry.record_id
    assert (
        record["page_id"],
        record["url"],
        record["payload"].decode(),
    ) in SAMPLE_PAGES
    with pytest.raises(ValueError, match="seek table"):
        read_frame_offsets(pa.BufferReader(content[:-1]))


def test_write_fails_if_archive_exists(spark, out_dir):
    write_archive(pages(spark, SAMPLE_PAGES[:2]), out_dir)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archive(pages(spark, SAMPLE_PAGES[2:4]), out_dir)


def test_empty_input(spark, out_dir):
    assert read_archive(write_archive(pages(spark, []), out_dir), out_dir).isEmpty()
