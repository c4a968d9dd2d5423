"""Verify that streaming matches batch output regardless of arrival order, crashes and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demarca.operators.rules import judge
from demarca.plans.inputs import rule_lookups
from demarca.plans.sheets.checks import metadata_findings
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables, status_table
from demarca.streaming import downloads, feeds, links, tallies
from demarca.workspace import list_completed_folders
from tests import awkward
from tests.brute_force import unzip
from tests.support import (
    arrow_table,
    assert_rows_equal,
    at,
    query_relation,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Write rows to the source directory and run a stream from its checkpoint until caught up."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def run_stream(build_stream, table: str, rows: list[tuple] | None = None) -> None:
        if rows is not None:
            pq.write_table(
                arrow_table(table, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        feeds.run_available_now(
            build_stream(
                feeds.read_parquet_stream(spark, str(source_dir), table), out_dir
            )
        )

    return run_stream


@pytest.fixture
def deliver_roughly(deliver, monkeypatch):
    """Stream a table in two out-of-order batches, with a simulated crash and a restart.

    The second batch crashes immediately after writing to ``last_table``.
    """

    def run_with_crash(build_stream, table: str, last_table: str) -> None:
        rows = awkward.tables()[table][::-1]
        original_load = StoredTable.load

        def load_then_crash(stored_table: StoredTable, *args, **kwargs) -> None:
            original_load(stored_table, *args, **kwargs)
            if Path(stored_table.path).name == last_table:
                raise OSError("the cluster went away")

        deliver(build_stream, table, rows[::2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="away"
        ):
            patch.setattr(StoredTable, "load", load_then_crash)
            deliver(build_stream, table, rows[1::2])
        deliver(build_stream, table)

    return run_with_crash


def test_link_status(spark, awkward_dir, out_dir, deliver_roughly):
    deliver_roughly(links.track_link_status, "link_probes", "link_status")
    assert_rows_equal(
        status_table(spark, out_dir).read(),
        query_relation(awkward_dir, "stream_link_status"),
    )


def test_rules_use_streamed_probe_only_when_latest(spark, make_tables, deliver):
    data_dir = make_tables(**awkward.tables())
    probes = [
        (100, awkward.DEAD_URL, at(99), 200),
        (101, awkward.GOOD_URL, at(-1), 404),
    ]
    deliver(
        lambda stream_df, _: links.track_link_status(stream_df, data_dir),
        "link_probes",
        probes,
    )
    assert metadata_findings(spark, data_dir).filter("reason = 'bad_status'").isEmpty()


def test_download_progress(spark, awkward_dir, out_dir, deliver_roughly, monkeypatch):
    monkeypatch.setattr(feeds, "MAX_LOADS", 1)
    deliver_roughly(
        downloads.track_download_progress, "download_attempts", "download_progress"
    )
    progress_table = downloads.progress_table(spark, out_dir)
    assert_rows_equal(
        progress_table.read(), query_relation(awkward_dir, "stream_download_progress")
    )
    assert progress_table.superseded()


def test_retry_queue(spark, awkward_dir, out_dir, deliver_roughly):
    deliver_roughly(downloads.track_retry_queue, "download_attempts", "open_attempts")
    queue_df = downloads.retry_queue(spark, out_dir).read()
    assert_rows_equal(
        queue_df, query_relation(awkward_dir, "stream_download_retry_queue")
    )


def test_retry_queue_orders_late_attempts_by_event_time(spark, out_dir, deliver):
    def ingest_and_read_queue(*attempts: tuple) -> list[tuple]:
        rows = [(hour, "e", at(hour), status) for hour, status in attempts]
        deliver(downloads.track_retry_queue, "download_attempts", rows)
        return collect_sorted_tuples(
            downloads.retry_queue(spark, out_dir).read(), "n_failures", "failing_since"
        )

    assert ingest_and_read_queue((1, 404), (4, None), (5, 503)) == [(3, at(1))]
    assert ingest_and_read_queue((3, 200)) == [(2, at(4))]
    assert ingest_and_read_queue((2, 500), (6, 404)) == []
    assert ingest_and_read_queue((7, 403), (5, 503)) == [(4, at(4))]


def test_archives_are_logged_and_counted_exactly_once(
    spark, awkward_dir, out_dir, deliver_roughly
):
    deliver_roughly(tallies.track_archives, "release_files", "archive_tally")
    expected = sorted(
        (f["file_path"], unzip(f["content"])[0])
        for f in query_relation(awkward_dir, "zip_files")
    )
    log_df, quarantine_df = (
        StoredTable(spark, f"{out_dir}/archive_{suffix}").read()
        for suffix in ("log", "quarantine")
    )
    assert collect_sorted_tuples(log_df, "file_path", "state") == expected
    assert collect_sorted_tuples(quarantine_df, "file_path", "state") == [
        row for row in expected if row[1] != "ok"
    ]
    counts_df = tallies.archive_tally(spark, out_dir).read()
    assert collect_sorted_tuples(counts_df.selectExpr("sum(n_archives)")) == [
        (len(expected),)
    ]


def test_sheet_rows_are_flagged_and_counted_exactly_once(
    spark, awkward_dir, out_dir, deliver_roughly
):
    def build_stream(stream_df, sink_dir: str):
        return tallies.track_sheet_flags(
            stream_df, rule_lookups(Tables(spark, awkward_dir)), sink_dir
        )

    deliver_roughly(build_stream, "sheet_rows", "sheet_findings")
    assert_rows_equal(
        tallies.sheet_flags(spark, out_dir).read(),
        query_relation(awkward_dir, "stream_sheet_flags"),
    )
    failing_row_ids = {
        (row["row_id"],) for row in query_relation(awkward_dir, "metadata_findings")
    }
    findings_df = StoredTable(spark, f"{out_dir}/sheet_findings").read()
    assert collect_sorted_tuples(findings_df, "row_id") == sorted(failing_row_ids)


def test_lookups_are_prefiltered_before_micro_batch_join(
    spark, awkward_dir, deliver, monkeypatch
):
    def judge_spy(rows, lookups):
        max_lookup_sizes.append(
            max(lookup_df.count() for lookup_df in lookups.values())
        )
        return judge(rows, lookups)

    max_lookup_sizes, lookups = [], dict(rule_lookups(Tables(spark, awkward_dir)))
    unrelated_df = spark.range(20_000).selectExpr(
        "string(id) AS value", "true AS accepted"
    )
    lookups |= {name: lookups[name].union(unrelated_df) for name in ("paths", "links")}
    monkeypatch.setattr(tallies, "judge", judge_spy)
    rows = awkward.tables()["sheet_rows"][:5]
    deliver(
        lambda stream_df, sink_dir: tallies.track_sheet_flags(
            stream_df, lookups, sink_dir
        ),
        "sheet_rows",
        rows,
    )
    assert len(max_lookup_sizes) == 1 and max_lookup_sizes[0] < 300


def test_sheet_flags_handle_duplicates_blank_rows_and_empty_batches(
    spark, make_tables, out_dir, deliver
):
    def build_stream(stream_df, sink_dir: str):
        return tallies.track_sheet_flags(
            stream_df, rule_lookups(Tables(spark, data_dir)), sink_dir
        )

    rows = [*awkward.tables()["sheet_rows"], (None, "r1", "r1/metadata/blank")] * 2
    rows.append((-1, None, None, "AAA_ADM1.zip", "ADM1"))
    data_dir = make_tables(**awkward.tables() | {"sheet_rows": rows})
    for batch in ([], rows):
        deliver(build_stream, "sheet_rows", batch)
    assert_rows_equal(
        tallies.sheet_flags(spark, out_dir).read(),
        query_relation(data_dir, "stream_sheet_flags"),
    )


def test_replay_ignores_partially_written_feed_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    incomplete_dir = Path(out_dir, "feeds", "link_probes", "0")
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_text("made up for the test, and cut sh")
    for _ in range(2):
        status_df = links.stream_link_status(spark, awkward_dir, out_dir)
        assert_rows_equal(status_df, query_relation(awkward_dir, "stream_link_status"))
        completed_loads = list_completed_folders(
            spark, status_table(spark, out_dir).path
        )
        assert len(completed_loads) == feeds.REPLAY_BATCHES
