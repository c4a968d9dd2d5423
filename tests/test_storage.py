"""Tests for stored tables, published logs, and the rerun behavior of the jobs that write them."""

import hashlib
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from demarca.concurrency import run_concurrently
from demarca.functions.cells import CELLS
from demarca.plans.archives.checks import boundary_file_check
from demarca.plans.drive.listing import drive_entries_merge
from demarca.plans.drive.mirror import drive_mirror
from demarca.plans.inputs import current_sheets
from demarca.plans.logs.publishing import PublishedLogs, check_log_publish
from demarca.plans.sheets.checks import metadata_check
from demarca.plans.sheets.loading import sheet_table_refresh, store_sheets
from demarca.sources.csv_logs import write_logs
from demarca.sources.store import AlreadyStoredError, StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_scope, scratch_table, shared_folder
from tests import awkward
from tests.support import (
    assert_rows_equal,
    at,
    read_csv_parts,
    query_relation,
    collect_sorted_tuples,
)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key STRING, value INT"
    ).coalesce(1)


@pytest.fixture
def table(spark, out_dir, frame):
    stored_table = StoredTable(spark, out_dir, ["key"])
    stored_table.load(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    return stored_table


def test_load_overwrites_covered_keys(spark, table, frame):
    snapshot_df = table.read()
    table.load(frame(("a", 5), ("d", 6)), covers=frame(("b", None)))
    expected = [("a", 5), ("c", 4), ("d", 6)]
    assert (
        collect_sorted_tuples(StoredTable(spark, table.path, ["key"]).read())
        == expected
    )
    assert snapshot_df.count() == 4
    assert not table.superseded()
    table.compact()
    assert collect_sorted_tuples(table.read()) == expected
    assert len(table.superseded()) == 2


def test_load_without_overwrite_rejects_existing_key(table, frame):
    table.load(frame(("d", 5)), overwrite=False)
    with pytest.raises(AlreadyStoredError):
        table.load(frame(("e", 6), ("b", 7)), overwrite=False)
    assert collect_sorted_tuples(table.read(), "value") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_failed_load_leaves_table_unchanged(table, frame):
    with pytest.raises(PySparkException):
        table.load(
            frame(("a", 1), ("b", 0)).selectExpr("key", "int(1 DIV value) AS value")
        )
    assert table.read().count() == 4


def test_tagged_load_is_idempotent_after_compaction(spark, out_dir, frame):
    log_table = StoredTable(spark, out_dir)
    for tag in ("first", "second", "first"):
        log_table.load(frame((tag, 1)), tag=tag)
        log_table.compact()
    assert collect_sorted_tuples(log_table.read(), "key") == [("first",), ("second",)]


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        (file_uri,) = scratch_table(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_boundary_file_check_cleans_up_extracted_data(spark, awkward_dir, out_dir):
    paths_before = set(Path(shared_folder(spark)).iterdir())
    assert not boundary_file_check(spark, awkward_dir, out_dir, "r1").isEmpty()
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_large_log_is_split_into_part_files_with_headers(spark, out_dir):
    logs_df = spark.createDataFrame(
        [("long", ["n"]), ("empty", ["a", "b"])], "log STRING, titles ARRAY<STRING>"
    )
    lines_df = spark.range(300).selectExpr(
        "'long' AS log",
        "id AS position",
        "string(id) AS cells",
        "IF(id = 7, array('odd'), array()) AS messages",
    )
    write_logs(logs_df, lines_df, out_dir, cells_per_part=250)
    assert read_csv_parts(f"{out_dir}/log=empty") == [[["a", "b", "break_column"]]]
    parts = read_csv_parts(f"{out_dir}/log=long")
    header = ["n", "break_column", hashlib.md5(b"odd").hexdigest()]
    assert [part[0] for part in parts] == [header] * 4
    assert all(
        part[1:] == sorted(part[1:], key=lambda line: int(line[0])) for part in parts
    )
    assert sorted(line for part in parts for line in part[1:]) == sorted(
        [str(n), "|", "odd" if n == 7 else ""] for n in range(300)
    )


def test_small_logs_write_one_file_per_partition_and_round_trip(spark, tmp_path):
    names = ["plain", "a/../b", "50% = é: [x]"]
    logs_df = spark.createDataFrame(
        [(name, ["n"]) for name in names], ["log", "titles"]
    )
    lines_df = logs_df.selectExpr(
        "log", "0 AS position", "log AS cells", "array('ü') AS messages"
    )
    logs_dir = tmp_path / "the logs"
    write_logs(logs_df, lines_df, str(logs_dir))
    assert [len(list(path.iterdir())) for path in logs_dir.glob("log=*")] == [1] * len(
        names
    )
    assert (logs_dir / "_SUCCESS").exists()
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_logs(logs_df, lines_df.limit(0), str(logs_dir))
    assert collect_sorted_tuples(spark.read.csv(str(logs_dir), header=True)) == [
        (name, "|", "ü", name) for name in sorted(names)
    ]


def test_republishing_replaces_existing_log(spark, awkward_dir, out_dir):
    check_log_publish(spark, awkward_dir, out_dir)
    assert_rows_equal(
        check_log_publish(spark, awkward_dir, out_dir),
        query_relation(awkward_dir, "check_log_publish"),
    )
    catalog_df = PublishedLogs(spark, out_dir).catalog.read()
    paths = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(catalog_df, "release_id", "logged_at", "path")
    }
    ((header, line),) = read_csv_parts(paths["r1", at(1.0001)])
    assert set(CELLS) <= set(header)
    assert header[-2:] == [
        "break_column",
        hashlib.md5(("😀" * 11).encode()).hexdigest(),
    ]
    assert line[-2:] == ["|", "😀" * 11]


def test_merge_is_idempotent_and_stores_rejected_records(spark, awkward_dir, out_dir):
    drive_entries_merge(spark, awkward_dir, out_dir)
    merged_df = drive_entries_merge(spark, awkward_dir, out_dir)
    assert_rows_equal(merged_df, query_relation(awkward_dir, "drive_entries_merge"))
    changes_df = StoredTable(spark, f"{out_dir}/rejected_changes", ["entry_id"]).read()
    assert collect_sorted_tuples(changes_df, "entry_id", "lacking") == [
        ("bare", "entry_name,mime_type,trashed,modified_at"),
        ("t", "modified_at"),
        ("x", "trashed"),
    ]
    responses_df = StoredTable(
        spark, f"{out_dir}/rejected_responses", ["response_id"]
    ).read()
    assert collect_sorted_tuples(responses_df.groupBy("problem").count()) == [
        ("no_id", 1),
        ("unreadable_body", 7),
    ]


def test_mirror_uses_listing_merged_into_data_dir(spark, make_tables):
    entry = {
        "id": "zip",
        "name": "renamed",
        "mimeType": "application/zip",
        "parents": ["f2"],
    }
    entry |= {"trashed": False, "modifiedTime": "2025-06-01T00:00:00.000Z"}
    page = (1, 1, "f2", None, at(1), json.dumps({"files": [entry]}))
    data_dir = make_tables(**awkward.tables() | {"drive_pages": [page]})
    drive_entries_merge(spark, data_dir, data_dir)
    mirrored_df = drive_mirror(spark, data_dir, release_ids="r2")
    assert collect_sorted_tuples(mirrored_df, "target_path") == [("r2/renamed",)]


def test_sheet_table_refresh_is_idempotent(spark, awkward_dir, out_dir):
    sheet_table_refresh(spark, awkward_dir, out_dir)
    refreshed_df = sheet_table_refresh(spark, awkward_dir, out_dir)
    assert_rows_equal(refreshed_df, query_relation(awkward_dir, "sheet_table_refresh"))

    tables = Tables(spark, awkward_dir)
    stored_table = StoredTable(spark, f"{out_dir}/delivered_rows", ["release_id"])
    with pytest.raises(AlreadyStoredError):
        store_sheets(
            stored_table,
            current_sheets(tables),
            tables["sheet_rows"],
            3,
            overwrite=False,
        )
    assert stored_table.read().filter("load_no = 3").isEmpty()


def test_mirror_reports_missing_folders_and_respects_overwrite(
    spark, awkward_dir, out_dir
):
    mirrored_df = drive_mirror(
        spark, awkward_dir, out_dir, ["r2", "tail"], overwrite=False
    )
    assert collect_sorted_tuples(mirrored_df, "target_path") == [("r2/AAA_ADM1.zip",)]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{out_dir}/releases_without_folder").read()
    ) == [("tail",)]
    paths_before = set(Path(out_dir).rglob("*"))
    with pytest.raises(AlreadyStoredError):
        drive_mirror(spark, awkward_dir, out_dir, overwrite=False)
    assert set(Path(out_dir).rglob("*")) == paths_before


def test_annotated_sheet_includes_failure_messages(spark, awkward_dir, out_dir):
    metadata_check(spark, awkward_dir, out_dir, ["r2", "r4"])
    annotated_df = StoredTable(spark, f"{out_dir}/annotated_sheets").read()
    assert set(CELLS) <= set(annotated_df.columns)
    assert collect_sorted_tuples(annotated_df, "row_id", "license_source_check") == [
        (400, ""),
        (401, "Give a working URL for the license (unprobed: ask)."),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{out_dir}/releases_without_sheet").read()
    ) == [("r4",)]
