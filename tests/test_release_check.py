import hashlib

import pyarrow.parquet as pq
import pytest

from demarca.functions.cells import CELLS
from demarca.operators.rules import CHECKS
from demarca.plans.releases import stages
from demarca.plans.releases.check import (
    CheckedReleases,
    check_backlog,
    release_check,
    release_check_resume,
)
from demarca.plans.releases.requests import (
    find_log,
    release_check_requests,
    request_check,
    request_reports,
)
from demarca.sources.tables import Tables
from tests import awkward
from tests.brute_force import checked_rows, count_non_empty
from tests.formats import zip_bytes
from tests.shapes import BOW_TIE, box
from tests.support import (
    arrow_table,
    assert_rows_equal,
    at,
    read_csv_parts,
    collect_rows,
    query_relation,
    collect_sorted_tuples,
)


def intake_status_by_release(data_dir: str) -> dict[str, dict]:
    return {row["release_id"]: row for row in query_relation(data_dir, "intake_status")}


def expected_rows(data_dir: str) -> list[dict]:
    fetched_ids = [
        release_id
        for release_id, intake in intake_status_by_release(data_dir).items()
        if intake["n_fetched"]
    ]
    return [
        row
        for release_id in fetched_ids
        for row in checked_rows(data_dir).get(release_id, [])
    ]


def expected_summary(data_dir: str) -> list[tuple]:
    summary = []
    for release_id, intake in intake_status_by_release(data_dir).items():
        rows = checked_rows(data_dir).get(release_id)
        state = "no_sheet" if rows is None else "checked"
        state = state if intake["n_fetched"] else "download_failed"
        rows = rows if state == "checked" else []
        counts = [
            count_non_empty(rows, column)
            for column in ("failed_rules", "error", "warning")
        ]
        summary.append(
            (
                release_id,
                state,
                len(rows),
                *counts,
                state == "checked" and not any(counts[:2]),
            )
        )
    return sorted(summary)


def test_release_check_returns_and_stores_expected_results(spark, data_dir, out_dir):
    expected = expected_rows(data_dir)
    assert_rows_equal(release_check(spark, data_dir, out_dir), expected)

    results = CheckedReleases(spark, out_dir)
    ledger = collect_rows(results.ledger.read())
    assert sorted((row["release_id"], row["state"]) for row in ledger) == [
        row[:2] for row in expected_summary(data_dir)
    ]
    log_paths = {
        row["release_id"]: row["log_path"]
        for row in ledger
        if row["state"] == "checked"
    }
    reports = [
        row
        for row in query_relation(data_dir, "metadata_report")
        if row["release_id"] in log_paths
    ]
    assert_rows_equal(results.read("reports"), reports)
    assert collect_sorted_tuples(
        results.read("staging").selectExpr("staged_path", "md5(content)")
    ) == sorted(
        (row["staged_path"], row["md5"])
        for row in query_relation(data_dir, "archive_staging")
        if row["state"] == "staged" and row["release_id"] in log_paths
    )

    published_rows = []
    for path in log_paths.values():
        ((header, *lines),) = read_csv_parts(path)
        assert {*CELLS, *CHECKS} <= set(header)
        for record in (dict(zip(header, line, strict=True)) for line in lines):
            messages = {
                record[name] for name in header[header.index("break_column") + 1 :]
            } - {""}
            assert messages == {*record["error"].split(" | "), record["warning"]} - {""}
            assert all(
                record[hashlib.md5(text.encode()).hexdigest()] == text
                for text in messages
            )
            record |= {
                "row_id": int(record["row_id"]),
                "file_name": record["file_name"] or None,
            }
            published_rows.append({name: record[name] for name in expected[0]})
    assert_rows_equal(published_rows, expected)


def test_rerun_overwrites_only_selected_releases(
    spark, awkward_dir, make_tables, out_dir
):
    release_check(spark, awkward_dir, out_dir, ["r1", "r2"])
    empty_sheets_dir = make_tables(**awkward.tables() | {"sheet_rows": []})
    assert release_check(spark, empty_sheets_dir, out_dir, "r1").isEmpty()
    assert collect_sorted_tuples(
        CheckedReleases(spark, out_dir).read("rows"), "release_id", "row_id"
    ) == [
        ("r2", 400),
        ("r2", 401),
    ]


def test_resume_returns_expected_summary(spark, sample_dir):
    assert collect_sorted_tuples(
        release_check_resume(spark, sample_dir)
    ) == expected_summary(sample_dir)


def test_crash_exposes_no_partial_results_and_restart_is_idempotent(
    spark, awkward_dir, out_dir, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    results = CheckedReleases(spark, out_dir)
    release_check(spark, awkward_dir, out_dir, "r2")
    initial_ledger = collect_sorted_tuples(results.ledger.read())

    def simulate_crash(*_):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stages, "publish_stage", simulate_crash)
        check_backlog(tables, results)
    assert set(collect_sorted_tuples(results.read("rows"), "release_id")) == {("r2",)}

    check_backlog(tables, results)
    final_ledger = collect_sorted_tuples(results.ledger.read())
    assert set(initial_ledger) < set(final_ledger)
    summary_df = release_check_resume(spark, awkward_dir, out_dir)
    assert collect_sorted_tuples(summary_df) == expected_summary(awkward_dir)
    assert collect_sorted_tuples(results.ledger.read()) == final_ledger
    expected = expected_rows(awkward_dir)
    assert_rows_equal(results.read("rows").select(*expected[0]), expected)


def expected_response(data_dir: str, request: dict, intake: dict | None) -> tuple:
    release_id = request["release_id"]
    check_meta, check_boundary = (
        request[option] is not False for option in ("check_meta", "check_boundary")
    )
    skip_download = request["skip_download"] is True
    rows = checked_rows(data_dir).get(release_id)
    if intake is None:
        return "unknown_release", None, None, None, None
    if (
        not skip_download
        and not intake["n_fetched" if check_boundary else "n_sheets_fetched"]
    ):
        return "download_failed", None, None, None, None
    if rows is None:
        return "no_sheet", None, None, None, None
    n_failed = count_non_empty(rows, "failed_rules") if check_meta else None
    if not check_boundary:
        return "not_published", len(rows), n_failed, None, None
    timestamp = request["requested_at"].strftime("%Y-%m-%d_%H:%M:%S")
    log_name = (
        f"{release_id}_CB_{check_meta}_CB_True_SD_{skip_download}_TI_{timestamp}.csv"
    )
    return "published", len(rows), n_failed, count_non_empty(rows, "error"), log_name


def test_requests_return_expected_responses_and_publish_logs(spark, data_dir, out_dir):
    intake_by_release = intake_status_by_release(data_dir)
    expected = sorted(
        (
            row["request_id"],
            row["release_id"],
            *expected_response(data_dir, row, intake_by_release.get(row["release_id"])),
        )
        for row in query_relation(data_dir, "check_requests")
    )
    assert (
        collect_sorted_tuples(release_check_requests(spark, data_dir, out_dir))
        == expected
    )

    published = {
        row[4] is not None: row for row in expected if row[2] == "published" and row[3]
    }
    assert len(published) == 2
    for check_meta, (_, _, _, n_rows, _, _, log_name) in published.items():
        ((header, *lines),) = read_csv_parts(find_log(spark, out_dir, log_name))
        assert len(lines) == n_rows
        assert all((check in header) == check_meta for check in CHECKS)
    assert find_log(spark, out_dir, "never published.csv") is None


def test_request_runs_only_selected_stages(spark, awkward_dir, out_dir, monkeypatch):
    for stage in ("intake_stage", "metadata_stage", "boundary_stage", "publish_stage"):
        monkeypatch.delattr(stages, stage)
    response_df = request_check(
        spark, awkward_dir, out_dir, "r2", False, False, skip_download=True
    )
    assert collect_sorted_tuples(response_df) == [
        (0, "r2", "not_published", 2, None, None, None)
    ]


def test_log_includes_custom_columns_and_finding_details(spark, make_tables, out_dir):
    path = "r/ADM1/AAA_ADM1.zip"
    data_dir = make_tables(
        releases=[("r", None, at(0))],
        release_files=[
            ("r/metadata/s", "r", False, 1, at(0)),
            (path, "r", False, 1, at(0), zip_bytes(awkward.SHAPEFILE_STUBS)),
        ],
        boundary_features=[
            (feature_id, "r", path, "epsg:3857", None, "Polygon", [[ring]])
            for feature_id, ring in enumerate(
                [box(0, -5, 200.5, 9), BOW_TIE, BOW_TIE[:2]], 7
            )
        ],
    )
    sheet = arrow_table(
        "sheet_rows", [awkward.make_sheet_row(1, "r/metadata/s", "AAA_ADM1.zip")]
    )
    sheet = sheet.append_column("Editor", [['Kim "K."']]).append_column("error", [[3]])
    pq.write_table(sheet, f"{data_dir}/sheet_rows.parquet")

    response = request_check(spark, data_dir, out_dir, "r", skip_download=True).first()
    ((header, line),) = read_csv_parts(find_log(spark, out_dir, response["log_name"]))
    extra_columns = slice(header.index("details"), header.index("break_column"))
    assert header[extra_columns] == ["details", "Editor", "error"]
    assert line[extra_columns] == [
        "crs is epsg:3857; first feature spans x 0.0 to 200.5, y -5.0 to 9.0;"
        " feature 8: ring_meets_itself; feature 9: unsound_ring",
        'Kim "K."',
        "3",
    ]
    verdicts = dict(
        collect_sorted_tuples(
            request_reports(spark, out_dir).read(), "check_name", "verdict"
        )
    )
    assert len(verdicts) == 7 and (verdicts["name"], verdicts["overall"]) == (
        "PASSED",
        "FAILED",
    )
