"""Test reports against hand-computed results, using a few synthetic rows for each rule."""

import hashlib

import pytest

from demarca.cli import jobs
from demarca.operators.drive import FOLDER_MIME_TYPE
from tests.awkward import GOOD_URL, NATIVE_MIME_PREFIX, make_sheet_row
from tests.shapes import BOW_TIE, SQUARE, box
from tests.support import at, collect_sorted_tuples

# Twice the area of a unit square, with coordinates scaled by 10**6.
UNIT = 2 * 10**12


@pytest.fixture
def given(spark, make_tables):
    """Write input tables and return a function that runs a job and collects some or all columns."""

    def write_tables(**rows_by_table):
        data_dir = make_tables(**rows_by_table)
        return lambda job, *columns: collect_sorted_tuples(
            jobs()[job](spark, data_dir), *columns
        )

    return write_tables


def file(
    path: str, content: bytes | None = b"x", hour: int = 1, is_dir: bool = False
) -> tuple:
    return path, path.split("/")[0], is_dir, len(content or b""), at(hour), content


def make_entry(
    entry_id: str, parents: str, name=None, kind="zip", size=1, hour=1, trashed=False
):
    return entry_id, parents.split(), name or entry_id, kind, trashed, size, at(hour)


def folder(entry_id: str, parents: str = "", name=None, trashed=False) -> tuple:
    return make_entry(entry_id, parents, name, FOLDER_MIME_TYPE, None, trashed=trashed)


def units(*rows: tuple) -> list[tuple]:
    """Build boundary feature rows from (file path, unit name, *rings), with IDs starting at 0."""
    return [
        (feature_id, path.split("/")[0], path, "epsg:4326", name, "Polygon", [rings])
        for feature_id, (path, name, *rings) in enumerate(rows)
    ]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


COPIED_RELEASES = [
    ("old", None, at(0)),
    ("new", "old", at(1)),
    ("orphan", "gone", at(2)),
]


def test_changed_and_identical_archives(given):
    content_pairs = {
        "same.zip": (b"a", b"a"),
        "edited.ZIP": (b"a", b"bb"),
        "unread.zip": (None, b"a"),
        "notes.txt": (b"a", b"b"),
    }
    run_job = given(
        releases=COPIED_RELEASES,
        release_files=[
            *(file(f"old/{name}", old) for name, (old, _) in content_pairs.items()),
            *(
                file(f"new/{name}", new, hour=2)
                for name, (_, new) in content_pairs.items()
            ),
            file("old/a.zip", b"1"),
            file("new/A.zip", b"2"),
            file("new/folder.zip", None, is_dir=True),
            file("orphan/a.zip", b"3"),
        ],
    )
    assert run_job("release_file_diff") == [
        ("new", "A.zip", "old", "added", None, 1),
        ("new", "a.zip", "old", "removed", 1, None),
        ("new", "edited.ZIP", "old", "changed", 1, 2),
        ("new", "same.zip", "old", "unchanged", 1, 1),
        ("new", "unread.zip", "old", "unknown", 0, 1),
    ]
    digest = hashlib.sha256(b"a").hexdigest()
    assert run_job("identical_archives") == [(digest, 1, 4, 2, 3, "old/edited.ZIP", 3)]


def test_classifies_complete_broken_and_cyclic_pagination(given):
    pages = [
        (1, None, 1, '{"nextPageToken": "b", "files": [{}, {"id": "x"}]}'),
        (1, "b", 1, '{"nextPageToken": "lost", "files": []}'),
        (1, "b", 2, '{"nextPageToken": null, "files": [{"id": "x"}]}'),
        (1, "b", 3, '{"files": ['),
        (1, "off the chain", 1, '{"files": [{}]}'),
        (2, None, 1, '{"nextPageToken": "c", "files": [{}]}'),
        (3, "b", 1, '{"files": [{}]}'),
        (4, None, 1, '{"nextPageToken": "b", "files": []}'),
        (4, "b", 1, '{"nextPageToken": "b", "files": [{}]}'),
    ]
    rows = [
        (n, page[0], "f", page[1], at(page[2]), page[3]) for n, page in enumerate(pages)
    ]
    assert given(drive_pages=rows)("listing_completeness") == [
        (1, "complete", 2, 3, None),
        (2, "broken", 1, 1, "c"),
        (3, "broken", 0, 0, None),
        (4, "loop", 2, 1, None),
    ]


def test_reports_mirror_drift_and_download_errors(given):
    def make_error_body(reason: str) -> str:
        return f'{{"error": {{"errors": [{{"reason": {reason}}}, {{"reason": "second"}}]}}}}'

    run_job = given(
        releases=[("r", None, at(0)), ("absent", None, at(0))],
        drive_entries=[
            folder("r"),
            make_entry("first", "r", "twin", size=9),
            make_entry("second", "r", "twin"),
            make_entry("grown", "r", size=2, hour=5),
            make_entry(
                "sheet", "r", kind=NATIVE_MIME_PREFIX + "spreadsheet", size=None, hour=5
            ),
            make_entry("form", "r", kind=NATIVE_MIME_PREFIX + "form"),
            make_entry("lost", "r"),
        ],
        download_attempts=[
            (1, "first", at(1), 200),
            (2, "second", at(1), 503, make_error_body('"busy"')),
            (3, "second", at(1), 200),
            *[(4, "grown", at(1), 503, make_error_body('"busy"'))] * 2,
            (5, "sheet", at(1), None, make_error_body("7")),
        ],
        release_files=[
            file(f"r/{name}") for name in ("twin", "grown", "sheet.xlsx", "stray")
        ],
    )
    assert run_job(
        "drive_mirror", "entry_id", "target_path", "outcome", "overwritten"
    ) == [
        ("first", "r/twin", "fetched", True),
        ("form", "r/form", "skipped", False),
        ("grown", "r/grown", "transient", False),
        ("lost", "r/lost", "pending", False),
        ("second", "r/twin", "fetched", False),
        ("sheet", "r/sheet.xlsx", "failed", False),
    ]
    assert run_job("mirror_reconciliation") == [
        ("r", "r/grown", "size_differs", "grown", 2, 1),
        ("r", "r/lost", "not_on_disk", "lost", 1, None),
        ("r", "r/sheet.xlsx", "stale", "sheet", None, 1),
        ("r", "r/stray", "not_on_drive", None, None, 1),
    ]
    assert run_job("intake_status") == [
        ("absent", 0, 0, 0, 0, 0, 0, "FAILED"),
        ("r", 6, 2, 1, 1, 2, 0, "PASSED"),
    ]
    assert run_job("download_error_classes") == [
        (0, "unknown", "no_response", 1, 1, 0),
        (503, "busy", "transient", 2, 2, 1),
    ]


def test_folder_reports_handle_cycles_trashed_folders_and_unknown_parents(given):
    run_job = given(
        releases=[("v.1", None, at(0)), ("V", None, at(0))],
        drive_entries=[
            folder("a", "b", "v.1 copy"),
            folder("b", "a", "vx1"),
            folder("bin", "a", "v.1", trashed=True),
            *[make_entry("both", "a b", "same", size=5)] * 2,
            make_entry("twin", "a", "same", size=None),
            make_entry("binned", "bin nowhere"),
        ],
    )
    assert run_job("release_folder_lookup") == [
        ("V", 0, None, None, False),
        ("v.1", 2, "bin", "v.1", True),
    ]
    assert run_job("folder_children") == [
        ("a", 1, 2, 1, 1),
        ("b", 1, 1, 0, 0),
        ("bin", 0, 1, 0, 0),
    ]
    assert run_job("folder_size_rollup") == [("a", 1, 2, 5, 1), ("b", 1, 2, 5, 1)]
    assert run_job("drive_ancestry_faults") == [
        ("a", True, True, False, False, 1),
        ("b", True, True, False, False, 1),
        ("binned", False, True, True, True, 3),
        ("both", False, True, False, False, 2),
        ("twin", False, True, False, False, 2),
    ]


def test_host_link_health_and_outages(given):
    flaky_url = "http://A.example:81/x"
    healthy_url = "https://a.example?y"
    run_job = given(
        link_probes=[
            *[(1, flaky_url, at(1), 404, 40)] * 2,
            (2, flaky_url, at(2), None, None),
            (3, flaky_url, at(2), 200, 10),
            (4, healthy_url, at(3), 200, 30),
            (5, healthy_url, at(23.9), 200, 20),
            (6, flaky_url, at(24), 500, None),
            (7, "words", at(1), 200, 5),
        ]
    )
    assert run_job("host_link_health") == [
        ("", "2025-01", 1, 1, 1, 0, 1.0, 5),
        ("a.example", "2025-01", 5, 2, 3, 1, 0.6, 20),
        ("a.example", "2025-02", 1, 1, 0, 0, 0.0, None),
    ]
    assert run_job("link_outages") == [
        (1, flaky_url, at(1), at(2), None, 2, at(2)),
        (6, flaky_url, at(24), at(24), 500, 1, None),
    ]


def test_point_in_time_link_status_and_probe_worklist(given):
    run_job = given(
        releases=[("r", None, at(0))],
        release_files=[file("r/metadata/s")],
        sheet_rows=[
            make_sheet_row(
                row_id,
                "r/metadata/s",
                None,
                license_source=license_url,
                data_link=data_url,
            )
            for row_id, (license_url, data_url) in enumerate(
                [("a", "a"), ("b", "N/A"), ("c", "d")]
            )
        ],
        link_probes=[
            (1, "a", at(1), 200),
            (2, "b", at(2), None),
            (3, "c", at(24), 200),
        ],
        check_requests=[
            (request_id, release_id, None, None, None, at(hour))
            for request_id, (release_id, hour) in enumerate(
                [("r", 1), ("r", 30), ("unknown", 30)]
            )
        ],
    )
    assert run_job("link_status_at_request") == [
        (0, 4, 1, 0, 3),
        (1, 4, 2, 1, 1),
        (2, 0, 0, 0, 0),
    ]
    assert run_job("link_probe_worklist", "url", "n_cells", "state") == [
        ("a", 2, "stale"),
        ("b", 1, "failing"),
        ("c", 1, "fresh"),
        ("d", 1, "unprobed"),
    ]


def test_unit_area_changes(given):
    features = units(
        ("old/a", "split", box(0, 0, 2, 1)),
        ("new/a", "split", box(0, 0, 1, 1)[::-1]),
        ("new/a", "split", box(5, 0, 6, 1)),
        ("old/a", "holed", SQUARE),
        ("new/a", "holed", SQUARE, box(1, 1, 3, 3)),
        ("old/a", "renamed", SQUARE),
        ("new/a", "Renamed", SQUARE[:-1]),
        ("new/a", None, SQUARE),
        ("new/only here", "any", SQUARE),
    )
    assert given(releases=COPIED_RELEASES, boundary_features=features)(
        "unit_area_changes"
    ) == [
        ("new", "a", "Renamed", "added", None, 0),
        ("new", "a", "holed", "resized", 100 * UNIT, 96 * UNIT),
        ("new", "a", "renamed", "removed", 100 * UNIT, None),
    ]


def test_rule_regressions_and_release_lineage(given):
    file_name = "AAA_ADM1.zip"
    run_job = given(
        releases=[*COPIED_RELEASES, ("loop", "loop", at(0))],
        release_files=[file("old/metadata/s"), file("new/metadata/s")],
        country_codes=[("Aland", 1, "AAA")],
        license_list=[("Public Domain",)],
        link_probes=[(1, GOOD_URL, at(0), 200)],
        sheet_rows=[
            make_sheet_row(1, "old/metadata/s", file_name, license="none"),
            make_sheet_row(2, "old/metadata/s", "N/A"),
            make_sheet_row(3, "new/metadata/s", file_name),
            make_sheet_row(4, "new/metadata/s", file_name, source_1="NULL"),
            make_sheet_row(5, "new/metadata/s", "only here"),
            make_sheet_row(6, "new/metadata/s", "N/A"),
        ],
    )
    assert run_job("metadata_regressions") == [
        ("new", file_name, "file", "old", "persists"),
        ("new", file_name, "license", "old", "fixed"),
        ("new", file_name, "source", "old", "regressed"),
    ]
    assert ("AAA", "any", 3, 3, 2, 1.0) in (rollup := run_job("rule_failure_rollup"))
    assert len(rollup) == 27 and ("*", "code", 6, 3, 2, 0.5) in rollup
    assert run_job("release_lineage") == [
        ("loop", "cycle", None, None, False),
        ("new", "root", "old", 1, True),
        ("old", "root", "old", 0, False),
        ("orphan", "lost", "orphan", 0, True),
    ]


def test_metadata_quality_checks_and_suggestions(given):
    sheet_path = "r/metadata/s"
    run_job = given(
        releases=[("r", None, at(0))],
        country_codes=[("Aland", 1, "AAA"), ("Isle", 2, None)],
        license_list=[("Other",), ("Public Domain",)],
        release_files=[
            *map(
                file,
                [sheet_path, "r/ADM1/AAA_ADM1.zip", "r/ADM2/AAA_ADM3.zip", "x/a.zip"],
            ),
            file("r/ADM1/AAA_ADM4.zip"),
        ],
        sheet_rows=[
            make_sheet_row(1, sheet_path, "AAA_ADM1.zip", license=" public domain"),
            make_sheet_row(2, sheet_path, "AAA_ADM1.zip", "n/a", license="Oter"),
            make_sheet_row(3, sheet_path, "aaa_ADM1.zip"),
            make_sheet_row(4, sheet_path, "AAA_ADM3.zip"),
            make_sheet_row(5, sheet_path, "ZZ"),
            make_sheet_row(6, "r/metadata/older", "AAA_ADM4.zip"),
        ],
    )
    assert run_job("duplicate_file_names") == [
        ("r", sheet_path, "AAA_ADM1.zip", 2, 1, 2, 2, 1)
    ]
    assert run_job("unknown_country_codes") == [("ZZ", 1, 1, 5, 0), ("aaa", 1, 1, 3, 1)]
    assert run_job("license_suggestions") == [
        (" public domain", 1, "Public Domain", 0),
        ("Oter", 1, "Other", 1),
    ]
    assert run_job("file_name_format_check", "row_id", "problem", "passes_length") == [
        (2, "no_level", True),
        (3, "bad_form", True),
        (4, "level_differs", True),
        (5, "bad_form", False),
        (6, "level_differs", True),
    ]
    assert run_job("missing_boundary_files", "row_id", "hint", "found_path") == [
        (3, "other_case", "r/ADM1/AAA_ADM1.zip"),
        (4, "other_folder", "r/ADM2/AAA_ADM3.zip"),
        (5, "absent", None),
    ]
    assert run_job("unlisted_archives", "file_path", "reason") == [
        ("r/ADM1/AAA_ADM4.zip", "older_sheet"),
        ("r/ADM2/AAA_ADM3.zip", "other_folder"),
        ("x/a.zip", "no_sheet"),
    ]


def test_log_message_split_pivot_and_frequency(given):
    message_a = "ring 1 open"
    message_b = "ring 22 open"
    run_job = given(
        past_logs=[
            *[("r", at(1), "a", f" {message_a} |ten points|{message_a}|", message_a)]
            * 2,
            ("r", at(1), None, message_b, ""),
            ("r", at(1), "quiet", "", "too short"),
            ("s", at(2), "a", f"{message_a}|Ring 1 open", ""),
        ]
    )
    assert run_job(
        "log_message_split", "release_id", "file_name", "severity", "n_times"
    ) == [
        ("r", None, "error", 1),
        ("r", "a", "error", 4),
        ("r", "a", "warning", 2),
        *[("s", "a", "error", 1)] * 2,
    ]
    assert (message_a, md5(message_a)) in run_job(
        "log_message_split", "message", "fingerprint"
    )
    columns = sorted([message_a, message_b], key=md5)
    assert run_job("log_message_pivot")[:3] == [
        (
            "r",
            at(1),
            name,
            list(map(md5, columns)),
            [text * (text == message) for text in columns],
        )
        for name, message in ((None, message_b), ("a", message_a), ("quiet", None))
    ]
    assert run_job("log_message_frequency") == [
        ("error", "Ring # open", 1, 1, 1, at(2), at(2), 2),
        ("error", "ring # open", 3, 2, 2, at(1), at(2), 1),
        ("warning", "ring # open", 1, 1, 1, at(1), at(1), 1),
    ]


def test_out_of_range_causes_and_misplaced_layers(given):
    def make_square(x: float, y: float) -> list[tuple]:
        return box(x - 1, y - 1, x, y)

    coords = [
        (180.0000005, 0),
        (10, 150),
        (290, 10),
        (5e5, 5e6),
        (-200, 99),
        (None, 0),
        (5, 5),
    ]
    range_cases = [
        ("r/XXX", None, make_square(x, y) if x else [(x, y)]) for x, y in coords
    ]
    inliers = [(f"r/{n}/AAA", None, make_square(50, 10)) for n in range(3)]
    outliers = [
        ("r/far/AAA", None, make_square(60, 10)),
        ("r/swapped/AAA", None, make_square(10, 50)),
    ]
    run_job = given(
        boundary_features=units(*range_cases, ("r/XXX", None), *inliers, *outliers)
    )
    causes = (
        "rounding swapped_axes longitude_0_360 projected unexplained bad_point".split()
    )
    assert run_job("out_of_range_causes", "first_feature_id", "cause", "share") == [
        (feature_id, cause, 1 / 8)
        for feature_id, cause in [*enumerate(causes), (7, "no_points")]
    ]
    assert run_job("misplaced_layers") == [
        ("r/far/AAA", "AAA", 5, 9, False),
        ("r/swapped/AAA", "AAA", 5, 39, True),
    ]


def test_detects_duplicate_shapes_coverage_gaps_and_invalid_units(given):
    adm0_path, adm1_path, adm2_path = (
        f"r/ADM{level}/AAA_ADM{level}.zip" for level in range(3)
    )
    run_job = given(
        boundary_features=units(
            (adm0_path, "Aland ", SQUARE),
            (adm1_path, "North", box(0, 0, 10, 2)),
            (adm1_path, " north", box(0, 0, 10, 2)[::-1]),
            (adm2_path, "", box(0, 0, 10, 4)),
            (adm2_path, "Knot", BOW_TIE),
        )
    )
    assert run_job("duplicate_shapes") == [(2, adm1_path, " north", 1, 2)]
    assert run_job("level_area_coverage") == [
        (adm1_path, adm0_path, 2, 0.4, "gap"),
        (adm2_path, adm1_path, 2, 1.0, "complete"),
    ]
    assert run_job("unit_name_check", "feature_id", "problem", "first_id") == [
        (0, "padded", None),
        (1, "repeated", 1),
        (2, "repeated", 1),
        (3, "missing", None),
    ]
    assert run_job("feature_faults", "feature_id", "fault") == [
        (4, "ring_meets_itself")
    ]
