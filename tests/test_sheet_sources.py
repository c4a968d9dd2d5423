import io
import tracemalloc
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from demarca.functions.cells import MissingColumnsError
from demarca.plans.sheets.checks import metadata_check
from demarca.plans.sheets.loading import ingest_sheets, ingest_workbooks, sheet_table
from demarca.sources.sheets import read_csv_sheets, write_csv_sheets
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.sources.workbooks import _read_first_worksheet, read_workbooks
from tests.awkward import make_sheet_row
from tests.formats import workbook_bytes, zip_bytes
from tests.support import arrow_table, collect_sorted_tuples

COLUMN_TITLES = [
    "Boundary Level",
    "Processed File Name",
    "Source 1",
    "Source 2",
    "License",
    "License Detail",
    "License Source",
    "Link to Source Data",
]
HEADER = ",".join(["row_id", "release_id", "sheet_path", *COLUMN_TITLES])
EDGE_CASE_STRINGS = [
    "a\r\nb",
    "\r",
    " x ",
    "\t",
    '"',
    '""',
    '",',
    "\\",
    '\\"',
    "#c",
    "\x00",
    "\x01",
    "é😀",
    "_x0041_",
]


def test_csv_round_trip_preserves_special_characters(spark, make_tables, out_dir):
    rows = [
        make_sheet_row(i, "r/metadata/s", text, notes=text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv_sheets(Tables(spark, make_tables(sheet_rows=rows))["sheet_rows"], out_dir)
    loaded_df, rejected_df = read_csv_sheets(spark, out_dir)
    assert collect_sorted_tuples(loaded_df.drop("extra_cells")) == rows
    assert rejected_df.isEmpty()


def test_csv_ingest_accepts_mixed_schemas_and_quarantines_bad_records(
    spark, tmp_path, out_dir
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    # Data rows 2-4 are intentionally invalid.
    (exports_dir / "a.csv").write_text(
        f"\ufeff{HEADER}\r\n1,r,a,ADM1,x.zip,N/A,,,,,\r\n"
        "nine,r,a,,,,,,,,\r\n3,r,a\r\n,r,a,,,,,,,,\r\n"
    )
    (exports_dir / "b.csv").write_text(
        f'Notes,"Editor, if any",{HEADER}\nhello,Kim,2,r,b,,y.zip,none,,,,,\n'
    )
    loaded_df = ingest_sheets(spark, str(exports_dir), out_dir)
    assert collect_sorted_tuples(
        loaded_df, "row_id", "file_name", "source_1", "notes", "n_blank"
    ) == [
        (1, "x.zip", None, None, 8),
        (2, "y.zip", "none", "hello", 7),
    ]
    rejected_df = StoredTable(spark, f"{out_dir}/rejected_lines").read()
    assert collect_sorted_tuples(rejected_df.groupBy("reason").count()) == [
        ("malformed_line", 2),
        ("no_identity", 1),
    ]


def test_csv_ingest_derives_ids_from_file_path_for_any_schema(spark, tmp_path, out_dir):
    def write_export(folder: str, release: str, n_extra_columns: int) -> None:
        path = tmp_path / folder / release / "metadata" / "a+b sheet.csv"
        path.parent.mkdir(parents=True)
        header = [*(f"Editor {n}" for n in range(n_extra_columns)), *COLUMN_TITLES]
        lines = [
            [*["Kim"] * n_extra_columns, "ADM1", name, *[""] * 6]
            for name in ("z.zip", "a.zip")
        ]
        path.write_text("".join(",".join(line) + "\n" for line in [header, *lines]))

    for i in range(100):
        write_export("first", f"v {i}", i)
    write_export("second", "late", 1)
    ingest_sheets(spark, str(tmp_path / "first"), out_dir)
    loaded_df = ingest_sheets(spark, str(tmp_path / "second"), out_dir)
    assert len(set(collect_sorted_tuples(loaded_df, "row_id"))) == 202
    late_release_df = sheet_table(spark, out_dir).read().filter("release_id = 'late'")
    rows = collect_sorted_tuples(
        late_release_df, "row_id", "sheet_path", "file_name", "extra_cells"
    )
    assert [row[1:] for row in rows] == [
        ("late/metadata/a+b sheet.csv", name, [{"title": "Editor 0", "value": "Kim"}])
        for name in ("z.zip", "a.zip")
    ]


def test_separately_ingested_workbooks_get_distinct_row_ids(spark, out_dir):
    for release in ("r1", "r2"):
        row = (
            release,
            f"{release}/metadata/s.xlsx",
            workbook_bytes([COLUMN_TITLES, ["ADM1"]]),
        )
        workbooks_df = spark.createDataFrame(
            [row], ["release_id", "sheet_path", "content"]
        )
        loaded_df = ingest_workbooks(workbooks_df, out_dir)
    assert len(set(collect_sorted_tuples(loaded_df, "row_id"))) == 2


def test_csv_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER.replace(",Source 2", "") + "\n")
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks the columns source_2"
    ):
        read_csv_sheets(spark, str(tmp_path))


def test_table_missing_required_column_raises(spark, make_tables):
    data_dir = make_tables()
    pq.write_table(
        arrow_table("sheet_rows", []).drop("license"), f"{data_dir}/sheet_rows.parquet"
    )
    with pytest.raises(MissingColumnsError, match="license"):
        metadata_check(spark, data_dir)


def test_ingest_loads_valid_workbooks_and_rejects_invalid_ones(spark, out_dir):
    sheet_rows = [
        [1, text, "N/A", *[None] * 5, "ignored", 2019] for text in EDGE_CASE_STRINGS
    ]
    content_by_path = {
        "full": workbook_bytes(
            [[*COLUMN_TITLES, "Editor", "Boundary Year"], [], *sheet_rows, [], []]
        ),
        "titles only": workbook_bytes([COLUMN_TITLES]),
        "short": workbook_bytes([COLUMN_TITLES[2:], ["x"]]),
        "other zip": zip_bytes({"word/document.xml": "<a/>"}),
        "no zip": b"",
    }
    workbooks_df = spark.createDataFrame(
        [("r", *item) for item in content_by_path.items()],
        "release_id STRING, sheet_path STRING, content BINARY",
    )
    loaded_df = ingest_workbooks(workbooks_df, out_dir)
    rows = collect_sorted_tuples(
        loaded_df, "row_id", "file_name", "boundary_level", "source_1", "boundary_year"
    )
    assert [row[1:] for row in rows] == [
        (None,) * 4,
        *((text, "1", None, "2019") for text in EDGE_CASE_STRINGS),
    ]
    rejected_df = StoredTable(spark, f"{out_dir}/rejected_workbooks").read()
    assert collect_sorted_tuples(rejected_df, "sheet_path", "reason") == [
        ("no zip", "unreadable"),
        ("other zip", "unreadable"),
        ("short", "lacks file_name, boundary_level"),
    ]


def test_large_worksheet_is_read_with_bounded_memory():
    workbook = ZipFile(
        io.BytesIO(workbook_bytes([[f"text {n}", n] for n in range(10_000)]))
    )
    next(_read_first_worksheet(workbook))
    tracemalloc.start()
    try:
        last_row = max(
            n or 0
            for batch in _read_first_worksheet(workbook)
            for n in batch["row_no"].to_pylist()
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert last_row == 9999 and peak_bytes < 3 * 2**20


def test_truncated_workbook_yields_no_partial_rows(spark):
    valid_bytes = workbook_bytes(
        [COLUMN_TITLES, *([f"{n}.zip"] * 2 for n in range(1500))]
    )
    workbook = ZipFile(io.BytesIO(valid_bytes))
    members = {name: workbook.read(name) for name in workbook.namelist()}
    # Truncate the worksheet XML to simulate corruption.
    members["xl/worksheets/sheet3.xml"] = members["xl/worksheets/sheet3.xml"][:-9]
    workbooks = [("r", "cut", zip_bytes(members)), ("r", "whole", valid_bytes)]
    columns = ["release_id", "sheet_path", "content"]
    loaded_df, rejected_df = read_workbooks(spark.createDataFrame(workbooks, columns))
    rows = collect_sorted_tuples(loaded_df, "row_id", "sheet_path", "file_name")
    assert [row[1:] for row in rows] == [("whole", f"{n}.zip") for n in range(1500)]
    assert collect_sorted_tuples(rejected_df, "sheet_path", "reason") == [
        ("cut", "unreadable")
    ]
