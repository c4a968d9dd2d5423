import shutil
from pathlib import Path

from demarca.cli import jobs, main
from demarca.functions.cells import REQUIRED_COLUMNS
from demarca.plans.releases.check import CheckedReleases
from demarca.sources.tables import status_table
from demarca.streaming.downloads import progress_table
from tests.formats import shapefile_members, workbook_bytes, zip_bytes
from tests.shapes import BOW_TIE, SQUARE
from tests.support import (
    assert_rows_equal,
    read_csv_parts,
    query_relation,
    collect_sorted_tuples,
)


def test_end_to_end_from_import_to_published_log(spark, tmp_path, out_dir, capsys):
    def make_shapefile_zip(ring: list) -> bytes:
        return zip_bytes(shapefile_members("units", [("Lakeside", "Polygon", [ring])]))

    def make_sheet_row(file_name: str, level: str) -> list:
        return [file_name, level, "Land Office", None, "Public Domain"]

    sheet_rows = [
        make_sheet_row("AAA_ADM0.zip", "ADM 0"),
        make_sheet_row("AAA_ADM1.zip", "ADM1"),
        make_sheet_row("ZZZ_ADM1.zip", "ADM1"),
    ]
    files = {
        "codes.csv": b'Country,M49,Code\r\n"Aland, The",1,AAA\r\nIsle,2,\r\n',
        "a mirror/v 1/metadata/sheet.xlsx": workbook_bytes(
            [list(REQUIRED_COLUMNS), *sheet_rows]
        ),
        "a mirror/v 1/ADM0/AAA_ADM0.zip": make_shapefile_zip(SQUARE[::-1]),
        "a mirror/v 1/ADM1/AAA_ADM1.zip": make_shapefile_zip(BOW_TIE),
        "a mirror/v 1/docs/notes.txt": b"hello",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    data_args = ["--data", f"{tmp_path}/tables"]
    source_args = [
        "--mirror",
        f"{tmp_path}/a mirror",
        "--codes",
        f"{tmp_path}/codes.csv",
    ]
    assert main(["import", *data_args, *source_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/tables/release_files.parquet").count() == 9
    assert (
        main(["request", "v 1", *data_args, "--out", out_dir, "--skip-download"]) == 1
    )

    ((header, *rows),) = read_csv_parts(capsys.readouterr().out.splitlines()[-1])
    column_indices = [
        header.index(name) for name in ("file_name", "failed_rules", "error", "warning")
    ]
    assert [[row[index] for index in column_indices] for row in rows] == [
        ["AAA_ADM0.zip", "license_source,data_link", "", ""],
        ["AAA_ADM1.zip", "license_source,data_link", "", "repairable"],
        ["ZZZ_ADM1.zip", "code,file,license_source,data_link", "missing", ""],
    ]

    assert main(["check", *data_args, "--out", out_dir, "--skip-download"]) == 1
    ledger_df = CheckedReleases(spark, out_dir).ledger.read()
    assert collect_sorted_tuples(
        ledger_df, "state", "n_rows", "n_errors", "n_warnings"
    ) == [("checked", 3, 1, 1)]


def test_exit_code_reflects_release_check_result(spark, awkward_dir, out_dir, capsys):
    options = ["--data", awkward_dir, "--out", out_dir, "--resume"]
    assert main(["check", "r3", *options]) == 0
    assert main(["check", "r3", "mistyped", *options]) == 1
    assert "1 of the named releases do not exist" in capsys.readouterr().out
    assert len(list(Path(out_dir, "ledger").iterdir())) == 1


def test_jobs_can_be_listed_and_run(spark, awkward_dir, out_dir, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    assert main(["run", "sheet_pick", "--data", awkward_dir, "--save", out_dir]) == 0
    assert_rows_equal(
        spark.read.parquet(out_dir), query_relation(awkward_dir, "sheet_pick")
    )


def test_watched_feeds_can_share_an_output_directory(
    spark, awkward_dir, tmp_path, out_dir
):
    for subject, table in {
        "downloads": "download_attempts",
        "links": "link_probes",
    }.items():
        (tmp_path / table).mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / table)
        options = [
            "--feed",
            str(tmp_path / table),
            "--data",
            awkward_dir,
            "--out",
            out_dir,
        ]
        assert main(["watch", subject, *options]) == 0
    progress = progress_table(spark, out_dir)
    statuses = status_table(spark, out_dir)
    assert_rows_equal(
        progress.read(), query_relation(awkward_dir, "stream_download_progress")
    )
    assert_rows_equal(
        statuses.read(), query_relation(awkward_dir, "stream_link_status")
    )
