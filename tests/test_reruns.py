"""Tests for rerunning jobs into the same output directory after the input has changed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demarca.plans.geometry.rings import feature_vertices
from demarca.plans.links.probing import link_probe_fetch
from demarca.plans.logs.publishing import PublishedLogs, check_log_publish
from demarca.streaming.links import stream_link_status
from tests.awkward import GOOD_URL, make_sheet_row
from tests.shapes import SQUARE
from tests.support import arrow_table, at, read_csv_parts, collect_sorted_tuples

SHEETS = {
    "releases": [(name, None, at(0)) for name in "rs"],
    "release_files": [(f"{name}/metadata/s", name, False, 1, at(0)) for name in "rs"],
    "sheet_rows": [
        make_sheet_row(n, f"{name}/metadata/s", "a.zip") for n, name in enumerate("rs")
    ],
}


def test_log_with_fewer_columns_replaces_previous_version(spark, make_tables, out_dir):
    def publish_logs(**message_counts: int):
        logs = [
            (
                release,
                at(1),
                "a.zip",
                "|".join(f"long message {i}" for i in range(n)),
                "",
            )
            for release, n in message_counts.items()
        ]
        return check_log_publish(spark, make_tables(**SHEETS, past_logs=logs), out_dir)

    publish_logs(r=6, s=1)
    assert collect_sorted_tuples(publish_logs(r=1), "release_id", "messages") == [
        (n, "long message 0") for n in "rs"
    ]
    input_files = PublishedLogs(spark, out_dir).read().inputFiles()
    assert sum("/merged_logs/" in file for file in input_files) == 2


def test_new_custom_column_appears_in_merged_log(spark, make_tables, out_dir):
    logs = [(release, at(1), "a.zip", "long message", "") for release in "rs"]
    check_log_publish(spark, make_tables(**SHEETS, past_logs=logs), out_dir)
    data_dir = make_tables(**SHEETS, past_logs=logs[:1])
    sheet = arrow_table("sheet_rows", SHEETS["sheet_rows"])
    pq.write_table(
        sheet.append_column("Editor", [['"K."', None]]),
        f"{data_dir}/sheet_rows.parquet",
    )

    published_df = check_log_publish(spark, data_dir, out_dir)
    assert collect_sorted_tuples(published_df, "release_id", "break_column") == [
        ("r", "|"),
        ("s", "|"),
    ]
    log_paths = dict(
        collect_sorted_tuples(
            PublishedLogs(spark, out_dir).catalog.read(), "release_id", "path"
        )
    )
    ((header, line),) = read_csv_parts(log_paths["r"])
    assert header[-3:-1] == ["Editor", "break_column"]
    assert line[-3:] == ['"K."', "|", "long message"]


def test_rerun_removes_stale_vertices_when_geometry_becomes_null(
    spark, make_tables, out_dir
):
    for coords, n_vertices in (([[SQUARE]], 5), (None, 0)):
        rows = [(1, "r", "r/a.zip", None, None, "Polygon", coords)]
        vertices_df = feature_vertices(
            spark, make_tables(boundary_features=rows), out_dir
        )
        assert vertices_df.count() == n_vertices


@pytest.mark.parametrize("n_files", [2, 3])
def test_stream_ingests_new_and_fetched_probes(
    spark, make_tables, tmp_path, out_dir, n_files
):
    data_dir = str(tmp_path / "the tables")
    probes_dir = Path(data_dir, "link_probes.parquet")
    probes_dir.mkdir(parents=True)

    def write_probe_file(probe_id: int) -> None:
        probes = arrow_table("link_probes", [(probe_id, f"url {probe_id}", at(0), 404)])
        pq.write_table(probes, probes_dir / f"{probe_id}.parquet")

    for probe_id in range(n_files):
        write_probe_file(probe_id)
    assert stream_link_status(spark, data_dir, out_dir).count() == n_files
    write_probe_file(n_files)
    link_probe_fetch(spark, make_tables(**SHEETS), data_dir, lambda url: 200)
    assert collect_sorted_tuples(
        stream_link_status(spark, data_dir, out_dir), "url", "http_status"
    ) == [
        (GOOD_URL, 200),
        *((f"url {probe_id}", 404) for probe_id in range(n_files + 1)),
    ]
