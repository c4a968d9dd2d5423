import codecs
import zipfile
from collections import defaultdict

import pytest

from demarca.operators import balance, file_check
from demarca.plans.archives import checks, contents
from demarca.sources.archives import STATES
from demarca.sources.shapefiles import resolve_encoding
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.streaming.tallies import stream_archive_check
from tests import awkward
from tests.brute_force import file_log, geojson_layers, unzip
from tests.formats import shapefile_members, zip_bytes
from tests.shapes import SQUARE, box
from tests.support import assert_rows_equal, at, query_relation, collect_sorted_tuples


def extract_archives(data_dir: str) -> list[tuple]:
    return [
        (file, *unzip(file["content"]))
        for file in query_relation(data_dir, "zip_files")
    ]


def make_release_file_row(path: str, content: bytes | None, hour: int = 1) -> tuple:
    return path, path.split("/")[0], False, len(content or b""), at(hour), content


def test_archive_integrity(spark, data_dir):
    expected = [
        {
            "file_path": file["file_path"],
            "release_id": file["release_id"],
            "state": state,
            "n_members": len(members) if state == "ok" else None,
            "unpacked_bytes": (
                sum(len(data) for _, data in members) if state == "ok" else None
            ),
        }
        for file, state, members in extract_archives(data_dir)
    ]
    assert {row["state"] for row in expected} == set(STATES)
    assert_rows_equal(contents.archive_integrity(spark, data_dir), expected)


def test_archive_members(spark, data_dir):
    expected = [
        {
            "file_path": file["file_path"],
            "member_no": member_no,
            "member_name": info.filename,
            "is_folder": info.is_dir(),
            "packed_bytes": info.compress_size,
            "unpacked_bytes": info.file_size,
            "crc32": info.CRC,
            "intact": data is not None,
        }
        for file, _, members in extract_archives(data_dir)
        for member_no, (info, data) in enumerate(members)
    ]
    assert_rows_equal(contents.archive_members(spark, data_dir), expected)


def test_archive_layout(spark, data_dir):
    expected = []
    for file, state, members in extract_archives(data_dir):
        names = {info.filename.encode().lower().decode() for info, _ in members}
        names = {name for name in names if not name.startswith("__macosx/")}
        layers = {name for name in names if name.endswith((".shp", ".geojson"))}
        root_layers = {name for name in layers if "/" not in name}
        stems = [name[:-3] for name in root_layers if name.endswith(".shp")]
        missing = [
            ext
            for ext in ("dbf", "prj", "shx")
            if any(s + ext not in names for s in stems)
        ]
        n_unsafe = sum(
            name.startswith("/") or ".." in name.split("/") for name in names
        )
        if state == "ok":
            layout_ok = len(root_layers) == 1 and not missing and not n_unsafe
            expected.append(
                (
                    file["file_path"],
                    len(root_layers),
                    len(layers - root_layers),
                    ",".join(missing),
                    n_unsafe,
                    layout_ok,
                )
            )
    assert collect_sorted_tuples(
        contents.archive_layout_check(spark, data_dir)
    ) == sorted(expected)


def test_geojson_features(spark, data_dir):
    def summarize_geometry(coords: list | None) -> tuple:
        rings = [ring for polygon in coords or [] for ring in polygon or []]
        points = [point for ring in rings for point in ring]
        pairs = [(point.get("x"), point.get("y")) for point in points if point]
        valid_points = [
            p for p in pairs if all(v is not None and abs(v) <= 1e9 for v in p)
        ]
        extent = [
            agg((p[axis] for p in valid_points), default=None)
            for agg in (min, max)
            for axis in (0, 1)
        ]
        return len(coords or []), len(rings), len(points), *extent

    expected = [
        (
            file["file_path"],
            member_no,
            feature_no,
            *feature[:3],
            *summarize_geometry(feature[3]),
        )
        for file, state, members in extract_archives(data_dir)
        if state == "ok"
        for member_no, layer in geojson_layers(members).items()
        for feature_no, feature in enumerate(layer or [])
    ]
    assert collect_sorted_tuples(
        contents.archive_feature_load(spark, data_dir)
    ) == sorted(expected)


def test_invalid_geojson_members_are_rejected_with_reason(spark, awkward_dir, out_dir):
    contents.archive_feature_load(spark, awkward_dir, out_dir)
    rejected_df = StoredTable(spark, f"{out_dir}/geojson/rejected_members").read()
    assert collect_sorted_tuples(rejected_df, "member_name", "problem") == [
        ("2.geojson", "not_a_json_object"),
        ("e.geojson", "not_a_json_object"),
        ("l.geojson", "not_utf8"),
        ("t.geojson", "no_features_array"),
        ("u.geojson", "not_a_json_object"),
    ]


@pytest.mark.parametrize(
    ("cpg", "codec"),
    [
        (b"ANSI 1252", "cp1252"),
        (b"88591", "iso8859-1"),
        (b"65001", "utf-8"),
        (b"UTF-8", "utf-8"),
    ],
)
def test_resolves_code_page_names(cpg, codec):
    assert codecs.lookup(resolve_encoding(cpg)).name == codec


def test_shapefile_round_trip(spark, make_tables, out_dir):
    shell = SQUARE[::-1]
    disjoint_shell = box(20, 0, 30.123456789, 5)[::-1]
    hole = box(2, 2, 8, 8)
    island = box(3, 3, 7, 7)[::-1]
    island_hole = box(4, 4, 5, 5)
    records = [
        ("Åby", "Polygon", [shell, disjoint_shell, island_hole, hole, island]),
        ("wound backwards", "Polygon", [SQUARE]),
        (None, None, None),
        ("roads", "LineString", [[(0, 0), (1, 1)], [(2, 2), (3, 5)]]),
        ("town", "Point", [[(1.5, -2)]]),
        ("wells", "MultiPoint", [[(1, 2), (3, 4)]]),
        ("nothing", "Polygon", []),
        ("erased", "Polygon", [shell]),
    ]
    layer = shapefile_members("units", records)
    layer["units.dbf"] = layer["units.dbf"].replace(b" erased", b"*erased")
    mercator = 'PROJCS["Web",GEOGCS["WGS 84",AUTHORITY["EPSG","4326"]],AUTHORITY["EPSG","3857"]]'
    # The last three archives are intentionally corrupt.
    archives = {
        "r/good.zip": layer,
        "r/metres.zip": shapefile_members("UNITS", records[:1], mercator),
        "r/stub.zip": awkward.SHAPEFILE_STUBS,
        "r/cut.zip": layer | {"units.shp": layer["units.shp"][:-9]},
        "r/uneven.zip": layer
        | {"units.dbf": shapefile_members("units", records[:2])["units.dbf"]},
    }
    files = [
        make_release_file_row(path, zip_bytes(members))
        for path, members in archives.items()
    ]
    loaded_df = contents.shapefile_feature_load(
        spark, make_tables(release_files=files), out_dir
    )
    assert set(collect_sorted_tuples(loaded_df, "file_path", "crs")) == {
        ("r/good.zip", "epsg:4326"),
        ("r/metres.zip", "epsg:3857"),
    }

    stored_df = contents.read_stored_features(spark, f"{out_dir}/shapefiles")
    features = (
        stored_df.filter("file_path = 'r/good.zip'").orderBy("feature_no").collect()
    )
    assert [(row.unit_name, row.geom_type, row.coords) for row in features] == [
        (
            "Åby",
            "MultiPolygon",
            [[shell, hole], [disjoint_shell], [island, island_hole]],
        ),
        ("wound backwards", "Polygon", [[SQUARE]]),
        (None, None, None),
        ("roads", "MultiLineString", [[[(0, 0), (1, 1)]], [[(2, 2), (3, 5)]]]),
        ("town", "Point", [[[(1.5, -2)]]]),
        ("wells", "MultiPoint", [[[(1, 2)]], [[(3, 4)]]]),
        ("nothing", "Polygon", []),
    ]
    assert features[0].attributes == {"NAME": "Åby"}
    rejected_df = StoredTable(spark, f"{out_dir}/shapefiles/rejected_members").read()
    assert collect_sorted_tuples(rejected_df, "file_path", "problem") == [
        ("r/cut.zip", "bad_shp"),
        ("r/stub.zip", "bad_shp"),
        ("r/uneven.zip", "bad_dbf"),
    ]


def expected_file_log(data_dir: str) -> list[tuple]:
    return sorted(
        (file["file_path"], file["release_id"], *file_log(data_dir)[file["file_path"]])
        for file in query_relation(data_dir, "zip_files")
    )


def test_file_check(spark, data_dir):
    assert collect_sorted_tuples(
        checks.boundary_file_check(spark, data_dir)
    ) == expected_file_log(data_dir)


def test_file_check_with_broadcast_disabled(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", -1)
    assert collect_sorted_tuples(
        checks.boundary_file_check(spark, awkward_dir)
    ) == expected_file_log(awkward_dir)
    log_df = checks.file_log_incremental(spark, awkward_dir)
    assert collect_sorted_tuples(log_df, "file_path", "error", "warning") == [
        (path, *findings) for path, _, *findings in expected_file_log(awkward_dir)
    ]


def test_excludes_unlisted_archive_features_with_broadcast_disabled(
    spark, make_tables, monkeypatch
):
    paths = [f"r/{i}.zip" for i in range(40)]
    data_dir = make_tables(
        release_files=[
            make_release_file_row(path, zip_bytes(awkward.SHAPEFILE_STUBS))
            for path in paths
        ],
        boundary_features=[
            (feature_id, "r", path, "epsg:4326", None, "Polygon", [[SQUARE]])
            for feature_id, path in enumerate(paths)
        ],
    )
    tables = Tables(spark, data_dir)
    listed_df = spark.createDataFrame(
        [(paths[3],), (paths[3],), (None,)], "file_path STRING"
    )
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(file_check, "check_archives", lambda *inputs: inputs)
    _, features_df = file_check.check_listed_archives(
        listed_df, tables["release_files"], tables["boundary_features"]
    )
    assert collect_sorted_tuples(features_df, "file_path") == [(paths[3],)]


@pytest.mark.parametrize(
    ("code", "error", "warning"),
    [
        ("AAA", "", ""),
        ("BBB", "", "repairable"),
        ("MTR", "crs | bounds | geometry", ""),
        ("HID", "geometry", ""),
        ("UNR", "unreadable", "repairable"),
        ("CRS", "unreadable", ""),
        ("CUT", "unreadable", ""),
        ("EMP", "unreadable", ""),
        ("CRC", "corrupt", ""),
        ("ENC", "corrupt", ""),
        ("DIR", "corrupt", ""),
        ("TRN", "not_zip", ""),
        ("NUL", "no_content", ""),
    ],
)
def test_brute_force_check_detects_injected_faults(awkward_dir, code, error, warning):
    assert file_log(awkward_dir)[f"r1/ADM1/{code}_ADM1.zip"] == (error, warning)


def test_incremental_log(spark, awkward_dir, out_dir):
    mtimes = {
        file["file_path"]: file["modified_at"]
        for file in query_relation(awkward_dir, "zip_files")
    }
    earliest = min(mtimes.values())
    latest = max(mtimes.values())
    expected = sorted(
        (
            path,
            mtime,
            *file_log(awkward_dir)[path],
            1 if mtime - earliest < latest - mtime else 2,
        )
        for path, mtime in mtimes.items()
    )
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                checks.file_log_incremental(spark, awkward_dir, out_dir)
            )
            == expected
        )


def test_archive_is_reprocessed_only_when_mtime_changes(spark, make_tables, out_dir):
    log = StoredTable(spark, out_dir, ["file_path"])

    def update_log(*files: tuple) -> int:
        tables = Tables(spark, make_tables(release_files=files))
        return checks.update_file_log(
            log, tables["release_files"], tables["boundary_features"]
        )

    assert (
        update_log(
            make_release_file_row("r/a.zip", None),
            make_release_file_row("r/b.zip", None),
        )
        == 2
    )
    assert (
        update_log(
            make_release_file_row("r/a.zip", b""),
            make_release_file_row("r/b.zip", b"", hour=2),
        )
        == 1
    )
    assert collect_sorted_tuples(log.read(), "file_path", "error", "run_no") == [
        ("r/a.zip", "no_content", 1),
        ("r/b.zip", "not_zip", 2),
    ]


def test_staging_clears_only_the_target_release(
    spark, awkward_dir, make_tables, out_dir
):
    staging_table = StoredTable(spark, f"{out_dir}/staging_area", ["release_id"])
    checks.archive_staging(spark, awkward_dir, out_dir)
    before = collect_sorted_tuples(staging_table.read())
    assert (
        "r2",
        "r2/AAA_ADM1.zip",
        zip_bytes(awkward.SHAPEFILE_STUBS, zipfile.ZIP_STORED),
    ) in before
    checks.archive_staging(spark, make_tables(releases=[("r1", None, at(0))]), out_dir)
    assert collect_sorted_tuples(staging_table.read()) == [
        row for row in before if row[0] != "r1"
    ]


def test_streaming_archive_check_aggregates_by_release(spark, data_dir):
    archives_by_release = defaultdict(list)
    for file, state, members in extract_archives(data_dir):
        n_bytes = sum(len(data) for _, data in members) if state == "ok" else 0
        archives_by_release[file["release_id"]].append(
            (state, n_bytes, file["modified_at"])
        )
    expected = []
    for release_id, archives in archives_by_release.items():
        states, sizes, mtimes = zip(*archives)
        expected.append(
            (
                release_id,
                len(states),
                *map(states.count, STATES),
                sum(sizes),
                max(mtimes),
            )
        )
    assert collect_sorted_tuples(stream_archive_check(spark, data_dir)) == sorted(
        expected
    )
