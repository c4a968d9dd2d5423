"""Tests for reading GeoJSON members, listings and mirrors. All documents are synthetic."""

import io
import json
import zipfile

import pytest

from demarca.plans.archives.checks import boundary_file_check
from demarca.plans.drive.listing import drive_listing_load, listing_completeness
from demarca.sources import json_stream
from demarca.sources.archives import LINK_PREFIX, check_integrity, zip_files
from demarca.sources.geojson import read_geojson
from demarca.sources.mirror import read_mirror
from tests.formats import zip_bytes
from tests.shapes import BOW_TIE
from tests.support import at, collect_sorted_tuples

POINT = '"geometry": {"type": "Point", "coordinates": [1, 2]}'


def read_geojson_content(spark, content: bytes):
    return read_geojson(
        spark.createDataFrame([("a.zip", content)], ["file_path", "content"])
    )


def test_geojson_member_validation(spark):
    features = {
        "repeated key": f'{{"properties": {{"name": "old", "name": "new"}}, {POINT}}}',
        "odd properties": f'{{"properties": [1, {{"name": 2}}], {POINT}}}',
        "word as x": '{"geometry": {"type": "Point", "coordinates": ["east", 2]}}',
        "no object": "7",
        "not a number": '{"geometry": {"type": "Point", "coordinates": [NaN, 2]}}',
        "trailing comma": f"{{{POINT}}},",
    }
    members = {name: f'{{"features": [{text}]}}' for name, text in features.items()}
    members["junk"] = members["no object"] + '],"complete":true} junk'
    parsed_df = read_geojson_content(
        spark, zip_bytes({f"{name}.geojson": text for name, text in members.items()})
    )
    select_exprs = ["left(member_name, 6)", "problem", "unit_name", "string(coords)"]
    assert collect_sorted_tuples(parsed_df.selectExpr(*select_exprs)) == [
        ("junk.g", "not_a_json_object", None, None),
        ("no obj", None, None, None),
        ("not a ", "not_a_json_object", None, None),
        ("odd pr", None, None, "[[[{1.0, 2.0}]]]"),
        ("repeat", None, "new", "[[[{1.0, 2.0}]]]"),
        ("traili", "not_a_json_object", None, None),
        ("word a", None, None, "[[[{null, 2.0}]]]"),
    ]


@pytest.mark.parametrize("chars_at_once", [1, 2, 3, 7, 50])
def test_json_stream_reads_values_across_chunk_boundaries(monkeypatch, chars_at_once):
    monkeypatch.setattr(json_stream, "CHARS_AT_ONCE", chars_at_once)
    values = [10**40, -1.5e-300, 'é"😀' * 30, {"a": [True, None, {}] * 9}, [], False]
    stream = json_stream.JsonStream(io.StringIO(json.dumps(values, indent=20)))
    assert [json.loads(stream.value()) for _ in stream.entries("[", "]")] == values
    assert stream.peek() == ""


def test_member_larger_than_one_gib_is_fully_validated(spark, make_tables):
    padded_feature = f'{{"properties": {{"note": "{"x" * 2**20}"}}, {POINT}}},'.encode()
    bow_tie_feature = json.dumps(
        {"geometry": {"type": "Polygon", "coordinates": [BOW_TIE]}}
    ).encode()
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        with archive.open("big.geojson", "w") as member:
            member.writelines(
                [b'{"features": [', *[padded_feature] * 1025, bow_tie_feature, b"]}"]
            )
    data_dir = make_tables(
        release_files=[("r/a.zip", "r", False, 1, at(0), content.getvalue())]
    )
    assert collect_sorted_tuples(boundary_file_check(spark, data_dir)) == [
        ("r/a.zip", "r", "", "repairable")
    ]


def test_reads_feature_with_six_million_points(spark):
    points = ",".join(["[-123.456789,-12.345678]"] * 6_000_000)
    text = f'{{"features": [{{"geometry": {{"type": "LineString", "coordinates": [{points}]}}}}]}}'
    parsed_df = read_geojson_content(spark, zip_bytes({"long.geojson": text}))
    assert collect_sorted_tuples(
        parsed_df.selectExpr("problem", "size(coords[0][0])")
    ) == [(None, 6_000_000)]


def test_listing_handles_duplicate_keys_and_malformed_fields(spark, make_tables):
    items = [
        '{"id": "a", "name": "old", "name": "_new \\" é", "parents": ["p", "1"], "trashed": true}',
        '{"id": "b", "name": 5, "parents": [1, {"z": 2}], "trashed": "true"}',
        '{"parents": {"id": "x"}, "trashed": [{"id": "y"}], "id": "c", "name": ""}',
        '"{\\"id\\": \\"in a string\\"}"',
    ]
    bodies = [
        f'{{"files": [{", ".join(items)}]}}',
        '{"files": []}],"complete":true} junk',
        '{"files": []}],"more":[',
    ]
    data_dir = make_tables(
        drive_pages=[(i, i, "f", None, at(1), body) for i, body in enumerate(bodies)]
    )
    entries_df = drive_listing_load(spark, data_dir)
    assert collect_sorted_tuples(
        entries_df, "entry_id", "entry_name", "parents", "trashed"
    ) == [
        ("a", '_new " é', ["p", "1"], True),
        ("b", None, None, None),
        ("c", "", None, None),
    ]
    states = collect_sorted_tuples(
        listing_completeness(spark, data_dir), "listing_id", "state", "n_items"
    )
    assert states == [(0, "complete", 4), (1, "broken", 0), (2, "broken", 0)]


@pytest.mark.parametrize("inline_bytes", [10, 10**6])
def test_reads_all_mirror_files_regardless_of_name_or_size(
    spark, tmp_path, inline_bytes
):
    valid_path = tmp_path / "a mirror" / "_rc" / "ADM 1%" / "deep" / "good.zip"
    files = {
        valid_path: zip_bytes({"a.geojson": f'{{"features": [{{{POINT}}}]}}'}),
        valid_path.with_name("empty.zip"): b"",
        valid_path.with_name("posing.zip"): LINK_PREFIX + valid_path.as_uri().encode(),
        valid_path.with_name(".hidden"): b"x",
    }
    valid_path.parent.mkdir(parents=True)
    for path, content in files.items():
        path.write_bytes(content)
    mirror_df = read_mirror(spark, str(tmp_path / "a mirror"), inline_bytes)
    assert collect_sorted_tuples(mirror_df.groupBy("release_id", "is_dir").count()) == [
        ("_rc", False, 4),
        ("_rc", True, 3),
    ]
    states = [
        state
        for _, state in collect_sorted_tuples(
            check_integrity(zip_files(mirror_df)), "file_path", "state"
        )
    ]
    assert states == ["not_zip", "ok", "not_zip"]
    assert read_geojson(zip_files(mirror_df)).filter("geom_type = 'Point'").count() == 1
