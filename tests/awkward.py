"""Small synthetic input tables that cover edge cases and malformed data."""

import json
import zipfile

from demarca.operators.drive import FOLDER_MIME_TYPE
from tests import shapes
from tests.formats import zip_bytes
from tests.shapes import BOW_TIE, SQUARE, box
from tests.support import at

NATIVE_MIME_PREFIX = "application/vnd.google-apps."
GOOD_URL = "https://a.example/ok"
DEAD_URL = "https://A.example:81/dead"
FLAKY_URL = "http://b.example?x"
SHAPEFILE_STUBS = {"a.shp": "stub", "a.shx": "stub", "a.dbf": "stub", "a.prj": "stub"}


def geojson(*geometries: tuple | None, **members) -> str:
    features = [
        {
            "properties": {"name": f"unit {i}"},
            "geometry": g and {"type": g[0], "coordinates": g[1]},
        }
        for i, g in enumerate(geometries)
    ]
    return json.dumps({"type": "FeatureCollection", "features": features, **members})


def make_sheet_row(
    row_id: int,
    sheet_path: str,
    file_name: str | None,
    level: str | None = "ADM 1",
    **overrides,
):
    """Build a metadata sheet row, using valid defaults for cells that are not overridden."""
    defaults = {
        "source_1": "Land Office",
        "source_2": None,
        "license": "Public Domain",
        "license_detail": None,
        "license_source": GOOD_URL,
        "data_link": GOOD_URL,
        "boundary_year": "2019.0",
        "notes": None,
    }
    return (
        row_id,
        sheet_path.split("/")[0],
        sheet_path,
        file_name,
        level,
        *(defaults | overrides).values(),
    )


def archives() -> dict[str, bytes | None]:
    """Return archive contents keyed by file name code. Most are deliberately malformed."""
    stored_zip = zip_bytes(SHAPEFILE_STUBS, zipfile.ZIP_STORED)
    polygon, bow_tie, unclosed = (
        ("Polygon", [points]) for points in (SQUARE, BOW_TIE, SQUARE[:-1])
    )
    all_geometry_types = geojson(
        ("Point", [1, 2, 30]),
        ("MultiPoint", [[1, 2], [3, 4]]),
        ("LineString", [[0, 0], [1e-7, 1]]),
        ("MultiLineString", [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]),
        ("MultiPolygon", []),
        ("MultiPolygon", [[SQUARE, box(1, 1, 2, 2)], None]),
        ("Polygon", [[[0, 0], [None, 1], None, [7], [2e9, 0]], []]),
        None,
    )
    projected_crs = {"crs": {"properties": {"name": "epsg:3857"}}}
    return {
        "AAA": stored_zip,
        "BBB": zip_bytes({"b.geojson": geojson(polygon, bow_tie)}),
        "ALL": zip_bytes({"x.txt": "", "sub/ALL.GeoJSON": all_geometry_types}),
        "MTR": zip_bytes(
            {
                "m.geojson": geojson(
                    ("Polygon", [box(0, 0, 999, 9)]), unclosed, **projected_crs
                )
            }
        ),
        "HID": zip_bytes(
            {"1.geojson": geojson(unclosed), "2.geojson": geojson(bow_tie, None)}
        ),
        "UNR": zip_bytes({"u.geojson": geojson(bow_tie, None, unclosed)}),
        "CRS": zip_bytes({"c.geojson": geojson(bow_tie, crs={"type": "link"})}),
        "CUT": zip_bytes(
            {"1.geojson": geojson(bow_tie), "2.geojson": geojson(polygon)[:-2]}
        ),
        "END": zip_bytes({"e.geojson": geojson(polygon) + " }"}),
        "LAT": zip_bytes(
            {"l.geojson": geojson(polygon).replace("unit", "é").encode("latin-1")}
        ),
        "TOP": zip_bytes({"t.geojson": '{"features": {}}', "u.geojson": "[]"}),
        "NIL": zip_bytes({"n.geojson": geojson()}),
        "LAY": zip_bytes(
            {"A.SHP": "", "a.shp": "", "a.DBF": "", "d/": "", "d/b.shp": "", "../é": ""}
        ),
        "MAC": zip_bytes(SHAPEFILE_STUBS | {"__MACOSX/._a.shp": "", "/abs": ""}),
        "EMP": zip_bytes({}),
        "CRC": stored_zip.replace(b"stub", b"stab", 1),
        "ENC": stored_zip.replace(
            b"PK\x01\x02\x14\x03\x14\x00\x00", b"PK\x01\x02\x14\x03\x14\x00\x01", 1
        ),
        "DIR": stored_zip.replace(b"PK\x01\x02", b"PK\x01\x09"),
        "TRN": stored_zip[:-1],
        "HTM": b"<html>quota exceeded</html>",
        "ZER": b"",
        "NUL": None,
    }


def _make_mirror_tables() -> dict[str, list[tuple]]:
    def make_file(
        path: str, hour: float = 1, content: bytes | None = None, is_dir: bool = False
    ) -> tuple:
        return path, path.split("/")[0], is_dir, len(content or b""), at(hour), content

    zips = archives()
    new_sheet = "r1/metadata/b.xlsx"
    old_sheet = "r1/metadata/a.xlsx"
    files = [
        make_file(f"r1/ADM1/{code}_ADM1.zip", i, data)
        for i, (code, data) in enumerate(zips.items())
    ]
    files += [
        *(
            make_file(path, is_dir=True)
            for path in ("r1", "r1/ADM1", "r1/ADM2/BBB_ADM2.zip", "r4/metadata/d")
        ),
        *(
            make_file(path)
            for path in (
                new_sheet,
                old_sheet,
                "r2/metadata/s",
                "r3/metadata/a",
                "r1/read me.txt",
            )
        ),
        make_file("r1/metadata/deeper/z.xlsx", 9),
        make_file("r3/metadata/empty", 2),
        make_file("r4/Metadata/s.xlsx"),
        make_file("r 5=%é/metadata/s.xlsx"),
        make_file("loop1/metadata/s.xlsx"),
        make_file("r1/ADM2/AAA_ADM1.zip", 1, zips["BBB"]),
        make_file("r1/ADM3/aaa_ADM3.ZIP", 1, zips["AAA"]),
        make_file("r1/ADM4/AAA_ADM4.ziip", 1, zips["BBB"]),
        make_file("r1/ADM5/AAA_ADM5.zip", 10.5, zips["AAA"]),
        make_file("r2/ADM1/AAA_ADM1.zip", 0, zips["AAA"]),
        make_file("r2/ADM1/BBB_ADM1.zip", 1, zips["AAA"]),
        make_file("r2/ADM1/NUL_ADM1.zip", 1, b""),
        make_file("r2/ADM0/AAA_ADM0.zip\n", 1, zips["AAA"]),
        make_file("stray.zip", 1, b""),
    ]
    rows = [
        make_sheet_row(100 + i, new_sheet, f"{code}_ADM1.zip")
        for i, code in enumerate(zips)
    ]
    rows += [
        make_sheet_row(
            200, new_sheet, "AAA_ADM1.zip", notes='say "hi",\r\nthen \\ go\0\r'
        ),
        make_sheet_row(
            201,
            new_sheet,
            "AAA_ADM1.zip",
            "ADM2",
            source_1="N/A",
            source_2=" ",
            license="Other",
        ),
        make_sheet_row(
            202,
            new_sheet,
            "BBB_ADM2.zip",
            "A D M 2",
            source_1="nan",
            license=" public domain",
        ),
        make_sheet_row(
            203,
            new_sheet,
            "AAA_ADM3.zip",
            "ADM3",
            license="Other",
            license_detail="by letter",
        ),
        make_sheet_row(
            204,
            new_sheet,
            "AAA_ADM4.ziip",
            "ADM4",
            license="Othér😀",
            license_source=DEAD_URL,
        ),
        make_sheet_row(
            205,
            new_sheet,
            "BBB_ADM1.zip",
            "ADM 1",
            license_source="ask",
            data_link=FLAKY_URL,
        ),
        make_sheet_row(206, new_sheet, " aaa_ADM1.zip", "NULL", data_link="#N/A"),
        make_sheet_row(207, new_sheet, "😀AA_ADM1.zip", notes="x" * 20_000),
        make_sheet_row(208, new_sheet, "AAA_ADM1.ZIP", None),
        make_sheet_row(209, new_sheet, "None"),
        (210, "r1", new_sheet),
        make_sheet_row(211, new_sheet, "A"),
        make_sheet_row(300, old_sheet, "AAA_ADM5.zip", "ADM5", notes=""),
        make_sheet_row(301, old_sheet, "AAA_ADM5.zip", "ADM5", notes="null"),
        make_sheet_row(400, "r2/metadata/s", "AAA_ADM1.zip", data_link=DEAD_URL),
        make_sheet_row(401, "r2/metadata/s", "BBB_ADM1.zip", license_source="ask"),
        make_sheet_row(500, "r3/metadata/a", "AAA_ADM1.zip"),
        make_sheet_row(600, "r 5=%é/metadata/s.xlsx", "AAA_ADM1.zip"),
        make_sheet_row(700, "loop1/metadata/s.xlsx", "AAA_ADM1.zip"),
        make_sheet_row(800, "unknown/metadata/s.xlsx", "AAA_ADM1.zip"),
    ]
    return {"release_files": files, "sheet_rows": rows}


def _make_drive_tables() -> dict[str, list[tuple]]:
    def make_entry(
        entry_id,
        parents,
        name,
        mime_type=FOLDER_MIME_TYPE,
        trashed=False,
        size=None,
        hour=1,
    ):
        return entry_id, parents, name, mime_type, trashed, size, at(hour)

    entries = [
        make_entry("f1", None, "r1"),
        make_entry("f1", None, "r1"),
        make_entry("f1copy", [], "Copy of r1, r1 and r2"),
        make_entry("f2", ["sub"], "r2", trashed=True),
        make_entry("f3", [None], "old r3"),
        make_entry("f4", ["nowhere"], "r4"),
        make_entry("f5", None, "r 5=%é"),
        make_entry("sub", ["f1", "f1", "ring"], "ADM1"),
        make_entry("twin", ["f1"], "ADM1"),
        make_entry("ring", ["sub", "ring"], "a/b"),
        make_entry("self", ["self"], "alone"),
        make_entry("bin", ["f1"], "bin", trashed=True),
        make_entry("hidden", ["bin", "f3"], "h.txt", "text/plain", size=5),
        make_entry(
            "zip",
            ["sub", "twin", "f2", "f4", "f5"],
            "AAA_ADM1.zip",
            "application/zip",
            size=1,
        ),
        make_entry("zip2", ["sub"], "AAA_ADM1.zip", "application/zip", hour=5),
        make_entry(
            "short", ["f1"], "ADM1/BBB_ADM1.zip", "application/x-form-data", size=7
        ),
        make_entry("inner", ["zip"], "below a file"),
        make_entry("form", ["f1"], "ask", NATIVE_MIME_PREFIX + "form"),
        make_entry("doc", ["f1"], "notes.docx", NATIVE_MIME_PREFIX + "document"),
        make_entry("sheet", ["f1"], "list", NATIVE_MIME_PREFIX + "spreadsheet"),
        make_entry("slides", ["ring"], "talk", NATIVE_MIME_PREFIX + "presentation"),
        make_entry("drawing", ["f1"], "map", NATIVE_MIME_PREFIX + "drawing"),
        *(
            make_entry(f"deep{i}", [f"deep{i - 1}" if i else "f3"], "d")
            for i in range(21)
        ),
    ]
    quota_error = '{"error": {"errors": [{"reason": "quota"}, {"reason": "second"}]}}'
    attempts = [
        (1, "zip", at(1), 503, quota_error),
        (1, "zip", at(1), 503, quota_error),
        (2, "zip", at(1), 200),
        (3, "zip2", at(1.99), 200),
        (4, "sheet", at(2), 200),
        (5, "hidden", at(2), 200),
        (6, "doc", at(0), 500, quota_error[:-2]),
        (7, "doc", at(1), 200),
        (8, "doc", at(2), None),
        (9, "doc", at(3), 403, quota_error + "x"),
        (10, "slides", at(3), 404, '{"error": {"errors": [{"reason": 7}]}}'),
        (11, "slides", at(2), 503, '{"error": {"errors": []}}'),
        (12, "ghost", at(-500), 503, "<html>"),
        (13, "form", at(1), 200),
    ]
    return {"drive_entries": entries, "download_attempts": attempts}


def _make_listing_pages() -> list[tuple]:
    def make_item(entry_id, hour=1, **overrides) -> dict:
        modified_time = at(hour).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        defaults = {
            "name": "n",
            "mimeType": "text/plain",
            "parents": ["f1"],
            "trashed": False,
        }
        return {
            "id": entry_id,
            "modifiedTime": modified_time,
            "size": "12",
            **defaults,
            **overrides,
        }

    def make_body(next_token, *items) -> str:
        return json.dumps({"nextPageToken": next_token, "files": items})

    pages = [
        (
            1,
            None,
            1,
            make_body(
                "b",
                make_item("zip", 2, name="renamed", parents=None),
                make_item(None),
                make_item("doc"),
            ),
        ),
        (1, "b", 1, make_body("lost", make_item("new"))),
        (
            1,
            "b",
            2,
            make_body(
                None,
                make_item("new", name="first"),
                make_item("new", name="second", size="1.5"),
            ),
        ),
        (1, "b", 3, make_body(None, make_item("cut"))[:-2]),
        (
            1,
            "off",
            1,
            make_body(
                None,
                {"id": "bare"},
                make_item("zip2", 1),
                make_item("t", modifiedTime="soon"),
            ),
        ),
        (2, None, 1, make_body("a")),
        (2, "a", 1, make_body("b", make_item("bin", 9, trashed=True))),
        (2, "b", 1, make_body("a", make_item("bin", 0))),
        (3, None, 1, make_body("", make_item("x", trashed="perhaps"))),
        (4, None, 1, None),
        (4, None, 2, '{"error": {"code": 503}}'),
        (4, None, 3, '{"files": "none"}'),
        (4, None, 4, '{"files": []}, "more": 1'),
        (4, None, 5, '{"files": []}, {"files": []}'),
        (4, "a", 1, "[]"),
        *((5, f"p{i}" if i else None, 1, make_body(f"p{i + 1}")) for i in range(18)),
    ]
    rows = [
        (i, listing_id, "f1", token, at(hour), body)
        for i, (listing_id, token, hour, body) in enumerate(pages)
    ]
    return [*rows, rows[0]]


def _make_features() -> list[tuple]:
    def make_feature(feature_id, path, crs, *rings):
        return (
            feature_id,
            path.split("/")[0],
            path,
            crs,
            "Lakeside",
            "Polygon",
            [list(rings)],
        )

    triangles = [shapes.ring(0, 0, 1, 0, 0, height) for height in (1, 2, 3, 3, -1)]
    origins = [
        (50, 10),
        (51, 11),
        (50, 10),
        (10, 50),
        (-70, 10),
        (10, 150),
        (290, 10),
        (-200, 99),
    ]
    return [
        *shapes.validity_case_features(),
        make_feature(100, "r1/ADM1/AAA_ADM1.zip", "epsg:4326", SQUARE),
        make_feature(101, "r1/ADM1/AAA_ADM1.zip", None, box(10, 0, 999, 10)),
        make_feature(102, "r1/ADM1/BBB_ADM1.zip", None, SQUARE[:2]),
        make_feature(103, "r2/ADM1/AAA_ADM1.zip", "EPSG:4326", BOW_TIE),
        make_feature(104, "r2/ADM1/BBB_ADM1.zip", None, BOW_TIE),
        *(
            make_feature(110 + i, "r1/ADM0/FAN_ADM0.zip", "epsg:4326", BOW_TIE)
            for i in range(3)
        ),
        *(
            make_feature(120 + i, "r1/ADM2/FAN_ADM2.zip", "epsg:4326", triangle)
            for i, triangle in enumerate(triangles)
        ),
        make_feature(130, "r1/ADM2/FAN_ADM1.zip", "epsg:4326", SQUARE),
        make_feature(131, "no", "epsg:4326", SQUARE),
        *(
            make_feature(
                140 + i,
                f"r1/ADM{i}/FAR_ADM{i}.zip",
                "epsg:4326",
                box(x, y, x + 2, y + 2),
            )
            for i, (x, y) in enumerate(origins)
        ),
        *shapes.random_features(600, seed=1),
    ]


def tables() -> dict[str, list[tuple]]:
    base_releases = {"r1": None, "r2": "r1", "r3": "r1", "r4": "r4", "r 5=%é": "gone"}
    base_releases |= {"loop1": "loop2", "loop2": "loop1", "tail": "loop1", "last": "r2"}
    statuses_by_url = {
        GOOD_URL: [404, 200, 200],
        DEAD_URL: [200, None, 404, 301],
        FLAKY_URL: [503, 200, 500, 200],
    }
    probes = [
        (url, at(hour), status)
        for url, statuses in statuses_by_url.items()
        for hour, status in zip((3, 3, 23.9, 24), statuses)
    ]
    probes = [
        (i, *probe, None if i % 3 else 40 - i)
        for i, probe in enumerate([*probes, ("word", at(1), 200)])
    ]
    options = [
        (None, None, None),
        (False, True, True),
        (True, False, False),
        (False, False, True),
    ]
    requests = [(name, *flags) for name in [*base_releases, "R1"] for flags in options]
    outline_message = "The outline is broken."
    extent_message = "Extent 12.5 to 300 is too wide"
    return {
        "country_codes": [
            ("Aland, The", 1, "AAA"),
            ("Béland", 2, "BBB"),
            ("Twin", 3, "BBB"),
            ("Isle", 4),
        ],
        "license_list": [("Public Domain",), ("Other",), ("Otter",)],
        "releases": [
            (name, based_on, at(0)) for name, based_on in base_releases.items()
        ],
        "check_requests": [
            *((i, *request, at(i % 5 * 1.5)) for i, request in enumerate(requests)),
            *((90 + i, "r1", None, None, None, at(23.9999)) for i in range(2)),
        ],
        "link_probes": [*probes, probes[4]],
        "drive_pages": _make_listing_pages(),
        "boundary_features": _make_features(),
        "past_logs": [
            (
                "r1",
                at(1),
                "AAA_ADM1.zip",
                f"{outline_message} | {outline_message}|ten  chars| ",
                outline_message,
            ),
            ("r1", at(1), "AAA_ADM1.zip", extent_message, '  a "quoted",\nline  '),
            ("r1", at(1), None, "", extent_message.replace("12", "7")),
            ("r1", at(1), None, "", extent_message.replace("12", "7")),
            ("r1", at(1), "BBB_ADM2.zip", "", ""),
            ("r1", at(1.0001), "BBB_ADM2.zip", "😀" * 10 + "|" + "😀" * 11, ""),
            ("r3", at(1), "gone.zip", outline_message, ""),
            ("r 5=%é", at(1), "AAA_ADM1.zip", "", "|"),
        ],
        **_make_mirror_tables(),
        **_make_drive_tables(),
    }
