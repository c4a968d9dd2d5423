"""Plain Python reference implementation of the archive and release checks, run file by file."""

import io
import json
import zipfile
import zlib
from collections import defaultdict
from functools import cache

from tests.support import query_relation

RULES = (
    "name",
    "code",
    "file",
    "source",
    "license",
    "detail",
    "license_source",
    "data_link",
)


def unzip(
    content: bytes | None,
) -> tuple[str, list[tuple[zipfile.ZipInfo, bytes | None]]]:
    """Return the archive state and an (info, data) pair per member; data is None if unreadable."""
    if content is None:
        return "no_content", []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as error:
        return "not_zip" if "not a zip file" in str(error) else "corrupt", []
    members = []
    for info in archive.infolist():
        try:
            members.append((info, archive.read(info)))
        except (zipfile.BadZipFile, RuntimeError, zlib.error):
            members.append((info, None))
    return "corrupt" if any(data is None for _, data in members) else "ok", members


def parse_coords(geometry: dict | None) -> list | None:
    if geometry is None:
        return None
    coords = geometry["coordinates"]
    polygons = {
        "Point": lambda: [[[coords]]],
        "MultiPoint": lambda: [[[point]] for point in coords],
        "LineString": lambda: [[coords]],
        "MultiLineString": lambda: [[line] for line in coords],
        "Polygon": lambda: [coords],
        "MultiPolygon": lambda: coords,
    }[geometry["type"]]()
    return [
        polygon
        and [[point and dict(zip("xy", point)) for point in ring] for ring in polygon]
        for polygon in polygons
    ]


def geojson_layers(members: list) -> dict[int, list[tuple] | None]:
    """Map each GeoJSON member's index to its (crs, name, type, coords) rows, or None if invalid."""
    layers = {}
    for index, (info, data) in enumerate(members):
        if not info.filename.lower().endswith(".geojson"):
            continue
        try:
            layer = json.loads(data.decode())
        except ValueError:
            layer = None
        if not isinstance(layer, dict) or not isinstance(layer.get("features"), list):
            layers[index] = None
            continue
        crs = (
            layer["crs"].get("properties", {}).get("name")
            if "crs" in layer
            else "epsg:4326"
        )
        layers[index] = [
            (
                crs,
                f["properties"]["name"],
                (f["geometry"] or {}).get("type"),
                parse_coords(f["geometry"]),
            )
            for f in layer["features"]
        ]
    return layers


@cache
def file_log(data_dir: str) -> dict[str, tuple[str, str]]:
    """Return (error, warning) by path for every file in the mirror, regardless of extension."""
    records_by_path = defaultdict(list)
    for row in sorted(
        query_relation(data_dir, "boundary_features"), key=lambda row: row["feature_id"]
    ):
        records_by_path[row["file_path"]].append(tuple(row.values())[3:])

    log, features, ids_by_path = {}, [], {}
    for file in query_relation(data_dir, "release_files"):
        if file["is_dir"]:
            continue
        path = file["file_path"]
        state, members = unzip(file["content"])
        layers = list(geojson_layers(members).values()) if state == "ok" else []
        file_features = (
            []
            if None in layers
            else sum(layers, []) if layers else records_by_path[path]
        )
        if state != "ok":
            log[path] = state, ""
        elif not file_features or file_features[0][0] is None:
            log[path] = "unreadable", ""
        else:
            ids_by_path[path] = range(len(features), len(features) + len(file_features))
            features += [
                (feature_id, "", path, *feature)
                for feature_id, feature in zip(ids_by_path[path], file_features)
            ]

    def query_by_feature(statement: str, column: str) -> dict:
        rows = query_relation(data_dir, statement, boundary_features=features)
        return {row["feature_id"]: row[column] for row in rows}

    verdicts = query_by_feature("feature_validity", "verdict")
    in_range = query_by_feature("feature_bounds", "in_range")
    for path, feature_ids in ids_by_path.items():
        errors = ["crs"] * (features[feature_ids[0]][3] != "epsg:4326")
        errors += ["bounds"] * (not in_range[feature_ids[0]])
        warning = ""
        for verdict in map(verdicts.get, feature_ids):
            if verdict == "repairable":
                warning = verdict
            elif verdict != "valid":
                errors = [*errors, "geometry"] if verdict == "fatal" else [verdict]
                break
        log[path] = " | ".join(errors), warning
    return log


@cache
def checked_rows(data_dir: str) -> dict[str, list[dict]]:
    """Return the validation results per sheet row for each release that has a metadata sheet."""
    rows_by_release = {
        sheet["release_id"]: []
        for sheet in query_relation(data_dir, "sheet_pick")
        if sheet["sheet_path"]
    }
    for row in query_relation(data_dir, "current_flags"):
        error, warning = file_log(data_dir).get(row["expected_path"], ("missing", ""))
        rows_by_release[row["release_id"]].append(
            {name: row[name] for name in ("release_id", "row_id", "file_name")}
            | {
                "failed_rules": ",".join(
                    rule for rule in RULES if not row[f"{rule}_ok"]
                )
            }
            | {"error": error, "warning": warning}
        )
    return rows_by_release


def count_non_empty(rows: list[dict], column: str) -> int:
    return sum(row[column] != "" for row in rows)
