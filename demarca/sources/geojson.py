"""Read features from GeoJSON files in zip archives.

Each member is split into one JSON string per feature during decompression, and Spark parses those
strings. A row therefore only has to hold a single feature rather than a whole layer.
"""

import io
from array import array
from collections.abc import Iterator
from itertools import batched
from typing import TextIO
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame

from demarca.operators.geometry.extent import REQUIRED_CRS
from demarca.operators.geometry.rings import with_computed_columns
from demarca.sources.archives import BATCH_BYTES, read_archives
from demarca.sources.json_stream import JsonStream

# The nesting levels (polygon, ring, point) present in each geometry type's coordinates.
_NESTING_LEVELS = {
    "Point": (),
    "MultiPoint": ("polygon",),
    "LineString": ("point",),
    "MultiLineString": ("polygon", "point"),
    "Polygon": ("ring", "point"),
    "MultiPolygon": ("polygon", "ring", "point"),
}
_FEATURE_SCHEMA = "properties STRUCT<name: STRING>, geometry STRUCT<type: STRING, coordinates: STRING>"
_NON_NUMERIC_PATTERN = r'"(?:[^"\\]++|\\.)*+"|true|false'
_RAW_FEATURE_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "problem": pa.string(),
        "crs": pa.string(),
        "feature_no": pa.int32(),
        "feature": pa.string(),
    }
)
_BYTES_PER_ROW = 500


def read_geojson(archives: DataFrame) -> DataFrame:
    """Replace each archive's ``content`` with its ``state`` and one row per feature.

    Features have ``member_no``, ``feature_no``, ``crs``, ``unit_name``, ``geom_type`` and
    ``coords``. Empty and invalid inputs are preserved: a member without features produces one row
    with a null ``feature_no``, with ``problem`` set if it is malformed. An archive that is invalid
    or has no GeoJSON member produces one row with a null ``member_no``.
    """
    when_clauses = " ".join(
        f"WHEN '{geom_type}' THEN {_normalize_coords_sql(levels)}"
        for geom_type, levels in _NESTING_LEVELS.items()
    )
    parsed = with_computed_columns(
        read_archives(archives, _read_raw_features, _RAW_FEATURE_SCHEMA),
        crs=f"IF(crs = 'null', '{REQUIRED_CRS}', get_json_object(crs, '$.properties.name'))",
        feature=f"from_json(feature, '{_FEATURE_SCHEMA}')",
    )
    return parsed.selectExpr(
        "*",
        "feature.properties.name AS unit_name",
        "feature.geometry.type AS geom_type",
        f"CASE feature.geometry.type {when_clauses} END AS coords",
    ).drop("feature")


def _read_raw_features(archive: ZipFile) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for member_no, info in enumerate(archive.infolist()):
        if not info.orig_filename.lower().endswith(".geojson"):
            continue
        for row in _read_member_rows(archive, info):
            rows.append(
                {"member_no": member_no, "member_name": info.orig_filename, **row}
            )
            n_bytes += (
                len(row.get("feature", "")) + len(row.get("crs", "")) + _BYTES_PER_ROW
            )
            if n_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RAW_FEATURE_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RAW_FEATURE_SCHEMA)


def _read_member_rows(archive: ZipFile, info: ZipInfo) -> Iterator[dict]:
    """Read a member in two passes, since its validity and CRS are only known after a full scan."""

    def open_member() -> TextIO:
        return io.TextIOWrapper(archive.open(info), "utf-8", newline="")

    try:
        with open_member() as file:
            crs, spans = _index_layer(JsonStream(file))
        problem = "no_features_array" if spans is None else None
    except UnicodeDecodeError:
        problem = "not_utf8"
    except (ValueError, RecursionError):
        problem = "not_a_json_object"
    if problem or not spans:
        yield {"problem": problem}
        return
    with open_member() as file:
        for feature_no, (gap, length) in enumerate(batched(spans, 2)):
            while gap:
                gap -= len(file.read(min(gap, BATCH_BYTES)))
            yield {"crs": crs, "feature_no": feature_no, "feature": file.read(length)}


def _index_layer(stream: JsonStream) -> tuple[str, array | None]:
    """Return a layer's raw CRS JSON and a flat array of (gap, length) pairs, one per feature.

    Both values count characters. The gap is measured from the end of the previous feature, or from
    the start of the document for the first one.
    """
    crs, spans = "null", None
    for _ in stream.entries("{", "}"):
        key = stream.key()
        if key == "features" and stream.peek() == "[":
            spans, prev_end = array("q"), 0
            for _ in stream.entries("[", "]"):
                length = len(stream.value())
                spans.extend([stream.position - length - prev_end, length])
                prev_end = stream.position
        elif key == "crs":
            crs = stream.value()
        else:
            stream.value()
            spans = None if key == "features" else spans
    stream.take("")
    return crs, spans


def _normalize_coords_sql(source_levels: tuple[str, ...]) -> str:
    """Build SQL that nests coordinates by polygon, ring and point. Empty input stays empty."""

    def nest(value: str, levels: tuple[str, ...]) -> str:
        if not levels:
            return f"nvl2({value}, named_struct('x', get({value}, 0), 'y', get({value}, 1)), NULL)"
        if levels[0] in source_levels:
            return f"transform({value}, {levels[0]} -> {nest(levels[0], levels[1:])})"
        return f"array({nest(value, levels[1:])})"

    depth = len(source_levels) + 1
    coords_schema = "ARRAY<" * depth + "DOUBLE" + ">" * depth
    # Fall back to nulling non-numeric coordinates so that each only invalidates its own point.
    raw_coords = "feature.geometry.coordinates"
    candidates = (
        raw_coords,
        f"regexp_replace({raw_coords}, r'{_NON_NUMERIC_PATTERN}', 'null')",
    )
    parsed_sql = ", ".join(
        f"from_json({candidate}, '{coords_schema}')" for candidate in candidates
    )
    nested_sql = nest("given", ("polygon", "ring", "point"))
    case_sql = f"CASE WHEN size(given) > 0 THEN {nested_sql} WHEN size(given) = 0 THEN array() END"
    return f"transform(array(coalesce({parsed_sql})), given -> {case_sql})[0]"
