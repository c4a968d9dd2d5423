"""Read features from zipped shapefiles, following the public ESRI Shapefile specification."""

import re
import struct
from collections.abc import Iterator
from itertools import accumulate, batched
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.operators.geometry.extent import REQUIRED_CRS
from demarca.sources.archives import read_archives

RECORDS_PER_BATCH = 1000

_FILE_CODE, _HEADER_BYTES = 9994, 100
# A shape type's last digit is its base type. The tens digit marks Z or M values, which are ignored.
_NULL = 0
_POINT = 1
_LINE = 3
_POLYGON = 5
_MULTIPOINT = 8
_TYPE_NAMES = {
    _POINT: "Point",
    _LINE: "LineString",
    _POLYGON: "Polygon",
    _MULTIPOINT: "Point",
}
_MULTIPATCH = 31

_POINTS_TYPE = pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
_RECORD_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "crs": pa.string(),
        "problem": pa.string(),
        "feature_no": pa.int32(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "geom_type": pa.string(),
        "coords": pa.list_(pa.list_(_POINTS_TYPE)),
    }
)


def read_shapefiles(archives: DataFrame) -> DataFrame:
    """Replace each archive's ``content`` with its ``state`` and one row per shapefile record.

    The output has the same columns as ``read_geojson``, plus a string map of all ``attributes``.
    """
    name_sql = "get(map_values(map_filter(attributes, (key, value) -> lower(key) = 'name')), 0)"
    records = read_archives(archives, _decode_layers, _RECORD_SCHEMA)
    return records.withColumns(
        {"crs": parse_crs(F.col("crs")), "unit_name": F.expr(name_sql)}
    )


def parse_crs(prj: Column) -> Column:
    """Extract the declared or implied EPSG code from .prj text, falling back to the CRS name."""
    code = F.regexp_extract(
        prj, r'(?:AUTHORITY|ID)\["EPSG",\s*"?(\d+)"?\]\s*\]\s*\z', 1
    )
    name = F.regexp_extract(prj, r'^\W*[A-Z]+\["([^"]+)"', 1)
    return (
        F.when(code != "", F.concat(F.lit("epsg:"), code))
        .when(name.isin("GCS_WGS_1984", "WGS 84", "WGS84"), REQUIRED_CRS)
        .when(name != "", name)
    )


def _decode_layers(archive: ZipFile) -> Iterator[pa.RecordBatch]:
    """Yield each layer's records with its .prj text as ``crs``. An empty layer produces one row."""
    members_by_name = {
        info.orig_filename.lower(): info for info in reversed(archive.infolist())
    }
    for member_no, info in enumerate(archive.infolist()):
        name = info.orig_filename.lower()
        if not name.endswith(".shp") or name.startswith("__macosx/"):
            continue
        sidecars = (
            members_by_name.get(name[:-3] + ext) for ext in ("dbf", "cpg", "prj")
        )
        dbf, cpg, prj = (archive.read(member) if member else b"" for member in sidecars)
        problem, records = _read_records(archive.read(info), dbf, cpg)
        layer_metadata = (
            member_no,
            info.orig_filename,
            prj.decode(errors="replace"),
            problem,
        )
        for batch in batched(records or [(None,) * 4], RECORDS_PER_BATCH):
            *other_columns, shapes = zip(
                *((*layer_metadata, *record) for record in batch)
            )
            columns = [
                *map(pa.array, other_columns, _RECORD_SCHEMA.types),
                _to_nested_array(shapes),
            ]
            yield pa.record_batch(columns, schema=_RECORD_SCHEMA)


def _read_records(shp: bytes, dbf: bytes, cpg: bytes) -> tuple[str | None, list[tuple]]:
    """Return a layer's error code, if any, and its non-deleted records.

    Each record is a tuple of feature number, attributes, geometry type and coordinates.
    """
    try:
        with np.errstate(all="ignore"):
            shapes = list(_read_shapes(memoryview(shp)))
    except (ValueError, struct.error):
        return "bad_shp", []
    try:
        rows = list(_read_dbf_rows(dbf, cpg)) if dbf else [{}] * len(shapes)
        records = enumerate(zip(rows, shapes, strict=True))
        return None, [
            (feature_no, row, *shape)
            for feature_no, (row, shape) in records
            if row is not None
        ]
    except (ValueError, LookupError, struct.error):
        return "bad_dbf", []


def _read_shapes(shp: memoryview) -> Iterator[tuple]:
    """Yield each .shp record's geometry type and its polygons as lists of point arrays."""
    if struct.unpack_from(">i96x", shp)[0] != _FILE_CODE:
        raise ValueError("not a shapefile")
    pos = _HEADER_BYTES
    while pos < len(shp):
        n_bytes = 2 * struct.unpack_from(">4xI", shp, pos)[0]
        record = shp[pos + 8 : pos + 8 + n_bytes]
        pos = pos + 8 + n_bytes
        shape_type = struct.unpack_from("<i", record)[0]
        base_type = shape_type % 10
        if base_type == _NULL:
            yield None, None
            continue
        if base_type not in _TYPE_NAMES or shape_type == _MULTIPATCH:
            raise ValueError("unknown shape type")
        if base_type == _POINT:
            n_points, starts, offset = 1, [0], 4
        elif base_type == _MULTIPOINT:
            n_points = struct.unpack_from("<36xI", record)[0]
            starts, offset = range(n_points), 40
        else:
            n_parts, n_points = struct.unpack_from("<36x2I", record)
            starts = np.frombuffer(record, "<i4", n_parts, 44)
            offset = 44 + 4 * n_parts
        points = np.frombuffer(record, "<f8", 2 * n_points, offset).reshape(-1, 2)
        parts = np.split(points, starts[1:]) if n_points else []
        polygons = (
            _group_rings(parts) if base_type == _POLYGON else [[part] for part in parts]
        )
        yield "Multi" * (len(polygons) > 1) + _TYPE_NAMES[base_type], polygons


def _group_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons, treating clockwise rings as shells.

    Any other ring becomes a hole in the smallest enclosing shell, or its own polygon if none exists.
    """
    if len(rings) == 1:
        return [rings]
    areas = [
        np.sum(np.diff(ring[:, 0]) * (ring[1:, 1] + ring[:-1, 1])) for ring in rings
    ]
    shells = sorted(
        (i for i, area in enumerate(areas) if area > 0), key=areas.__getitem__
    )
    bboxes = np.reshape(
        [(rings[i].min(0), rings[i].max(0)) for i in shells], (-1, 2, 2)
    )
    polygons = {i: [rings[i]] for i in shells}
    for i, ring in enumerate(rings):
        if i not in polygons:
            point = ring[:2].sum(0) / 2
            candidates = np.flatnonzero(
                ((bboxes[:, 0] <= point) & (point <= bboxes[:, 1])).all(1)
            )
            enclosing_shells = (
                shells[j]
                for j in candidates
                if _contains_point(rings[shells[j]], point)
            )
            polygons.setdefault(next(enclosing_shells, i), []).append(ring)
    return [polygons[i] for i in sorted(polygons)]


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    """Test whether the ring contains the point using ray casting (even-odd rule)."""
    (x1, y1), (x2, y2) = (ring[:-1] - point).T, (ring[1:] - point).T
    return np.sum(((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > y1))) % 2 == 1


def resolve_encoding(cpg: bytes) -> str:
    """Return the codec name for a .cpg file, handling code pages like ``ANSI 1252`` or ``88591``."""
    name = cpg.decode("utf-8-sig").strip() or "latin-1"
    if match := re.fullmatch(r"(?:ANSI |OEM )?(8859)?[-_]?(\d+)", name, re.IGNORECASE):
        return f"iso8859-{match[2]}" if match[1] else f"cp{match[2]}"
    return name


def _read_dbf_rows(dbf: bytes, cpg: bytes) -> Iterator[dict | None]:
    """Yield each row of a dBASE table, or None for rows marked as deleted."""
    encoding = resolve_encoding(cpg)
    n_rows, header_bytes, row_bytes = struct.unpack_from("<4xIHH", dbf)
    fields, offset = {}, 1
    for pos in range(32, header_bytes - 32, 32):
        if dbf[pos] == ord("\r"):
            break
        name, width = struct.unpack_from("11s5xB", dbf, pos)
        fields[name.partition(b"\0")[0].decode(encoding)] = slice(
            offset, offset + width
        )
        offset += width
    if not row_bytes or header_bytes + n_rows * row_bytes > len(dbf):
        raise ValueError("cut table")
    for pos in range(header_bytes, header_bytes + n_rows * row_bytes, row_bytes):
        row = dbf[pos : pos + row_bytes]
        raw_values = {
            name: row[span].decode(encoding, "replace") for name, span in fields.items()
        }
        values = {name: text.strip(" \0") or None for name, text in raw_values.items()}
        yield None if row.startswith(b"*") else values


def _to_nested_array(items: list | tuple, depth: int = 3) -> pa.Array:
    """Convert nested point arrays to one Arrow array without iterating over individual points."""
    non_null = [item for item in items if item is not None]
    if depth > 1:
        values = _to_nested_array(
            [part for item in non_null for part in item], depth - 1
        )
    else:
        values = pa.StructArray.from_arrays(
            np.concatenate([np.empty((0, 2)), *non_null]).T, "xy"
        )
    offsets = [0, *accumulate(0 if item is None else len(item) for item in items)]
    null_mask = pa.array([item is None for item in items], pa.bool_())
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)
