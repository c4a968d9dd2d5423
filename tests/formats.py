"""Minimal writers for the file formats the library reads, used in round-trip tests."""

import io
import re
import struct
import zipfile
from itertools import accumulate
from string import ascii_uppercase
from xml.sax.saxutils import escape

WGS84 = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137,298.257223563]]]'
SHAPE_TYPES = {"Point": 1, "LineString": 3, "Polygon": 5, "MultiPoint": 8}
NAME_BYTES = 120


def zip_bytes(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def shapefile_members(stem: str, records: list[tuple], prj: str | None = WGS84) -> dict:
    """Encode ``(name, type, parts)`` records as shapefile members. Parts are ``(x, y)`` lists."""
    shp = []
    for record_number, (_, geom_type, parts) in enumerate(records, 1):
        body = _encode_shape(geom_type, parts)
        shp += [struct.pack(">2i", record_number, len(body) // 2), body]
    size_in_words = (100 + sum(map(len, shp))) // 2
    header = struct.pack(">i20xi", 9994, size_in_words) + struct.pack("<2i64x", 1000, 5)
    dbf = [
        struct.pack("<B3xIHH20x", 3, len(records), 65, 1 + NAME_BYTES),
        struct.pack("11sc4xB15xc", b"NAME", b"C", NAME_BYTES, b"\r"),
        *(b" " + (name or "").encode().ljust(NAME_BYTES) for name, _, _ in records),
    ]
    members = {
        "shp": header + b"".join(shp),
        "dbf": b"".join(dbf),
        "cpg": "UTF-8",
        "prj": prj,
    }
    return {f"{stem}.{extension}": data for extension, data in members.items() if data}


def _encode_shape(geom_type: str | None, parts: list | None) -> bytes:
    if geom_type is None:
        return struct.pack("<i", 0)
    coords = [value for part in parts for point in part for value in point]
    counts = [len(coords) // 2]
    if geom_type != "MultiPoint":
        counts = [
            len(parts),
            *counts,
            *list(accumulate(map(len, parts), initial=0))[:-1],
        ]
    header = (
        b"" if geom_type == "Point" else struct.pack(f"<32x{len(counts)}i", *counts)
    )
    points = struct.pack(f"<{len(coords)}d", *coords)
    return struct.pack("<i", SHAPE_TYPES[geom_type]) + header + points


def workbook_bytes(rows: list[list[str | int | None]]) -> bytes:
    """Serialize ``rows`` as a single-sheet XLSX workbook that uses shared strings."""
    shared_strings: dict[str, int] = {}

    def render_cell(cell_ref: str, value: str | int) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_shared_string(text: str) -> str:
        escape_pattern = r"[\x00-\x08\x0b-\x1f]|_(?=x[0-9A-Fa-f]{4}_)"
        escaped = re.sub(escape_pattern, lambda match: f"_x{ord(match[0]):04X}_", text)
        return f'<si><t xml:space="preserve">{escape(escaped)}</t></si>'

    xml_rows = []
    for row_number, row in enumerate(rows, 1):
        cells = [
            (column, value)
            for column, value in zip(ascii_uppercase, row)
            if value is not None
        ]
        xml_rows.append(
            f"<row>{''.join(render_cell(f'{column}{row_number}', value) for column, value in cells)}</row>"
        )
    schema_base_url = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{schema_base_url}/spreadsheetml/2006/main"'
    return zip_bytes(
        {
            "xl/workbook.xml": (
                f'<workbook {main_xmlns} xmlns:r="{schema_base_url}/officeDocument/2006/relationships">'
                '<sheets><sheet name="Metadata" sheetId="1" r:id="rId7"/></sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": (
                f'<Relationships xmlns="{schema_base_url}/package/2006/relationships">'
                '<Relationship Id="rId7" Target="worksheets/sheet3.xml"/></Relationships>'
            ),
            "xl/worksheets/sheet3.xml": (
                f"<worksheet {main_xmlns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"
            ),
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(map(render_shared_string, shared_strings))}</sst>",
        }
    )
