"""Reader for metadata sheets exported from the drive as XLSX workbooks."""

import posixpath
import re
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions.cells import CELLS, REQUIRED_COLUMNS
from demarca.operators.balance import skew_join
from demarca.operators.sheets import SHEET_KEY
from demarca.sources.archives import read_archives
from demarca.sources.sheets import cell_name, cell_under, extra_cells
from demarca.workspace import scratch_table

# Cells have a ``letter``, shared strings have no ``row_no``, and empty rows have only a ``row_no``.
# An all-null item marks its workbook as unreadable.
_ITEM_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "place": pa.int32(),
        "letter": pa.string(),
        "text": pa.string(),
        "shared_no": pa.int64(),
    }
)
_ITEMS_PER_BATCH = 1000
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def read_workbooks(
    workbooks_df: DataFrame, first_row_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each workbook's first worksheet, and the rejected workbooks.

    ``workbooks_df`` has ``release_id``, ``sheet_path`` and ``content``. The first row is the
    header. Row IDs are offset by ``first_row_id`` and increase within each sheet; cell values are
    left as entered. Cells and shared strings are streamed, so no task holds a whole parsed sheet.
    """
    parsed_df = scratch_table(
        _parse_worksheet_rows(workbooks_df).select(
            (F.monotonically_increasing_id() + first_row_id).alias("row_id"),
            *SHEET_KEY,
            "row_no",
            "titles",
            F.transform("titles", cell_name).alias("names"),
            "cells",
        )
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    rejection_reason = F.when(F.isnull("row_no"), "unreadable").when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("lacks "), F.array_join(missing_columns, ", ")),
    )
    parsed_df = parsed_df.withColumn("reason", rejection_reason)
    valid_df = parsed_df.filter("reason IS NULL AND row_no > 0")
    return (
        valid_df.select("row_id", *SHEET_KEY, *map(cell_under, CELLS), extra_cells()),
        parsed_df.filter("reason IS NOT NULL AND zeroifnull(row_no) = 0").select(
            *SHEET_KEY, "reason"
        ),
    )


def _parse_worksheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Return each row's number, headers and aligned cells, in order; nulls if unreadable."""
    numbered_df = workbooks_df.select(
        F.monotonically_increasing_id().alias("book_no"), *SHEET_KEY, "content"
    )
    items_df = scratch_table(
        read_archives(numbered_df, _read_first_worksheet, _ITEM_SCHEMA)
    )
    unreadable_df = items_df.filter("row_no IS NULL AND shared_no IS NULL").select(
        "book_no", *SHEET_KEY
    )
    shared_strings_df = items_df.filter("row_no IS NULL").selectExpr(
        "book_no", "shared_no", "text AS shared"
    )
    cells_df = items_df.filter("row_no IS NOT NULL").join(
        unreadable_df, "book_no", "left_anti"
    )
    cell_expr = "IF(letter IS NULL, NULL, struct(place, letter, coalesce(text, shared) AS text))"
    rows_df = scratch_table(
        skew_join(cells_df, shared_strings_df, ["shared_no", "book_no"], "left")
        .groupBy("book_no", *SHEET_KEY, "row_no")
        .agg(F.expr(f"sort_array(collect_list({cell_expr})) AS filled"))
    )
    headers_df = rows_df.filter("row_no = 0").selectExpr("book_no", "filled AS head")
    aligned_expr = "transform(head, title -> get(filter(filled, c -> c.letter = title.letter), 0).text)"
    return (
        skew_join(rows_df, headers_df, "book_no")
        .selectExpr(
            "book_no",
            *SHEET_KEY,
            "row_no",
            "head.text AS titles",
            f"{aligned_expr} AS cells",
        )
        .unionByName(unreadable_df, allowMissingColumns=True)
        .orderBy("book_no", "row_no")
    )


def _read_first_worksheet(workbook: ZipFile) -> Iterator[pa.RecordBatch]:
    try:
        for batch in batched(_iter_items(workbook), _ITEMS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch, _ITEM_SCHEMA)
    except (LookupError, ValueError, ElementTree.ParseError):
        yield pa.RecordBatch.from_pylist([{}], _ITEM_SCHEMA)


def _iter_items(workbook: ZipFile) -> Iterator[dict]:
    """Yield the shared strings, then the cells and empty rows of the first worksheet."""

    def find_elements(part_name: str, xpath: str) -> list[ElementTree.Element]:
        return ElementTree.fromstring(workbook.read(part_name)).findall(xpath)

    sheet_rel_id = find_elements("xl/workbook.xml", "{*}sheets/{*}sheet")[0].attrib[
        _RELATION_ID
    ]
    target = find_elements("xl/_rels/workbook.xml.rels", f"*[@Id='{sheet_rel_id}']")[
        0
    ].attrib["Target"]
    n_shared_strings = n_rows = 0
    if "xl/sharedStrings.xml" in workbook.namelist():
        for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", ["si"]):
            yield {"shared_no": n_shared_strings, "text": _parse_rich_text(item)}
            n_shared_strings += 1
    rows = _iter_xml_elements(
        workbook, posixpath.join("xl", target).lstrip("/"), ["sheetData", "row"]
    )
    for row_no, row in enumerate(rows):
        if cells := _cells(row, n_shared_strings):
            # Editors often format unused rows, so emit empty rows only if a non-empty one follows.
            yield from (
                {"row_no": empty_row_no} for empty_row_no in range(n_rows, row_no)
            )
            for position, (letter, value) in enumerate(cells.items()):
                yield {"row_no": row_no, "place": position, "letter": letter} | value
            n_rows = row_no + 1
    if not n_rows:
        raise ValueError("empty worksheet")


def _iter_xml_elements(
    workbook: ZipFile, part_name: str, tag_path: list[str]
) -> Iterator[ElementTree.Element]:
    """Stream the elements at ``tag_path`` below an XML part's root, releasing each after use."""
    parents = []
    with workbook.open(part_name) as file:
        for event, element in ElementTree.iterparse(file, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if 0 < len(parents) <= len(tag_path):
                if [
                    node.tag.rpartition("}")[2] for node in (*parents[1:], element)
                ] == tag_path:
                    yield element
                parents[-1].remove(element)


def _cells(row: ElementTree.Element, n_shared_strings: int) -> dict[str, dict]:
    """Return the ``text`` or ``shared_no`` of each populated cell, keyed by column letter."""
    cells = {}
    for cell in row.findall("{*}c"):
        text = cell.findtext("{*}v")
        if (inline_string := cell.find("{*}is")) is not None:
            value = {"text": _parse_rich_text(inline_string)}
        elif text and cell.get("t") == "s":
            value = {"shared_no": int(text)}
            if not 0 <= value["shared_no"] < n_shared_strings:
                raise IndexError("unknown shared string")
        elif text is not None:
            value = {"text": text}
        else:
            continue
        cells[cell.attrib["r"].rstrip("0123456789")] = value
    return cells


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, decoding ``_xHHHH_`` escapes for characters invalid in XML."""
    text = "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
