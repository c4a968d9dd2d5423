"""Read and write CSV exports of metadata sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import (
    CELLS,
    EXTRA_CELLS_COLUMN,
    REQUIRED_COLUMNS,
    validate_required_columns,
)
from demarca.operators.balance import skew_join
from demarca.sources.tables import SCHEMAS
from demarca.workspace import scratch_table

# RFC 4180, with cell values preserved verbatim.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # The default for this option would drop NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Editor-facing titles whose column name is not simply the title in snake_case.
CELL_TITLES = {"Processed File Name": "file_name", "Link to Source Data": "data_link"}

ROW_ID_COLUMNS = ("row_id", "release_id", "sheet_path")

# Initial schema width. Files are reread with more columns if any header is wider.
_DEFAULT_COLUMN_COUNT = 32
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+")?+[^,]*+,'
_SHEET_PATH_PATTERN = r"([^/]+/metadata/[^/]+)\z"


def cell_name(title: Column) -> Column:
    """The name of the cell under a column title: ``Boundary Level`` is ``boundary_level``."""
    overrides = F.create_map(
        *(F.lit(text) for pair in CELL_TITLES.items() for text in pair)
    )
    return F.coalesce(overrides[title], F.lower(F.translate(title, " ", "_")))


def cell_under(name: str) -> Column:
    """Return the value in ``cells`` at the first position of ``name`` in the header's ``names``."""
    return F.expr(f"get(cells, int(array_position(names, '{name}')) - 1) AS {name}")


def extra_cells() -> Column:
    """Collect the ``cells`` of unrecognized columns, each paired with its title from ``titles``."""
    cell_sql = "struct(title AS title, get(cells, i) AS value)"
    extra_cell_sql = (
        f"(title, i) -> IF(names[i] IN {ROW_ID_COLUMNS + CELLS}, NULL, {cell_sql})"
    )
    return F.expr(
        f"array_compact(transform(titles, {extra_cell_sql})) AS {EXTRA_CELLS_COLUMN}"
    )


def write_csv_sheets(sheet_rows: DataFrame, path: str) -> None:
    sheet_rows.write.options(**CSV_DIALECT, quoteAll=True).csv(path)


def read_csv_sheets(
    spark: SparkSession, path: str, row_id_offset: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files under ``path``, returning rows with verbatim values and rejected lines.

    Columns may appear in any order, and extra columns are allowed. If a header lacks a required
    column, ``MissingColumnsError`` is raised with the file name and nothing is loaded. A file
    without ``release_id`` and ``sheet_path`` columns must be at ``<release>/metadata/<name>``. If
    ``row_id`` is absent, rows get increasing IDs above ``row_id_offset`` and all explicit IDs.
    """
    lines, headers = _read_lines_and_headers(spark, path, _DEFAULT_COLUMN_COUNT)
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")) > 0
    )
    if invalid_header := headers.filter(has_missing_columns).orderBy("file").first():
        validate_required_columns(invalid_header["names"], invalid_header["file"])
    lines = skew_join(lines, headers, "file").filter("number > header_number")

    explicit_id = cell_under("row_id").try_cast("bigint")
    if not headers.filter(~F.array_contains("names", "row_id")).isEmpty():
        row_id_offset = max(
            row_id_offset, lines.agg(F.max(explicit_id)).first()[0] or 0
        )
    decoded_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    sheet_path = F.regexp_substr(decoded_path, F.lit(_SHEET_PATH_PATTERN))

    def column_or_default(name: str, value: Column, default: Column) -> Column:
        return (
            F.when(F.array_contains("names", name), value)
            .otherwise(default)
            .alias(name)
        )

    has_invalid_id = explicit_id.isNull() & (cell_under("row_id") != "")
    rows = lines.select(
        column_or_default("row_id", explicit_id, F.col("number") + row_id_offset),
        column_or_default(
            "release_id",
            cell_under("release_id"),
            F.substring_index(sheet_path, "/", 1),
        ),
        column_or_default("sheet_path", cell_under("sheet_path"), sheet_path),
        *map(cell_under, CELLS),
        extra_cells(),
        "file",
        F.to_json("cells").alias("line"),
        ((F.col("n_cells") != F.size("titles")) | has_invalid_id).alias("is_malformed"),
    )
    reject_reason = F.expr(
        "CASE WHEN is_malformed THEN 'malformed_line'"
        " WHEN row_id IS NULL OR release_id IS NULL OR sheet_path IS NULL THEN 'no_identity' END"
    )
    return (
        rows.filter(reject_reason.isNull()).select(
            *ROW_ID_COLUMNS, *CELLS, EXTRA_CELLS_COLUMN
        ),
        rows.filter(reject_reason.isNotNull()).select(
            "file", "line", reject_reason.alias("reason")
        ),
    )


def _read_lines_and_headers(
    spark: SparkSession, path: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Read every line as ``cells``, plus each file's header. One scan handles all column layouts."""
    columns = [f"cell_{i}" for i in range(width)]
    schema = ", ".join(f"{name} STRING" for name in [*columns, "text"])
    # Spark pads short lines with nulls and keeps their raw text in the corrupt record column.
    raw_line = F.concat(F.btrim("text", F.lit("\r\n\ufeff")), F.lit(","))
    field_count = F.regexp_count(raw_line, F.lit(_CSV_FIELD_PATTERN))
    lines = scratch_table(
        spark.read.schema(schema)
        .options(**CSV_DIALECT, columnNameOfCorruptRecord="text", columnPruning=False)
        .csv(path, header=False, recursiveFileLookup=True)
        .withColumn("n_cells", F.coalesce(field_count, F.lit(width)))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("number"),
            "n_cells",
            F.slice(F.array(*columns), 1, F.col("n_cells")).alias("cells"),
        )
    )
    headers = scratch_table(
        lines.groupBy("file").agg(
            F.min("number").alias("header_number"),
            F.min_by("cells", "number").alias("titles"),
            F.min_by("n_cells", "number").alias("width"),
        )
    )
    max_width = headers.agg(F.max("width")).first()[0] or 0
    if max_width > width:
        return _read_lines_and_headers(spark, path, max_width)
    return lines, headers.withColumn("names", F.transform("titles", cell_name))


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of country names, M49 codes and three-letter codes, ignoring header names."""
    return spark.read.schema(SCHEMAS["country_codes"]).options(**CSV_DIALECT).csv(path)
