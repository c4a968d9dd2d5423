"""Column definitions and missing-value handling for metadata sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_COLUMNS = (
    "file_name",
    "boundary_level",
    "source_1",
    "source_2",
    "license",
    "license_detail",
    "license_source",
    "data_link",
)
CELLS = (*REQUIRED_COLUMNS, "boundary_year", "notes")
LINK_COLUMNS = ("license_source", "data_link")
# Holds a row's remaining cells as an array of (``title``, ``value``) structs.
EXTRA_CELLS_COLUMN = "extra_cells"

# Strings that spreadsheets and spreadsheet parsers treat as missing values.
BLANK_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing columns required by the validation rules."""


def validate_required_columns(columns: list[str], source: str = "The sheet") -> None:
    if missing := [
        col_name for col_name in REQUIRED_COLUMNS if col_name not in columns
    ]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}.")


def blank_to_null(col_name: str) -> Column:
    """Replace ``BLANK_TOKENS`` values with null. Matching is case- and whitespace-sensitive."""
    tokens = ", ".join(f"'{token}'" for token in BLANK_TOKENS)
    return F.expr(f"CASE WHEN `{col_name}` NOT IN ({tokens}) THEN `{col_name}` END")


def level_folder(boundary_level: Column | str = "boundary_level") -> Column:
    """Return the directory name for a boundary level, e.g. ``ADM1`` for ``ADM 1``."""
    return F.replace(boundary_level, F.lit(" "), F.lit(""))


def expected_path() -> Column:
    """Return a sheet row's expected archive path, or null if its level or file name is null."""
    return F.concat("release_id", F.lit("/"), level_folder(), F.lit("/"), "file_name")
