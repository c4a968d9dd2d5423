"""Select the metadata sheet for each release and normalize its cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions.cells import (
    CELLS,
    LINK_COLUMNS,
    blank_to_null,
    expected_path,
    validate_required_columns,
)
from demarca.operators.balance import skew_join

SHEET_KEY = ["release_id", "sheet_path"]

_SHEET_PATH_PATTERN = r"(?s)^(.*)/metadata/[^/]+\z"


def sheet_candidates(files: DataFrame) -> DataFrame:
    """Return the files directly under each release's metadata folder."""
    return files.filter(
        ~F.col("is_dir") & F.col("file_path").rlike(_SHEET_PATH_PATTERN)
    ).select(
        F.regexp_extract("file_path", _SHEET_PATH_PATTERN, 1).alias("release_id"),
        F.col("file_path").alias("sheet_path"),
        "modified_at",
        "content",
    )


def select_sheets(
    releases: DataFrame, files: DataFrame, oldest: bool = False
) -> DataFrame:
    """Return one row per release with its latest (or ``oldest``) sheet, or null if it has none."""
    agg_func = F.min if oldest else F.max
    selected = (
        sheet_candidates(files)
        .groupBy("release_id")
        .agg(
            F.count("*").alias("n_candidates"),
            agg_func(F.struct("modified_at", "sheet_path")).alias("sheet"),
        )
        .select("release_id", "n_candidates", "sheet.sheet_path", "sheet.modified_at")
    )
    return releases.select("release_id").join(selected, "release_id", "left").fillna(0)


def get_sheet_rows(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the raw rows of the given sheets."""
    return skew_join(sheet_rows, sheets.select(*SHEET_KEY), SHEET_KEY, "semi").select(
        sheet_rows.columns
    )


def normalize_cells(sheet_rows: DataFrame) -> DataFrame:
    """Convert blank cells to null and add each row's ``expected_path``."""
    validate_required_columns(sheet_rows.columns)
    cells = {cell: blank_to_null(cell) for cell in CELLS if cell in sheet_rows.columns}
    return sheet_rows.withColumns(cells).withColumn("expected_path", expected_path())


def extract_links(sheet_rows: DataFrame) -> DataFrame:
    """Return ``release_id`` and ``url`` for each non-null license source or data link."""
    urls = sheet_rows.select(
        "release_id", F.explode(F.array(*LINK_COLUMNS)).alias("url")
    )
    return urls.filter("url IS NOT NULL")
