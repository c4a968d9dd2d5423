"""Select sheets and load their rows into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import CELLS, EXTRA_CELLS_COLUMN
from demarca.operators.sheets import (
    SHEET_KEY,
    select_sheets,
    normalize_cells,
    get_sheet_rows,
)
from demarca.plans.inputs import current_sheets
from demarca.sources.sheets import read_csv_sheets
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.sources.workbooks import read_workbooks
from demarca.workspace import new_temp_path


def sheet_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release's current sheet and candidate count, including releases with no sheet.

    The current sheet is the latest file directly in the release's metadata folder, even if empty.
    """
    tables = Tables(spark, data_dir)
    row_counts = tables["sheet_rows"].groupBy(*SHEET_KEY).count()
    return (
        current_sheets(tables)
        .join(row_counts, SHEET_KEY, "left")
        .selectExpr(
            "release_id",
            "n_candidates",
            "sheet_path",
            "modified_at",
            "nvl2(sheet_path, zeroifnull(count), NULL) AS n_rows",
        )
    )


def ingest_sheets(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV sheet exports into the ``sheet_rows`` table, converting blank cells to null.

    Reloading a sheet overwrites its rows. Malformed lines are written to ``rejected_lines``, and
    the load fails if a header is missing a required column.
    """
    out_dir = out_dir or new_temp_path(spark, "sheets")
    table = sheet_table(spark, out_dir)
    raw_rows, rejected = read_csv_sheets(spark, csv_dir, _next_row_id(table))
    StoredTable(spark, f"{out_dir}/rejected_lines", ["file"]).load(rejected)
    return _store_rows(raw_rows, table)


def ingest_workbooks(workbooks: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load XLSX workbooks like ``ingest_sheets``. Unusable ones go to ``rejected_workbooks``."""
    spark = workbooks.sparkSession
    out_dir = out_dir or new_temp_path(spark, "sheets")
    table = sheet_table(spark, out_dir)
    raw_rows, rejected = read_workbooks(workbooks, _next_row_id(table))
    StoredTable(spark, f"{out_dir}/rejected_workbooks", SHEET_KEY).load(
        rejected, covers=raw_rows.select(*SHEET_KEY).distinct()
    )
    return _store_rows(raw_rows, table)


def sheet_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of ingested rows. Unlike the ingest results, it includes ``extra_cells``."""
    return StoredTable(spark, f"{out_dir}/sheet_rows", SHEET_KEY)


def _next_row_id(table: StoredTable) -> int:
    return (
        (table.read().agg(F.max("row_id")).first()[0] or 0) + 1 if table.exists() else 0
    )


def _store_rows(raw_rows: DataFrame, table: StoredTable) -> DataFrame:
    n_blank = F.expr(" + ".join(f"int({cell} IS NULL)" for cell in CELLS))
    table.load(
        normalize_cells(raw_rows).drop("expected_path").withColumn("n_blank", n_blank)
    )
    return table.read().drop(EXTRA_CELLS_COLUMN)


def store_sheets(
    table: StoredTable,
    sheets: DataFrame,
    sheet_rows: DataFrame,
    load_no: int,
    overwrite: bool = True,
) -> None:
    """Overwrite each release in ``sheets`` with its sheet's rows; an empty sheet clears it.

    With ``overwrite=False``, a release that is already stored raises ``AlreadyStoredError``. Rows
    are sorted by release within each file, so reading one release skips most of the table.
    """
    rows = get_sheet_rows(sheets, sheet_rows).withColumn("load_no", F.lit(load_no))
    table.load(rows.sortWithinPartitions("release_id", "row_id"), sheets, overwrite)


def sheet_table_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh a table of sheet rows so that a redelivered release overwrites only its own rows.

    Load 1 stores each release's first delivery. Load 2 overwrites redelivered releases with their
    latest sheet.
    """
    out_dir = out_dir or new_temp_path(spark, "sheets")
    tables = Tables(spark, data_dir)
    table = StoredTable(spark, f"{out_dir}/delivered_rows", ["release_id"])
    initial_sheets = select_sheets(
        tables["releases"], tables["release_files"], oldest=True
    )
    # An existing table must not revert to first deliveries between the two loads.
    initial_sheets = initial_sheets.filter(
        "n_candidates = 1" if table.exists() else "n_candidates > 0"
    )
    store_sheets(table, initial_sheets, tables["sheet_rows"], load_no=1)
    redelivered_sheets = current_sheets(tables).filter("n_candidates > 1")
    store_sheets(table, redelivered_sheets, tables["sheet_rows"], load_no=2)
    return table.read().select(
        "row_id", "release_id", "sheet_path", "file_name", "load_no"
    )
