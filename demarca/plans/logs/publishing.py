"""Merge file logs with their metadata sheets and publish the result."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import CELLS, EXTRA_CELLS_COLUMN
from demarca.functions.times import format_utc_timestamp
from demarca.operators.balance import fan_out_join, skew_join
from demarca.operators.messages import LOG_KEY, SEPARATOR, distinct_messages
from demarca.plans.inputs import current_rows
from demarca.sources.csv_logs import (
    BREAK_COLUMN,
    csv_cells,
    extra_csv_cells,
    log_folder,
    read_logs,
    with_extra_titles,
    write_logs,
)
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_table

_TEXT_COLUMNS = (*CELLS, "error_text", "warning_text")


def _null_safe_name_key() -> Column:
    """Wrap ``file_name`` in a struct to use it as a null-safe join key."""
    return F.struct("file_name").alias("name")


class PublishedLogs:
    """A directory of merged logs. ``catalog`` maps each release and log time to a ``path``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/merged_logs"
        self.catalog = StoredTable(spark, f"{folder}/merged_log_catalog", LOG_KEY)

    def publish(self, logs: DataFrame, sheet_rows: DataFrame) -> None:
        """Join log rows to sheet rows on release and file name, and write each log as wide CSV.

        Extra columns added by editors are placed just before the break column. A log replaces its
        previous version only when the catalog is updated, which is the last step.
        """
        run_id = f"run-{uuid.uuid4().hex}"
        micros = F.pmod(F.unix_micros("logged_at"), 1_000_000)
        log_partition = log_folder(
            F.concat_ws("_", "release_id", format_utc_timestamp("logged_at"), micros)
        )
        logs = logs.withColumn("log", log_partition)
        joined = fan_out_join(
            sheet_rows.select("*", _null_safe_name_key()),
            logs.select("*", _null_safe_name_key()).drop("file_name"),
            ["release_id", "name"],
        )
        base_columns = ["row_id", *_TEXT_COLUMNS]
        headers = (
            logs.select(*LOG_KEY, "log")
            .distinct()
            .withColumn("titles", F.lit(base_columns))
        )
        cells = csv_cells(base_columns)
        if EXTRA_CELLS_COLUMN in sheet_rows.columns:
            headers = with_extra_titles(headers, sheet_rows)
            cells = F.concat(cells, extra_csv_cells())
        lines = joined.select(
            "log",
            F.col("row_id").alias("position"),
            cells.alias("cells"),
            distinct_messages("error_text", "warning_text").alias("messages"),
        )
        run_path = f"{self.path}/run={run_id}"
        column_counts = write_logs(headers, scratch_table(lines), run_path)
        entries = headers.select(
            *LOG_KEY, "log", (F.size("titles") - len(base_columns)).alias("n_extra")
        )
        location_columns = {
            "run": F.lit(run_id),
            "path": F.concat(F.lit(f"{run_path}/log="), "log"),
        }
        self.catalog.load(
            entries.join(column_counts, "log").withColumns(location_columns)
        )

    def read(self) -> DataFrame:
        """Read the current version of every log, returning the columns common to all logs.

        Only directories listed in the catalog are scanned. Their paths are collected to the
        driver, as the file listing of any scan would be.
        """
        catalog = self.catalog.read()
        entries = catalog.select("path", "n_columns", "n_extra").toArrow().to_pydict()
        trailing_columns = [
            f"further_{n}" for n in range(max(entries["n_extra"], default=0) + 1)
        ]
        partition_columns = ["run", "log"]
        string_columns = (*_TEXT_COLUMNS, *trailing_columns, *partition_columns)
        schema = "row_id BIGINT, " + ", ".join(
            f"{name} STRING" for name in string_columns
        )
        max_columns = max(entries["n_columns"], default=0)
        lines = read_logs(self.spark, self.path, entries["path"], schema, max_columns)
        break_cell = F.array(*trailing_columns)[F.col("n_extra")].alias(BREAK_COLUMN)
        joined = skew_join(
            lines,
            catalog.select(*LOG_KEY, *partition_columns, "n_extra"),
            partition_columns,
        )
        return joined.select("row_id", *_TEXT_COLUMNS, break_cell, *LOG_KEY)


def check_log_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each file log with its release's current sheet, publish it as CSV and read it back.

    Rows are inner-joined on file name, so duplicate names fan out and unmatched rows are dropped;
    ``log_merge_mismatches`` reports both cases.
    """
    tables = Tables(spark, data_dir)
    published = PublishedLogs(spark, out_dir or new_temp_path(spark, "logs"))
    published.publish(tables["past_logs"], current_rows(tables))
    messages = F.array_join(distinct_messages("error_text", "warning_text"), SEPARATOR)
    return published.read().select(
        *LOG_KEY,
        "row_id",
        "file_name",
        "license",
        "notes",
        BREAK_COLUMN,
        messages.alias("messages"),
    )


def log_merge_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file names whose rows are dropped or duplicated by joining a log to its sheet."""
    tables = Tables(spark, data_dir)
    logs = tables["past_logs"]
    log_counts = logs.groupBy(*LOG_KEY, _null_safe_name_key()).agg(
        F.count("*").alias("n_log_rows")
    )
    rows_by_name = current_rows(tables).groupBy("release_id", _null_safe_name_key())
    sheet_counts = scratch_table(rows_by_name.agg(F.count("*").alias("n_sheet_rows")))
    return (
        fan_out_join(sheet_counts, logs.select(*LOG_KEY).distinct(), ["release_id"])
        .join(log_counts, [*LOG_KEY, "name"], "full")
        .fillna(0)
        .filter("n_sheet_rows != 1 OR n_log_rows != 1")
        .selectExpr(
            *LOG_KEY,
            "name.file_name",
            "n_sheet_rows",
            "n_log_rows",
            """CASE
                 WHEN n_sheet_rows = 0 THEN 'not_in_sheet'
                 WHEN n_log_rows = 0 THEN 'not_in_log'
                 ELSE 'multiplied'
               END AS problem""",
            "n_sheet_rows * n_log_rows AS n_merged",
        )
    )
