"""The stages of a release check, shared by full runs and individual check requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.concurrency import run_concurrently
from demarca.functions.cells import CELLS, EXTRA_CELLS_COLUMN
from demarca.operators.balance import skew_join
from demarca.operators.file_check import check_listed_archives
from demarca.operators.intake import count_intake_outcomes
from demarca.operators.messages import distinct_messages
from demarca.operators.rules import CHECKS, judge
from demarca.operators.staging import staged_archives, build_staging_plan
from demarca.plans.inputs import intake_files, rule_lookups
from demarca.sources.csv_logs import (
    csv_cells,
    extra_csv_cells,
    with_extra_titles,
    write_logs,
)
from demarca.sources.tables import Tables

SHEET_COLUMNS = ["release_id", "row_id", *CELLS]
METADATA_COLUMNS = [*CHECKS, "failed_rules"]
BOUNDARY_COLUMNS = ["staging", "error", "warning", "details"]


def intake_stage(tables: Tables, releases: DataFrame) -> DataFrame:
    """Count the files and sheets downloaded for each release."""
    counts = count_intake_outcomes(releases, intake_files(tables, releases))
    return counts.select("release_id", "n_fetched", "n_sheets_fetched")


def metadata_stage(tables: Tables, sheet_rows: DataFrame) -> DataFrame:
    """Validate sheet rows, adding each rule's result and a comma-separated ``failed_rules``."""
    validated = judge(sheet_rows, rule_lookups(tables))
    return validated.withColumn(
        "failed_rules", F.array_join("failures.rule", ",")
    ).drop("failures")


def boundary_stage(
    tables: Tables, sheet_rows: DataFrame, staging_path: str
) -> DataFrame:
    """Stage the archives of materialized rows and return ``BOUNDARY_COLUMNS`` per ``row_id``.

    A file is checked once even if several rows list it. Rows with no file get the error ``missing``.
    """
    files = tables["release_files"].filter("NOT is_dir")

    def stage_files() -> DataFrame:
        plan = build_staging_plan(sheet_rows, files)
        staged_archives(plan, files).write.parquet(staging_path)
        return plan.withColumnRenamed("source_path", "file_path")

    def check_files() -> DataFrame:
        paths = sheet_rows.selectExpr("expected_path AS file_path")
        contents = files.select("file_path", "content")
        return check_listed_archives(paths, contents, tables["boundary_features"])

    staged, file_log = run_concurrently(tables.spark, stage_files, check_files)
    return skew_join(staged, file_log, "file_path", "left").selectExpr(
        "row_id",
        "state AS staging",
        "coalesce(error, 'missing') AS error",
        "coalesce(warning, '') AS warning",
        "coalesce(details, '') AS details",
    )


def publish_stage(logs: DataFrame, checked_rows: DataFrame, path: str) -> None:
    """Write each ``log`` as a CSV of its release's rows, with rule results if ``check_meta``."""
    all_columns = SHEET_COLUMNS + METADATA_COLUMNS + BOUNDARY_COLUMNS
    base_columns = SHEET_COLUMNS + BOUNDARY_COLUMNS
    column_names = F.when(F.col("check_meta"), F.lit(all_columns)).otherwise(
        F.lit(base_columns)
    )
    cells = F.when(F.col("check_meta"), csv_cells(all_columns)).otherwise(
        csv_cells(base_columns)
    )
    headers = logs.withColumn("titles", column_names)
    if EXTRA_CELLS_COLUMN in checked_rows.columns:
        headers = with_extra_titles(headers, checked_rows)
        cells = F.concat(cells, extra_csv_cells())
    lines = skew_join(checked_rows, logs, "release_id").select(
        "log",
        F.col("row_id").alias("position"),
        cells.alias("cells"),
        distinct_messages("error", "warning", trivial_length=0).alias("messages"),
    )
    write_logs(headers.select("log", "titles"), lines, path)


def row_counts(checked_rows: DataFrame) -> DataFrame:
    """Count each release's total rows and rows with failed rules, errors and warnings."""
    return checked_rows.groupBy("release_id").agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(failed_rules != '') AS n_meta_failed"),
        F.expr("count_if(error != '') AS n_errors"),
        F.expr("count_if(warning != '') AS n_warnings"),
    )
