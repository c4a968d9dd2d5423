"""Process release check requests, each with its own options."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.concurrency import run_concurrently
from demarca.operators.balance import skew_join
from demarca.operators.requests import log_name, with_default_options
from demarca.operators.rules import build_report
from demarca.operators.sheets import SHEET_KEY, get_sheet_rows
from demarca.plans.inputs import current_rows, current_sheets
from demarca.plans.releases import stages
from demarca.sources.csv_logs import log_folder
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_scope, scratch_table, write_table


def release_check_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all queued requests in one run and return each outcome and published log name."""
    tables = Tables(spark, data_dir)
    return process_requests(
        tables, tables["check_requests"], out_dir or new_temp_path(spark, "requests")
    )


def request_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    release_id: str,
    check_meta: bool = True,
    check_boundary: bool = True,
    skip_download: bool = False,
) -> DataFrame:
    """Process a single request with the current timestamp, reading only that release's rows."""
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(release_id).alias("release_id"),
        F.lit(check_meta).alias("check_meta"),
        F.lit(check_boundary).alias("check_boundary"),
        F.lit(skip_download).alias("skip_download"),
        F.current_timestamp().alias("requested_at"),
    )
    return process_requests(Tables(spark, data_dir, [release_id]), request, out_dir)


def find_log(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Return the directory of the log published as ``name``, or ``None`` if not found."""
    catalog = _catalog_table(spark, out_dir)
    entry = (
        catalog.exists() and catalog.read().filter(F.col("log_name") == name).first()
    )
    return entry["path"] if entry else None


def request_reports(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of each release's latest metadata report (PASSED/FAILED per rule group)."""
    return StoredTable(spark, f"{out_dir}/request_reports", ["release_id"])


def process_requests(tables: Tables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Compute the ``outcome`` and counts for each request, and publish the logs.

    Each stage runs once per release that needs it, regardless of the number of requests. A request
    that cannot proceed records the reason as its outcome and does not block the others. A log is
    published only if the request includes the boundary check.
    """
    run_dir = f"{out_dir}/requests/run-{uuid.uuid4().hex}"
    with scratch_scope(tables.spark):
        return write_table(
            _build_responses(tables, requests, out_dir, run_dir), f"{run_dir}/answers"
        )


def _build_responses(
    tables: Tables, requests: DataFrame, out_dir: str, run_dir: str
) -> DataFrame:
    requests = scratch_table(_with_outcome(tables, with_default_options(requests)))
    reports = request_reports(tables.spark, out_dir)
    checked_rows = _checked_rows(
        tables, requests.filter("goes_on"), reports, f"{run_dir}/staging"
    )
    published = requests.filter("outcome = 'published'")
    if not published.isEmpty():
        _catalog_table(tables.spark, out_dir).load(
            _publish_logs(published, checked_rows, f"{run_dir}/logs")
        )

    return skew_join(
        requests, stages.row_counts(checked_rows), "release_id", "left"
    ).selectExpr(
        "request_id",
        "release_id",
        "outcome",
        "IF(goes_on, zeroifnull(n_rows), NULL) AS n_rows",
        "IF(goes_on AND check_meta, zeroifnull(n_meta_failed), NULL) AS n_meta_failed",
        "IF(outcome = 'published', zeroifnull(n_errors), NULL) AS n_file_errors",
        "log_name",
    )


def _checked_rows(
    tables: Tables, requests: DataFrame, reports: StoredTable, staging_path: str
) -> DataFrame:
    """Return the requested sheet rows with check results. Columns of skipped stages are null."""
    sheet_rows = scratch_table(
        current_rows(tables, requests.select(*SHEET_KEY).distinct())
    )

    def get_requested_sheets(option: str) -> DataFrame:
        return requests.filter(option).select(*SHEET_KEY).distinct()

    def run_if_requested(option: str, stage: Callable, columns: list[str]) -> DataFrame:
        if requests.filter(option).isEmpty():
            placeholder_columns = (f"'' AS {column}" for column in columns)
            return tables.spark.range(0).selectExpr(
                "id AS row_id", *placeholder_columns
            )
        return scratch_table(
            stage(get_sheet_rows(get_requested_sheets(option), sheet_rows)).select(
                "row_id", *columns
            )
        )

    def check_metadata(rows: DataFrame) -> DataFrame:
        validated = scratch_table(stages.metadata_stage(tables, rows))
        reports.load(build_report(get_requested_sheets("check_meta"), validated))
        return validated

    def check_boundaries(rows: DataFrame) -> DataFrame:
        return stages.boundary_stage(tables, rows, staging_path)

    metadata, boundaries = run_concurrently(
        tables.spark,
        lambda: run_if_requested("check_meta", check_metadata, stages.METADATA_COLUMNS),
        lambda: run_if_requested(
            "check_boundary", check_boundaries, stages.BOUNDARY_COLUMNS
        ),
    )
    return scratch_table(
        sheet_rows.join(metadata, "row_id", "left").join(boundaries, "row_id", "left")
    )


def _with_outcome(tables: Tables, requests: DataFrame) -> DataFrame:
    release_info = current_sheets(tables)
    releases_to_download = requests.filter("NOT skip_download").select("release_id")
    if releases_to_download.isEmpty():
        release_info = release_info.selectExpr(
            "*", "0 AS n_fetched", "0 AS n_sheets_fetched"
        )
    else:
        intake_counts = stages.intake_stage(tables, releases_to_download.distinct())
        release_info = release_info.join(intake_counts, "release_id", "left")
    outcome_sql = """CASE
        WHEN n_candidates IS NULL THEN 'unknown_release'
        WHEN NOT skip_download AND IF(check_boundary, n_fetched, n_sheets_fetched) = 0
          THEN 'download_failed'
        WHEN sheet_path IS NULL THEN 'no_sheet'
        WHEN NOT check_boundary THEN 'not_published'
        ELSE 'published'
    END"""
    return (
        skew_join(requests, release_info, "release_id", "left")
        .selectExpr(*requests.columns, "sheet_path", f"{outcome_sql} AS outcome")
        .withColumn("goes_on", F.expr("outcome IN ('published', 'not_published')"))
        .withColumn("log_name", F.when(F.col("outcome") == "published", log_name()))
    )


def _publish_logs(
    requests: DataFrame, checked_rows: DataFrame, logs_dir: str
) -> DataFrame:
    """Write the logs and return the ``path`` of each ``log_name``.

    Requests that differ only in timestamp or download option share one stored log.
    """
    log_partition = log_folder(
        F.expr("release_id || IF(check_meta, '_full', '_boundaries')")
    )
    published = requests.withColumn("log", log_partition)
    logs = published.select("log", "release_id", "check_meta").distinct()
    stages.publish_stage(logs, checked_rows, logs_dir)
    path = F.concat(F.lit(f"{logs_dir}/log="), "log").alias("path")
    return published.select("log_name", "release_id", path).distinct()


def _catalog_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/request_catalog", ["log_name"])
