"""Jobs that plan the mirror of each release's Drive folder and report on its downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.documents import (
    parse_json_object,
    parse_nested_object,
    string_value,
)
from demarca.functions.statuses import is_ok, is_transient
from demarca.operators import intake
from demarca.operators.balance import fan_out_join, skew_join
from demarca.operators.drive import walk_releases
from demarca.operators.requests import with_default_options
from demarca.plans.inputs import intake_files
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_table


def drive_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_ids: Sequence[str] | None = None,
    overwrite: bool = True,
) -> DataFrame:
    """Build the mirror manifest with each Drive file's target path and download outcome.

    Overwrites the matching release partitions in ``manifest``. If ``overwrite`` is false and a
    release already exists, raises ``AlreadyStoredError`` without changing anything. Releases whose
    folder was not found are written to ``releases_without_folder``.
    """
    out_dir = out_dir or new_temp_path(spark, "mirror")
    tables = Tables(spark, data_dir, release_ids)
    releases = tables["releases"].select("release_id")
    drive_tree = scratch_table(walk_releases(releases, tables["drive_entries"]))
    files = scratch_table(
        intake.with_outcome(
            intake.build_export_plan(drive_tree), tables["download_attempts"]
        )
    )
    manifest_rows = intake.with_overwritten(files).select(
        "release_id", "entry_id", "target_path", "outcome", "overwritten"
    )
    manifest = StoredTable(spark, f"{out_dir}/manifest", ["release_id"])
    manifest.load(manifest_rows, covers=releases, overwrite=overwrite)
    not_found = StoredTable(spark, f"{out_dir}/releases_without_folder", ["release_id"])
    not_found.load(
        releases.join(drive_tree.filter("depth = 0"), "release_id", "anti"),
        covers=releases,
    )
    return tables.restrict(manifest.read())


def drive_mirror_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders and files each request would create, without modifying the mirror.

    Requests without the boundary check download only spreadsheets. ``on_disk`` flags existing paths.
    """
    tables = Tables(spark, data_dir)
    requests = with_default_options(tables["check_requests"]).filter(
        "NOT skip_download"
    )
    releases = tables["releases"].join(
        requests.select("release_id").distinct(), "release_id"
    )
    on_disk = tables["release_files"].selectExpr("file_path AS path", "true AS on_disk")
    boundary_modes = f"IF(is_folder OR mime_type = '{intake.SHEET_MIME_TYPE}', array(true, false), array(true))"
    entries = skew_join(
        walk_releases(releases, tables["drive_entries"]), on_disk, "path", "left"
    )
    entries = scratch_table(entries).selectExpr(
        "*", f"explode({boundary_modes}) AS check_boundary"
    )
    return fan_out_join(entries, requests, ["release_id", "check_boundary"]).selectExpr(
        "request_id",
        "entry_id",
        "path",
        "IF(is_folder, 'create_folder', 'download') AS action",
        "on_disk IS NOT NULL AS on_disk",
    )


def intake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's status and its counts of fetched, skipped, pending and failed files."""
    tables = Tables(spark, data_dir)
    return intake.count_intake_outcomes(
        tables["releases"], intake_files(tables, tables["releases"])
    )


def download_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed downloads by HTTP status and reason, counting files that later succeeded."""
    attempts = Tables(spark, data_dir)["download_attempts"]
    error = parse_json_object("body", {"error": "STRING"})["error"]
    first_error = F.get(
        parse_nested_object("error", {"errors": "ARRAY<STRING>"})["errors"], 0
    )
    reason = string_value(
        parse_nested_object(first_error, {"reason": "STRING"})["reason"]
    )
    failures_per_entry = (
        attempts.filter(~is_ok())
        .withColumn("error", error)
        .groupBy(
            F.zeroifnull("http_status").alias("http_status"),
            F.coalesce(reason, F.lit("unknown")).alias("reason"),
            "entry_id",
        )
        .agg(F.count_distinct("attempt_id").alias("n_attempts"))
    )
    latest_outcomes = intake.get_latest_attempts(attempts).select(
        "entry_id", is_ok().alias("recovered")
    )
    error_class = (
        F.when(is_transient(), "transient")
        .when(F.col("http_status") == 0, "no_response")
        .otherwise("permanent")
    )
    return (
        skew_join(failures_per_entry, latest_outcomes, "entry_id")
        .groupBy("http_status", "reason", error_class.alias("error_class"))
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.count("*").alias("n_entries"),
            F.count_if("recovered").alias("n_recovered"),
        )
    )


def mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mirror with Drive, listing missing, orphaned, size-mismatched or stale files."""
    tables = Tables(spark, data_dir)
    plan = intake.build_export_plan(
        walk_releases(tables["releases"], tables["drive_entries"])
    )
    on_drive = intake.get_latest_per_target(plan.filter("NOT skipped")).selectExpr(
        "release_id",
        "target_path AS file_path",
        "entry_id",
        "byte_size AS drive_bytes",
        "modified_at AS drive_time",
    )
    on_disk = (
        tables["release_files"]
        .filter("NOT is_dir")
        .selectExpr(
            "release_id",
            "file_path",
            "byte_size AS disk_bytes",
            "modified_at AS disk_time",
        )
    )
    return (
        on_drive.join(on_disk, ["release_id", "file_path"], "full")
        .selectExpr(
            "release_id",
            "file_path",
            """CASE
                 WHEN disk_time IS NULL THEN 'not_on_disk'
                 WHEN entry_id IS NULL THEN 'not_on_drive'
                 WHEN drive_bytes != disk_bytes THEN 'size_differs'
                 WHEN drive_time > disk_time THEN 'stale'
               END AS problem""",
            "entry_id",
            "drive_bytes",
            "disk_bytes",
        )
        .filter("problem IS NOT NULL")
    )
