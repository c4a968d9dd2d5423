"""Release ingestion from the drive: export planning and download outcomes for each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions.statuses import is_ok, is_transient
from demarca.functions.text import verdict
from demarca.operators.balance import skew_join

NATIVE_MIME_PREFIX = "application/vnd.google-apps"
SHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"

# Native Drive documents have no binary content and must be exported. The first keyword that matches
# the MIME type determines the extension; forms cannot be exported at all.
SKIPPED_KIND = "form"
EXPORT_EXTENSIONS = {
    "document": ".docx",
    "spreadsheet": ".xlsx",
    "presentation": ".pptx",
}
DEFAULT_EXPORT_EXTENSION = ".pdf"


def export_extension() -> Column:
    """Return the extension appended to a file's name in the mirror, or null if it is skipped."""
    mime_type = F.col("mime_type")
    extension_col = F.when(~mime_type.contains(NATIVE_MIME_PREFIX), "")
    extension_col = extension_col.when(mime_type.contains(SKIPPED_KIND), None)
    for kind, extension in EXPORT_EXTENSIONS.items():
        extension_col = extension_col.when(mime_type.contains(kind), extension)
    return extension_col.otherwise(DEFAULT_EXPORT_EXTENSION)


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest download attempt for each entry."""
    latest = F.max(F.struct("attempted_at", "attempt_id", "http_status")).alias(
        "latest"
    )
    return attempts.groupBy("entry_id").agg(latest).select("entry_id", "latest.*")


def build_export_plan(tree: DataFrame) -> DataFrame:
    """Return the files in a traversed folder tree with ``target_path`` and a ``skipped`` flag."""
    return (
        tree.filter("NOT is_folder")
        .withColumn("ending", export_extension())
        .selectExpr(
            "*",
            "concat_ws('', path, ending) AS target_path",
            "ending IS NULL AS skipped",
        )
        .drop("ending")
    )


def with_outcome(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each planned file's ``outcome`` based on its latest download attempt."""
    outcome = (
        F.when(F.col("skipped"), "skipped")
        .when(F.col("attempt_id").isNull(), "pending")
        .when(is_ok(), "fetched")
        .when(is_transient(), "transient")
        .otherwise("failed")
    )
    plan_with_attempts = skew_join(
        plan, get_latest_attempts(attempts), "entry_id", "left"
    )
    return plan_with_attempts.select(*plan.columns, outcome.alias("outcome"))


def get_latest_per_target(files: DataFrame) -> DataFrame:
    """Return the most recently modified file for each release and target path."""
    latest = F.max(F.struct("modified_at", "entry_id", "byte_size")).alias("newest")
    target_key = ["release_id", "target_path"]
    return files.groupBy(*target_key).agg(latest).select(*target_key, "newest.*")


def with_overwritten(files: DataFrame) -> DataFrame:
    """Flag fetched files that are overwritten by a newer file with the same target path."""
    latest_files = get_latest_per_target(
        files.filter("outcome = 'fetched'")
    ).selectExpr("release_id", "target_path", "entry_id AS staying_id")
    return skew_join(
        files, latest_files, ["release_id", "target_path"], "left"
    ).selectExpr(
        *files.columns, "outcome = 'fetched' AND entry_id != staying_id AS overwritten"
    )


def count_intake_outcomes(releases: DataFrame, files: DataFrame) -> DataFrame:
    """Count the outcomes per release. An intake passes if at least one file was fetched."""
    counts = files.groupBy("release_id").agg(
        F.count("*").alias("n_files"),
        F.expr("count_if(outcome = 'fetched') AS n_fetched"),
        F.expr("count_if(outcome = 'skipped') AS n_skipped"),
        F.expr("count_if(outcome = 'pending') AS n_pending"),
        F.expr("count_if(outcome IN ('transient', 'failed')) AS n_failed"),
        F.expr(
            f"count_if(outcome = 'fetched' AND mime_type = '{SHEET_MIME_TYPE}') AS n_sheets_fetched"
        ),
    )
    release_counts = (
        releases.select("release_id").join(counts, "release_id", "left").fillna(0)
    )
    return release_counts.withColumn("verdict", verdict(F.col("n_fetched") > 0))
