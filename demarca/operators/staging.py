"""Resolve sheet rows to the archives to copy into each release's staging area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import broadcast_join_stored_if_small, skew_join
from demarca.workspace import scratch_table


def build_staging_plan(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each sheet row's ``state``, and its ``staged_path`` if the archive will be copied.

    Archives are staged without their level folder and never overwritten, so the first row with a
    readable archive is staged for each file name and later ones are marked as duplicates.
    """
    files = files.filter("NOT is_dir").withColumnRenamed("file_path", "source_path")
    # Filtering for the few null contents lets the Parquet reader skip nearly all archive bytes.
    unreadable = files.filter("content IS NULL").selectExpr(
        "source_path", "false AS readable"
    )
    sources = (
        files.select("source_path").join(unreadable, "source_path", "left").fillna(True)
    )
    candidates = sheet_rows.selectExpr(
        "release_id", "row_id", "file_name", "expected_path AS source_path"
    )
    candidates = scratch_table(skew_join(candidates, sources, "source_path", "left"))
    dedup_key = ["release_id", "file_name"]
    first_readable = (
        candidates.filter("readable")
        .groupBy(*dedup_key)
        .agg(F.min("row_id").alias("taken_by"))
    )
    plan = skew_join(candidates, first_readable, dedup_key, "left").selectExpr(
        "release_id",
        "row_id",
        "source_path",
        """CASE
             WHEN source_path IS NULL THEN 'no_path'
             WHEN readable IS NULL THEN 'missing'
             WHEN NOT readable THEN 'unreadable'
             WHEN row_id != taken_by THEN 'duplicate'
             ELSE 'staged'
           END AS state""",
        "IF(row_id = taken_by, release_id || '/' || file_name, NULL) AS staged_path",
    )
    return scratch_table(plan)


def staged_archives(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``release_id``, ``staged_path`` and ``content`` for each archive the plan stages."""
    to_stage = plan.filter("state = 'staged'").selectExpr(
        "source_path AS file_path", "release_id", "staged_path"
    )
    with_content = broadcast_join_stored_if_small(
        files.select("file_path", "content"), to_stage, "file_path"
    )
    return with_content.select("release_id", "staged_path", "content")
