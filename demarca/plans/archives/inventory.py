"""Inventory reports on mirrored files, computed without extracting archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.text import (
    has_extension,
    last_segment,
    relative_path,
    second_segment,
)
from demarca.operators.lineage import join_with_predecessor, get_derived_releases
from demarca.sources.archives import zip_files
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table


def release_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mirrored release by top-level folder; root files get an empty folder name."""
    in_folder = F.col("is_dir") | F.col("file_path").like("%/%/%")
    top_folder = F.when(in_folder, second_segment("file_path")).otherwise("")
    is_file = ~F.col("is_dir")
    return (
        Tables(spark, data_dir)["release_files"]
        .groupBy("release_id", top_folder.alias("top_folder"))
        .agg(
            F.count_if("is_dir").alias("n_folders"),
            F.count_if(is_file).alias("n_files"),
            F.count_if(is_file & has_extension("file_path", "zip")).alias("n_archives"),
            F.expr("count_if(NOT is_dir AND byte_size = 0) AS n_empty"),
            F.expr("sum(IF(is_dir, 0, byte_size)) AS total_bytes"),
            F.expr("max(IF(is_dir, NULL, modified_at)) AS newest_at"),
        )
    )


def identical_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical archives across releases and the storage used by the duplicates.

    Contents are hashed map-side; only the digests are shuffled.
    """
    return (
        zip_files(Tables(spark, data_dir)["release_files"])
        .filter("content IS NOT NULL")
        .withColumns(
            {
                "sha256": F.sha2("content", 256),
                "n_bytes": F.length("content").cast("long"),
            }
        )
        .groupBy("sha256", "n_bytes")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("release_id").alias("n_releases"),
            F.count_distinct(last_segment("file_path")).alias("n_names"),
            F.min_by("file_path", F.struct("modified_at", "file_path")).alias(
                "first_path"
            ),
        )
        .filter("n_copies > 1")
        .selectExpr("*", "n_bytes * (n_copies - 1) AS spare_bytes")
    )


def release_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each release's archives against those of its predecessor by content hash."""
    tables = Tables(spark, data_dir)
    digests = (
        zip_files(tables["release_files"])
        .groupBy("release_id", relative_path("file_path").alias("relative_path"))
        .agg(
            F.expr(
                "min(struct(file_path, byte_size, sha2(content, 256) AS digest)) AS file"
            )
        )
        .select("release_id", "relative_path", "file.byte_size", "file.digest")
    )
    release_pairs = get_derived_releases(tables["releases"])
    return join_with_predecessor(
        release_pairs, scratch_table(digests), ["relative_path"]
    ).selectExpr(
        "release_id",
        "relative_path",
        "based_on",
        """CASE
             WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'removed'
             WHEN old.digest = new.digest THEN 'unchanged'
             WHEN old.digest != new.digest THEN 'changed'
             ELSE 'unknown'
           END AS change""",
        "old.byte_size AS old_bytes",
        "new.byte_size AS new_bytes",
    )
