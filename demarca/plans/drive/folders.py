"""Reports on the drive's folder trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.operators import drive
from demarca.sources.tables import Tables


def release_folder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each release's folder by name and report missing or ambiguous matches.

    Any folder whose name contains the release ID is a candidate; the shortest name is selected.
    """
    tables = Tables(spark, data_dir)
    return drive.find_release_folders(tables["releases"], tables["drive_entries"])


def drive_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively resolve the full path of every non-trashed entry under each release's folder."""
    tables = Tables(spark, data_dir)
    tree = drive.walk_releases(tables["releases"], tables["drive_entries"])
    return tree.select(
        "release_id", "entry_id", "path", "depth", "is_folder", "mime_type"
    )


def folder_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each folder's direct children and the duplicate names that collide in a mirror."""
    entries = Tables(spark, data_dir)["drive_entries"].select(
        "entry_id",
        "parents",
        "entry_name",
        "trashed",
        drive.is_folder().alias("is_folder"),
    )
    counts_by_name = (
        drive.explode_parents(entries.distinct())
        .groupBy("parent", "entry_name")
        .agg(
            F.expr("count_if(is_folder AND NOT trashed) AS n_folders"),
            F.expr("count_if(NOT is_folder AND NOT trashed) AS n_files"),
            F.expr("count_if(trashed) AS n_trashed"),
            F.expr("int(count_if(NOT trashed) > 1) AS n_clashing_names"),
        )
    )
    count_cols = counts_by_name.columns[2:]
    counts_by_folder = (
        counts_by_name.groupBy("parent").sum(*count_cols).toDF("folder_id", *count_cols)
    )
    folders = entries.filter("is_folder").selectExpr("entry_id AS folder_id").distinct()
    return folders.join(counts_by_folder, "folder_id", "left").fillna(0)


def drive_ancestry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-trashed entries that are unreachable or have cyclic ancestry, with the reason."""
    return drive.flag_ancestry_errors(Tables(spark, data_dir)["drive_entries"])


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes under each non-trashed folder to estimate download size."""
    return drive.compute_folder_totals(Tables(spark, data_dir)["drive_entries"])
