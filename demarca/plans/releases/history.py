"""Reports across all releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import level_folder
from demarca.functions.text import country_prefix
from demarca.operators.balance import skew_join
from demarca.operators.chains import find_chain_ends
from demarca.operators.rules import distinct_country_codes
from demarca.plans.inputs import current_rows
from demarca.sources.tables import Tables

MAX_ADMIN_LEVEL = 5


def release_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each release through its ``based_on`` links to its earliest ancestor.

    A lineage ends at a ``root``, at a missing predecessor (``lost``), or in a ``cycle``.
    """
    releases = Tables(spark, data_dir)["releases"]
    parents = releases.selectExpr("release_id AS based_on", "release_id AS successor")
    edges = skew_join(releases, parents, "based_on", "left").withColumnRenamed(
        "release_id", "node"
    )
    with_roots = releases.join(
        find_chain_ends(edges).toDF("release_id", "root_id", "steps"), "release_id"
    )
    lineages = with_roots.groupBy("root_id").agg(
        F.expr("max(struct(created_at, release_id)).release_id AS latest_id"),
        F.expr("IF(bool_or(based_on IS NULL), 'root', 'lost') AS ending"),
    )
    return skew_join(with_roots, lineages, "root_id", "left").selectExpr(
        "release_id",
        "coalesce(ending, 'cycle') AS ending",
        "root_id",
        "int(steps) AS generation",
        "release_id <=> latest_id AS is_latest",
    )


def country_level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases that list and deliver each country and level, and find the latest delivery."""
    tables = Tables(spark, data_dir)
    files = tables["release_files"].filter("NOT is_dir")
    existing_paths = files.selectExpr("file_path AS expected_path", "true AS present")
    per_release = (
        skew_join(current_rows(tables), existing_paths, "expected_path", "left")
        .withColumns({"alpha3": country_prefix("file_name"), "folder": level_folder()})
        .groupBy("alpha3", "folder", "release_id")
        .agg(F.max("present").alias("delivers"))
    )
    coverage = (
        skew_join(per_release, tables["releases"], "release_id")
        .groupBy("alpha3", "folder")
        .agg(
            F.count("*").alias("n_listed"),
            F.count("delivers").alias("n_delivered"),
            F.expr("max(IF(delivers, struct(created_at, release_id), NULL)) AS latest"),
        )
    )
    return (
        distinct_country_codes(tables["country_codes"])
        .selectExpr("alpha3", f"explode(sequence(0, {MAX_ADMIN_LEVEL})) AS level")
        .selectExpr("*", "'ADM' || level AS folder")
        .join(coverage, ["alpha3", "folder"], "left")
        .fillna(0)
        .selectExpr(
            "alpha3",
            "level",
            "n_listed",
            "n_delivered",
            "latest.release_id AS latest_release",
        )
    )
