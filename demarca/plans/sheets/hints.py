"""Data quality reports that diagnose sheet errors and suggest fixes to editors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.cells import CELLS, level_folder
from demarca.functions.text import (
    ascii_lower,
    ascii_upper,
    country_prefix,
    last_segment,
)
from demarca.operators.balance import skew_join
from demarca.operators.rules import NAME_LENGTH, distinct_country_codes
from demarca.operators.sheets import SHEET_KEY, normalize_cells
from demarca.plans.inputs import current_rows, current_sheets
from demarca.sources.archives import zip_files
from demarca.sources.tables import Tables

FILE_NAME_PATTERN = r"^[A-Z]{3}_(ADM[0-9])\.(?i:zip)\z"
LICENSES_PER_PAGE = 1000
HINTS = ("is_folder", "other_case", "other_folder")


def _rows_with_file_name(tables: Tables) -> DataFrame:
    """Return the normalized rows that have a file name, from all sheets including older ones."""
    return normalize_cells(tables["sheet_rows"]).filter("file_name IS NOT NULL")


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file name prefixes that are not valid country codes, with usage counts.

    ``n_mendable`` counts the rows that can be fixed by trimming leading spaces or uppercasing.
    """
    tables = Tables(spark, data_dir)
    codes = distinct_country_codes(tables["country_codes"])
    prefix_counts = (
        _rows_with_file_name(tables)
        .groupBy(
            country_prefix("file_name").alias("prefix"),
            ascii_upper(country_prefix(F.ltrim("file_name"))).alias("mended"),
            "release_id",
        )
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
    )
    unknown_prefixes = skew_join(prefix_counts, codes.toDF("prefix"), "prefix", "anti")
    return (
        skew_join(
            unknown_prefixes,
            codes.selectExpr("alpha3 AS mended", "true AS known"),
            "mended",
            "left",
        )
        .groupBy("prefix")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("release_id").alias("n_releases"),
            F.min("row_id").alias("first_row_id"),
            F.expr("sum(IF(known, n_rows, 0)) AS n_mendable"),
        )
    )


def file_name_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file names that do not match ``CODE_ADMn.zip`` or their row's boundary level.

    ``passes_length`` flags those that the length rule alone would not catch.
    """
    level_from_name = F.regexp_extract("file_name", FILE_NAME_PATTERN, 1)
    problem = (
        F.when(level_from_name == "", "bad_form")
        .when(F.isnull("boundary_level"), "no_level")
        .when(level_folder() != level_from_name, "level_differs")
    )
    return (
        _rows_with_file_name(Tables(spark, data_dir))
        .select("row_id", "release_id", "file_name", problem.alias("problem"))
        .filter("problem IS NOT NULL")
        .withColumn("passes_length", F.length("file_name") == NAME_LENGTH)
    )


def duplicate_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file names within a sheet, which collide in staging and in the log.

    ``n_variants`` is 1 for exact duplicates and higher when the rows have conflicting values.
    """
    return (
        _rows_with_file_name(Tables(spark, data_dir))
        .groupBy(*SHEET_KEY, *CELLS, "expected_path")
        .agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
        .groupBy(*SHEET_KEY, "file_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            F.count("*").alias("n_variants"),
            F.count_distinct("expected_path").alias("n_paths"),
        )
        .filter("n_rows > 1")
    )


def license_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest accepted license for each invalid value, by Levenshtein distance.

    Distances are computed only for distinct values. The accepted list is hashed into buckets to
    limit array size in the join; any realistic list fits in a single bucket.
    """
    tables = Tables(spark, data_dir)
    accepted = tables["license_list"]
    n_buckets = accepted.count() // LICENSES_PER_PAGE + 1
    normalized_license = ascii_lower(F.trim("license")).alias("plain")
    buckets = accepted.groupBy(F.pmod(F.hash("license"), n_buckets).alias("page")).agg(
        F.collect_list(F.struct(normalized_license, "license")).alias("choices")
    )
    license_counts = (
        normalize_cells(tables["sheet_rows"])
        .filter("license IS NOT NULL")
        .groupBy("license")
        .count()
    )
    invalid_licenses = license_counts.join(accepted, "license", "anti").select(
        "*",
        normalized_license,
        F.expr(f"explode(sequence(0, {n_buckets - 1})) AS page"),
    )
    distance_sql = "struct(levenshtein(plain, choice.plain) AS distance, choice.license AS suggestion)"
    return (
        skew_join(invalid_licenses, buckets, "page", "left")
        .groupBy("license", "count")
        .agg(
            F.expr(
                f"min(array_min(transform(choices, choice -> {distance_sql}))) AS nearest"
            )
        )
        .selectExpr(
            "license", "count AS n_rows", "nearest.suggestion", "nearest.distance"
        )
    )


def missing_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current rows whose archive is not at the expected path, with its likely location.

    ``hint`` is the first case that applies: the path is a directory, a file matches the path
    case-insensitively, a file with that name is in another directory, or the file is ``absent``.
    """
    tables = Tables(spark, data_dir)
    files = tables["release_files"]
    existing_paths = files.filter("NOT is_dir").selectExpr("file_path AS expected_path")
    missing = skew_join(
        current_rows(tables).filter("expected_path IS NOT NULL"),
        existing_paths,
        "expected_path",
        "anti",
    )
    # Both sides emit one join key per hint, in HINTS order, so a single join covers all hints.
    expected_keys = F.array("expected_path", ascii_lower("expected_path"), "file_name")
    candidate_keys = F.array(
        "file_path", ascii_lower("file_path"), last_segment("file_path")
    )
    join_keys = ["release_id", "hint_no", "clue"]
    candidates = (
        files.select("*", F.posexplode(candidate_keys).alias("hint_no", "clue"))
        .filter("is_dir = (hint_no = 0)")
        .groupBy(*join_keys)
        .agg(F.min("file_path").alias("found_path"))
    )
    missing_with_keys = missing.select(
        "*", F.posexplode(expected_keys).alias("hint_no", "clue")
    )
    hint = F.coalesce(F.get(F.lit(list(HINTS)), "best.hint_no"), F.lit("absent"))
    return (
        skew_join(missing_with_keys, candidates, join_keys, "left")
        .groupBy("row_id", "release_id", "expected_path")
        .agg(F.expr("min(nvl2(found_path, struct(hint_no, found_path), NULL)) AS best"))
        .select(
            "row_id",
            "release_id",
            "expected_path",
            hint.alias("hint"),
            "best.found_path",
        )
    )


def unlisted_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archives that are not listed in the current sheet and would ship unchecked."""
    tables = Tables(spark, data_dir)
    sheets = current_sheets(tables).filter("sheet_path IS NOT NULL")
    current_flags = sheets.selectExpr(*SHEET_KEY, "true AS current")
    rows = skew_join(_rows_with_file_name(tables), current_flags, SHEET_KEY, "left")
    by_path = rows.groupBy(F.col("expected_path").alias("file_path")).agg(
        F.expr("count(current) > 0 AS listed_now")
    )
    by_name = (
        rows.filter("current").select("release_id", "file_name", "current").distinct()
    )
    unlisted = (
        zip_files(tables["release_files"])
        .join(by_path, "file_path", "left")
        .filter("listed_now IS NOT TRUE")
        .withColumn("file_name", last_segment("file_path"))
    )
    unlisted = skew_join(unlisted, by_name, ["release_id", "file_name"], "left")
    return skew_join(
        unlisted, sheets.select(*SHEET_KEY), "release_id", "left"
    ).selectExpr(
        "file_path",
        "release_id",
        "byte_size",
        """CASE
             WHEN sheet_path IS NULL THEN 'no_sheet'
             WHEN current THEN 'other_folder'
             WHEN listed_now IS NOT NULL THEN 'older_sheet'
             ELSE 'unlisted'
           END AS reason""",
    )
