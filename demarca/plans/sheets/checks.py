"""Metadata validation and its summary reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.text import country_prefix
from demarca.operators.lineage import join_with_predecessor, get_derived_releases
from demarca.operators.rules import FLAGS, RULES, judge, passes_rules, build_report
from demarca.operators.sheets import normalize_cells
from demarca.plans.inputs import current_sheets, validated_rows, rule_lookups
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_table


def metadata_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Validate every row of each release's current sheet against the eight rules.

    Writes all cells to ``annotated_sheets``, with a message or an empty string for each rule.
    Releases that have no sheet are written to ``releases_without_sheet``.
    """
    out_dir = out_dir or new_temp_path(spark, "metadata")
    tables = Tables(spark, data_dir, release_ids)
    sheets = scratch_table(current_sheets(tables))
    annotated_table = StoredTable(spark, f"{out_dir}/annotated_sheets", ["release_id"])
    annotated_table.load(validated_rows(tables, sheets).drop("failures"), covers=sheets)
    no_sheet_table = StoredTable(
        spark, f"{out_dir}/releases_without_sheet", ["release_id"]
    )
    no_sheet_table.load(
        sheets.filter("sheet_path IS NULL").select("release_id"), covers=sheets
    )
    return tables.restrict(annotated_table.read()).select(
        "release_id", "row_id", *FLAGS
    )


def metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASSED or FAILED for each release, per rule group and overall."""
    tables = Tables(spark, data_dir)
    return build_report(
        current_sheets(tables).filter("sheet_path IS NOT NULL"), validated_rows(tables)
    )


def metadata_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule failures in all sheets for editors to fix, with the reason and value found."""
    tables = Tables(spark, data_dir)
    validated = judge(normalize_cells(tables["sheet_rows"]), rule_lookups(tables))
    failures = validated.select("row_id", "release_id", F.inline("failures"))
    return failures.select("row_id", "rule", "release_id", "reason", "found")


def rule_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure counts and rates by country and rule.

    Country ``?`` groups rows without a known code and ``*`` is the total across countries; rule
    ``any`` counts rows that fail at least one rule.
    """
    failure_conditions = {rule.name: ~F.col(rule.flag) for rule in RULES} | {
        "any": ~passes_rules()
    }
    country = F.when(F.col("code_ok"), country_prefix("file_name")).otherwise("?")
    per_release = (
        validated_rows(Tables(spark, data_dir))
        .groupBy(F.col("release_id"), country.alias("country"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(cond).alias(name)
                for name, cond in failure_conditions.items()
            ),
        )
    )
    return (
        per_release.unpivot(
            ["release_id", "country", "n_rows"],
            list(failure_conditions),
            "rule",
            "n_failed",
        )
        .withColumn("country", F.explode(F.array("country", F.lit("*"))))
        .groupBy("country", "rule")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_failed").alias("n_failed"),
            F.expr(
                "count(DISTINCT IF(n_failed > 0, release_id, NULL)) AS n_releases_failed"
            ),
        )
        .selectExpr("*", "n_failed / n_rows AS failed_share")
    )


def metadata_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules regressed, still fail or were fixed for each file name.

    Each release is compared with the release it was copied from, on file names present in both.
    """
    tables = Tables(spark, data_dir)
    flags_by_name = (
        validated_rows(tables)
        .filter("file_name IS NOT NULL")
        .groupBy("release_id", "file_name")
        .agg(*(F.bool_and(flag).alias(flag) for flag in FLAGS))
    )
    release_pairs = get_derived_releases(tables["releases"])
    stack_args = ", ".join(
        f"'{rule.name}', new.{rule.flag}, old.{rule.flag}" for rule in RULES
    )
    return (
        join_with_predecessor(
            release_pairs, scratch_table(flags_by_name), ["file_name"], "inner"
        )
        .selectExpr("*", f"stack({len(RULES)}, {stack_args}) AS (rule, passes, passed)")
        .filter("NOT (passes AND passed)")
        .selectExpr(
            "release_id",
            "file_name",
            "rule",
            "based_on",
            "IF(passes, 'fixed', IF(passed, 'regressed', 'persists')) AS change",
        )
    )
