"""Row-level validation rules for metadata sheets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions.text import sql_text, verdict
from demarca.operators.balance import skew_join
from demarca.operators.requirements import (
    Requirement,
    any_of_required,
    exists_in_inventory,
    in_reference,
    length_equals,
    link_ok,
    required_when,
)

NAME_LENGTH = 12
# The license value that requires a description in ``license_detail``.
OTHER_LICENSE = "Other"

# Lookup tables keyed by name.
Lookups = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A validation rule reported under ``group``; ``demand`` is the message shown to editors."""

    name: str
    group: str
    requirement: Requirement
    demand: str

    @property
    def flag(self) -> str:
        return f"{self.name}_ok"

    @property
    def check(self) -> str:
        return f"{self.name}_check"


RULES = (
    Rule(
        "name",
        "name",
        length_equals("file_name", NAME_LENGTH),
        f"Name the file with {NAME_LENGTH} characters, as in ABC_ADM1.zip",
    ),
    Rule(
        "code",
        "iso",
        in_reference("left(file_name, 3)", "codes", "unknown_code"),
        "Start the file name with a code from the country list",
    ),
    Rule(
        "file",
        "exists",
        exists_in_inventory("expected_path"),
        "Put the archive into the folder of its level",
    ),
    Rule("source", "source", any_of_required("source_1", "source_2"), "Name a source"),
    Rule(
        "license",
        "license",
        in_reference("license", "licenses", "not_allowed"),
        "Choose a license from the accepted list",
    ),
    Rule(
        "detail",
        "license",
        required_when(f"license = '{OTHER_LICENSE}'", "license_detail"),
        f"Describe the terms of a license given as {OTHER_LICENSE}",
    ),
    Rule(
        "license_source",
        "license",
        link_ok("license_source"),
        "Give a working URL for the license",
    ),
    Rule(
        "data_link",
        "link",
        link_ok("data_link"),
        "Give a working URL for the source data",
    ),
)
GROUPS = tuple(dict.fromkeys(rule.group for rule in RULES))
FLAGS = tuple(rule.flag for rule in RULES)
CHECKS = tuple(rule.check for rule in RULES)


def build_lookups(
    country_codes: DataFrame,
    licenses: DataFrame,
    files: DataFrame,
    link_status: DataFrame,
) -> Lookups:
    """Build the lookup tables required by ``RULES``."""
    return {
        "codes": distinct_country_codes(country_codes).selectExpr(
            "alpha3 AS value", "true AS accepted"
        ),
        "licenses": licenses.selectExpr("license AS value", "true AS accepted"),
        "paths": files.selectExpr("file_path AS value", "true AS accepted"),
        "links": link_status.selectExpr("url AS value", "link_ok AS accepted"),
    }


def distinct_country_codes(country_codes: DataFrame) -> DataFrame:
    """Return the distinct non-null ``alpha3`` codes; some listed territories have no code."""
    return country_codes.filter("alpha3 IS NOT NULL").select("alpha3").distinct()


def judge(df: DataFrame, lookups: Lookups, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Validate rows from ``normalize_cells`` against the rules, without adding or dropping rows.

    Each rule adds a flag column and a check column with its failure message (empty if it passes).
    ``failures`` lists the ``rule``, ``reason`` and ``found`` value for each failed rule.

    The ``lookups`` are joined in the order given.
    """
    rules_by_table = {table: [] for table in lookups}
    for rule in rules:
        if lookup := rule.requirement.lookup:
            rules_by_table[lookup.table].append(rule)
    joined = df
    for table, lookup_df in lookups.items():
        for rule in rules_by_table[table]:
            rule_lookup = lookup_df.selectExpr(
                "value AS _value", f"accepted AS {rule.name}_accepted"
            )
            with_join_key = joined.withColumn("_value", F.expr(rule.requirement.value))
            joined = skew_join(with_join_key, rule_lookup, "_value", "left")

    input_cols = [f"`{name}`" for name in df.columns]
    outcomes = ", ".join(f"{rule.name}_outcome" for rule in rules)
    return joined.selectExpr(*input_cols, *map(_outcome, rules)).selectExpr(
        *input_cols,
        *(f"{rule.name}_outcome.reason IS NULL AS {rule.flag}" for rule in rules),
        *map(_failure_message_sql, rules),
        f"filter(array({outcomes}), outcome -> outcome.reason IS NOT NULL) AS failures",
    )


def _outcome(rule: Rule) -> str:
    """Build a SQL struct of the ``rule``, first failure ``reason`` (or null) and ``found`` value."""
    value = rule.requirement.value
    lookup = rule.requirement.lookup
    failure_conditions = {"blank": f"{value} IS NULL", **rule.requirement.faults}
    if lookup:
        failure_conditions[lookup.if_absent] = f"{rule.name}_accepted IS NULL"
        failure_conditions[lookup.if_refused] = f"NOT {rule.name}_accepted"
    cases = " ".join(
        f"WHEN {condition} THEN {sql_text(reason)}"
        for reason, condition in failure_conditions.items()
    )
    fields = (
        f"'{rule.name}' AS rule, CASE {cases} END AS reason, string({value}) AS found"
    )
    return f"struct({fields}) AS {rule.name}_outcome"


def _failure_message_sql(rule: Rule) -> str:
    """Build SQL yielding ``<demand> (<reason>: <found>).``, or an empty string on success."""
    outcome = f"{rule.name}_outcome"
    detail = f"{outcome}.reason || coalesce(': ' || {outcome}.found, '')"
    return f"coalesce({sql_text(rule.demand)} || ' (' || {detail} || ').', '') AS {rule.check}"


def passes_rules(group: str | None = None, rules: Sequence[Rule] = RULES) -> Column:
    """Return whether a validated row passes the rules in ``group``, or all rules if it is None."""
    return F.expr(
        " AND ".join(rule.flag for rule in rules if group in (None, rule.group))
    )


def build_report(
    sheets: DataFrame, validated: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Summarize each release in ``sheets`` by rule group and ``overall``. Empty sheets pass."""
    failure_conditions = {
        rule.group: ~passes_rules(rule.group, rules) for rule in rules
    }
    failure_conditions["overall"] = ~passes_rules(None, rules)
    agg_exprs = [F.count("*").alias("n_rows")]
    for name, is_failed in failure_conditions.items():
        agg_exprs.append(F.count_if(is_failed).alias(f"{name}_failed"))
        agg_exprs.append(
            F.min(F.when(is_failed, F.col("row_id"))).alias(f"{name}_first")
        )
    stack_args = ", ".join(
        f"'{name}', zeroifnull({name}_failed), {name}_first"
        for name in failure_conditions
    )
    return (
        sheets.select("release_id")
        .join(validated.groupBy("release_id").agg(*agg_exprs), "release_id", "left")
        .fillna(0, ["n_rows"])
        .selectExpr(
            "*",
            f"stack({len(failure_conditions)}, {stack_args}) AS (check_name, n_failed, first_failed_row)",
        )
        .select("release_id", "check_name", "n_rows", "n_failed", "first_failed_row")
        .withColumn("verdict", verdict(F.col("n_failed") == 0))
    )
