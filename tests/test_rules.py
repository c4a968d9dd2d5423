"""Tests for each sheet row validation failure, checked against hand-computed results."""

import pytest

from demarca.operators.requirements import in_reference, in_set
from demarca.operators.rules import RULES, Rule, judge, build_report
from demarca.operators.sheets import normalize_cells
from demarca.plans.inputs import rule_lookups
from demarca.plans.sheets.checks import metadata_findings
from demarca.sources.tables import Tables
from tests import awkward
from tests.awkward import DEAD_URL, FLAKY_URL, GOOD_URL, make_sheet_row
from tests.support import collect_sorted_tuples, write_tables

SHEET, NAME = "r1/metadata/b.xlsx", "AAA_ADM1.zip"

# Each case is (overrides applied to a valid row, expected failure reason by rule).
CASES = [
    ({}, {}),
    ({"file_name": "N/A"}, {"name": "blank", "code": "blank", "file": "blank"}),
    ({"file_name": "AAA_ADM4.ziip", "level": "ADM4"}, {"name": "length"}),
    ({"file_name": "aaa_ADM3.ZIP", "level": "ADM3"}, {"code": "unknown_code"}),
    ({"file_name": "AAA_ADM😀.zip"}, {"file": "not_found"}),
    ({"file_name": "BBB_ADM2.zip", "level": " A D M 2"}, {}),
    ({"level": "ADM\N{NO-BREAK SPACE}1"}, {"file": "not_found"}),
    ({"level": ""}, {"file": "blank"}),
    ({"source_1": "nan"}, {"source": "blank"}),
    ({"source_1": None, "source_2": " "}, {}),
    ({"license": "public domain"}, {"license": "not_allowed"}),
    ({"license": None}, {"license": "blank"}),
    ({"license": "Other", "license_detail": "None"}, {"detail": "blank"}),
    ({"license": "Other", "license_detail": "none"}, {}),
    ({"license_source": DEAD_URL}, {"license_source": "bad_status"}),
    ({"license_source": FLAKY_URL, "data_link": "#N/A"}, {"data_link": "blank"}),
    ({"data_link": GOOD_URL + " "}, {"data_link": "unprobed"}),
]


@pytest.fixture(scope="module")
def findings(spark, tmp_path_factory) -> list[tuple]:
    rows = [
        make_sheet_row(i, SHEET, **{"file_name": NAME} | case[0])
        for i, case in enumerate(CASES)
    ]
    tables = awkward.tables() | {"sheet_rows": rows}
    data_dir = write_tables(tmp_path_factory.mktemp("rules"), **tables)
    return collect_sorted_tuples(
        metadata_findings(spark, data_dir), "row_id", "rule", "reason"
    )


@pytest.mark.parametrize("row_id", range(len(CASES)))
def test_row_fails_only_expected_rules(findings, row_id):
    assert {
        rule: reason for failed_id, rule, reason in findings if failed_id == row_id
    } == CASES[row_id][1]


def test_custom_rules_use_custom_lookups_and_appear_in_report(spark, awkward_dir):
    tables = Tables(spark, awkward_dir, ["r2"])
    rules = (
        *RULES,
        Rule(
            "year",
            "age",
            in_set("boundary_year", ["2024", "it's new"]),
            "Give this year's data",
        ),
        Rule(
            "office",
            "source",
            in_reference("source_1", "offices", "unknown"),
            "Name an office",
        ),
    )
    offices_df = spark.createDataFrame(
        [("Land Office", True)], "value STRING, accepted BOOLEAN"
    )
    lookups = {**rule_lookups(tables), "offices": offices_df}
    validated_df = judge(normalize_cells(tables["sheet_rows"]), lookups, rules)
    assert set(collect_sorted_tuples(validated_df, "office_ok", "year_check")) == {
        (True, "Give this year's data (not_allowed: 2019.0).")
    }
    verdicts = dict(
        collect_sorted_tuples(
            build_report(tables["releases"], validated_df, rules),
            "check_name",
            "verdict",
        )
    )
    assert (verdicts["source"], verdicts["age"]) == ("PASSED", "FAILED")
