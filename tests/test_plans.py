"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from backpay.jobs import JOBS


@pytest.fixture
def plan(spark, small_data_dir, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("parse_dates", 0),
        ("recode_labels", 0),
        ("decide_outcomes", 0),
        ("normalization_audit", 1),
        ("validation_report", 1),
        ("case_table", 1),
        ("dedupe_ignoring_ids", 1),
        ("amount_histogram", 2),
        ("report_histograms", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, job, shuffles
):
    operator_names = operators(plan(job))
    assert operator_names.count("Exchange") == shuffles
    assert not [
        name
        for name in operator_names
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


def test_case_table_applies_window_group_limit_before_shuffle(plan):
    operator_names = operators(plan("case_table"))
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")


def test_analysis_scans_prune_unused_columns(plan):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan("amount_histogram")))
    assert (
        "amount_paid" in read_schemas
        and "employer" not in read_schemas
        and "date_" not in read_schemas
    )


def test_state_filter_is_pushed_down_to_every_export_scan(plan):
    pushed_filters = re.findall("PushedFilters: .*", plan("flatten_claim_reports"))
    assert pushed_filters and all(
        "EqualTo(state_name,California)" in filters for filters in pushed_filters
    )


def test_each_date_column_is_parsed_once(plan):
    assert plan("normalization_audit").count("19$3-$1-$2") == 3
