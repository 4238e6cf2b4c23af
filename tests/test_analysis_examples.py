"""Tests of the national metrics against hand-calculated results for a few synthetic cases."""

from datetime import datetime

import pytest

from backpay.plans import claims, enrichment, national, reports
from tests.support import read_csv_folder, make_df, rows, violations, write_tables


def make_case_dates(days_to_close: int | None, days_to_payment: int) -> dict:
    """Build a case's date columns from day offsets relative to its open date."""
    day_offsets = {
        "date_opened": 0,
        "date_closed": days_to_close,
        "date_paid": days_to_payment,
    }
    return {
        name: datetime(2020, 1, 1 + n)
        for name, n in day_offsets.items()
        if n is not None
    }


CASES = violations(
    {
        "violation_category": "tips",
        "amount_assessed": 1000.0,
        "amount_paid": 600.1,
        **make_case_dates(10, 20),
    },
    {"case_uuid": "c0", "violation_category": "overtime"},
    {"case_uuid": "c0", "violation_category": "tips"},
    {
        "violation_category": "tips",
        "amount_claimed": 200.0,
        "amount_paid": 0.0,
        **make_case_dates(None, 4),
    },
    {"case_status": "dismissed", "amount_claimed": 5000.0},
    {"state_name": "Wyoming", "amount_paid": 70.0},
    {"state_name": "Oregon", "amount_claimed": 30.0},
    {"state_name": "Texas"},
)
CODES = [
    (1, "NO", 950),
    (2, "YES", 310),
    (2, "YES", 970),
    (3, "YES", 975),
    (4, "YES", None),
    (None, "YES", 950),
]
LEDGER = [(0.0, 0.0, 9.0), (None, 300.0, -1.0), (50.0, 40.0, 0.0), (50.0, 40.0, 0.0)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    thresholds = [("Ohio", " 1000"), ("Ohio", "1"), ("Texas", "100"), ("Wyoming", "$5")]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        violations=CASES,
        coded_claims=[
            dict(zip(("wage_claim_id", "awarded", "fk_vcmplnt_stscd"), row))
            for row in CODES
        ],
        amount_ledger=[
            dict(zip(("claimed", "award_am", "paid"), row)) for row in LEDGER
        ],
        felony_thresholds=[
            dict(zip(("state_name", "felony_theft_threshold"), row))
            for row in thresholds
        ],
        claim_rows=[
            {"state_name": "Guam"},
            {"state_name": "Ohio", "raw_status": "open", "raw_paid": "$0"},
            {"state_name": "Ohio", "raw_status": "open", "raw_paid": "$1"},
            {"state_name": "Ohio", "raw_category": "Tips"},
        ],
    )


def test_texas_status_codes_and_ledger_are_counted_separately(spark, tables):
    assert rows(national.texas_payment_check(spark, tables)) == [
        ("ledger_amount", 1, 2, 3, 1 / 3),
        ("status_code", 1, 2, 3, 1 / 3),
    ]


def test_recovery_requires_both_paid_and_owed_amounts(spark, tables):
    recovery = rows(national.recovery_by_state(spark, tables))
    assert recovery == [("Ohio", 2, 1, 600.1, 0.5), ("Texas", 3, 1, None, 1 / 3)]
    assert rows(national.paid_split(spark, tables)) == [(False, 3, 0.6), (True, 2, 0.4)]


def test_zero_payment_counts_as_won_only_under_standard_method(spark, tables):
    assert rows(national.outcome_rule_comparison(spark, tables)) == [
        ("Ohio", 3, 2, 1, 1, 7, 12),
        ("Oregon", 1, 0, 0, 0, None, None),
        ("Texas", 1, 1, 1, 0, None, None),
        ("Wyoming", 1, 1, 1, 0, None, None),
    ]


def test_case_is_counted_once_per_category(spark, tables):
    assert rows(national.category_breakdown(spark, tables))[:3] == [
        ("Ohio", "overtime", 1, 1, 1000, 1000),
        ("Ohio", "tips", 2, 2, 1200, 600),
        ("Ohio", "unspecified", 1, 0, 0, None),
    ]


def test_felony_cases_include_lost_cases_and_ledger_rows(spark, tables):
    assert rows(national.felony_cases(spark, tables)) == [
        (None, "Texas", 40, 100, False),
        (None, "Texas", 40, 100, False),
        (None, "Texas", 300, 100, True),
        ("c0", "Ohio", 1000, 1000, True),
        ("c3", "Ohio", 200, 1000, False),
        ("c4", "Ohio", 5000, 1000, True),
        ("c5", "Wyoming", 70, None, False),
        ("c6", "Oregon", 30, None, False),
    ]


def test_report_cohort_falls_back_to_all_cases_for_state_without_wins(spark, tables):
    cohort = rows(reports.report_cohort(spark, tables), "case_uuid", "no_wins")
    assert cohort == [
        ("c0", False),
        ("c3", False),
        ("c5", False),
        ("c6", True),
        ("c7", False),
    ]


def test_national_analysis_end_to_end(spark, tables, tmp_path):
    summary_df = national.national_analysis(spark, tables, str(tmp_path))
    assert rows(summary_df) == [(6, 4, 4 / 6, 3, 0, 0, 0, 1650, 599.1)]
    by_state = read_csv_folder(tmp_path / "national_analysis/amount_summary_by_state")
    assert [(record["state_name"], record["median_amount"]) for record in by_state] == [
        ("Ohio", "600.0"),
        ("Texas", "40.0"),
        ("Wyoming", "70.0"),
    ]


def test_rejected_claims(spark, tables):
    assert rows(claims.rejected_claims(spark, tables), "row_id") == [(1,), (3,), (4,)]


def test_enrich_ledger_supports_dots_in_column_names(spark, tmp_path):
    ledger = make_df(
        spark,
        [(5.0, None, 3.0)],
        "`Amt. Due` double, `Amt. Set` double, `Amt. Paid` double",
    )
    ledger.write.parquet(str(tmp_path / "amount_ledger.parquet"))
    assert rows(
        enrichment.enrich_ledger(spark, str(tmp_path), amounts=ledger.columns)
    ) == [(5, None, 3, 3)]
