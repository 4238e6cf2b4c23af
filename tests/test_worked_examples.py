"""End-to-end job tests on small inputs with hand-computed expected results. Employer names are fictional."""

import math
from datetime import datetime

from backpay.plans import (
    claims,
    exports,
    leads,
    national,
    national_table,
    reports,
    transforms,
)
from tests.support import rows, make_sheet_rows, violations, write_tables

MAY = datetime(2020, 5, 1)
JUNE = datetime(2020, 6, 2)


def make_value_map(state: str, column: str, **label_mapping: str) -> list[dict]:
    base_row = {"state_name": state, "column_name": column}
    return [
        base_row | {"raw_label": raw, "canonical": canonical}
        for raw, canonical in label_mapping.items()
    ]


def test_transform_illinois(spark, tmp_path):
    first_sheet = make_sheet_rows(
        "Illinois",
        [
            ["any", "words"],
            ["5/1/20", "Prairie Co", "C", "$1,200", "extra"],
            [],
            ["x", "B", "?"],
        ],
    )
    second_sheet = make_sheet_rows(
        "Illinois",
        [["5/1/20", "A header too"], ["2020-06-02", "Lake Co"], ["", "Gone", "D"]],
        file_id=2,
    )
    value_maps = make_value_map("Illinois", "case_status", C="closed", D="drop")
    result_df = transforms.transform_illinois(
        spark,
        write_tables(
            tmp_path, export_rows=first_sheet + second_sheet, value_maps=value_maps
        ),
    )
    assert rows(
        result_df,
        "row_id",
        "date_opened",
        "employer_name",
        "case_status",
        "amount_claimed",
    ) == [
        (2, MAY, "Prairie Co", "closed", 1200),
        (3, None, None, None, None),
        (6, JUNE, "Lake Co", None, None),
    ]


def test_transform_new_hampshire(spark, tmp_path):
    header = [
        "Received Day",
        "Received Month",
        "Received Year",
        "Claim Against Employer",
        "Amount Collected",
    ]
    data_rows = [
        [" 1", "MAY", "2020 ", "Granite Co", "2k"],
        ["02", "6", "2020"],
        ["31", "jun", "2020"],
        ["1", "5", "20"],
    ]
    tables = write_tables(
        tmp_path, export_rows=make_sheet_rows("New Hampshire", [header, *data_rows])
    )
    result_df = transforms.transform_new_hampshire(spark, tables)
    assert rows(result_df, "row_id", "date_opened", "employer_name", "amount_paid") == [
        (2, MAY, "Granite Co", 2000),
        (3, JUNE, None, None),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_profile_report_columns(spark, tmp_path):
    header = ["N/A", "DIR Case Name", "EE(s) Amt"]
    report_rows = make_sheet_rows(
        "California", [["Banner"], header, ["", "Sun Co", "5"], [None, "Total"]]
    )
    no_header_rows = make_sheet_rows(
        "California", [["Banner"], ["DIR Case Name"]], file_id=2
    )
    assert rows(
        exports.profile_report_columns(
            spark, write_tables(tmp_path, export_rows=report_rows + no_header_rows)
        )
    ) == [
        (1, 0, 0, 1, None, None, 0, True),
        (1, 0, 1, 1, "DIR Case Name", "dir_case_name", 2, False),
        (1, 0, 2, 1, "EE(s) Amt", "ee_s_amt", 1, False),
    ]


def test_build_state_characteristics(spark, tmp_path):
    rents = [
        {"state_name": "Ohio", "fair_market_rent_3br": "1,150"},
        {"state_name": "Guam", "est_population": "many"},
    ]
    facts = [
        {"state_name": state, "field_name": field, "field_value": value}
        for state, field, value in [
            ("Ohio", "median_income", " $58,116 "),
            ("Ohio", "median_income", "1"),
            ("ohio", "agency_name", "Wrong"),
            ("Guam", "agency_name", "N/A"),
            ("Ohio", "statute_name", "Records Act"),
            ("Iowa", "median_income", "2"),
        ]
    ]
    result_df = reports.build_state_characteristics(
        spark, write_tables(tmp_path, state_rents=rents, state_facts=facts)
    )
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in sorted(result_df.collect())
    ] == [
        {
            "line_no": 1,
            "state_name": "Ohio",
            "fair_market_rent_3br": 1150,
            "median_income": 58116,
        }
        | {"statute_name": "Records Act"},
        {"line_no": 2, "state_name": "Guam"},
    ]


def test_distinct_raw_labels_and_normalization_audit(spark, tmp_path):
    records = [
        {"raw_category": "OT, junk,OT", "raw_opened": "6/2/20", "raw_closed": "5/1/20"},
        {
            "raw_category": "ot",
            "raw_status": "N/A",
            "raw_opened": "2024-01-01",
            "raw_claimed": "-5",
        },
        {"raw_status": "open", "raw_paid": "0"},
    ]
    tables = write_tables(
        tmp_path,
        claim_rows=[record | {"state_name": "New York"} for record in records],
        value_maps=make_value_map(
            "New York", "violation_category", OT="overtime", junk="drop"
        ),
    )
    assert rows(claims.distinct_raw_labels(spark, tables).drop("state_name")) == [
        ("case_status", "open", 1, False, 1),
        ("violation_category", "OT", 2, True, 1),
        ("violation_category", "junk", 1, True, 2),
        ("violation_category", "ot", 1, False, 3),
    ]
    assert rows(claims.normalization_audit(spark, tables)) == [
        ("New York", 3, 5, 1, 1, 3, 2, 1, 1)
    ]


def test_removes_duplicates_with_different_ids(spark, tmp_path):
    violation_rows = violations(
        {"employer_name": "Acme", "amount_paid": math.nan},
        {"employer_name": "Acme"},
        {"employer_name": "acme"},
        {},
        {},
    )
    deduped_df = national_table.dedupe_ignoring_ids(
        spark, write_tables(tmp_path, violations=violation_rows)
    )
    assert rows(deduped_df, "violation_uuid", "employer_name") == [
        ("v0", "Acme"),
        ("v2", "acme"),
        ("v3", None),
    ]


def test_coverage_and_outcome_counts(spark, tmp_path):
    violation_rows = violations(
        {"amount_paid": 0.0, "date_opened": MAY},
        {"case_uuid": "c0", "case_status": "open", "date_closed": JUNE},
        {"amount_claimed": 5.0, "amount_assessed": math.nan},
        {"state_name": "Oregon", "amount_claimed": 9.0},
        {"state_name": "Iowa", "amount_paid": 1.0, "case_status": "closed"},
    )
    tables = write_tables(tmp_path, violations=violation_rows)
    assert rows(national.coverage_by_state(spark, tables)) == [
        ("all", "Iowa", 1, 1, 0, 0, 1, 0, 0),
        ("all", "Ohio", 2, 0, 0.5, 0, 0.5, 0.5, 0),
        ("all", "Oregon", 1, 0, 1, 0, 0, 0, 0),
        ("won", "Iowa", 1, 1, 0, 0, 1, 0, 0),
        ("won", "Ohio", 1, 0, 0, 0, 1, 1, 0),
    ]
    expected_coverage = {
        "amount_assessed": (0, 0),
        "amount_claimed": (0.5, 0),
        "amount_paid": (0.5, 1),
        "case_status": (0.25, 0.5),
        "date_closed": (0, 0),
        "date_opened": (0.25, 0.5),
    }
    assert rows(national.coverage_overall(spark, tables)) == [
        (cohort, column, shares[i])
        for i, cohort in enumerate(["all", "won"])
        for column, shares in expected_coverage.items()
    ]
    assert rows(national.outcome_counts(spark, tables)) == [
        ("assessment_missing", False, 1, 2),
        ("payment_recorded", True, 2, 1),
    ]


def test_repeat_employers(spark, tmp_path):
    violation_rows = violations(
        {"employer_name": " ACME\xa0 Co", "amount_assessed": 10.1, "date_opened": JUNE},
        {
            "employer_name": "acme co",
            "amount_paid": 0.2,
            "date_opened": MAY,
            "state_name": "Iowa",
        },
        {"employer_name": "Acme Co", "case_status": "dismissed", "amount_paid": 99.0},
        {"employer_name": "Acme Co.", "amount_paid": 5.0},
        *[
            {"employer_name": name, "case_status": "paid"}
            for name in ("Bolt", "bolt", " ", " ", None, None)
        ],
    )
    assert rows(
        leads.repeat_employers(spark, write_tables(tmp_path, violations=violation_rows))
    ) == [
        ("acme co", 2, 2, 10.3, 0.2, MAY, JUNE),
        ("bolt", 2, 1, 0, 0, None, None),
    ]
